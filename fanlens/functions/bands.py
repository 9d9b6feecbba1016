"""Banding and recoding of raw fan attributes into feature codes, as SQL expressions.

The same text is valid Spark SQL and DuckDB SQL, so the Spark jobs and
their reference statements band values with literally the same rules.
"""

from __future__ import annotations

from collections.abc import Sequence

# Right-closed band edges for followed, follower and mutual-follow counts:
# (-1, 30] is band 0, (30, 100] band 1, ..., (500, 1000] band 4, anything else band 5.
COUNT_BOUNDS = (-1.0, 30.0, 100.0, 200.0, 500.0, 1000.0)

# Right-closed band edges for the share of active days in a window:
# (-0.1, 0.1] is band 0, ..., (0.7, 1] band 4, anything else band 5.
RATE_BOUNDS = (-0.1, 0.1, 0.3, 0.5, 0.7, 1.0)

# Account types kept as they are; every other type, NULL included, becomes "0".
KEPT_USER_TYPES = ("2", "7")

# Days the production rules divide active days by, and the exploratory rules.
PRODUCTION_RATE_DAYS = 30
EXPLORATORY_RATE_DAYS = 31


def band_sql(x: str, bounds: Sequence[float]) -> str:
    """Band ``x`` into right-closed intervals ``(bounds[i], bounds[i+1]]``.

    The band index is a string code.  A value outside every interval falls in
    the last band, ``len(bounds) - 1``; NULL stays NULL.
    """
    arms = " ".join(f"WHEN {x} > {bounds[i]} AND {x} <= {bounds[i + 1]} THEN '{i}'"
                    for i in range(len(bounds) - 1))
    return f"CASE WHEN {x} IS NULL THEN NULL {arms} ELSE '{len(bounds) - 1}' END"


def band_count_sql(x: str) -> str:
    """Band a follow count (followed, followers or mutual follows)."""
    return band_sql(x, COUNT_BOUNDS)


def band_activity_rate_sql(days: str, divisor: int = PRODUCTION_RATE_DAYS) -> str:
    """Band a number of active days by its share of ``divisor`` days."""
    return band_sql(f"(CAST({days} AS DOUBLE) / {divisor}.0)", RATE_BOUNDS)


def recode_user_type_sql(x: str, keep: Sequence[str] = KEPT_USER_TYPES, other: str = "0") -> str:
    """Keep the listed account types and collapse the rest, NULL included."""
    listed = ", ".join(f"'{k}'" for k in keep)
    return f"CASE WHEN {x} IN ({listed}) THEN {x} ELSE '{other}' END"


def impute_gender_sql(gender: str, u: str, unknown: str = "0") -> str:
    """Replace the unknown gender code by a coin flip: ``'1'`` if ``u < 0.5`` else ``'2'``.

    ``u`` is a repeatable uniform draw per edge (see :mod:`fanlens.functions.draws`);
    any other code, NULL included, is kept.
    """
    return (f"CASE WHEN {gender} = '{unknown}' THEN (CASE WHEN {u} < 0.5 THEN '1' ELSE '2' END)"
            f" ELSE {gender} END")
