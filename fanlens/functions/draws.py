"""Repeatable pseudo-random draws from key hashes.

A draw depends only on a salt and the key values, never on partitioning,
task order or the run, so a sample or coin flip is the same wherever and
however often it is computed, and repeated rows share one draw.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default seed text of the draws; each use adds its own suffix to the salt.
SEED = "42"
# Salt suffixes: edge sampling uses the bare seed.
GENDER_SALT = SEED + ":gender"
BASELINE_SALT = SEED + ":baseline"

_TWO_POW_32 = 4294967296.0


def uniform_draw(salt: str, *keys: Column) -> Column:
    """``u`` in [0, 1): the first 8 hex digits of ``md5('<salt>|k1|k2...')`` over 2^32.

    Keys are rendered as strings (integers in decimal).  A NULL key gives a
    NULL draw.
    """
    parts: list[Column] = [F.lit(salt)]
    for k in keys:
        parts += [F.lit("|"), k.cast("string")]
    hex8 = F.substring(F.md5(F.concat(*parts)), 1, 8)
    return F.conv(hex8, 16, 10).cast("bigint") / F.lit(_TWO_POW_32)


def uniform_draw_sql(salt: str, *keys: str) -> str:
    """:func:`uniform_draw` as Spark SQL text over key expressions ``keys``."""
    from fanlens.functions.sql import quote
    parts = [quote(salt)]
    for k in keys:
        parts += ["'|'", f"CAST({k} AS STRING)"]
    return (f"(CAST(conv(substr(md5(concat({', '.join(parts)})), 1, 8), 16, 10) AS BIGINT)"
            f" / {_TWO_POW_32})")
