"""Fan counts per account and feature value.

Counts are built as one aggregation over the fan rows: per account, a row
count plus one conditional count per vocabulary value.  Spark aggregates
map-side first, so each task sends one small row per account to the
shuffle however many fans the account has; a celebrity account holding a
third of all edges costs no more shuffle than any other.  Every account
gets every vocabulary value, zeros included, without a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanlens.functions.sql import ident, quote
from fanlens.sources.vocabulary import Vocabulary


def count_col(v) -> str:
    return f"c{v.ord}"


def observed_col(feat: str) -> str:
    return f"n_{feat}"


def wide_counts(features: DataFrame, vocab: Vocabulary, keys: Sequence[str] = ("uid",),
                observed: bool = False) -> DataFrame:
    """Per ``keys`` group: ``rows`` and ``c<ord>`` = rows whose feature equals the code.

    NULL and out-of-vocabulary values are not counted; the row still counts
    for its other features.  With ``observed`` also ``n_<feat>``: rows with a
    non-NULL value of the feature, codes outside the vocabulary included.
    """
    aggs = ["count(1) AS rows"]
    aggs += [f"count_if({ident(v.feat)} = {quote(v.val)}) AS {count_col(v)}"
             for v in vocab.values]
    if observed:
        aggs += [f"count({ident(feat)}) AS {observed_col(feat)}" for _, feat, _ in vocab.features]
    return features.groupBy(*keys).agg(*[F.expr(a) for a in aggs])


def to_long(wide: DataFrame, vocab: Vocabulary, keys: Sequence[str], prefix: str,
            name: str, with_ord: bool = False) -> DataFrame:
    """Unpivot ``<prefix><ord>`` columns to rows ``keys..., [ord,] feat, val, <name>``."""
    cells = []
    for v in vocab.values:
        parts = [f"'ord', {v.ord}"] if with_ord else []
        parts += [f"'feat', {quote(v.feat)}", f"'val', {quote(v.val)}",
                  f"{quote(name)}, {prefix}{v.ord}"]
        cells.append("named_struct(" + ", ".join(parts) + ")")
    names = (["ord"] if with_ord else []) + ["feat", "val", name]
    gen = f"inline(array({', '.join(cells)})) AS ({', '.join(names)})"
    return wide.selectExpr(*[ident(k) for k in keys], gen)


def long_counts(wide: DataFrame, vocab: Vocabulary, keys: Sequence[str] = ("uid",)) -> DataFrame:
    """``keys..., feat, val, cnt``: 110 rows per account."""
    return to_long(wide, vocab, keys, "c", "cnt")


def count_record_lines(wide: DataFrame, vocab: Vocabulary, uid: str = "uid") -> DataFrame:
    """Count records ``uid<>idx-val:cnt,...`` with every vocabulary pair, one per account."""
    pairs = ", ".join(f"concat({quote(v.key + ':')}, cast({count_col(v)} AS string))"
                      for v in vocab.values)
    return wide.selectExpr(
        f"concat(cast({ident(uid)} AS string), '<>', concat_ws(',', {pairs})) AS value")
