"""Per-account shares of feature values, computed row-wise on wide counts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fanlens.functions.sql import ident
from fanlens.operators.counting import count_col, observed_col
from fanlens.sources.vocabulary import Vocabulary


def share_col(v) -> str:
    return f"s{v.ord}"


def production_shares(wide: DataFrame, vocab: Vocabulary, keys=("uid",)) -> DataFrame:
    """``s<ord>``: the value's count over the feature's in-vocabulary total.

    NULL when the total is 0, so a feature never observed for an account is
    missing rather than zero; an account's shares of one feature sum to 1 or
    are all NULL.
    """
    k = [ident(c) for c in keys]
    totals = [" + ".join(count_col(v) for v in values) + f" AS _t{idx}"
              for idx, _, values in vocab.features]
    counts = [count_col(v) for v in vocab.values]
    with_totals = wide.selectExpr(*k, *counts, *totals)
    out = [f"try_divide(cast({count_col(v)} AS double), _t{idx}) AS {share_col(v)}"
           for idx, _, values in vocab.features for v in values]
    return with_totals.selectExpr(*k, *out)


def observed_shares(wide: DataFrame, vocab: Vocabulary, keys=("uid",)) -> DataFrame:
    """``s<ord>``: the value's count over the account's rows with a non-NULL value.

    Codes outside the vocabulary count in the denominator, so shares may sum
    to less than 1; a feature never observed gives 0.0.  Needs the
    ``n_<feat>`` columns of ``wide_counts(..., observed=True)``.
    """
    out = [f"coalesce(try_divide(cast({count_col(v)} AS double), {observed_col(feat)}), 0.0D)"
           f" AS {share_col(v)}" for _, feat, values in vocab.features for v in values]
    return wide.selectExpr(*[ident(c) for c in keys], *out)


def share_vectors(shares: DataFrame, vocab: Vocabulary, keys=("uid",)) -> DataFrame:
    """One array of shares per account, element i being the value with ``ord`` i."""
    arr = "array(" + ", ".join(share_col(v) for v in vocab.values) + ") AS shares"
    return shares.selectExpr(*[ident(c) for c in keys], arr)
