"""Cohort moments and Welch's t-test per feature value.

Each account's share is one observation, so accounts weigh the same
whatever their audience size.  Moments of every cohort of a run come from
one grouped aggregation with partial aggregation, so the shuffle carries a
handful of rows per task and feature value, never account rows.  The
baseline's moments are attached to each target row by a window over the
small moments table, so target and baseline share one plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanlens.functions.sql import ident, string_array
from fanlens.functions.student_t import welch
from fanlens.sources.vocabulary import Vocabulary

# Gaps smaller than this are rounding noise; their difference score is NULL.
MIN_GAP = 1e-12

MODEL_COLUMNS = ["feat", "val", "cnt_wh", "cnt_cu", "mean_wh", "mean_cu", "var_wh", "var_cu",
                 "t_val", "p_val", "diff", "extend"]
MOMENT_COLUMNS = ["n", "mean", "var_pop", "var_samp"]


def vocab_lookup(vocab: Vocabulary, attr: str, ord_col: str = "ord") -> Column:
    """A vocabulary attribute (``feat``, ``val``, ...) of the value numbered ``ord_col``."""
    values = string_array(str(getattr(v, attr)) for v in vocab.values)
    return F.expr(f"element_at({values}, {ident(ord_col)} + 1)")


def share_rows(shares: DataFrame, vocab: Vocabulary, keys: Sequence[str]) -> DataFrame:
    """``keys..., ord, share``: one row per account and vocabulary value."""
    cells = ", ".join(f"named_struct('ord', {v.ord}, 'share', s{v.ord})" for v in vocab.values)
    return shares.selectExpr(*[ident(k) for k in keys],
                             f"inline(array({cells})) AS (ord, share)")


def cohort_moments(shares: DataFrame, vocab: Vocabulary, group: Sequence[str] = (),
                   account_keys: Sequence[str] = ("uid",)) -> DataFrame:
    """Per ``group`` and value ``ord``, over accounts with a non-NULL share:
    ``n``, ``mean``, ``var_pop`` (divisor n) and ``var_samp`` (divisor n - 1).

    Only values with at least one account row appear; see :func:`complete_moments`.
    """
    keys = list(dict.fromkeys([*group, *account_keys]))
    return share_rows(shares, vocab, keys).groupBy(*group, "ord").agg(
        F.count("share").alias("n"),
        F.avg("share").alias("mean"),
        F.var_pop("share").alias("var_pop"),
        F.var_samp("share").alias("var_samp"))


def moment_frame(spark: SparkSession, vocab: Vocabulary, cohorts: Sequence[str] | None = None,
                 key: str = "cohort") -> DataFrame:
    """Every value ``ord``, once or per cohort name; built from ``range``, no input."""
    size = len(vocab)
    if cohorts is None:
        return spark.range(size).select(F.col("id").cast("int").alias("ord"))
    names = list(dict.fromkeys(cohorts))
    ids = spark.range(size * len(names))
    return ids.select(
        F.expr(f"element_at({string_array(names)}, cast(id / {size} AS int) + 1)").alias(key),
        (F.col("id") % size).cast("int").alias("ord"))


def complete_moments(moments: DataFrame, frame: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Moments on every row of ``frame``; values without accounts get ``n = 0``."""
    joined = frame.join(moments, [*group, "ord"], "left")
    return joined.withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))


def attach_baseline(moments: DataFrame, baseline: str, key: str = "cohort") -> DataFrame:
    """Add the baseline cohort's moments of the same value as ``<moment>_cu`` columns."""
    w = Window.partitionBy("ord")
    is_base = F.col(key) == F.lit(baseline)
    extra = [F.max(F.when(is_base, F.col(c))).over(w).alias(f"{c}_cu") for c in MOMENT_COLUMNS]
    return moments.select("*", *extra)


def welch_columns(sign: int = 1) -> list[Column]:
    """Model columns from target moments and ``*_cu`` baseline moments.

    ``sign=1`` tests target minus baseline, ``sign=-1`` baseline minus target.
    """
    n_wh = F.coalesce(F.col("n"), F.lit(0)).cast("double")
    n_cu = F.coalesce(F.col("n_cu"), F.lit(0)).cast("double")
    wh = (F.col("mean"), F.col("var_samp"), n_wh)
    cu = (F.col("mean_cu"), F.col("var_samp_cu"), n_cu)
    t, p = welch(*wh, *cu) if sign >= 0 else welch(*cu, *wh)
    return [n_wh.alias("cnt_wh"), n_cu.alias("cnt_cu"),
            F.col("mean").alias("mean_wh"), F.col("mean_cu"),
            F.col("var_pop").alias("var_wh"), F.col("var_pop_cu").alias("var_cu"),
            t.alias("t_val"), p.alias("p_val")]


def difference_score() -> Column:
    """gap / (baseline SD * (1 - p) / (1 + p)); NULL when p is NULL, the divisor
    is 0 or the gap is under :data:`MIN_GAP`."""
    gap = F.col("mean_wh") - F.col("mean_cu")
    p = F.col("p_val")
    divisor = F.sqrt(F.col("var_cu")) * (F.lit(1.0) - p) / (F.lit(1.0) + p)
    ok = p.isNotNull() & divisor.isNotNull() & (divisor != 0) & (F.abs(gap) >= MIN_GAP)
    return F.when(ok, gap / divisor)


def all_cohort_moments(spark: SparkSession, shares: DataFrame, vocab: Vocabulary,
                       cohorts: Sequence[str], key: str = "cohort",
                       account_keys: Sequence[str] = ("uid",)) -> DataFrame:
    """Moments of every value of every listed cohort, ``n = 0`` where it has no account.

    One placeholder row with a NULL share per cohort and value is added to
    the share rows before the single aggregation, so no join is needed to
    list values without accounts.
    """
    keys = list(dict.fromkeys([key, *account_keys]))
    rows = share_rows(shares, vocab, keys).select(key, "ord", "share")
    frame = moment_frame(spark, vocab, cohorts, key).select(
        key, "ord", F.lit(None).cast("double").alias("share"))
    return rows.unionByName(frame).groupBy(key, "ord").agg(
        F.count("share").alias("n"),
        F.avg("share").alias("mean"),
        F.var_pop("share").alias("var_pop"),
        F.var_samp("share").alias("var_samp"))


def compare_cohorts(spark: SparkSession, moments: DataFrame, vocab: Vocabulary,
                    targets: Sequence[str], baseline: str, key: str = "cohort",
                    sign: int = 1) -> DataFrame:
    """The comparison table of each target cohort against the baseline cohort.

    ``moments`` holds per-cohort moments of targets and baseline (any subset
    of values).  Every target gets every value, even with no account.
    Columns: ``key, ord`` and the 12 model columns.
    """
    frame = moment_frame(spark, vocab, [*targets, baseline], key)
    return compare_moments(attach_baseline(complete_moments(moments, frame, [key]),
                                           baseline, key), vocab, targets, key, sign)


def compare_moments(full: DataFrame, vocab: Vocabulary, targets: Sequence[str],
                    key: str = "cohort", sign: int = 1) -> DataFrame:
    """Model rows of the target cohorts from moments with the baseline's attached."""
    tested = full.where(F.col(key).isin(*targets)).select(key, "ord", *welch_columns(sign))
    return tested.select(key, "ord", vocab_lookup(vocab, "feat").alias("feat"),
                         vocab_lookup(vocab, "val").alias("val"), *MODEL_COLUMNS[2:10],
                         difference_score().alias("diff"), F.lit("null").alias("extend"))


def significance(model: DataFrame, vocab: Vocabulary, alpha: float = 0.05) -> DataFrame:
    """``ord, id, label, t_val, p_val, significant`` for every value of a model."""
    ids = string_array(f"{v.feat_idx}-{v.val}" for v in vocab.values)
    labels = string_array(f"{v.feat_label}-{v.val_label}" for v in vocab.values)
    return model.select(
        F.col("ord").cast("int").alias("ord"),
        F.expr(f"element_at({ids}, ord + 1)").alias("id"),
        F.expr(f"element_at({labels}, ord + 1)").alias("label"),
        "t_val", "p_val",
        F.when(F.col("p_val").isNotNull(), F.col("p_val") <= F.lit(alpha)).alias("significant"))
