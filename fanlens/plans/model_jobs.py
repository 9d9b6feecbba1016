"""Cohort jobs over the input tables: enrichment, the field models, their
significance, all-field runs, publishing, backfills and audience summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from fanlens.functions.sql import string_array
from fanlens.operators.compare import MODEL_COLUMNS, significance, vocab_lookup
from fanlens.operators.counting import long_counts
from fanlens.operators.enrich import active_days, valid_profiles
from fanlens.operators.sampling import edge_draw, sample_edges
from fanlens.operators.shares import production_shares
from fanlens.plans import reference_sql as ref
from fanlens.plans.audience import (ALL_FIELDS, Audience, BASELINE_FIELD, COHORT, DEFAULT_AS_OF,
                                    RunParams)
from fanlens.plans.outputs import model_in_order, output_path
from fanlens.session import checkpoint_root
from fanlens.sources import sinks
from fanlens.sources.snapshots import latest_snapshot
from fanlens.sources.tables import Tables
from fanlens.sources.text import parse_fan_rows, read_count_records_wide


def cohort_edges(spark: SparkSession, base_dir: str, field: str = "car",
                 as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Edges at the as-of date whose account is on the field's newest list."""
    a = Audience(spark, base_dir, RunParams(as_of=as_of))
    return a.account_edges(a.newest_lists([field]))


def valid_fan_profiles(spark: SparkSession, base_dir: str,
                       as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Profiles of the as-of snapshot that count as valid users."""
    return valid_profiles(Tables(spark, base_dir).user_profile, as_of)


def user_active_days(spark: SparkSession, base_dir: str, start: str = "20250901",
                     end: str = DEFAULT_AS_OF) -> DataFrame:
    """Per user, days in the window with a repost and with an original post."""
    return active_days(Tables(spark, base_dir).daily_posts, start, end)


def sampled_edges(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                  fraction: float = 0.1) -> DataFrame:
    """Repeatable Bernoulli sample of one snapshot's edges."""
    e = Tables(spark, base_dir).follow_edges
    e = e.where((F.col("dt") == as_of) & F.col("fan_uid").isNotNull())
    return sample_edges(e, fraction)


def enrich_field_fans(spark: SparkSession, base_dir: str, field: str = "car",
                      params: RunParams | None = None, out_dir: str | None = None) -> DataFrame:
    """One field's fan rows, written as ``\\x01`` text and read back."""
    a = Audience(spark, base_dir, params or RunParams())
    rows = a.fan_rows(a.newest_lists([field]))
    path = output_path(spark, f"fan-rows-{field}", out_dir)
    sinks.write_fan_rows(rows, path)
    return parse_fan_rows(spark.read.text(path), line_col="value", escaped=True)


def field_cohort_model(spark: SparkSession, base_dir: str, field: str = "car",
                       baseline_field: str = BASELINE_FIELD,
                       params: RunParams | None = None) -> DataFrame:
    """The comparison table of a field's influencers against the baseline accounts."""
    a = Audience(spark, base_dir, params or RunParams())
    return model_in_order(a.field_models([field], baseline_field).drop(COHORT))


def field_significance(spark: SparkSession, base_dir: str, field: str = "car",
                       alpha: float = 0.05, params: RunParams | None = None) -> DataFrame:
    """Labelled significance table of a field against the baseline."""
    a = Audience(spark, base_dir, params or RunParams())
    model = a.field_models([field]).drop(COHORT)
    return significance(model, a.vocab, alpha).orderBy("ord")


def every_field_model(spark: SparkSession, base_dir: str, fields=ALL_FIELDS,
                      publish_dt: str | None = None, params: RunParams | None = None,
                      out_dir: str | None = None, table: str | None = None) -> DataFrame:
    """Every field against one shared baseline; one partition per field is published.

    The baseline is built once; the models are computed in one plan and
    written in one job, then read back from the published table.
    """
    p = params or RunParams()
    dt = publish_dt or p.as_of
    a = Audience(spark, base_dir, p)
    model = a.field_models(list(fields)).withColumnRenamed(COHORT, "field")
    table = table or output_path(spark, "published-models", out_dir)
    sinks.publish_models(model, table, dt)
    published = sinks.read_published(spark, table)
    return (published.where((F.col("dt") == dt) & F.col("field").isin(*fields))
            .select("field", *MODEL_COLUMNS))


def record_model(a: Audience, target: DataFrame, baseline: DataFrame) -> DataFrame:
    """The comparison table of two sets of count record lines."""
    sets = [read_count_records_wide(lines, a.vocab).withColumn(COHORT, F.lit(name))
            for name, lines in (("target", target), ("baseline", baseline))]
    shares = production_shares(sets[0].unionByName(sets[1]), a.vocab, keys=(COHORT, "uid"))
    return a.compare(shares, ["target"], "baseline").drop(COHORT)


def field_model_with_publish(spark: SparkSession, base_dir: str, field: str = "car",
                             publish_dt: str = "20251001", params: RunParams | None = None,
                             out_dir: str | None = None, table: str | None = None,
                             baseline_path: str | None = None) -> DataFrame:
    """The one-field run against stored baseline count records: those that
    :func:`baseline_records` wrote to ``baseline_path``, else the prebuilt table.

    Writes the field's fan rows as text and its count records, writes the
    model as headerless CSV in vocabulary order, publishes it as partition
    ``(field, publish_dt)`` of the result table and returns that partition
    read back.  The baseline accounts are neither sampled nor size-filtered.
    """
    a = Audience(spark, base_dir, params or RunParams())
    rows = a.fan_rows(a.newest_lists([field]))
    fan_path = output_path(spark, f"fan-rows-{field}", out_dir)
    sinks.write_fan_rows(rows, fan_path)
    # The rest of the run reads the fan rows back from the written text.
    written = parse_fan_rows(spark.read.text(fan_path), line_col="value", escaped=True)
    target = a.counts(written)
    rec_path = output_path(spark, f"count-records-{field}", out_dir)
    sinks.write_count_records(target, a.vocab, rec_path)
    baseline = (spark.read.text(baseline_path).withColumnRenamed("value", "line")
                if baseline_path else a.tables.count_record_lines)
    model = record_model(a, spark.read.text(rec_path).withColumnRenamed("value", "line"), baseline)
    # The model is 110 rows; materialise it once for both of its outputs.
    checkpoint_root(spark)
    model = model.checkpoint(eager=True)
    sinks.write_model_csv(model, output_path(spark, f"model-csv-{field}", out_dir))
    table = table or output_path(spark, "published-models", out_dir)
    sinks.publish_model(model, table, field, publish_dt)
    published = sinks.read_published(spark, table)
    return published.where((F.col("field") == field) & (F.col("dt") == publish_dt))


def baseline_records(spark: SparkSession, base_dir: str, baseline_field: str = BASELINE_FIELD,
                     params: RunParams | None = None, out_dir: str | None = None) -> DataFrame:
    """Count records of the baseline field's accounts, written for later field runs."""
    a = Audience(spark, base_dir, params or RunParams())
    counts = a.account_counts(a.newest_lists([baseline_field]))
    path = output_path(spark, "baseline-count-records", out_dir)
    sinks.write_count_records(counts, a.vocab, path)
    wide = read_count_records_wide(spark.read.text(path), a.vocab, line_col="value")
    return long_counts(wide, a.vocab)


def exploratory_comparison(spark: SparkSession, base_dir: str, field: str = "car",
                           baseline_field: str = BASELINE_FIELD,
                           params: RunParams | None = None) -> DataFrame:
    """t and p per value of the baseline against a field, under the exploratory rules."""
    a = Audience(spark, base_dir, params or RunParams())
    model = a.exploratory_model(field, baseline_field)
    labels = [f"{v.feat_idx}-{v.val}:{v.val_label}" for v in a.vocab.values]
    idx = [str(v.feat_idx) for v in a.vocab.values]
    return model.orderBy("ord").select(
        F.col("ord").cast("int").alias("ord"),
        F.expr(f"cast(element_at({string_array(idx)}, ord + 1) AS int)").alias("feat_idx"),
        "val",
        F.expr(f"element_at({string_array(labels)}, ord + 1)").alias("label"),
        "t_val", "p_val")


def list_backfill(spark: SparkSession, base_dir: str, field: str = "car",
                  baseline_field: str = BASELINE_FIELD, params: RunParams | None = None,
                  out_dir: str | None = None, table: str | None = None) -> DataFrame:
    """The field's model rebuilt for each of its list dates; one partition per date.

    The accounts of every list version and of the baseline are enriched and
    counted once.
    """
    a = Audience(spark, base_dir, params or RunParams())
    dates = [r.dt for r in a.member_lists.where(F.col("field") == field)
             .select("dt").distinct().collect()]
    # List dates are yyyyMMdd text, so they never collide with this cohort name.
    base_name = "baseline"
    members = a.all_lists(field).unionByName(
        a.newest_lists([baseline_field]).withColumn(COHORT, F.lit(base_name)))
    model = a.compare(a.member_shares(members), sorted(dates), base_name).withColumnRenamed(COHORT, "list_dt")
    table = table or output_path(spark, f"backfill-{field}", out_dir)
    sinks.publish_partitions(model.withColumn("field", F.lit(field))
                             .withColumnRenamed("list_dt", "dt"), table)
    published = sinks.read_published(spark, table).where(
        (F.col("field") == field) & F.col("dt").isin(*dates))
    return published.select(F.col("dt").alias("list_dt"), *MODEL_COLUMNS)


def list_drift(spark: SparkSession, base_dir: str, field: str = "car",
               baseline_field: str = BASELINE_FIELD, params: RunParams | None = None,
               out_dir: str | None = None) -> DataFrame:
    """Per feature value, the change of the field's mean share from one list date to the next.

    Built on :func:`list_backfill`: for each list date after the first,
    ``change = mean_wh - prev_mean_wh`` (NULL when either is NULL), with the
    t statistics of both dates against the baseline, to show which audience
    traits move as the influencer list is revised.
    """
    back = list_backfill(spark, base_dir, field, baseline_field, params, out_dir)
    w = Window.partitionBy("feat", "val").orderBy("list_dt")
    prev = back.select(
        "list_dt", "feat", "val", "mean_wh", "t_val",
        F.lag("list_dt").over(w).alias("prev_list_dt"),
        F.lag("mean_wh").over(w).alias("prev_mean_wh"),
        F.lag("t_val").over(w).alias("prev_t_val"))
    return (prev.where(F.col("prev_list_dt").isNotNull())
            .select("list_dt", "prev_list_dt", "feat", "val", "mean_wh", "prev_mean_wh",
                    (F.col("mean_wh") - F.col("prev_mean_wh")).alias("change"),
                    "t_val", "prev_t_val"))


def top_significant_features(spark: SparkSession, base_dir: str, k: int = 10,
                             alpha: float = 0.05, fields=ALL_FIELDS,
                             params: RunParams | None = None) -> DataFrame:
    """Per field, the values with the largest |t| among those significant at ``alpha``."""
    a = Audience(spark, base_dir, params or RunParams())
    model = a.field_models(list(fields)).withColumnRenamed(COHORT, "field")
    sig = model.where(F.col("p_val").isNotNull() & (F.col("p_val") <= alpha))
    w = Window.partitionBy("field").orderBy(F.abs(F.col("t_val")).desc(), F.col("ord").asc())
    ranked = sig.withColumn("rank", F.row_number().over(w).cast("int"))
    return (ranked.where(F.col("rank") <= k)
            .select("field", "rank", "feat", "val", "t_val", "p_val", "diff")
            .orderBy("field", "rank"))


def cohort_audience_summary(spark: SparkSession, base_dir: str,
                            params: RunParams | None = None) -> DataFrame:
    """Per field's newest list: members, members with fans, fan rows, surviving accounts."""
    p = params or RunParams()
    a = Audience(spark, base_dir, p)
    lists = latest_snapshot(a.member_lists)
    members = lists.select(F.col("field").alias(COHORT), "dt", "uid").distinct()
    edges = a.stored_edges(members)
    with_fans = edges.select("uid").distinct().withColumn("has_fans", F.lit(1))
    drawn = edge_draw(F.col("uid"), F.col("fan_uid")) < F.lit(float(p.fraction))
    rows = a.enrich(edges).groupBy("uid").agg(F.count(F.lit(1)).alias("rows"),
                                              F.count_if(drawn).alias("drawn"))
    return (members.join(with_fans, "uid", "left").join(rows, "uid", "left")
            .groupBy(F.col(COHORT).alias("field"), F.col("dt").alias("list_dt"))
            .agg(F.count(F.lit(1)).alias("members"), F.count("has_fans").alias("members_with_fans"),
                 F.coalesce(F.sum("rows"), F.lit(0)).alias("fan_rows"),
                 F.count_if(F.col("drawn") > p.min_fans).alias("kept_accounts"))
            .orderBy("field"))


def write_field_ttest_report(spark: SparkSession, base_dir: str, path: str, field: str = "car",
                             baseline_field: str = BASELINE_FIELD,
                             params: RunParams | None = None) -> None:
    """Write the t-test report text of a field against the baseline to ``path``."""
    a = Audience(spark, base_dir, params or RunParams())
    model = a.field_models([field], baseline_field).drop(COHORT)
    report = model.select("ord", vocab_lookup(a.vocab, "feat_idx").alias("feat_idx"), "val",
                          vocab_lookup(a.vocab, "val_label").alias("val_label"),
                          "t_val", "p_val")
    sinks.write_ttest_report(report, path)


COHORT_EDGES_SQL = f"""
SELECT fe.uid, fe.fan_uid FROM follow_edges fe
WHERE fe.dt = '20250930' AND fe.uid IN (SELECT uid FROM ({ref.newest_members_sql(['car'])}))"""


VALID_FAN_PROFILES_SQL = """
SELECT * FROM user_profile
WHERE dt = '20250930' AND (user_status IS NULL OR user_status NOT IN ('7', '8'))"""


ACTIVE_DAYS_SQL = """
SELECT uid, count(DISTINCT CASE WHEN tran_cnt > 0 THEN dt END) AS tran_days,
       count(DISTINCT CASE WHEN orig_cnt > 0 THEN dt END) AS orig_days
FROM daily_posts
WHERE dt BETWEEN '20250901' AND '20250930' AND platform_code = '10000'
  AND app_class_code = '10000'
GROUP BY uid
HAVING count(DISTINCT CASE WHEN tran_cnt > 0 THEN dt END) > 0
    OR count(DISTINCT CASE WHEN orig_cnt > 0 THEN dt END) > 0"""


SAMPLE_EDGES_SQL = f"""
SELECT uid, fan_uid, dt FROM follow_edges
WHERE dt = '20250930' AND fan_uid IS NOT NULL AND {ref.draw_sql('42', 'uid', 'fan_uid')} < 0.1"""
