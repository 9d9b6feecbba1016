"""Jobs for planning campaigns: models over long lists, runs on stored baselines, account
profiles of a field, new influencer candidates, and the reach of the fields' audiences."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from fanlens.functions.sql import quote
from fanlens.operators.compare import vocab_lookup
from fanlens.operators.counting import wide_counts
from fanlens.operators.enrich import enrich_edges, valid_profiles
from fanlens.operators.features import EXPLORATORY, standardize_features
from fanlens.operators.shares import observed_shares, production_shares
from fanlens.operators.sizing import broadcast_if_small
from fanlens.plans import reference_sql as ref
from fanlens.plans.audience import (ALL_FIELDS, Audience, BASELINE_FIELD, COHORT, DEFAULT_AS_OF,
                                    LONG_LISTS, RunParams)
from fanlens.plans.model_jobs import (baseline_records, enrich_field_fans, field_cohort_model,
                                      field_model_with_publish, record_model)
from fanlens.plans.outputs import model_in_order, output_path
from fanlens.plans.text_jobs import profile_label
from fanlens.session import checkpoint_root
from fanlens.sources import sinks
from fanlens.sources.text import parse_fan_rows


def long_list_model(spark: SparkSession, base_dir: str, field: str = "car",
                    baseline_field: str = BASELINE_FIELD,
                    params: RunParams = LONG_LISTS) -> DataFrame:
    """The comparison of a field with the baseline over the long lists and every fan row."""
    return field_cohort_model(spark, base_dir, field, baseline_field, params)


def field_run_on_built_baseline(spark: SparkSession, base_dir: str, field: str = "car",
                                publish_dt: str = "20251001", params: RunParams = LONG_LISTS,
                                out_dir: str | None = None) -> DataFrame:
    """Store the baseline's count records, then run and publish a field against them.

    Later runs of other fields can name the stored records as the ``baseline_path``
    of :func:`fanlens.plans.model_jobs.field_model_with_publish`.
    """
    work = output_path(spark, "built-baseline", out_dir)
    baseline_records(spark, base_dir, params=params, out_dir=work)
    return field_model_with_publish(spark, base_dir, field, publish_dt, params, out_dir=work,
                                    baseline_path=f"{work}/baseline-count-records")


def model_from_count_records(spark: SparkSession, base_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """The accounts of the exported fan rows against the prebuilt baseline, both read from
    count records; no fan is enriched, no row sampled and no account left out."""
    a = Audience(spark, base_dir)
    rows = parse_fan_rows(a.tables.fan_row_lines).where(F.col("uid").isNotNull())
    path = output_path(spark, "target-count-records", out_dir)
    sinks.write_count_records(wide_counts(standardize_features(rows), a.vocab, ["uid"]),
                              a.vocab, path)
    checkpoint_root(spark)
    model = record_model(a, spark.read.text(path).withColumnRenamed("value", "line"),
                         a.tables.count_record_lines).checkpoint(eager=True)
    sinks.write_model_csv(model, output_path(spark, "record-model-csv", out_dir))
    return model_in_order(model)


def field_account_profiles(spark: SparkSession, base_dir: str, field: str = "car",
                           params: RunParams = LONG_LISTS, out_dir: str | None = None) -> DataFrame:
    """Counts and labelled shares of each listed account's audience, from the field's fan rows
    as exported; also written as count records and report lines."""
    rows = enrich_field_fans(spark, base_dir, field, params, out_dir)
    vocab = Audience(spark, base_dir, params).vocab
    counts = wide_counts(standardize_features(rows), vocab, ["uid"])
    shares = observed_shares(wide_counts(standardize_features(rows, EXPLORATORY), vocab, ["uid"],
                                         observed=True), vocab)
    checkpoint_root(spark)
    wide = counts.join(shares, "uid").checkpoint(eager=True)
    sinks.write_count_records(wide, vocab, output_path(spark, f"profile-records-{field}", out_dir))
    cells = ", ".join(f"named_struct('ord', {v.ord}, 'cnt', c{v.ord}, 'share', s{v.ord})"
                      for v in vocab.values)
    profiles = wide.selectExpr("uid", f"inline(array({cells}))").select(
        "uid", "ord", vocab_lookup(vocab, "feat").alias("feat"),
        vocab_lookup(vocab, "val").alias("val"), profile_label(vocab).alias("label"), "cnt", "share")
    sinks.write_account_reports(profiles, output_path(spark, f"profile-reports-{field}", out_dir),
                                per_account=False)
    return profiles


def lookalike_accounts(spark: SparkSession, base_dir: str, field: str = "car",
                       params: RunParams = LONG_LISTS) -> DataFrame:
    """Accounts outside a field's list, with how far their audience is from the listed ones'.

    ``distance`` is the root mean square gap between the account's shares and the
    mean shares of the listed accounts, over the values known for both.
    """
    a = Audience(spark, base_dir, params)
    rows = a.counts(enrich_edges(a.edges(), a.attributes()))
    checkpoint_root(spark)
    shares = production_shares(rows, a.vocab, keys=("uid", "rows")).checkpoint(eager=True)
    listed = a.newest_lists([field]).select("uid")
    # One row with one mean per vocabulary value.
    profile = shares.join(listed, "uid", "left_semi").selectExpr(
        *[f"avg(s{v.ord}) AS s{v.ord}" for v in a.vocab.values]).first()
    gaps = ", ".join(f"pow(s{v.ord} - {profile[f's{v.ord}']!r}D, 2)" for v in a.vocab.values
                     if profile[f"s{v.ord}"] is not None) or "cast(NULL AS double)"
    return (shares.join(listed, "uid", "left_anti")
            .selectExpr("uid", "rows AS fan_rows", f"filter(array({gaps}), g -> g IS NOT NULL) AS g")
            .selectExpr("uid", "fan_rows",
                        "sqrt(try_divide(aggregate(g, 0D, (t, x) -> t + x), size(g))) AS distance"))


def fans_by_fields(a: Audience, fields=ALL_FIELDS) -> DataFrame:
    """``uid, fields``: each distinct fan of the fields' newest lists, with one bit per field."""
    bit = " ".join(f"WHEN {quote(f)} THEN {1 << i}L" for i, f in enumerate(fields))
    members = (a.newest_lists(fields).groupBy("uid")
               .agg(F.expr(f"bit_or(CASE {COHORT} {bit} END) AS fields")))
    return (a.edges().where(F.col("fan_uid").isNotNull()).join(broadcast_if_small(members), "uid")
            .groupBy(F.col("fan_uid").alias("uid")).agg(F.bit_or("fields").alias("fields")))


def field_audience_overlap(spark: SparkSession, base_dir: str, fields=ALL_FIELDS,
                           as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """For each two fields, the people who follow influencers of both.

    Fans are first counted per combination of fields, so pairs are formed from
    a few hundred rows at most.
    """
    fans = fans_by_fields(Audience(spark, base_dir, RunParams(as_of=as_of)), fields)
    # The combination of no field lists every pair, also of fields without fans.
    none = spark.range(1).selectExpr("0L AS fields", "0L AS people")
    sets = fans.groupBy("fields").agg(F.count(F.lit(1)).alias("people")).unionByName(none)
    bits = {f: 1 << i for i, f in enumerate(fields)}
    pairs = ", ".join(
        f"named_struct('field_a', {quote(x)}, 'field_b', {quote(y)}, "
        f"'in_a', fields & {bits[x]} > 0, 'in_b', fields & {bits[y]} > 0)"
        for x, y in combinations(sorted(fields), 2))
    return (sets.selectExpr("people", f"inline(array({pairs}))").groupBy("field_a", "field_b")
            .agg(F.expr("sum(if(in_a, people, 0L)) AS fans_a"),
                 F.expr("sum(if(in_b, people, 0L)) AS fans_b"),
                 F.expr("sum(if(in_a AND in_b, people, 0L)) AS shared"))
            .selectExpr("*", "try_divide(cast(shared AS double), fans_a + fans_b - shared) AS overlap"))


def field_audience_segments(spark: SparkSession, base_dir: str, fields=ALL_FIELDS,
                            as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct people of each field's audience by gender, birth decade and province."""
    a = Audience(spark, base_dir, RunParams(as_of=as_of))
    # Profiles are as many as users, however small their compressed files are: never broadcast.
    people = (fans_by_fields(a, fields)
              .join(valid_profiles(a.tables.user_profile, as_of)
                    .select("uid", "gender", "prov_id").distinct().hint("merge"), "uid")
              .join(a.tables.birth_decade.distinct(), "uid", "left"))
    names = ", ".join(f"if(fields & {1 << i} > 0, {quote(f)}, NULL)" for i, f in enumerate(fields))
    segment = ["gender", "age", "prov_id"]
    counted = (people.groupBy("fields", *segment).agg(F.count(F.lit(1)).alias("people"))
               .selectExpr(f"explode(array_compact(array({names}))) AS field", *segment, "people")
               .groupBy("field", *segment).agg(F.sum("people").alias("fans")))
    total = F.sum("fans").over(Window.partitionBy("field"))
    return counted.withColumn("share", F.col("fans") / total)


_FIELD_FANS_SQL = f"""
SELECT DISTINCT l.cohort AS field, e.fan_uid AS uid FROM follow_edges e
JOIN ({ref.newest_members_sql(list(ALL_FIELDS))}) l ON l.uid = e.uid
WHERE e.dt = '20250930' AND e.fan_uid IS NOT NULL"""


FIELD_AUDIENCE_OVERLAP_SQL = f"""
WITH fans AS ({_FIELD_FANS_SQL}), names AS (SELECT unnest({list(ALL_FIELDS)}) AS field),
sizes AS (SELECT n.field, count(f.uid) AS fans FROM names n LEFT JOIN fans f ON f.field = n.field
          GROUP BY n.field),
common_fans AS (SELECT x.field AS a, y.field AS b, count(*) AS shared
         FROM fans x JOIN fans y ON x.uid = y.uid AND x.field < y.field GROUP BY ALL)
SELECT a.field AS field_a, b.field AS field_b, a.fans AS fans_a, b.fans AS fans_b,
       coalesce(c.shared, 0) AS shared,
       coalesce(c.shared, 0) / nullif(a.fans + b.fans - coalesce(c.shared, 0), 0) AS overlap
FROM sizes a JOIN sizes b ON a.field < b.field LEFT JOIN common_fans c ON c.a = a.field AND c.b = b.field"""


FIELD_AUDIENCE_SEGMENTS_SQL = f"""
SELECT *, fans / sum(fans) OVER (PARTITION BY field) AS share FROM (
  SELECT f.field, p.gender, d.age, p.prov_id, count(DISTINCT f.uid) AS fans
  FROM ({_FIELD_FANS_SQL}) f
  JOIN user_profile p ON p.uid = f.uid AND p.dt = '20250930'
       AND (p.user_status IS NULL OR p.user_status NOT IN ('7', '8'))
  LEFT JOIN birth_decade d ON d.uid = f.uid
  GROUP BY ALL)"""
