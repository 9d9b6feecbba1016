"""Jobs over the exported text formats: fan rows, count records, the vocabulary and
the report texts; counting, shares and audience reports of exported accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fanlens.functions.bands import impute_gender_sql
from fanlens.functions.draws import GENDER_SALT, uniform_draw_sql
from fanlens.functions.sql import string_array
from fanlens.operators.compare import (cohort_moments, complete_moments, moment_frame, share_rows,
                                       vocab_lookup)
from fanlens.operators.counting import long_counts, to_long, wide_counts
from fanlens.operators.features import EXPLORATORY, PRODUCTION, feature_sql, standardize_features
from fanlens.operators.sampling import keep_min_audience, sample_edges
from fanlens.operators.shares import observed_shares, production_shares, share_vectors
from fanlens.plans import reference_sql as ref
from fanlens.plans.outputs import output_path
from fanlens.session import checkpoint_root, run_folder
from fanlens.sources import sinks
from fanlens.sources.tables import Tables
from fanlens.sources.text import (parse_fan_rows, read_count_records_wide, rejected_fan_rows,
                                  share_reports_to_table, ttest_reports_to_table,
                                  validate_count_records)
from fanlens.sources.vocabulary import (FEATURE_NAMES_ZH, READ_VOCABULARY_SQL, Vocabulary,
                                        read_vocabulary)


def vocabulary_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vocabulary as one ordered, labelled row per feature value."""
    return read_vocabulary(Tables(spark, base_dir).vocab_lines)


def fan_rows_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exported fan rows as typed columns; malformed lines are quarantined."""
    lines = Tables(spark, base_dir).fan_row_lines
    sinks.write_tsv(rejected_fan_rows(lines), output_path(spark, "rejected-fan-rows", out_dir))
    return parse_fan_rows(lines)


def count_records_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prebuilt count records as dense counts per account and feature value."""
    t = Tables(spark, base_dir)
    vocab = Vocabulary.from_lines(t.vocab_lines)
    return long_counts(read_count_records_wide(t.count_record_lines, vocab), vocab)


def count_record_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Defects of each prebuilt count record against the vocabulary."""
    t = Tables(spark, base_dir)
    return validate_count_records(t.count_record_lines, Vocabulary.from_lines(t.vocab_lines))


def production_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 13 banded production features of each exported fan row."""
    rows = parse_fan_rows(Tables(spark, base_dir).fan_row_lines)
    return standardize_features(rows, PRODUCTION)


def imputed_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exported fan rows with the unknown gender replaced by a repeatable coin flip."""
    rows = parse_fan_rows(Tables(spark, base_dir).fan_row_lines, keep_id_text=True)
    u = uniform_draw_sql(GENDER_SALT, "uid_text", "fan_text")
    return rows.selectExpr("uid", "fan_uid", "gender AS gender_raw",
                           impute_gender_sql("gender", u) + " AS gender")


def exported_feature_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense counts per account and value over all exported fan rows."""
    t = Tables(spark, base_dir)
    vocab = Vocabulary.from_lines(t.vocab_lines)
    rows = parse_fan_rows(t.fan_row_lines).where(F.col("uid").isNotNull())
    feats = standardize_features(rows, PRODUCTION)
    return long_counts(wide_counts(feats, vocab, ["uid"]), vocab)


def exported_lines(spark: SparkSession, base_dir: str, rows_path: str | None) -> tuple[DataFrame, bool]:
    """Lines of exported fan rows, and whether their text is escaped.

    They come from the text that an enrichment run wrote to ``rows_path``, else from the
    table of exported lines.
    """
    if rows_path:
        return spark.read.text(rows_path).withColumnRenamed("value", "line"), True
    return Tables(spark, base_dir).fan_row_lines, False


def count_job(spark: SparkSession, base_dir: str, fraction: float = 0.1, min_fans: int = 100,
              out_dir: str | None = None, rows_path: str | None = None) -> DataFrame:
    """The count job: sample exported fan rows, keep large audiences, count per value.

    Writes one count record per surviving account and returns the dense
    counts read back from those records.  ``rows_path``: see :func:`exported_lines`.
    """
    vocab = Vocabulary.from_lines(Tables(spark, base_dir).vocab_lines)
    lines, escaped = exported_lines(spark, base_dir, rows_path)
    sinks.write_tsv(rejected_fan_rows(lines), output_path(spark, "rejected-fan-rows", out_dir))
    rows = parse_fan_rows(lines, keep_id_text=True, escaped=escaped)
    rows = sample_edges(rows, fraction, account="uid_text", fan="fan_text")
    rows = rows.where(F.col("uid").isNotNull())
    wide = keep_min_audience(wide_counts(standardize_features(rows, PRODUCTION), vocab, ["uid"]),
                             min_fans)
    path = output_path(spark, "count-records", out_dir)
    sinks.write_count_records(wide, vocab, path)
    written = spark.read.text(path).withColumnRenamed("value", "line")
    return long_counts(read_count_records_wide(written, vocab), vocab)


def record_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account and value of the count records, the production share."""
    t = Tables(spark, base_dir)
    vocab = Vocabulary.from_lines(t.vocab_lines)
    shares = production_shares(read_count_records_wide(t.count_record_lines, vocab), vocab)
    return to_long(shares, vocab, ["uid"], "s", "share")


def record_share_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """One fixed-order vector of shares per account of the count records."""
    t = Tables(spark, base_dir)
    vocab = Vocabulary.from_lines(t.vocab_lines)
    shares = production_shares(read_count_records_wide(t.count_record_lines, vocab), vocab)
    return share_vectors(shares, vocab)


def record_cohort_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean and variances of shares per value over the count-record accounts."""
    t = Tables(spark, base_dir)
    vocab = Vocabulary.from_lines(t.vocab_lines)
    shares = production_shares(read_count_records_wide(t.count_record_lines, vocab), vocab)
    m = complete_moments(cohort_moments(shares, vocab), moment_frame(spark, vocab))
    return m.orderBy("ord").select(vocab_lookup(vocab, "feat").alias("feat"),
                                   vocab_lookup(vocab, "val").alias("val"),
                                   "n", "mean", "var_pop", "var_samp")


def profile_label(vocab: Vocabulary) -> Column:
    """The report label ``<feature>-<value>`` of the value numbered ``ord``."""
    labels = string_array(f"{FEATURE_NAMES_ZH[v.feat_idx]}-{v.val_label}" for v in vocab.values)
    return F.expr(f"element_at({labels}, ord + 1)")


def account_profiles(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                     per_account: bool = False, report_path: str | None = None,
                     rows_path: str | None = None) -> DataFrame:
    """Labelled audience make-up of every exported account, with report text per account.

    ``rows_path``: see :func:`exported_lines`.
    """
    vocab = Vocabulary.from_lines(Tables(spark, base_dir).vocab_lines)
    lines, escaped = exported_lines(spark, base_dir, rows_path)
    a_rows = parse_fan_rows(lines, keep_id_text=True, escaped=escaped).where(F.col("uid").isNotNull())
    feats = standardize_features(a_rows, EXPLORATORY, keys=("uid", "uid_text", "fan_text"),
                draw_keys=("uid_text", "fan_text"))
    shares = observed_shares(wide_counts(feats, vocab, ["uid"], observed=True), vocab)
    # One wide row per account is kept for both the reports and the result.
    checkpoint_root(spark)
    profiles = share_rows(shares.checkpoint(eager=True), vocab, ["uid"]).select(
        "uid", F.col("ord").cast("int").alias("ord"),
        vocab_lookup(vocab, "feat").alias("feat"), vocab_lookup(vocab, "val").alias("val"),
        profile_label(vocab).alias("label"), "share")
    path = report_path or output_path(spark, "account-reports", out_dir)
    sinks.write_account_reports(profiles, path, per_account)
    return profiles


def ttest_report_table(spark: SparkSession, report_path: str,
                       csv_out: str | None = None) -> DataFrame:
    """t-test report text back to rows, also written as headerless CSV feat_idx,code,label,t,p."""
    table = ttest_reports_to_table(spark.read.text(report_path))
    path = csv_out or run_folder(spark, "ttest-report-csv")
    sinks.write_lines(table.select(sinks.delimited_line(
        ["feat_idx", "val", "label", "t_val", "p_val"], ",", "nan").alias("value")), path)
    return table


def share_report_table(spark: SparkSession, report_path: str,
                       csv_out: str | None = None) -> DataFrame:
    """Per-account share report text back to rows, also written as CSV label,share per account."""
    lines = spark.read.text(report_path).select("value", F.col("_metadata.file_path")
                                                .alias("file_path"))
    # Opening many small files is most of the work, so they are read once for both outputs.
    checkpoint_root(spark)
    table = share_reports_to_table(lines).checkpoint(eager=True)
    path = csv_out or run_folder(spark, "share-report-csv")
    sinks.write_account_files(
        table.select("uid", F.monotonically_increasing_id().alias("place"),
                     sinks.delimited_line(["label", "share"], ",").alias("value")), path, "place", ".csv")
    return table


_FEATURES_OF_LINES = (f"SELECT uid, fan_uid, uid_text, fan_text, {feature_sql(30)} "
                      f"FROM ({ref.PARSED_FAN_ROWS_SQL})")


FEATURE_COUNTS_SQL = (
    "SELECT uid, feat, val, cnt FROM ("
    + ref.dense_counts_sql(f"SELECT * FROM ({_FEATURES_OF_LINES}) WHERE uid IS NOT NULL", "uid")
    + ")")


_SAMPLED_LINES = (f"SELECT * FROM ({_FEATURES_OF_LINES}) WHERE "
                  f"{ref.draw_sql('42', 'uid_text', 'fan_text')} < 0.1 AND uid IS NOT NULL")


AUDIENCE_COUNTS_SQL = (
    "SELECT uid, feat, val, cnt FROM ("
    + ref.dense_counts_sql(_SAMPLED_LINES, "uid",
                            f"SELECT uid FROM ({_SAMPLED_LINES}) GROUP BY uid HAVING count(*) > 100")
    + ")")


IMPUTE_GENDER_SQL = f"""
SELECT uid, fan_uid, gender AS gender_raw,
       CASE WHEN gender = '0' THEN
            CASE WHEN {ref.draw_sql('42:gender', 'uid_text', 'fan_text')} < 0.5 THEN '1' ELSE '2' END
            ELSE gender END AS gender
FROM ({ref.PARSED_FAN_ROWS_SQL})"""


_RECORD_COUNTS = f"""
WITH rec AS (
  SELECT TRY_CAST(split_part(line, '<>', 1) AS BIGINT) AS uid,
         substr(line, strpos(line, '<>') + 2) AS rest
  FROM count_record_lines WHERE strpos(line, '<>') > 0
), kv AS (
  SELECT uid, split_part(p, ':', 1) AS k, CAST(substr(p, strpos(p, ':') + 1) AS BIGINT) AS cnt
  FROM (SELECT uid, unnest(string_split(rest, ',')) AS p FROM rec)
)
SELECT r.uid, v.ord, v.feat, v.val, coalesce(kv.cnt, 0) AS cnt
FROM (SELECT DISTINCT uid FROM rec) r CROSS JOIN ({READ_VOCABULARY_SQL}) v
LEFT JOIN kv ON kv.uid = r.uid AND kv.k = CAST(v.feat_idx AS VARCHAR) || '-' || v.val"""


READ_COUNT_RECORDS_SQL = f"SELECT uid, feat, val, cnt FROM ({_RECORD_COUNTS})"


RECORD_SHARE_ROWS_SQL = ref.shares_sql(_RECORD_COUNTS, "uid")


FEATURE_SHARES_SQL = f"SELECT uid, feat, val, share FROM ({RECORD_SHARE_ROWS_SQL})"


SHARE_VECTORS_SQL = f"SELECT uid, list(share ORDER BY ord) AS shares FROM ({RECORD_SHARE_ROWS_SQL}) GROUP BY uid"


COHORT_MOMENTS_SQL = f"""
SELECT v.feat, v.val, count(s.share) AS n, avg(s.share) AS mean, var_pop(s.share) AS var_pop,
       var_samp(s.share) AS var_samp
FROM ({READ_VOCABULARY_SQL}) v LEFT JOIN ({RECORD_SHARE_ROWS_SQL}) s ON s.ord = v.ord
GROUP BY v.ord, v.feat, v.val"""


_PROFILE_FEATS = (
    "SELECT uid, " +
    feature_sql(31, "CASE WHEN gender = '0' THEN (CASE WHEN "
                     + ref.draw_sql("42:gender", "uid_text", "fan_text")
                     + " < 0.5 THEN '1' ELSE '2' END) ELSE gender END")
    + f" FROM ({ref.PARSED_FAN_ROWS_SQL}) WHERE uid IS NOT NULL")


_ZH = ", ".join(f"'{n}'" for n in FEATURE_NAMES_ZH)


ACCOUNT_PROFILES_SQL = f"""
SELECT s.uid, CAST(s.ord AS INTEGER) AS ord, s.feat, s.val,
       [{_ZH}][v.feat_idx + 1] || '-' || v.val_label AS label, s.share
FROM ({ref.observed_shares_sql(_PROFILE_FEATS, "uid")}) s JOIN ({READ_VOCABULARY_SQL}) v ON v.ord = s.ord"""


VALIDATE_COUNT_RECORDS_SQL = f"""
WITH vk AS (SELECT list(CAST(feat_idx AS VARCHAR) || '-' || val) AS keys FROM ({READ_VOCABULARY_SQL})),
r AS (
  SELECT CASE WHEN strpos(line, '<>') > 0 THEN split_part(line, '<>', 1) END AS uid_text,
         CASE WHEN strpos(line, '<>') > 0 THEN string_split(substr(line, strpos(line, '<>') + 2), ',')
              ELSE [] END AS pairs
  FROM count_record_lines
), k AS (
  SELECT uid_text, pairs, list_transform(pairs, lambda p: split_part(p, ':', 1)) AS keys FROM r
)
SELECT TRY_CAST(uid_text AS BIGINT) AS uid, CAST(len(pairs) AS INTEGER) AS pairs,
       CAST(len(list_filter(k.keys, lambda x: NOT list_contains(vk.keys, x))) AS INTEGER) AS unknown_keys,
       CAST(len(list_filter(vk.keys, lambda x: NOT list_contains(k.keys, x))) AS INTEGER) AS missing_keys,
       CAST(len(k.keys) - len(list_distinct(k.keys)) AS INTEGER) AS repeated_keys,
       CAST(len(list_filter(pairs, lambda p: strpos(p, ':') = 0
            OR NOT regexp_full_match(substr(p, strpos(p, ':') + 1), '[0-9]+'))) AS INTEGER) AS bad_counts
FROM k, vk"""
