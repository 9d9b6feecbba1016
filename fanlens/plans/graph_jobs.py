"""Graph-wide statistics jobs: audience sizes, account counts and sketches, follower
histograms and quantiles, the baseline sample, and attribute-table checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fanlens.operators import population, quality
from fanlens.operators.sampling import DEFAULT_BASELINE_SIZE, baseline_candidates, sample_baseline
from fanlens.plans.audience import DEFAULT_AS_OF
from fanlens.plans.outputs import output_path
from fanlens.sources import sinks
from fanlens.sources.tables import Tables


def audience_size_report(spark: SparkSession, base_dir: str,
                         as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Edge rows per account in one snapshot."""
    return population.audience_sizes(Tables(spark, base_dir).follow_edges, as_of)


def accounts_with_fans(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Number of accounts with at least one follower row in one snapshot."""
    return population.distinct_accounts(Tables(spark, base_dir).follow_edges, as_of)


def approx_accounts_with_fans(spark: SparkSession, base_dir: str,
                              as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sketch estimate of the accounts with at least one follower row."""
    return population.approx_distinct_accounts(Tables(spark, base_dir).follow_edges, as_of)


def approx_fans_per_account(spark: SparkSession, base_dir: str,
                            as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sketch estimate of distinct followers per account."""
    return population.approx_distinct_fans(Tables(spark, base_dir).follow_edges, as_of)


def largest_audiences(spark: SparkSession, base_dir: str, k: int = 100,
                      as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The ``k`` accounts with the most follower rows, ranked."""
    sizes = population.audience_sizes(Tables(spark, base_dir).follow_edges, as_of)
    return population.largest_audiences(sizes, k)


def follower_count_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users per follower-count bin of 500, with one overflow bin."""
    return population.follower_histogram(spark, Tables(spark, base_dir).user_totals)


def follower_count_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate percentiles of users' follower counts."""
    return population.approx_follower_quantiles(Tables(spark, base_dir).user_totals)


def draw_baseline_accounts(spark: SparkSession, base_dir: str, n: int = DEFAULT_BASELINE_SIZE,
                           out_dir: str | None = None) -> DataFrame:
    """A repeatable uniform sample of ``n`` accounts with many followers, written as an id list."""
    ids = sample_baseline(baseline_candidates(Tables(spark, base_dir).user_totals), n)
    path = output_path(spark, "baseline-ids", out_dir)
    sinks.write_id_list(ids, path)
    return spark.read.text(path).select(F.col("value").cast("bigint").alias("uid"))


def attribute_repeat_check(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                           zodiac_dt: str = "20160113") -> DataFrame:
    """Users with several rows in an attribute snapshot that enrichment joins."""
    t = Tables(spark, base_dir)
    return quality.dimension_repeat_check(t.user_profile, t.activity_level, t.birth_decade,
                                          t.relation_counts, t.zodiac, as_of, zodiac_dt)


AUDIENCE_SIZE_REPORT_SQL = ("SELECT uid, count(*) AS fan_rows FROM follow_edges "
                            "WHERE dt = '20250930' GROUP BY uid")


DISTINCT_ACCOUNTS_SQL = ("SELECT count(DISTINCT uid) AS accounts FROM follow_edges "
                         "WHERE dt = '20250930'")


LARGEST_AUDIENCES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY fan_rows DESC, uid) AS INTEGER) AS rank, uid, fan_rows
FROM ({AUDIENCE_SIZE_REPORT_SQL}) QUALIFY rank <= 100"""


FOLLOWER_HISTOGRAM_SQL = """
SELECT CAST(b.bin AS INTEGER) AS bin,
       CASE WHEN b.bin < 10 THEN CAST(b.bin * 500 AS VARCHAR) || '~' || CAST((b.bin + 1) * 500 AS VARCHAR)
            ELSE '>5000' END AS label,
       CAST(count(u.fans_num) AS BIGINT) AS users
FROM range(11) b(bin)
LEFT JOIN user_totals u ON u.fans_num >= 0 AND least(u.fans_num // 500, 10) = b.bin
GROUP BY b.bin"""


DIMENSION_REPEAT_CHECK_SQL = """
WITH snaps AS (
  SELECT 'user_profile' AS table_name, uid, md5(CAST(t AS VARCHAR)) AS h FROM (
    SELECT * FROM user_profile WHERE dt = '20250930') t
  UNION ALL SELECT 'activity_level', uid, md5(CAST(t AS VARCHAR)) FROM (
    SELECT * FROM activity_level WHERE dt = '20250930' AND stat_type = '2') t
  UNION ALL SELECT 'birth_decade', uid, md5(CAST(t AS VARCHAR)) FROM birth_decade t
  UNION ALL SELECT 'relation_counts', uid, md5(CAST(t AS VARCHAR)) FROM (
    SELECT * FROM relation_counts WHERE dt = '20250930') t
  UNION ALL SELECT 'zodiac', uid, md5(CAST(t AS VARCHAR)) FROM (
    SELECT * FROM zodiac WHERE dt = '20160113') t
)
SELECT table_name, uid, count(*) AS rows, count(DISTINCT h) AS distinct_rows
FROM snaps GROUP BY table_name, uid HAVING count(*) > 1"""
