"""Each job against its DuckDB reference statement, on two table folders.

``sf0.01`` is a regular folder; ``odd`` carries NULLs, repeated rows and
repeated keys in every table.
"""

from __future__ import annotations

import pytest

from fanlens.operators.features import FAN_FEATURES_SQL
from fanlens.plans import jobs
from fanlens.sources.text import PARSE_FAN_ROWS_SQL
from fanlens.sources.vocabulary import READ_VOCABULARY_SQL
from fanlens.streaming import jobs as streaming

from .conftest import assert_same_rows, duck, folder

CASES = {
    "read_vocabulary": (jobs.vocabulary_table, READ_VOCABULARY_SQL),
    "parse_fan_rows": (jobs.fan_rows_table, PARSE_FAN_ROWS_SQL),
    "fan_features": (jobs.production_features, FAN_FEATURES_SQL),
    "feature_counts": (jobs.exported_feature_counts, jobs.FEATURE_COUNTS_SQL),
    "audience_counts": (jobs.count_job, jobs.AUDIENCE_COUNTS_SQL),
    "impute_gender": (jobs.imputed_gender, jobs.IMPUTE_GENDER_SQL),
    "read_count_records": (jobs.count_records_table, jobs.READ_COUNT_RECORDS_SQL),
    "feature_shares": (jobs.record_shares, jobs.FEATURE_SHARES_SQL),
    "share_vectors": (jobs.record_share_vectors, jobs.SHARE_VECTORS_SQL),
    "cohort_moments": (jobs.record_cohort_moments, jobs.COHORT_MOMENTS_SQL),
    "cohort_edges": (jobs.cohort_edges, jobs.COHORT_EDGES_SQL),
    "field_audience_overlap": (jobs.field_audience_overlap, jobs.FIELD_AUDIENCE_OVERLAP_SQL),
    "field_audience_segments": (jobs.field_audience_segments, jobs.FIELD_AUDIENCE_SEGMENTS_SQL),
    "valid_fan_profiles": (jobs.valid_fan_profiles, jobs.VALID_FAN_PROFILES_SQL),
    "active_days": (jobs.user_active_days, jobs.ACTIVE_DAYS_SQL),
    "sample_edges": (jobs.sampled_edges, jobs.SAMPLE_EDGES_SQL),
    "scan_snapshot": (jobs.scan_list_snapshot, jobs.SCAN_SNAPSHOT_SQL),
    "list_snapshots": (jobs.list_list_snapshots, jobs.LIST_SNAPSHOTS_SQL),
    "latest_snapshot": (jobs.latest_lists, jobs.LATEST_SNAPSHOT_SQL),
    "export_nth_snapshot": (jobs.export_nth_list, jobs.EXPORT_NTH_SNAPSHOT_SQL),
    "audience_size_report": (jobs.audience_size_report, jobs.AUDIENCE_SIZE_REPORT_SQL),
    "distinct_accounts": (jobs.accounts_with_fans, jobs.DISTINCT_ACCOUNTS_SQL),
    "largest_audiences": (jobs.largest_audiences, jobs.LARGEST_AUDIENCES_SQL),
    "follower_histogram": (jobs.follower_count_histogram, jobs.FOLLOWER_HISTOGRAM_SQL),
    "dimension_repeat_check": (jobs.attribute_repeat_check, jobs.DIMENSION_REPEAT_CHECK_SQL),
    "account_profiles": (jobs.account_profiles, jobs.ACCOUNT_PROFILES_SQL),
    "validate_count_records": (jobs.count_record_check, jobs.VALIDATE_COUNT_RECORDS_SQL),
    "streaming_audience_sizes": (streaming.streamed_audience_sizes, jobs.AUDIENCE_SIZE_REPORT_SQL),
    "streaming_active_days": (streaming.streamed_active_days, jobs.ACTIVE_DAYS_SQL),
    "streaming_feature_counts": (streaming.streamed_feature_counts, jobs.FEATURE_COUNTS_SQL),
}


# Jobs over prebuilt count records; the odd folder repeats record lines, which must fail.
RECORD_CASES = {"read_count_records", "feature_shares", "share_vectors", "cohort_moments"}


def _has_repeated_records(base: str) -> bool:
    con = duck(base)
    (n,) = con.execute("SELECT count(*) - count(DISTINCT split_part(line, '<>', 1)) "
                       "FROM count_record_lines").fetchone()
    return n > 0


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference(spark, name, data):
    job, sql = CASES[name]
    base = folder(data)
    if name in RECORD_CASES and _has_repeated_records(base):
        with pytest.raises(Exception, match="more than one count record"):
            job(spark, base).collect()
        return
    got = job(spark, base)
    con = duck(base)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    expected = res.fetchall()
    assert got.columns == cols
    assert_same_rows([tuple(r) for r in got.collect()], expected, rel=1e-7)
