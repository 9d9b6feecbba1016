"""Every runnable job in one namespace.

Each job takes a session and the folder holding the input tables and returns a
DataFrame; the reference statements (``*_SQL``) state in DuckDB SQL what a job
returns.  The jobs live in topical modules:

* :mod:`fanlens.plans.model_jobs`    - enrichment, field models, publishing, backfills
* :mod:`fanlens.plans.text_jobs`     - exported fan rows, count records, reports
* :mod:`fanlens.plans.snapshot_jobs` - versioned lists and published models
* :mod:`fanlens.plans.graph_jobs`    - graph statistics, baseline sample, checks
"""

from __future__ import annotations

from fanlens.plans.campaign_jobs import (
    FIELD_AUDIENCE_OVERLAP_SQL,
    FIELD_AUDIENCE_SEGMENTS_SQL,
    field_account_profiles,
    field_audience_overlap,
    field_audience_segments,
    field_run_on_built_baseline,
    long_list_model,
    lookalike_accounts,
    model_from_count_records,
)
from fanlens.plans.model_jobs import (
    ACTIVE_DAYS_SQL,
    COHORT_EDGES_SQL,
    SAMPLE_EDGES_SQL,
    VALID_FAN_PROFILES_SQL,
    baseline_records,
    cohort_audience_summary,
    cohort_edges,
    enrich_field_fans,
    every_field_model,
    exploratory_comparison,
    field_cohort_model,
    field_model_with_publish,
    field_significance,
    list_backfill,
    list_drift,
    sampled_edges,
    top_significant_features,
    user_active_days,
    valid_fan_profiles,
    write_field_ttest_report,
)
from fanlens.plans.text_jobs import (
    ACCOUNT_PROFILES_SQL,
    AUDIENCE_COUNTS_SQL,
    COHORT_MOMENTS_SQL,
    FEATURE_COUNTS_SQL,
    FEATURE_SHARES_SQL,
    IMPUTE_GENDER_SQL,
    READ_COUNT_RECORDS_SQL,
    RECORD_SHARE_ROWS_SQL,
    SHARE_VECTORS_SQL,
    VALIDATE_COUNT_RECORDS_SQL,
    account_profiles,
    count_job,
    count_record_check,
    count_records_table,
    exported_feature_counts,
    fan_rows_table,
    imputed_gender,
    production_features,
    record_cohort_moments,
    record_share_vectors,
    record_shares,
    share_report_table,
    ttest_report_table,
    vocabulary_table,
)
from fanlens.plans.snapshot_jobs import (
    EXPORT_NTH_SNAPSHOT_SQL,
    LATEST_SNAPSHOT_SQL,
    LIST_SNAPSHOTS_SQL,
    READ_DATASET_SQL,
    SCAN_SNAPSHOT_SQL,
    export_dataset,
    export_nth_list,
    latest_lists,
    list_list_snapshots,
    published_model_version,
    read_registered_dataset,
    scan_list_snapshot,
)
from fanlens.plans.graph_jobs import (
    AUDIENCE_SIZE_REPORT_SQL,
    DIMENSION_REPEAT_CHECK_SQL,
    DISTINCT_ACCOUNTS_SQL,
    FOLLOWER_HISTOGRAM_SQL,
    LARGEST_AUDIENCES_SQL,
    accounts_with_fans,
    approx_accounts_with_fans,
    approx_fans_per_account,
    attribute_repeat_check,
    audience_size_report,
    draw_baseline_accounts,
    follower_count_histogram,
    follower_count_quantiles,
    largest_audiences,
)
