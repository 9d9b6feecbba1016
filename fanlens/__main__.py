"""Command-line runner: ``python -m fanlens <job> <table folder> [options]``.

Examples::

    python -m fanlens list
    python -m fanlens cohort_model /data/tables --field car --show 110
    python -m fanlens all_field_models /data/tables --out /data/results/models
    python -m fanlens export_dataset /data/tables --kind USER --field car --n 1 --path /data/lists/car
"""

from __future__ import annotations

import argparse
import inspect
import sys
from dataclasses import replace

from fanlens.plans import jobs, reach_jobs, trait_jobs
from fanlens.plans.audience import RunParams
from fanlens.streaming import jobs as streaming

JOBS = {
    "cohort_model": jobs.field_cohort_model,
    "significance_report": jobs.field_significance,
    "all_field_models": jobs.every_field_model,
    "significant_features_top": jobs.top_significant_features,
    "model_backfill": jobs.list_backfill,
    "field_drift": jobs.list_drift,
    "field_model_publish": jobs.field_model_with_publish,
    "baseline_count_records": jobs.baseline_records,
    "cohort_audience_summary": jobs.cohort_audience_summary,
    "cohort_model_at_scale": jobs.long_list_model,
    "field_run_on_built_baseline": jobs.field_run_on_built_baseline,
    "model_from_count_records": jobs.model_from_count_records,
    "lookalike_accounts": jobs.lookalike_accounts,
    "field_account_profiles": jobs.field_account_profiles,
    "field_audience_overlap": jobs.field_audience_overlap,
    "field_audience_segments": jobs.field_audience_segments,
    "field_affinity": trait_jobs.field_affinity,
    "audience_activity_trend": trait_jobs.audience_activity_trend,
    "audience_turnover": trait_jobs.audience_turnover,
    "robust_findings": trait_jobs.robust_findings,
    "list_reach_history": reach_jobs.list_reach_history,
    "campaign_plan": reach_jobs.campaign_plan,
    "audience_panel": reach_jobs.audience_panel,
    "enrich_fans": jobs.enrich_field_fans,
    "cohort_edges": jobs.cohort_edges,
    "valid_fan_profiles": jobs.valid_fan_profiles,
    "active_days": jobs.user_active_days,
    "sample_edges": jobs.sampled_edges,
    "audience_counts": jobs.count_job,
    "feature_counts": jobs.exported_feature_counts,
    "fan_features": jobs.production_features,
    "impute_gender": jobs.imputed_gender,
    "parse_fan_rows": jobs.fan_rows_table,
    "read_vocabulary": jobs.vocabulary_table,
    "read_count_records": jobs.count_records_table,
    "validate_count_records": jobs.count_record_check,
    "feature_shares": jobs.record_shares,
    "share_vectors": jobs.record_share_vectors,
    "cohort_moments": jobs.record_cohort_moments,
    "exploratory_compare": jobs.exploratory_comparison,
    "account_profiles": jobs.account_profiles,
    "scan_snapshot": jobs.scan_list_snapshot,
    "list_snapshots": jobs.list_list_snapshots,
    "latest_snapshot": jobs.latest_lists,
    "export_nth_snapshot": jobs.export_nth_list,
    "read_dataset": jobs.read_registered_dataset,
    "export_dataset": jobs.export_dataset,
    "baseline_sampler": jobs.draw_baseline_accounts,
    "audience_size_report": jobs.audience_size_report,
    "distinct_accounts": jobs.accounts_with_fans,
    "largest_audiences": jobs.largest_audiences,
    "follower_histogram": jobs.follower_count_histogram,
    "follower_quantiles": jobs.follower_count_quantiles,
    "dimension_repeat_check": jobs.attribute_repeat_check,
    "approx_distinct_fans": jobs.approx_fans_per_account,
    "approx_distinct_accounts": jobs.approx_accounts_with_fans,
    "streaming_audience_sizes": streaming.streamed_audience_sizes,
    "streaming_active_days": streaming.streamed_active_days,
    "streaming_feature_counts": streaming.streamed_feature_counts,
}

# Options passed to a job when its signature has a parameter of that name.
OPTIONS = ("field", "baseline_field", "as_of", "start", "end", "n", "k", "kind", "alpha",
           "publish_dt", "dt", "out_dir", "baseline_path", "rows_path", "path", "table", "summaries", "first", "last",
           "before")
CASTS = {"n": int, "k": int, "alpha": float, "fraction": float, "min_fans": int}
# Options that jobs over cohorts take as parameters of the run.
RUN_OPTIONS = ("as_of", "fraction", "min_fans", "window_start", "profiles")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fanlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--fraction", type=float, help="share of edges sampled")
    parser.add_argument("--min-fans", type=int, help="audience minimum after sampling")
    parser.add_argument("--window-start", help="first day of the activity window")
    parser.add_argument("--profiles", help="catalogue table of stored fan attributes")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    for name in OPTIONS:
        parser.add_argument("--" + name.replace("_", "-"), dest=name)
    args = parser.parse_args(argv)

    if args.job == "list":
        for name, fn in JOBS.items():
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in JOBS or not args.tables:
        parser.error("give a job from 'list' and a table folder")

    job = JOBS[args.job]
    params = inspect.signature(job).parameters
    kwargs, run = {}, {}
    for name in (*OPTIONS, "fraction", "min_fans", "window_start", "profiles"):
        value = getattr(args, name)
        if value is None:
            continue
        if name in params:
            kwargs[name] = CASTS.get(name, str)(value)
        elif "params" in params and name in RUN_OPTIONS:
            run[name] = value
        else:
            parser.error(f"{args.job} takes no --{name.replace('_', '-')}")
    if run:
        kwargs["params"] = replace(params["params"].default or RunParams(), **run)
    from fanlens.session import build_session
    spark = build_session(args.master)
    result = job(spark, args.tables, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
