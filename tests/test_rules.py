"""Hand-worked cases of the banding, filtering and counting rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fanlens.operators.enrich import valid_profiles
from fanlens.operators.features import EXPLORATORY, PRODUCTION, standardize_features
from fanlens.operators.population import follower_histogram
from fanlens.operators.sampling import baseline_candidates, keep_min_audience, sample_baseline
from fanlens.sources.snapshots import SnapshotOutOfRange, nth_latest_snapshot
from fanlens.sources.text import FAN_ROW_COLUMNS

RAW_SCHEMA = ", ".join(f"{n} {t}" for n, t in FAN_ROW_COLUMNS)


def fan_row(**over):
    base = dict(uid=1, fan_uid=2, gender="1", user_type_id="0", prov_id="11",
                marital_status="0", degree="1", actv_freq="1", age="80s",
                filtered_atten_num=0, filtered_fans_num=0, filtered_recip_num=0,
                constellation="白羊座", tran_num=0, orig_num=0)
    base.update(over)
    return tuple(base[n] for n, _ in FAN_ROW_COLUMNS)


def features(spark, rows, mode=PRODUCTION, col="flw_cnt_lev"):
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    return [r[col] for r in standardize_features(df, mode).orderBy("fan_uid").collect()]


def test_user_type_keeps_two_and_seven(spark):
    rows = [fan_row(fan_uid=i, user_type_id=v) for i, v in enumerate(["2", "7", "1", None, "3"])]
    assert features(spark, rows, col="user_type") == ["2", "7", "0", "0", "0"]


def test_count_bands_are_right_closed(spark):
    values = [0, 30, 31, 100, 101, 200, 201, 500, 501, 1000, 1001, -1, None]
    rows = [fan_row(fan_uid=i, filtered_atten_num=v) for i, v in enumerate(values)]
    assert features(spark, rows) == ["0", "0", "1", "1", "2", "2", "3", "3", "4", "4", "5", "5",
                                     None]


def test_activity_rate_bands_over_30_days(spark):
    days = [0, 3, 4, 9, 10, 15, 16, 21, 22, 30, 31, None]
    rows = [fan_row(fan_uid=i, tran_num=d) for i, d in enumerate(days)]
    assert features(spark, rows, col="fwd_mdf_lev") == [
        "0", "0", "1", "1", "2", "2", "3", "3", "4", "4", "5", None]


def test_activity_rate_bands_over_31_days(spark):
    days = [0, 3, 4, 9, 10, 15, 16, 21, 22, 30, 31]
    rows = [fan_row(fan_uid=i, tran_num=d) for i, d in enumerate(days)]
    got = features(spark, rows, mode=EXPLORATORY, col="fwd_mdf_lev")
    assert got == ["0", "0", "1", "1", "2", "2", "3", "3", "4", "4", "4"]


def test_exploratory_gender_flip_is_repeatable(spark):
    rows = [fan_row(fan_uid=i, gender="0") for i in range(40)] + [fan_row(fan_uid=99, gender=None)]
    first = features(spark, rows, mode=EXPLORATORY, col="gender")
    again = features(spark, list(reversed(rows)), mode=EXPLORATORY, col="gender")
    assert first == again
    assert set(first[:-1]) == {"1", "2"} and first[-1] is None


def test_invalid_statuses_dropped_and_null_kept(spark):
    df = spark.createDataFrame(
        [(i, s, "20250930") for i, s in enumerate(["7", "8", "1", None, " 7"])],
        "uid bigint, user_status string, dt string")
    kept = sorted(r.uid for r in valid_profiles(df, "20250930").collect())
    assert kept == [2, 3, 4]


def test_min_audience_is_strict(spark):
    df = spark.createDataFrame([(1, 100), (2, 101)], "uid bigint, rows bigint")
    assert [r.uid for r in keep_min_audience(df, 100).collect()] == [2]


def test_baseline_candidates_need_more_than_1000(spark):
    df = spark.createDataFrame([(1, 1000), (2, 1001), (3, None)], "uid bigint, fans_num bigint")
    assert [r.uid for r in baseline_candidates(df).collect()] == [2]


def test_baseline_sample_is_exact_size_and_fails_when_short(spark):
    df = spark.createDataFrame([(i, 5000) for i in range(50)], "uid bigint, fans_num bigint")
    ids = [r.uid for r in sample_baseline(baseline_candidates(df), 10).collect()]
    assert len(set(ids)) == 10
    assert ids == [r.uid for r in sample_baseline(baseline_candidates(df.repartition(7)), 10)
                   .collect()]
    with pytest.raises(ValueError, match="fewer than 51"):
        sample_baseline(baseline_candidates(df), 51)


def test_histogram_bin_edges(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([499, 500, 4999, 5000, 5001, -1, None])],
                               "uid bigint, fans_num bigint")
    got = {r.label: r.users for r in follower_histogram(spark, df).collect()}
    assert len(got) == 11
    assert got["0~500"] == 1 and got["500~1000"] == 1 and got["4500~5000"] == 1
    assert got[">5000"] == 2 and got["1000~1500"] == 0


def test_nth_latest_snapshot(spark):
    df = spark.createDataFrame([(1, "car", d) for d in ["20250101", "20250201", "20250301"]]
                               + [(2, "carpool", "20250401")],
                               "uid bigint, field string, dt string")
    assert nth_latest_snapshot(df, "car", 0).first().dt == "20250301"
    assert nth_latest_snapshot(df, "car", 2).first().dt == "20250101"
    with pytest.raises(SnapshotOutOfRange, match="only 3"):
        nth_latest_snapshot(df, "car", 3)
