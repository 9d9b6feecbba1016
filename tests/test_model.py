"""The comparison model: Welch's test, shares and count records."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fanlens.operators.compare import cohort_moments, compare_cohorts
from fanlens.operators.shares import observed_shares, production_shares
from fanlens.operators.counting import wide_counts
from fanlens.sources.text import read_count_records_wide, validate_count_records

from .conftest import table_vocabulary

VOCAB = table_vocabulary()
PROV = [v for v in VOCAB.values if v.feat == "prov_id"]


def shares_frame(spark, cohort_values):
    """Wide shares where only the first value (gender '1') varies; others NULL."""
    rows = []
    for cohort, values in cohort_values.items():
        for i, s in enumerate(values):
            rows.append((cohort, i, s))
    df = spark.createDataFrame(rows, "cohort string, uid bigint, s0 double")
    return df.selectExpr("cohort", "uid", "s0",
                         *[f"CAST(NULL AS DOUBLE) AS s{v.ord}" for v in VOCAB.values[1:]])


def test_welch_hand_worked(spark):
    shares = shares_frame(spark, {"wh": [0.5, 0.6, 0.7, None], "cu": [0.2, 0.3, 0.4, 0.5]})
    moments = cohort_moments(shares, VOCAB, group=("cohort",))
    model = compare_cohorts(spark, moments, VOCAB, ["wh"], "cu")
    r = model.where("ord = 0").first()
    assert (r.cnt_wh, r.cnt_cu) == (3.0, 4.0)
    assert r.mean_wh == pytest.approx(0.6) and r.mean_cu == pytest.approx(0.35)
    assert r.var_wh == pytest.approx(0.0066667, abs=1e-6)
    assert r.var_cu == pytest.approx(0.0125)
    assert r.t_val == pytest.approx(2.886751, abs=1e-6)
    assert r.p_val == pytest.approx(0.034648, abs=1e-6)
    assert r.diff == pytest.approx(2.396578, abs=1e-6)
    assert r.extend == "null"
    assert model.count() == len(VOCAB)
    empty = model.where("ord = 1").first()
    assert empty.cnt_wh == 0.0 and empty.t_val is None and empty.p_val is None


def test_swapping_cohorts_negates_t_and_keeps_p(spark):
    shares = shares_frame(spark, {"a": [0.1, 0.4, 0.35, 0.9], "b": [0.2, 0.25, 0.3]})
    moments = cohort_moments(shares, VOCAB, group=("cohort",))
    ab = compare_cohorts(spark, moments, VOCAB, ["a"], "b").where("ord = 0").first()
    ba = compare_cohorts(spark, moments, VOCAB, ["b"], "a").where("ord = 0").first()
    assert ab.t_val == pytest.approx(-ba.t_val)
    assert ab.p_val == pytest.approx(ba.p_val)


@pytest.mark.parametrize("t,nu,p", [(1.0, 1.0, 0.5), (2.0, 2.0, 1 - 2 / math.sqrt(6))])
def test_student_t_closed_forms(spark, t, nu, p):
    from fanlens.functions.student_t import two_sided_p
    got = spark.range(1).select(two_sided_p(F.lit(t), F.lit(nu)).alias("p")).first().p
    assert got == pytest.approx(p, abs=1e-12)


def test_zero_variance_gives_null_statistics(spark):
    shares = shares_frame(spark, {"wh": [0.5, 0.5], "cu": [0.5, 0.5, 0.5]})
    moments = cohort_moments(shares, VOCAB, group=("cohort",))
    r = compare_cohorts(spark, moments, VOCAB, ["wh"], "cu").where("ord = 0").first()
    assert r.t_val is None and r.p_val is None and r.diff is None


# An invented record of an account with eight fans, of whom five told their gender, four
# their province and none their sign; "2-25" is no value of the vocabulary.
INVENTED_RECORD = "4711<>9-3:8,2-11:3,0-2:4,2-25:6,0-1:1,2-44:1,6-90s:2,6-00s:6"


def test_count_record_shares(spark):
    lines = spark.createDataFrame([(INVENTED_RECORD,)], "line string")
    wide = read_count_records_wide(lines, VOCAB)
    shares = production_shares(wide, VOCAB).first().asDict()
    s = {v.key: shares[f"s{v.ord}"] for v in VOCAB.values}
    assert (s["0-1"], s["0-2"]) == (0.2, 0.8)
    assert (s["2-11"], s["2-44"], s["2-12"]) == (0.75, 0.25, 0.0)
    assert (s["6-90s"], s["6-00s"], s["9-3"]) == (0.25, 0.75, 1.0)
    assert all(v is None for k, v in s.items() if k.split("-")[0] not in ("0", "2", "6", "9"))


def test_count_records_reject_repeats(spark):
    dup_account = spark.createDataFrame([("5<>0-1:1",), ("5<>0-2:1",)], "line string")
    with pytest.raises(Exception, match="more than one count record"):
        read_count_records_wide(dup_account, VOCAB).collect()
    dup_key = spark.createDataFrame([("6<>0-1:1,0-1:2",)], "line string")
    with pytest.raises(Exception, match="repeats a key"):
        read_count_records_wide(dup_key, VOCAB).collect()


def test_validate_count_records(spark):
    # Made-up records: one clean, one with an unknown key, a repeat and bad counts.
    clean = "1<>" + ",".join(f"{v.key}:1" for v in VOCAB.values)
    dirty = "x<>0-1:1,0-1:2,2-25:3,0-2:-1,3-1"
    lines = spark.createDataFrame([(clean,), (dirty,)], "line string")
    got = {r.pairs: r for r in validate_count_records(lines, VOCAB).collect()}
    ok = got[110]
    assert (ok.uid, ok.unknown_keys, ok.missing_keys, ok.repeated_keys, ok.bad_counts) == \
        (1, 0, 0, 0, 0)
    bad = got[5]
    assert bad.uid is None and bad.unknown_keys == 1 and bad.repeated_keys == 1
    assert bad.missing_keys == 110 - 3 and bad.bad_counts == 2


def test_production_and_observed_province_shares(spark):
    feats = spark.createDataFrame(
        [(1, p) for p in ["11", "11", "99", None]] + [(2, None)], "uid bigint, prov_id string")
    feats = feats.selectExpr("uid", "prov_id",
                             *[f"CAST(NULL AS STRING) AS {f}" for _, f, _ in VOCAB.features
                               if f != "prov_id"])
    wide = wide_counts(feats, VOCAB, ["uid"], observed=True)
    o11 = next(v for v in PROV if v.val == "11").ord
    prod = {r.uid: r[f"s{o11}"] for r in production_shares(wide, VOCAB).collect()}
    obs = {r.uid: r[f"s{o11}"] for r in observed_shares(wide, VOCAB).collect()}
    assert prod[1] == pytest.approx(1.0) and obs[1] == pytest.approx(2 / 3)
    assert prod[2] is None and obs[2] == 0.0
