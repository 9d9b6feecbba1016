"""Standardise raw fan attributes into the 13 banded features."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fanlens.functions.bands import (EXPLORATORY_RATE_DAYS, PRODUCTION_RATE_DAYS,
                                     band_activity_rate_sql, band_count_sql, impute_gender_sql,
                                     recode_user_type_sql)
from fanlens.functions.draws import GENDER_SALT, uniform_draw_sql
from fanlens.functions.sql import ident

PRODUCTION = "production"
# Separator between the feature expressions of one select list.
_SEP = ",\n"
EXPLORATORY = "exploratory"


def feature_columns(mode: str = PRODUCTION, gender_draw: str | None = None,
                    rate_days: int | None = None) -> list[str]:
    """The 13 feature columns, named as in :data:`fanlens.sources.vocabulary.FEATURE_NAMES`, as SQL over raw columns.

    Production rules keep gender as it is and divide active days by 30.
    Exploratory rules replace the unknown gender ``"0"`` by a coin flip on the
    uniform draw ``gender_draw`` (SQL text) and divide active days by 31.
    """
    if mode not in (PRODUCTION, EXPLORATORY):
        raise ValueError(f"unknown feature mode {mode!r}")
    if rate_days is None:
        rate_days = PRODUCTION_RATE_DAYS if mode == PRODUCTION else EXPLORATORY_RATE_DAYS
    gender = "gender"
    if mode == EXPLORATORY:
        if gender_draw is None:
            raise ValueError("exploratory features need a gender draw")
        gender = impute_gender_sql("gender", gender_draw)
    return feature_sql(rate_days, gender).split(_SEP)


def standardize_features(rows: DataFrame, mode: str = PRODUCTION,
                         keys: tuple[str, ...] = ("uid", "fan_uid"),
                         draw_keys: tuple[str, str] | None = None,
                         rate_days: int | None = None) -> DataFrame:
    """``keys`` plus the 13 features of each fan row.

    ``draw_keys`` names the account and fan columns the exploratory gender
    draw is keyed on (default: the ``uid`` and ``fan_uid`` columns).
    """
    draw = None
    if mode == EXPLORATORY:
        a, f = draw_keys or ("uid", "fan_uid")
        draw = uniform_draw_sql(GENDER_SALT, ident(a), ident(f))
    return rows.selectExpr(*[ident(k) for k in keys], *feature_columns(mode, draw, rate_days))


def feature_sql(rate_days: int, gender: str = "gender") -> str:
    """Select list of the 13 features over raw fan-row columns (Spark and DuckDB SQL)."""
    cols = [
        f"{gender} AS gender",
        recode_user_type_sql("user_type_id") + " AS user_type",
        "prov_id", "marital_status AS marriage", "degree AS edu", "actv_freq AS active_lev",
        "age AS age_group",
        band_count_sql("filtered_atten_num") + " AS flw_cnt_lev",
        band_count_sql("filtered_fans_num") + " AS fans_lev",
        band_count_sql("filtered_recip_num") + " AS mufans_lev",
        "constellation AS conste",
        band_activity_rate_sql("tran_num", rate_days) + " AS fwd_mdf_lev",
        band_activity_rate_sql("orig_num", rate_days) + " AS ori_mdf_lev",
    ]
    return _SEP.join(cols)


def _fan_features_sql() -> str:
    from fanlens.sources.text import PARSE_FAN_ROWS_SQL
    return f"SELECT uid, fan_uid, {', '.join(feature_sql(30).split(_SEP))} FROM ({PARSE_FAN_ROWS_SQL})"


# DuckDB statement of the production features of every exported fan row.
FAN_FEATURES_SQL = _fan_features_sql()
