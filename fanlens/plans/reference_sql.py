"""Building blocks of the DuckDB reference statements of the jobs in :mod:`fanlens.plans.jobs`.

The statements restate, in plain SQL over the input tables registered as
views, what a job returns.
"""

from __future__ import annotations

from fanlens.operators.features import feature_sql
from fanlens.sources.text import PARSED_FAN_ROWS_SQL
from fanlens.sources.vocabulary import FEATURE_NAMES, READ_VOCABULARY_SQL

FEATURES = ", ".join(FEATURE_NAMES)


def draw_sql(salt: str, *keys: str) -> str:
    """The uniform draw of :func:`fanlens.functions.draws.uniform_draw` in DuckDB."""
    text = " || '|' || ".join([f"'{salt}'", *[f"CAST({k} AS VARCHAR)" for k in keys]])
    return f"(CAST('0x' || substr(md5({text}), 1, 8) AS BIGINT) / 4294967296.0)"


def newest_members_sql(fields: list[str], lists: str = "cohort_members") -> str:
    """``cohort, uid`` of each field's newest list in the table ``lists``."""
    names = ", ".join(f"'{f}'" for f in fields)
    return f"""
    SELECT DISTINCT cm.field AS cohort, cm.uid FROM {lists} cm
    JOIN (SELECT field, max(dt) AS dt FROM {lists} WHERE field IN ({names})
          GROUP BY field) l ON cm.field = l.field AND cm.dt = l.dt"""


def user_features_sql(as_of: str = "20250930", start: str = "20250901",
                      signs: str = "20160113") -> str:
    """``uid`` and the 13 production features of every valid user of a snapshot, each user once."""
    posted = (f"SELECT uid, count(DISTINCT CASE WHEN tran_cnt > 0 THEN dt END) AS tran_num, "
              f"count(DISTINCT CASE WHEN orig_cnt > 0 THEN dt END) AS orig_num FROM daily_posts "
              f"WHERE dt >= '{start}' AND dt <= '{as_of}' AND platform_code = '10000' "
              f"AND app_class_code = '10000' GROUP BY uid")
    once = "QUALIFY row_number() OVER (PARTITION BY uid) = 1"
    return f"""
    WITH people AS (SELECT * FROM user_profile WHERE dt = '{as_of}'
                    AND coalesce(user_status, '') NOT IN ('7', '8') {once}),
    counts AS (SELECT * FROM relation_counts WHERE dt = '{as_of}' {once}),
    levels AS (SELECT * FROM activity_level WHERE dt = '{as_of}' AND stat_type = '2' {once}),
    decades AS (SELECT * FROM birth_decade {once}),
    stars AS (SELECT * FROM zodiac WHERE dt = '{signs}' {once}),
    raw AS (SELECT people.*, counts.* EXCLUDE (uid, dt), levels.actv_freq, decades.age,
                   stars.constellation, coalesce(posted.tran_num, 0) AS tran_num,
                   coalesce(posted.orig_num, 0) AS orig_num
            FROM people JOIN counts USING (uid) LEFT JOIN levels USING (uid)
            LEFT JOIN decades USING (uid) LEFT JOIN stars USING (uid)
            LEFT JOIN ({posted}) posted USING (uid))
    SELECT uid, {feature_sql(30)} FROM raw"""


def dense_counts_sql(features_cte: str, keys: str, sample_rows: str | None = None) -> str:
    """Dense ``keys, ord, feat, val, cnt`` per account from a features relation.

    ``features_cte`` has ``keys`` plus the 13 feature columns; ``sample_rows``
    an optional per-account row count relation to keep (``keys, rows``).
    """
    accounts = sample_rows or f"SELECT DISTINCT {keys} FROM ({features_cte})"
    on = " AND ".join(f"c.{k.strip()} = a.{k.strip()}" for k in keys.split(","))
    return f"""
    SELECT a.*, v.ord, v.feat, v.val, CAST(coalesce(c.cnt, 0) AS BIGINT) AS cnt
    FROM ({accounts}) a
    CROSS JOIN ({READ_VOCABULARY_SQL}) v
    LEFT JOIN (SELECT {keys}, feat, val, count(*) AS cnt
               FROM (UNPIVOT ({features_cte}) ON {FEATURES} INTO NAME feat VALUE val)
               GROUP BY ALL) c
           ON {on} AND c.feat = v.feat AND c.val = v.val"""


def shares_sql(counts: str, keys: str) -> str:
    """Production shares ``keys, ord, feat, val, share`` from dense counts."""
    return f"""
    SELECT {keys}, ord, feat, val,
           CASE WHEN sum(cnt) OVER (PARTITION BY {keys}, feat) > 0
                THEN cnt / sum(cnt) OVER (PARTITION BY {keys}, feat) END AS share
    FROM ({counts})"""


def observed_shares_sql(feats: str, keys: str) -> str:
    """Exploratory shares ``keys, ord, feat, val, share`` of a features relation: count over
    the non-NULL values of the feature, 0.0 when none."""
    on = " AND ".join(f"{{t}}.{k.strip()} = a.{k.strip()}" for k in keys.split(","))
    return f"""
    WITH obs AS (SELECT {keys}, feat, val FROM (UNPIVOT ({feats}) ON {FEATURES}
                 INTO NAME feat VALUE val)),
    nn AS (SELECT {keys}, feat, count(*) AS n FROM obs GROUP BY ALL),
    cnt AS (SELECT {keys}, feat, val, count(*) AS c FROM obs GROUP BY ALL)
    SELECT a.*, v.ord, v.feat, v.val, coalesce(cnt.c / nn.n, 0.0) AS share
    FROM (SELECT DISTINCT {keys} FROM ({feats})) a
    CROSS JOIN ({READ_VOCABULARY_SQL}) v
    LEFT JOIN nn ON {on.format(t='nn')} AND nn.feat = v.feat
    LEFT JOIN cnt ON {on.format(t='cnt')} AND cnt.feat = v.feat AND cnt.val = v.val"""


__all__ = ["PARSED_FAN_ROWS_SQL", "draw_sql", "newest_members_sql", "user_features_sql", "dense_counts_sql",
           "shares_sql", "observed_shares_sql"]
