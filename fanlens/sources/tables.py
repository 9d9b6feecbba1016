"""Input tables of the audience jobs.

Each table is read with only the columns a job needs, so the Parquet scan
prunes the rest and date filters reach the scan as pushed filters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Columns and types of the input tables, in their stored order.  Reading with
# a declared schema skips schema inference and fails loudly on type drift.
TABLE_SCHEMAS: dict[str, str] = {
    "follow_edges": "uid bigint, fan_uid bigint, dt string",
    "cohort_members": "uid bigint, field string, dt string",
    "user_profile": ("uid bigint, gender string, user_type_id string, prov_id string, "
                     "marital_status string, degree string, user_status string, dt string"),
    "activity_level": "uid bigint, actv_freq string, stat_type string, dt string",
    "birth_decade": "uid bigint, age string",
    "relation_counts": ("uid bigint, filtered_atten_num bigint, filtered_fans_num bigint, "
                        "filtered_recip_num bigint, dt string"),
    "zodiac": "uid bigint, constellation string, dt string",
    "daily_posts": ("uid bigint, platform_code string, app_class_code string, tran_cnt bigint, "
                    "orig_cnt bigint, dt string, logged_at timestamp"),
    "user_totals": "uid bigint, fans_num bigint",
    "fan_row_lines": "line string",
    "count_record_lines": "line string",
    "field_rosters": "uid bigint, field string, dt string",
    "vocab_lines": "line string",
    # Published models, partitioned by field and dt.
    "fan_statistics": ("feat string, val string, cnt_wh double, cnt_cu double, mean_wh double, "
                       "mean_cu double, var_wh double, var_cu double, t_val double, "
                       "p_val double, diff double, extend string, field string, dt string"),
}

SCHEMAS: dict[str, list[str]] = {
    name: [part.strip().split(" ")[0] for part in ddl.split(",")]
    for name, ddl in TABLE_SCHEMAS.items()
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet`` with its declared schema."""
    ddl = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(ddl) if ddl else spark.read
    return reader.parquet(table_path(base_dir, name))


@dataclass
class Tables:
    """Lazy handles on the input tables of one folder, each opened once."""

    spark: SparkSession
    base_dir: str

    def __post_init__(self):
        self._opened: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self.base_dir, name)
        return self._opened[name]
