"""Writers of the text exchange formats and the published model table.

Every writer replaces its output (Spark's overwrite mode stages files and
commits them at the end, so a rerun after a stop leaves one copy).  The
published model table is partitioned by ``(field, dt)`` and a publish
replaces exactly its own partition.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fanlens.operators.compare import MODEL_COLUMNS
from fanlens.operators.counting import count_record_lines
from fanlens.sources.text import (FAN_ROW_COLUMNS, FAN_ROW_NAMES, FAN_ROW_SEP, NULL_TEXT,
                                  escape_text)
from fanlens.sources.vocabulary import Vocabulary

MODEL_SCHEMA = ("feat string, val string, cnt_wh double, cnt_cu double, mean_wh double, "
                "mean_cu double, var_wh double, var_cu double, t_val double, p_val double, "
                "diff double, extend string")
PUBLISHED_SCHEMA = MODEL_SCHEMA + ", field string, dt string"


def delimited_line(cols: list[str], sep: str, null_text: str = NULL_TEXT) -> Column:
    """One text line of ``cols`` joined by ``sep``, NULL written as ``null_text``."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit(null_text))
                              for c in cols])


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column string DataFrame as text, replacing ``path``."""
    lines.write.mode("overwrite").text(path)


def write_fan_rows(rows: DataFrame, path: str, sep: str = FAN_ROW_SEP) -> None:
    """Fan rows as Hive text: 15 fields separated by ``\\x01``, NULL as ``\\N``."""
    rows = rows.withColumns({name: escape_text(F.col(name)) for name, typ in FAN_ROW_COLUMNS
                             if typ == "string"})
    write_lines(rows.select(delimited_line(FAN_ROW_NAMES, sep).alias("value")), path)


def write_count_records(wide_counts: DataFrame, vocab: Vocabulary, path: str) -> None:
    """One ``uid<>idx-val:cnt,...`` line per account, all vocabulary pairs."""
    write_lines(count_record_lines(wide_counts, vocab), path)


def write_tsv(df: DataFrame, path: str) -> None:
    """All columns as tab-separated text without header, NULL as ``\\N``."""
    write_lines(df.select(delimited_line(df.columns, "\t").alias("value")), path)


def write_model_csv(model: DataFrame, path: str) -> None:
    """The 12 model columns as headerless CSV in vocabulary order.

    A model has one row per vocabulary value, so it is written as one file.
    """
    ordered = model.repartition(1).sortWithinPartitions("ord").select(*MODEL_COLUMNS)
    write_lines(ordered.select(delimited_line(MODEL_COLUMNS, ",", "nan").alias("value")), path)


def publish_model(model: DataFrame, table: str, field: str, dt: str) -> None:
    """Write ``model`` as partition ``(field, dt)`` of the table at ``table``.

    Creates the table on first use.  Only that partition is replaced; the
    model always has one row per vocabulary value, so the partition is never
    empty.
    """
    publish_models(model.withColumn("field", F.lit(field)), table, dt)


def publish_models(models: DataFrame, table: str, dt: str) -> None:
    """Write models of several fields (a ``field`` column) as partitions ``(field, dt)``.

    One write replaces exactly the partitions of the fields present and
    leaves every other partition of the table untouched.
    """
    publish_partitions(models.withColumn("dt", F.lit(dt)), table)


def publish_partitions(models: DataFrame, table: str) -> None:
    """Write models carrying ``field`` and ``dt`` columns as their ``(field, dt)`` partitions.

    Exactly the partitions present are replaced; all others are untouched.
    """
    rows = models.select(*MODEL_COLUMNS, "field", "dt")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("field", "dt").parquet(table))


def read_published(spark: SparkSession, table: str) -> DataFrame:
    """The published model table; ``field`` and ``dt`` stay strings."""
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(table)


def ttest_report_lines(report: DataFrame) -> DataFrame:
    """Report text of a significance table, one entry per value in ``ord`` order.

    ``<ord>--feature ##<feat_idx>-<val>:<val_label>##: tvalue : <t> , pvalue : <p>``
    with 4 decimals (``nan`` for NULL), each followed by an empty line.
    Needs ``ord, feat_idx, val, val_label, t_val, p_val``.
    """
    def fmt(c: str) -> Column:
        return F.when(F.col(c).isNull(), F.lit("nan")).otherwise(
            F.format_string("%.4f", F.col(c)))
    line = F.format_string("%d--feature ##%s-%s:%s##: tvalue : %s , pvalue : %s",
                           F.col("ord"), F.col("feat_idx"), F.col("val"), F.col("val_label"),
                           fmt("t_val"), fmt("p_val"))
    return report.select("ord", F.concat(line, F.lit("\n")).alias("value"))


def write_ttest_report(report: DataFrame, path: str) -> None:
    """Write :func:`ttest_report_lines` as one ordered text file (one line per value)."""
    lines = (ttest_report_lines(report).repartition(1)
             .sortWithinPartitions("ord").select("value"))
    write_lines(lines, path)


def _mounted_folder(spark: SparkSession, path: str) -> str | None:
    """The plain name of ``path`` if it lies on a mounted file system, else None."""
    if not re.match("[a-z][a-z0-9+.-]*:", path):
        default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
        return os.path.abspath(path) if default.startswith("file:") else None
    return re.sub("^file:/+", "/", path) if path.startswith("file:") else None


def write_account_files(lines: DataFrame, path: str, order: str, suffix: str = "") -> None:
    """Write the ``value`` lines of each ``uid`` to a text file of its own, in order of ``order``.

    On a mounted folder the files are ``<path>/<uid><suffix>``, written by the tasks themselves:
    Hadoop starts several processes for each file that it creates there, and Spark lists a
    folder per account in as many tasks.  Other file systems get one folder ``uid=<uid>`` each.
    """
    folder = _mounted_folder(lines.sparkSession, path)
    if folder is None:
        ordered = lines.repartition("uid").sortWithinPartitions("uid", order)
        ordered.select("uid", "value").write.mode("overwrite").partitionBy("uid").text(path)
        return
    # Replaces an earlier output by an empty one.
    write_lines(lines.select("value").limit(0), path)
    texts = lines.groupBy("uid").agg(F.sort_array(F.collect_list(F.struct(order, "value"))).alias("rows")).select(
        F.coalesce(F.col("uid").cast("string"), F.lit("unknown")).alias("name"),
        F.concat(F.array_join("rows.value", "\n"), F.lit("\n")).alias("text"))

    def write(batches):
        for batch in batches:
            for name, text in zip(*(column.to_pylist() for column in batch.columns)):
                # Renamed when complete, so a repeated task never leaves half a file.
                part = os.path.join(folder, f".{name}-{uuid.uuid4().hex}")
                with open(part, "w", encoding="utf-8", newline="") as file:
                    file.write(text)
                os.replace(part, os.path.join(folder, name + suffix))
            yield batch.select(["name"])

    texts.mapInArrow(write, "name string").write.format("noop").mode("overwrite").save()


def account_report_lines(profiles: DataFrame) -> DataFrame:
    """``uid, ord, value``: ``<ord>--粉丝中 ##<label>## 占比 : <share>`` plus an empty line."""
    line = F.format_string("%d--粉丝中 ##%s## 占比 : %.4f", F.col("ord"), F.col("label"),
                           F.col("share"))
    return profiles.select("uid", "ord", F.concat(line, F.lit("\n")).alias("value"))


def write_account_reports(profiles: DataFrame, path: str, per_account: bool = True) -> None:
    """Write each account's report lines in ``ord`` order.

    ``per_account`` writes one text file per account (see :func:`write_account_files`).
    Otherwise one Parquet dataset ``uid, ord, value`` whose ``value`` is the report line.
    """
    lines = account_report_lines(profiles)
    if per_account:
        write_account_files(lines, path, "ord")
    else:
        lines.write.mode("overwrite").parquet(path)


def write_id_list(ids: DataFrame, path: str, col: str = "uid") -> None:
    """Account ids, one per line."""
    write_lines(ids.select(F.col(col).cast("string").alias("value")), path)
