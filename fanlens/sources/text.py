"""Text exchange formats: exported fan rows, count records and reports.

All parsing is done with Spark's string functions on the lines as they are
read, so malformed lines are found by the executors, never on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanlens.functions.sql import quote, string_array
from fanlens.sources.vocabulary import Vocabulary

# Hive's text form of NULL.
NULL_TEXT = "\\N"
# Field separator of exported fan rows.
FAN_ROW_SEP = "\x01"
# Separator between the account and its pairs in a count record.
RECORD_SEP = "<>"

# The 15 positional fields of an exported fan row and their types.
FAN_ROW_COLUMNS = [
    ("uid", "bigint"), ("fan_uid", "bigint"), ("gender", "string"),
    ("user_type_id", "string"), ("prov_id", "string"), ("marital_status", "string"),
    ("degree", "string"), ("actv_freq", "string"), ("age", "string"),
    ("filtered_atten_num", "bigint"), ("filtered_fans_num", "bigint"),
    ("filtered_recip_num", "bigint"), ("constellation", "string"),
    ("tran_num", "bigint"), ("orig_num", "bigint"),
]
FAN_ROW_NAMES = [c for c, _ in FAN_ROW_COLUMNS]


def _literal_pattern(sep: str) -> str:
    """A Java regular expression matching ``sep`` literally."""
    return "\\Q" + sep + "\\E"


def split_fields(line: Column, sep: str) -> Column:
    """All fields of a delimited line; trailing empty fields are kept."""
    return F.split(line, _literal_pattern(sep), -1)


# Characters that would end a field or a line, and how exported text writes them.
ESCAPES = {"\n": "\\n", "\r": "\\r", FAN_ROW_SEP: "\\1"}


def escape_text(text: Column) -> Column:
    """``text`` without separators or line ends; a backslash is doubled."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for char, code in ESCAPES.items():
        out = F.replace(out, F.lit(char), F.lit(code))
    return out


def unescape_text(text: Column) -> Column:
    """The inverse of :func:`escape_text`."""
    def plain(part: Column) -> Column:
        for char, code in ESCAPES.items():
            part = F.replace(part, F.lit(code), F.lit(char))
        return part
    parts = F.split(text, _literal_pattern("\\\\"), -1)
    return F.when(F.contains(text, F.lit("\\")), F.array_join(F.transform(parts, plain), "\\")
                  ).otherwise(text)


def _field(parts: Column, i: int, typ: str, escaped: bool = False) -> Column:
    raw = parts.getItem(i)
    if typ == "string":
        return F.when(raw != F.lit(NULL_TEXT), unescape_text(raw) if escaped else raw)
    # Numeric fields: NULL unless the text is a decimal integer.
    return F.when(raw.rlike("^-?[0-9]+\\z"), raw.try_cast(typ))


def vocabulary_lines(spark, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Vocabulary lines (``line``) from a text file in ``encoding``.

    Legacy Chinese encodings (GB2312, GBK) need Java's legacy charset names,
    which are switched on only while the file is read.  A vocabulary is
    configuration, so it is read eagerly.
    """
    key = "spark.sql.legacy.javaCharsets"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        rows = (spark.read.option("encoding", encoding).option("sep", "\u0000")
                .option("quote", "").option("header", "false").schema("line string")
                .csv(path).collect())
    finally:
        spark.conf.set(key, before)
    return spark.createDataFrame([(r.line,) for r in rows if r.line], "line string")


def read_delimited(lines: DataFrame, columns: list[tuple[str, str]], sep: str,
                   line_col: str = "value") -> DataFrame:
    """Typed rows from headerless positional text with exactly ``len(columns)`` fields.

    ``columns`` are ``(name, type)`` pairs in field order (``string``, ``bigint``
    or ``int``); ``\\N`` is NULL, a numeric field that is not a decimal integer
    is NULL, lines with another field count are dropped (see
    :func:`rejected_lines`).
    """
    parts = F.col("_f")
    split = lines.select(split_fields(F.col(line_col), sep).alias("_f"))
    kept = split.where(F.size(parts) == len(columns))
    return kept.select(*[_field(parts, i, typ).alias(name)
                         for i, (name, typ) in enumerate(columns)])


def rejected_lines(lines: DataFrame, n_fields: int, sep: str,
                   line_col: str = "value") -> DataFrame:
    """Lines that do not split into exactly ``n_fields`` fields, with their field count."""
    n = F.size(split_fields(F.col(line_col), sep))
    return (lines.select(F.col(line_col).alias("line"), n.alias("field_count"))
            .where(F.col("field_count") != n_fields))


# Tab-separated exports: an edge list (account, fan) and user totals, whose
# field 0 is the user and field 3 the follower count (fields 1 and 2 unread).
EDGE_LIST_COLUMNS = [("uid", "bigint"), ("fan_uid", "bigint")]
USER_TOTALS_COLUMNS = [("uid", "bigint"), ("_f1", "string"), ("_f2", "string"),
                       ("fans_num", "bigint")]


def read_edge_list(spark, path: str) -> DataFrame:
    """``uid, fan_uid`` from a tab-separated edge list."""
    return read_delimited(spark.read.text(path), EDGE_LIST_COLUMNS, "\t")


def read_user_totals(spark, path: str) -> DataFrame:
    """``uid, fans_num`` from tab-separated user totals (field 0 and field 3)."""
    return read_delimited(spark.read.text(path), USER_TOTALS_COLUMNS, "\t").select(
        "uid", "fans_num")


def parse_fan_rows(lines: DataFrame, sep: str = FAN_ROW_SEP, line_col: str = "line",
                   keep_id_text: bool = False, escaped: bool = False) -> DataFrame:
    """Typed fan rows from lines of exactly 15 fields.

    ``\\N`` becomes NULL; other text is kept exactly.  With ``keep_id_text``
    the account and fan fields are also returned as written
    (``uid_text``, ``fan_text``), for draws keyed on the text.  ``escaped`` is for
    lines written by this library, whose text went through :func:`escape_text`.
    """
    parts = F.col("_f")
    split = lines.select(split_fields(F.col(line_col), sep).alias("_f"))
    kept = split.where(F.size(parts) == len(FAN_ROW_COLUMNS))
    cols = [_field(parts, i, typ, escaped).alias(name)
            for i, (name, typ) in enumerate(FAN_ROW_COLUMNS)]
    if keep_id_text:
        cols += [parts.getItem(0).alias("uid_text"), parts.getItem(1).alias("fan_text")]
    return kept.select(*cols)


def rejected_fan_rows(lines: DataFrame, sep: str = FAN_ROW_SEP,
                      line_col: str = "line") -> DataFrame:
    """Lines that do not split into exactly 15 fields, with their field count."""
    n = F.size(split_fields(F.col(line_col), sep))
    return (lines.select(F.col(line_col).alias("line"), n.alias("field_count"))
            .where(F.col("field_count") != len(FAN_ROW_COLUMNS)))


def _record_parts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    line = F.col(line_col)
    pos = F.instr(line, RECORD_SEP)
    uid_text = F.when(pos > 0, F.substring_index(line, RECORD_SEP, 1))
    rest = F.when(pos > 0, F.substr(line, pos + F.lit(len(RECORD_SEP))))
    return lines.select(uid_text.alias("uid_text"), rest.alias("rest"))


def _pair_keys(pairs: Column) -> Column:
    return F.transform(pairs, lambda p: F.substring_index(p, ":", 1))


def read_count_records_wide(lines: DataFrame, vocab: Vocabulary,
                            line_col: str = "line") -> DataFrame:
    """Dense counts per account from ``uid<>idx-val:cnt,...`` records.

    One row per account with ``c<ord>`` for every vocabulary value, 0 when the
    record lacks the key.  Keys outside the vocabulary are ignored.  A
    line without an account, an account on two lines or a key repeated within a
    line fails the job.
    """
    recs = _record_parts(lines, line_col).select(
        F.col("uid_text").try_cast("bigint").alias("uid"), "rest")
    grouped = recs.groupBy("uid").agg(F.count(F.lit(1)).alias("_lines"),
                                     F.any_value("rest").alias("rest"))
    no_account = F.raise_error(F.lit("a count record does not start with an account number"))
    uid_txt = F.coalesce(F.col("uid").cast("string"), F.lit("NULL"))
    pairs = F.split(F.coalesce(F.col("rest"), F.lit("")), ",")
    keys = _pair_keys(pairs)
    checked = grouped.select(
        "uid",
        F.when(F.col("uid").isNull(), no_account)
        .when(F.col("_lines") > 1,
               F.raise_error(F.concat(F.lit("account "), uid_txt,
                                      F.lit(" has more than one count record"))))
        .when(F.size(keys) != F.size(F.array_distinct(keys)),
              F.raise_error(F.concat(F.lit("count record of account "), uid_txt,
                                     F.lit(" repeats a key"))))
        .otherwise(F.col("rest")).alias("rest"))
    mapped = checked.selectExpr("uid", "str_to_map(coalesce(rest, ''), ',', ':') AS _m")
    counts = [f"coalesce(cast(try_element_at(_m, {quote(v.key)}) AS bigint), 0) AS c{v.ord}"
              for v in vocab.values]
    return mapped.selectExpr("uid", *counts)


def validate_count_records(lines: DataFrame, vocab: Vocabulary,
                           line_col: str = "line") -> DataFrame:
    """One row per record line with counts of its defects.

    ``pairs``: pairs after ``<>``; ``unknown_keys``: keys that are not a
    vocabulary ``<feat_idx>-<val>``; ``missing_keys``: vocabulary values with
    no pair; ``repeated_keys``: pairs whose key occurred earlier in the line;
    ``bad_counts``: pairs whose count is not a non-negative integer.
    """
    parts = _record_parts(lines, line_col)
    pairs = F.when(F.col("rest").isNull(), F.array().cast("array<string>")) \
        .otherwise(F.split(F.col("rest"), ","))
    keys = _pair_keys(pairs)
    vkeys = F.expr(string_array(v.key for v in vocab.values))
    counts = F.transform(pairs, lambda p: F.regexp_extract(p, "^[^:]*:(.*)$", 1))
    has_colon = F.transform(pairs, lambda p: F.instr(p, ":") > 0)
    bad = F.zip_with(counts, has_colon, lambda c, ok: ~ok | ~c.rlike("^[0-9]+\\z"))
    return parts.select(
        F.col("uid_text").try_cast("bigint").alias("uid"),
        F.size(pairs).cast("int").alias("pairs"),
        F.size(F.filter(keys, lambda k: ~F.array_contains(vkeys, k))).cast("int")
        .alias("unknown_keys"),
        F.size(F.filter(vkeys, lambda k: ~F.array_contains(keys, k))).cast("int")
        .alias("missing_keys"),
        (F.size(keys) - F.size(F.array_distinct(keys))).cast("int").alias("repeated_keys"),
        F.size(F.filter(bad, lambda b: b)).cast("int").alias("bad_counts"),
    )


def _nan_to_null(text: Column) -> Column:
    t = F.trim(text)
    return F.when(F.lower(t) != F.lit("nan"), t.try_cast("double"))


def ttest_reports_to_table(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Rows ``feat_idx, val, label, t_val, p_val`` from t-test report lines.

    Report lines read ``<ord>--feature ##<feat_idx>-<val>:<label>##: tvalue : <t> ,
    pvalue : <p>``.  Lines that do not split into exactly four parts on
    ``": "`` (such as the blank separators) are skipped; ``nan`` reads as NULL.
    """
    parts = F.split(F.trim(F.col(line_col)), ": ", -1)
    kept = lines.select(parts.alias("_p")).where(F.size("_p") == 4)
    body = F.element_at(F.split(F.col("_p").getItem(0), "##", -1), 2)
    with_body = kept.select("_p", body.alias("_b"))
    b = F.col("_b")
    after_dash = F.substr(b, F.instr(b, "-") + 1)
    return with_body.select(
        F.substring_index(b, "-", 1).try_cast("int").alias("feat_idx"),
        F.substring_index(after_dash, ":", 1).alias("val"),
        F.substr(b, F.instr(b, ":") + 1).alias("label"),
        _nan_to_null(F.substring_index(F.col("_p").getItem(2), " , ", 1)).alias("t_val"),
        _nan_to_null(F.col("_p").getItem(3)).alias("p_val"),
    )


def share_reports_to_table(lines: DataFrame, line_col: str = "value",
                           path_col: str = "file_path") -> DataFrame:
    """Rows ``uid, label, share`` from per-account share report lines.

    Lines read ``<ord>--<text> ##<label>## <text> : <share>``; after trimming,
    lines that do not split into exactly two parts on ``": "`` are skipped.
    The account is the ``uid`` column if there is one.  Else it comes from the file
    path: a ``uid=<n>`` folder of a partitioned report, or the file's base name.
    """
    parts = F.split(F.trim(F.col(line_col)), ": ", -1)
    if "uid" in lines.columns:
        uid = F.col("uid")
    else:
        from_dir = F.regexp_extract(path_col, "uid=(-?[0-9]+)(/|$)", 1)
        from_name = F.regexp_extract(path_col, "([^/]+)$", 1)
        uid = F.when(from_dir != F.lit(""), from_dir).otherwise(from_name).try_cast("bigint")
    return (lines.select(parts.alias("_p"), uid.alias("uid"))
            .where(F.size("_p") == 2)
            .select("uid",
                    F.element_at(F.split(F.col("_p").getItem(0), "##", -1), 2).alias("label"),
                    F.trim(F.col("_p").getItem(1)).try_cast("double").alias("share")))


def _parsed_fan_rows_sql() -> str:
    cols = []
    for i, (name, typ) in enumerate(FAN_ROW_COLUMNS, start=1):
        if typ == "string":
            cols.append(f"CASE WHEN f[{i}] <> '\\N' THEN f[{i}] END AS {name}")
        else:
            cols.append(f"CASE WHEN regexp_full_match(f[{i}], '-?[0-9]+') "
                        f"THEN TRY_CAST(f[{i}] AS BIGINT) END AS {name}")
    return ("SELECT " + ",\n       ".join(cols) + ",\n       f[1] AS uid_text, f[2] AS fan_text\n"
            "FROM (SELECT string_split(line, chr(1)) AS f FROM fan_row_lines)\n"
            "WHERE len(f) = 15")


# DuckDB statement of :func:`parse_fan_rows` (plus the id texts) over ``fan_row_lines``.
PARSED_FAN_ROWS_SQL = _parsed_fan_rows_sql()

# DuckDB statement of the typed fan rows, as :func:`parse_fan_rows` returns them.
PARSE_FAN_ROWS_SQL = ("SELECT " + ", ".join(FAN_ROW_NAMES) +
                      f" FROM ({PARSED_FAN_ROWS_SQL})")
