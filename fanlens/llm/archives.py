"""Web archives (WARC) and the audit of their replicas by hash trees.

Every record is a gzip member of its own, so damage to stored bytes stays within it.
The stored bytes of every record of an archive file are hashed.  The hashes of the records that begin in
one range of offsets give the hash of that range, ranges give larger ranges, and
those give the root of the file.  Two replicas are compared from the roots down;
only below a difference are the next hashes looked at, down to the damaged records.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanlens.session import run_folder

RECORDS_PER_FILE = 1024
RANGE_BITS = (16, 22)  # ranges of 64 KiB in ranges of 4 MiB
GAP = b"\r\n\r\n"
MEMBER = b"\x1f\x8b\x08"
EMPTY = gzip.compress(b"", mtime=0)  # stands between the records of a file
LENGTH = re.compile(rb"\r\nContent-Length: *(\d+)", re.IGNORECASE)
NAME = re.compile(rb"\r\nWARC-Record-ID: *<?([^\r\n>]*)", re.IGNORECASE)
RECORDS = "archive int, offset long, length long, record string, digest string"


def warc_record(key: Column, url: Column, body: Column, date: str) -> Column:
    """A WARC 1.1 resource record, without the two line ends that close it."""
    body = F.coalesce(body, F.lit(""))
    head = [F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), key,
            F.lit(">\r\nWARC-Target-URI: "),
            F.regexp_replace(F.coalesce(url, F.lit("urn:unknown")), r"\p{Cntrl}", ""),
            F.lit(f"\r\nWARC-Date: {date}\r\nContent-Type: text/html\r\nContent-Length: "),
            F.octet_length(body), F.lit("\r\n\r\n")]
    return F.concat(*(x.cast("string") for x in head), body)


def write_archives(pages: DataFrame, folder: str, files: int, key: str = "page_id",
                   url: str = "url", body: str = "html", date: str = "2025-01-01T00:00:00Z") -> None:
    """Write pages as WARC files of gzip members, one file in each of ``files`` subfolders.

    Pages with equal keys keep their own records.  A NULL body is written as an empty one;
    a NULL key as 0.
    """
    def pack(batches):
        for batch in batches:
            packed = [gzip.compress(value.as_py().encode("utf-8", "surrogatepass") + GAP, 6, mtime=0)
                      for value in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(packed, pa.binary())],
                                             names=["archive", "key", "value"])

    number = F.coalesce(F.col(key).cast("long"), F.lit(0))
    # Pages with equal keys are dealt by what they hold, so they do not fill one file.
    dealt = F.pmod(F.xxhash64(number, F.col(url), F.col(body)), F.lit(files)).cast("int")
    rows = pages.select(dealt.alias("archive"),
                        number.alias("key"), warc_record(number, F.col(url), F.col(body), date)
                        .alias("value")).mapInArrow(pack, "archive int, key long, value binary")
    write_members(rows.repartition(files, "archive").sortWithinPartitions("archive", "key", "value")
                  .drop("key"), folder)


def write_members(rows: DataFrame, folder: str) -> None:
    """Write ``archive, value``: stored bytes, each followed by an empty gzip member."""
    (rows.select("archive", F.col("value").cast("string")).write.partitionBy("archive")
     .option("encoding", "ISO-8859-1").option("lineSep", EMPTY.decode("latin-1")).text(folder))


def parse_archive(data: bytes):
    """Offset, length and name of each record; a damaged stretch counts as one record.

    ``data`` is a file of gzip members with a record each, or a plain WARC file.
    """
    packed, plain = data.find(MEMBER), data.find(b"WARC/1.")
    yield from _members(data) if packed >= 0 and not 0 <= plain < packed else _plain_records(data)


def _plain_records(data: bytes):
    begin = 0
    while begin < len(data):
        head = data.find(GAP, begin)
        size = LENGTH.search(data, begin, head + 2) if head >= 0 else None
        end = head + 4 + int(size[1]) + 4 if size else -1
        if not (begin < end <= len(data) and data[end - 4:end] == GAP
                and (end == len(data) or data.startswith(b"WARC/1.", end))):
            following = data.find(GAP + b"WARC/1.", begin)
            end = following + 4 if following >= 0 else len(data)
        name = NAME.search(data, begin, end if head < 0 else min(end, head + 2))
        yield begin, end - begin, name[1].decode("utf-8", "replace") if name else None
        begin = end


def _members(data: bytes):
    begin = 0
    while begin < len(data):
        end, head = _unpack(data, begin)
        if end:
            # An empty member belongs to the record before it, also with a damaged byte.
            after = data[end:end + len(EMPTY)]
            end += len(after) if sum(x == y for x, y in zip(after, EMPTY)) > len(EMPTY) - 4 else 0
        else:
            end = data.find(MEMBER, begin + 1)
            while end >= 0 and not _begins_record(data, end):
                end = data.find(MEMBER, end + 1)
            end = end if end >= 0 else len(data)
        name = NAME.search(head.partition(GAP)[0])
        yield begin, end - begin, name[1].decode("utf-8", "replace") if name else None
        begin = end


def _unpack(data: bytes, begin: int) -> tuple[int, bytes]:
    """Where the gzip member at ``begin`` ends, 0 if it is damaged, and its first content."""
    stream, head, at, size = zlib.decompressobj(31), b"", begin, 1 << 12
    try:
        while at < len(data) and not stream.eof:
            content = stream.decompress(data[at:at + size])
            head = head or content
            at, size = at + size, 1 << 16
    except zlib.error:
        return 0, head
    return min(at, len(data)) - len(stream.unused_data) if stream.eof else 0, head


def _begins_record(data: bytes, at: int) -> bool:
    try:
        return zlib.decompressobj(31).decompress(data[at:at + (1 << 12)], 7) == b"WARC/1."
    except zlib.error:
        return False


def record_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """``archive, offset, length, record, digest`` of all records of archive files.

    Offsets, lengths and digests are those of the stored bytes.
    """
    def read(batches):
        for batch in batches:
            for archive, content in zip(batch.column(0), batch.column(1)):
                data = content.as_py()
                rows = [(archive.as_py(), begin, size, name,
                         hashlib.sha256(memoryview(data)[begin:begin + size]).hexdigest())
                        for begin, size, name in parse_archive(data)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(
                        zip(*rows) if rows else [[]] * 5,
                        (pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.string()))],
                    names=["archive", "offset", "length", "record", "digest"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    archive = F.regexp_extract("path", r"archive=(\d+)/[^/]*$", 1).cast("int")
    return files.select(archive.alias("archive"), "content").mapInArrow(read, RECORDS)


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """The levels of the tree from the root down, each ``archive, node, digest``; records last."""
    level = records.select("archive", F.col("offset").alias("node"), F.concat_ws(
        ":", "length", "digest").alias("digest"))
    levels, bits = [level], 0
    for next_bits in (*RANGE_BITS, 63):
        children = F.transform(F.array_sort(F.collect_list(F.struct("node", "digest"))),
                               lambda c: F.concat_ws("=", c["node"].cast("string"), c["digest"]))
        parent = F.shiftright("node", next_bits - bits)
        level = level.groupBy("archive", parent.alias("parent")).agg(
            F.sha2(F.array_join(children, ","), 256).alias("digest")).withColumnRenamed("parent", "node")
        levels.insert(0, level)
        bits = next_bits
    return levels


def audit_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records that differ between two replicas, given by their ``record_hashes``.

    Gives ``archive, offset, record, state``: *changed*, or *missing* from one of them
    (*missing in first*, *missing in second*).  Equal replicas give no rows.
    """
    trees = hash_tree(first), hash_tree(second)
    shifts = [0, 63 - RANGE_BITS[1], RANGE_BITS[1] - RANGE_BITS[0], RANGE_BITS[0]]
    differing = None
    for depth, (a, b) in enumerate(zip(*trees)):
        if differing is not None:
            parent = F.shiftright("node", shifts[depth])
            above = differing.select("archive", F.col("node").alias("parent"))
            a, b = (x.withColumn("parent", parent).join(above, ["archive", "parent"], "left_semi")
                    .drop("parent") for x in (a, b))
        both = a.withColumnRenamed("digest", "one").join(
            b.withColumnRenamed("digest", "two"), ["archive", "node"], "full")
        differing = both.where(~F.col("one").eqNullSafe(F.col("two")))
        if depth < len(shifts) - 1:
            differing = differing.checkpoint()
    # After a lost record, sound ones have moved: those that both replicas hold drop out.
    held = [differing.where(F.col(side).isNotNull()).select(
        "archive", "node", F.col(side).alias("digest"), F.row_number().over(
            Window.partitionBy("archive", side).orderBy("node")).alias("copy")) for side in ("one", "two")]
    same = ["archive", "digest", "copy"]
    one, two = (a.join(b.select(*same), same, "left_anti").select("archive", "node", F.lit(True).alias(side))
                for a, b, side in ((*held, "one"), (*held[::-1], "two")))
    names = [x.select("archive", F.col("offset").alias("node"), F.col("record").alias(name))
             for x, name in ((first, "name_one"), (second, "name_two"))]
    state = (F.when(F.col("one").isNull(), "missing in first")
             .when(F.col("two").isNull(), "missing in second").otherwise("changed"))
    record = F.coalesce(F.when(F.col("one"), F.col("name_one")), F.when(F.col("two"), F.col("name_two")))
    at = ["archive", "node"]
    return one.join(two, at, "full").join(names[0], at, "left").join(names[1], at, "left").select(
        "archive", F.col("node").alias("offset"), record.alias("record"), state.alias("state"))


def audit_archives(spark: SparkSession, first: str, second: str) -> DataFrame:
    """``audit_replicas`` of two folders of archive files."""
    replicas = []
    for name, folder in (("first", first), ("second", second)):
        path = run_folder(spark, f"{name}-replica-hashes")
        record_hashes(spark, folder).write.parquet(path)
        replicas.append(spark.read.parquet(path))
    return audit_replicas(*replicas)
