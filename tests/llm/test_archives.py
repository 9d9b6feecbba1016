"""Web archives and the audit of replicas."""

from __future__ import annotations

import glob
import gzip

from fanlens.llm.archives import (EMPTY, audit_archives, audit_replicas, parse_archive, record_hashes,
                                  write_archives)


def test_damage_is_located(spark, tmp_path):
    """Invented pages; the second replica is corrupted on purpose."""
    rows = [(k, f"http://example.com/{k}", f"<p>{'é' * (k % 900)}\r\n\r\n{k}</p>", "x") for k in range(800)]
    rows += [(900, None, None, "x"), (901, "http://example.com/\nx", "", "x"), (None, "u", "b", "x"),
             (5, "http://example.com/5", "again", "x"), (902, "u", "long " * 400_000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    first, second = (str(tmp_path / name) for name in ("first", "second"))
    for folder in (first, second):
        write_archives(pages, folder, 3)
    assert record_hashes(spark, first).count() == len(rows)
    assert audit_archives(spark, first, second).count() == 0

    files = sorted(glob.glob(f"{second}/archive=*/part-*"))
    assert len(files) == 3
    with open(files[0], "rb") as file:
        data = bytearray(file.read())
    assert gzip.decompress(data).count(b"WARC/1.1\r\n") == len(list(parse_archive(bytes(data))))
    records = list(parse_archive(bytes(data)))
    body, header, last = records[10], records[40], records[-1]
    data[body[0] + body[1] // 2] ^= 1
    data[header[0]] ^= 1  # no longer the start of a gzip member
    with open(files[0], "wb") as file:
        file.write(data[:last[0]])
    for crc in glob.glob(f"{second}/archive=*/.part-*.crc"):
        open(crc, "wb").close()  # Hadoop's own sums would refuse the read
    found = sorted((r.offset, r.record, r.state) for r in audit_archives(spark, first, second).collect())
    assert found == [(body[0], body[2], "changed"), (header[0], header[2], "changed"),
                     (last[0], last[2], "missing in second")]


def test_a_lost_record_is_the_only_one_reported(spark, tmp_path):
    """Invented pages, many of them with one key; a record is cut out of the second replica."""
    pages = spark.createDataFrame([(k if k < 300 else 7, f"http://example.com/{k}", f"<p>{k}</p>" * (k % 50))
                                   for k in range(900)], "page_id long, url string, html string")
    first, second = (str(tmp_path / name) for name in ("first", "second"))
    for folder in (first, second):
        write_archives(pages, folder, 3)
    assert min(r["count"] for r in record_hashes(spark, first).groupBy("archive").count().collect()) > 200
    path = sorted(glob.glob(f"{second}/archive=*/part-*"))[0]
    with open(path, "rb") as file:
        data = file.read()
    begin, size, name = list(parse_archive(data))[20]
    with open(path, "wb") as file:
        file.write(data[:begin] + data[begin + size:])
    for crc in glob.glob(f"{second}/archive=*/.part-*.crc"):
        open(crc, "wb").close()
    found = [(r.offset, r.record, r.state) for r in audit_archives(spark, first, second).collect()]
    assert found == [(begin, name, "missing in second")]


def test_any_damaged_byte_costs_one_record():
    """Made-up records; every byte of the stored file is corrupted in turn."""
    plain = [b"WARC/1.1\r\nWARC-Record-ID: <r%d>\r\nContent-Length: 5\r\n\r\nbody%d\r\n\r\n" % (k, k)
             for k in range(4)]
    assert [r[2] for r in parse_archive(b"".join(plain))] == ["r0", "r1", "r2", "r3"]
    for between in (EMPTY, b""):
        data = b"".join(gzip.compress(record) + between for record in plain)
        sound = [r[:2] for r in parse_archive(data)]
        assert len(sound) == 4
        for at in range(len(data)):
            for bit in (1, 128):
                hurt = bytearray(data)
                hurt[at] ^= bit
                assert [r[:2] for r in parse_archive(bytes(hurt))] == sound, at


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(pages, str(tmp_path / "none"), 1)
    assert audit_archives(spark, str(tmp_path / "none"), str(tmp_path / "none")).count() == 0
    rows = spark.createDataFrame([], "archive int, offset long, length long, record string, digest string")
    assert audit_replicas(rows, rows).count() == 0
