"""Fan enrichment on small invented tables, worked out by hand."""

from __future__ import annotations

from fanlens.operators.enrich import enrich_edges, fan_attributes
from fanlens.sources.tables import TABLE_SCHEMAS
from fanlens.sources.vocabulary import Vocabulary

DAY = "20250930"


def test_each_rule_of_enrichment(spark):
    def table(name, rows):
        return spark.createDataFrame(rows, TABLE_SCHEMAS[name])

    profile = [(uid, "1", "0", "11", None, "3", status, day) for uid, status, day in [
        (1, "1", DAY), (2, None, DAY), (3, "7", DAY), (4, "8", DAY), (5, "1", "20250929"),
        (6, "1", DAY), (7, "1", DAY), (7, "1", DAY)]]
    relations = [(uid, 10, 20, 5, DAY) for uid in (1, 2, 3, 4, 5, 7)]  # 6 has none
    activity = [(1, "4", "2", DAY), (1, "5", "1", DAY), (2, "3", "2", "20250929")]
    posts = [(1, "10000", "10000", n, 0, f"202509{day}", None) for day, n in
             (("01", 2), ("01", 3), ("15", 1), ("16", 0), ("17", None))]
    posts += [(1, "10000", "10000", 9, 9, "20250831", None), (1, "7", "10000", 9, 9, "20250902", None)]
    attributes = fan_attributes(
        table("user_profile", profile), table("relation_counts", relations),
        table("activity_level", activity), table("birth_decade", [(1, "80s")]),
        table("zodiac", [(1, "x", DAY), (2, "y", "20160113")]), table("daily_posts", posts),
        DAY, "20250901")
    edges = spark.createDataFrame([(100, fan) for fan in (1, 1, 2, 3, 4, 5, 6, 7, None)],
                                  "uid long, fan_uid long")
    got = sorted((r.fan_uid, r.actv_freq, r.age, r.constellation, r.tran_num, r.orig_num)
                 for r in enrich_edges(edges, attributes).collect())
    # A repeated edge and a repeated profile each give two rows; invalid users, users
    # without a profile of the day and users without relation counts give none.
    assert got == [(1, "4", "80s", None, 2, 0), (1, "4", "80s", None, 2, 0),
                   (2, None, None, "y", 0, 0), (7, None, None, None, 0, 0),
                   (7, None, None, None, 0, 0)]


def test_a_long_vocabulary_is_read_whole(spark):
    lines = spark.range(13).selectExpr(
        "concat(id, ':label--', array_join(transform(sequence(1, 1200), v -> concat(v, ':v', v)), ',')) AS line")
    assert len(Vocabulary.from_lines(lines)) == 13 * 1200
