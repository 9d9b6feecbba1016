"""The feature vocabulary: 13 features and their closed lists of value codes.

Vocabulary lines read ``<idx>:<feature label>--<code>:<label>,<code>:<label>,...``,
one line per feature.  The value order within a line is the feature's value
order; ``ord`` numbers all values from 0 by feature index, then line order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# English feature names by feature index 0-12.
FEATURE_NAMES = ["gender", "user_type", "prov_id", "marriage", "edu", "active_lev",
                 "age_group", "flw_cnt_lev", "fans_lev", "mufans_lev", "conste",
                 "fwd_mdf_lev", "ori_mdf_lev"]

# Chinese feature names by feature index 0-12, used in account report labels.
FEATURE_NAMES_ZH = ["性别", "身份", "省份", "恋爱状态", "最高学历", "活跃等级", "年龄段",
                    "关注数等级", "粉丝数等级", "互粉数等级", "星座", "转发率", "原创率"]

def read_vocabulary(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Expand vocabulary lines into one ordered, labelled row per feature value.

    Columns: ``ord, feat_idx, feat, val, feat_label, val_label``.
    """
    names = F.array(*[F.lit(n) for n in FEATURE_NAMES])
    line = F.trim(F.col(line_col))
    head = F.substring_index(line, "--", 1)
    body = F.substr(line, F.length(head) + 3)
    feats = lines.select(
        F.substring_index(head, ":", 1).cast("int").alias("feat_idx"),
        F.substr(head, F.instr(head, ":") + 1).alias("feat_label"),
        F.posexplode(F.split(body, ",")).alias("pos", "item"),
    )
    item = F.col("item")
    values = feats.select(
        "feat_idx",
        F.element_at(names, F.col("feat_idx") + 1).alias("feat"),
        F.substring_index(item, ":", 1).alias("val"),
        "feat_label",
        F.substr(item, F.instr(item, ":") + 1).alias("val_label"),
        "pos",
    )
    # The vocabulary is a fixed, small table (13 lines), so one ordered window is fine.
    order = Window.orderBy("feat_idx", "pos")
    return values.select(
        (F.row_number().over(order) - 1).cast("int").alias("ord"),
        "feat_idx", "feat", "val", "feat_label", "val_label")


@dataclass(frozen=True)
class Value:
    ord: int
    feat_idx: int
    feat: str
    val: str
    feat_label: str
    val_label: str

    @property
    def key(self) -> str:
        """Count-record key ``<feat_idx>-<val>``."""
        return f"{self.feat_idx}-{self.val}"


class Vocabulary:
    """Driver-side copy of the vocabulary, used to shape column expressions."""

    def __init__(self, values: list[Value]):
        if not values:
            raise ValueError("empty vocabulary")
        self.values = sorted(values, key=lambda v: v.ord)
        self.features: list[tuple[int, str, list[Value]]] = []
        for v in self.values:
            if not self.features or self.features[-1][0] != v.feat_idx:
                self.features.append((v.feat_idx, v.feat, []))
            self.features[-1][2].append(v)

    def __len__(self) -> int:
        return len(self.values)

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "Vocabulary":
        rows = read_vocabulary(lines).collect()
        return cls([Value(r.ord, r.feat_idx, r.feat, r.val, r.feat_label, r.val_label)
                    for r in rows])


# DuckDB statement of :func:`read_vocabulary` over a ``vocab_lines`` view.
READ_VOCABULARY_SQL = """
WITH l AS (
  SELECT trim(line) AS line FROM vocab_lines
), h AS (
  SELECT split_part(line, '--', 1) AS head, substr(line, strpos(line, '--') + 2) AS body FROM l
), f AS (
  SELECT CAST(split_part(head, ':', 1) AS INTEGER) AS feat_idx,
         substr(head, strpos(head, ':') + 1) AS feat_label,
         string_split(body, ',') AS items
  FROM h
), v AS (
  SELECT feat_idx, feat_label, unnest(items) AS item, unnest(range(1, len(items) + 1)) AS pos
  FROM f
)
SELECT CAST(row_number() OVER (ORDER BY feat_idx, pos) - 1 AS INTEGER) AS ord,
       feat_idx,
       ['gender', 'user_type', 'prov_id', 'marriage', 'edu', 'active_lev', 'age_group',
        'flw_cnt_lev', 'fans_lev', 'mufans_lev', 'conste', 'fwd_mdf_lev',
        'ori_mdf_lev'][feat_idx + 1] AS feat,
       split_part(item, ':', 1) AS val,
       feat_label,
       substr(item, strpos(item, ':') + 1) AS val_label
FROM v
"""
