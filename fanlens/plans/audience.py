"""Cohort audiences: fan rows, counts, shares and models for cohorts of accounts.

A cohort is a set of accounts tagged by a name (a field, or a list date).
An account's fans, counts and shares do not depend on the list it is on, so
the jobs work them out once per account and join the small result to the lists.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field as dc_field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanlens.functions.dates import window_start
from fanlens.operators.compare import all_cohort_moments, attach_baseline, compare_moments
from fanlens.operators.counting import wide_counts
from fanlens.operators.enrich import ZODIAC_DT, enrich_edges, fan_attributes
from fanlens.operators.features import EXPLORATORY, PRODUCTION, standardize_features
from fanlens.operators.sampling import (DEFAULT_FRACTION, DEFAULT_MIN_FANS, keep_min_audience,
                                        sample_edges)
from fanlens.operators.shares import observed_shares, production_shares
from fanlens.operators.sizing import broadcast_if_small
from fanlens.session import checkpoint_root, ensure_wide_codegen
from fanlens.sources.snapshots import latest_snapshot
from fanlens.sources.tables import Tables
from fanlens.sources.vocabulary import Vocabulary

# Default as-of date of the jobs: the newest graph and attribute snapshot they are run on.
DEFAULT_AS_OF = "20250930"
# Field of the baseline cohort of ordinary accounts.
BASELINE_FIELD = "common"
# Fields modelled by the all-fields run.
ALL_FIELDS = ("cosmetics", "emotion", "sex", "car", "house", "clothing", "ecom", "it", "design")
# Days of the activity window that ends on the as-of date.
ACTIVITY_DAYS = 30

COHORT = "cohort"


@dataclass(frozen=True)
class RunParams:
    """Dates and sampling parameters shared by the cohorts of one run."""

    as_of: str = DEFAULT_AS_OF
    window_start: str | None = None
    zodiac_dt: str = ZODIAC_DT
    fraction: float = DEFAULT_FRACTION
    min_fans: int = DEFAULT_MIN_FANS
    # Table of the versioned cohort lists.
    lists: str = "cohort_members"
    # Catalogue table of stored fan attributes (see Audience.store_attributes) for the same
    # dates; without it they are joined from the attribute tables.
    profiles: str | None = None

    @property
    def start(self) -> str:
        return self.window_start or window_start(self.as_of, ACTIVITY_DAYS)


# Long lists and every fan row, so that most tests rest on enough accounts.
LONG_LISTS = RunParams(fraction=1.0, min_fans=20, lists="field_rosters")


@dataclass
class Audience:
    """Input tables of one folder and the vocabulary read from them."""

    spark: SparkSession
    base_dir: str
    params: RunParams = dc_field(default_factory=RunParams)

    def __post_init__(self):
        ensure_wide_codegen(self.spark)
        self.tables = Tables(self.spark, self.base_dir)
        self.vocab = Vocabulary.from_lines(self.tables.vocab_lines)

    # -- membership -------------------------------------------------------
    @property
    def member_lists(self) -> DataFrame:
        """The versioned list table of this run: ``uid, field, dt``."""
        return getattr(self.tables, self.params.lists)

    def newest_lists(self, fields: Sequence[str]) -> DataFrame:
        """``cohort, uid``: members of each field's newest list, one row per member."""
        rows = latest_snapshot(self.member_lists, list(fields))
        return rows.select(F.col("field").alias(COHORT), "uid").distinct()

    def all_lists(self, field: str) -> DataFrame:
        """``cohort, uid``: members of every list version of ``field``, cohort = list date."""
        return (self.member_lists.where(F.col("field") == field)
                .select(F.col("dt").alias(COHORT), "uid").distinct())

    # -- fan rows ---------------------------------------------------------
    def attributes(self, users: DataFrame | None = None) -> DataFrame:
        """Attribute rows keyed by ``uid``, for every user or only for ``users``."""
        t, p = self.tables, self.params
        if p.profiles:
            return self.spark.table(p.profiles)
        return fan_attributes(t.user_profile, t.relation_counts, t.activity_level,
                              t.birth_decade, t.zodiac, t.daily_posts, p.as_of, p.start,
                              p.zodiac_dt, users=users)

    def store_attributes(self, table: str, path: str) -> None:
        """Store the attribute rows of every user as ``table``, bucketed by user, at ``path``.

        Runs of any field that name the table in ``RunParams.profiles`` join it on the user
        without reading or shuffling the attribute tables.  There are as many buckets as
        shuffle partitions, so the other side of a join is dealt to match them.
        """
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        (self.attributes().repartition(buckets, "uid").write.bucketBy(buckets, "uid").sortBy("uid")
         .option("path", path).saveAsTable(table))

    def users(self) -> DataFrame:
        """One attribute row per user: rows of a user that agree in ``uid`` are copies."""
        return self.attributes().dropDuplicates(["uid"])

    def edges(self) -> DataFrame:
        """``uid, fan_uid``: every follow edge of the as-of date."""
        return (self.tables.follow_edges.where(F.col("dt") == self.params.as_of)
                .select("uid", "fan_uid"))

    def account_edges(self, members: DataFrame) -> DataFrame:
        """``uid, fan_uid``: as-of edges of the member accounts, each account's edges once
        however many lists name it."""
        accounts = members.select("uid").distinct()
        return self.edges().join(broadcast_if_small(accounts), "uid").select("uid", "fan_uid")

    def stored_edges(self, members: DataFrame, sample: bool = False) -> DataFrame:
        """:meth:`account_edges`, with ``sample`` only those kept by the repeatable draw,
        written once to the checkpoint folder."""
        edges = self.account_edges(members)
        if sample and self.params.fraction < 1:
            edges = sample_edges(edges, self.params.fraction)
        checkpoint_root(self.spark)
        return edges.checkpoint(eager=True)

    def enrich(self, edges: DataFrame) -> DataFrame:
        """Fan rows of ``edges``; the attribute tables are first restricted to their fans."""
        return enrich_edges(edges, self.attributes(edges.select(F.col("fan_uid").alias("uid"))))

    def fan_rows(self, members: DataFrame, sample: bool = False) -> DataFrame:
        """``uid, fan_uid`` and the 13 raw attributes of each fan of the member accounts."""
        return self.enrich(self.stored_edges(members, sample))

    # -- counts -----------------------------------------------------------
    def counts(self, rows: DataFrame, sampled: bool = False) -> DataFrame:
        """Wide counts per account of production features, sampled and size-filtered.

        Rows are kept by the repeatable draw unless already ``sampled``; accounts
        with more than ``min_fans`` kept rows stay.
        """
        if not sampled and self.params.fraction < 1:
            rows = sample_edges(rows, self.params.fraction)
        wide = wide_counts(standardize_features(rows, PRODUCTION), self.vocab, ["uid"])
        return keep_min_audience(wide, self.params.min_fans)

    def account_counts(self, members: DataFrame) -> DataFrame:
        """Wide counts of the member accounts' sampled fan rows (see :meth:`counts`)."""
        return self.counts(self.fan_rows(members, sample=True), sampled=True)

    def member_shares(self, members: DataFrame) -> DataFrame:
        """Production shares keyed ``cohort, uid``.

        An account is enriched and counted once; its row of shares then joins
        every list that names it.
        """
        return production_shares(self.account_counts(members), self.vocab).join(members, "uid")

    # -- models -----------------------------------------------------------
    def compare(self, shares: DataFrame, targets: Sequence[str], baseline: str,
                sign: int = 1) -> DataFrame:
        """Comparison tables of target cohorts against the baseline cohort.

        ``shares`` are ``s<ord>`` columns keyed ``cohort, uid`` and hold the
        accounts of the targets and of the baseline.
        """
        cohorts = list(dict.fromkeys([*targets, baseline]))
        moments = all_cohort_moments(self.spark, shares, self.vocab, cohorts, COHORT)
        return compare_moments(attach_baseline(moments, baseline, COHORT), self.vocab,
                               targets, COHORT, sign)

    def field_models(self, fields: Sequence[str],
                     baseline_field: str = BASELINE_FIELD) -> DataFrame:
        """Models of each field's newest list against the baseline field's newest list.

        Accounts of all cohorts, baseline included, go through one enrichment
        join and one count aggregation; an account on several lists counts in each.
        """
        members = self.newest_lists([*fields, baseline_field])
        return self.compare(self.member_shares(members), list(fields), baseline_field)

    # -- exploratory rules --------------------------------------------------
    def exploratory_model(self, target_field: str, baseline_field: str) -> DataFrame:
        """t and p of baseline minus target per value, under the exploratory rules."""
        members = self.newest_lists([target_field, baseline_field])
        feats = standardize_features(self.fan_rows(members), EXPLORATORY)
        shares = observed_shares(wide_counts(feats, self.vocab, ["uid"], observed=True), self.vocab)
        return self.compare(shares.join(members, "uid"), [target_field], baseline_field,
                            sign=-1).drop(COHORT)
