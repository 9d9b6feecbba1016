"""Which licences the documents of a corpus carry.

Sentences that use words of licensing or name a licence go through a multinomial logistic
regression on counts of one to three words in a row.  Its classes are the licence
families and *unknown*; a temperature fitted on rows it has not seen makes its
probabilities honest.  A family is confirmed if most word pairs of the sentence also
stand in one of the family's known notices, and one of them in no other family's.  Everything runs on DataFrame functions
and Spark's own learners.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanlens.llm.licence_texts import MENTIONS, NOTICES

# Parts of words of licensing, and names of licences.  A sentence without any is no licence notice.
STEMS = ("licen", "copyright", "warrant", "redistribut", "permission", "unencumbered",
         "gpl", "cc by", "cc-by", "cc0", "creative commons", "public domain", "apache", "bsd", "mozilla",
         "mpl-", "mpl 2", "spdx", "released under", "distributed under", "wtfpl", "free to copy")
CAPITAL_NAME = r"\bMIT\b"  # in small letters it is a word of other languages
NUMBER = r"[0-9]+(?:[.][0-9]+)*"
WORD = r"[a-z#.]*[a-z#]"
UNKNOWN = "unknown"
LEAST_PROBABILITY = 0.5
LEAST_SIMILARITY = 0.6
CORPUS_ROWS = 500
SAMPLE_CHARS = 1000  # longest ordinary sentence that is learnt


def split_words(text: str) -> list[str]:
    """Words in small letters; any number is the same mark, as versions of a licence belong together."""
    return re.findall(WORD, re.sub(NUMBER, "#", text.lower()))


def next_to(words: Column, size: int) -> Column:
    """``size`` words in a row from each place; at the end of ``words``, those that are left."""
    return F.transform(words, lambda word, at: F.concat_ws(
        " ", word, *(F.get(words, at + k) for k in range(1, size))))


def word_groups(words: Column) -> Column:
    """One, two and three words in a row.  ``words`` is a column, not an expression.

    An expression would be worked out anew for every word.
    """
    return F.concat(words, next_to(words, 2), next_to(words, 3))


def word_pairs(words: Column) -> Column:
    """The different pairs of neighbouring words; a single word stands for itself."""
    return F.array_distinct(F.slice(next_to(words, 2), 1, F.greatest(F.lit(1), F.size(words) - 1)))


def words_of(text: Column) -> Column:
    """``split_words`` as an expression."""
    return F.regexp_extract_all(F.regexp_replace(F.lower(text), NUMBER, "#"), F.lit(f"({WORD})"), 1)


def vocabulary() -> list[str]:
    """One, two and three words in a row of the notices and mentions."""
    groups = {}
    for text in [*(t for texts in NOTICES.values() for t in texts), *MENTIONS]:
        words = split_words(text)
        for size in (1, 2, 3):
            for at in range(len(words) - size + 1):
                groups[" ".join(words[at:at + size])] = None
    return list(groups)


def literal_rows(spark: SparkSession, rows: list[tuple[str, str]], names: tuple[str, str]) -> DataFrame:
    """A small table from constants."""
    structs = [F.struct(*(F.lit(v).alias(n) for v, n in zip(row, names))) for row in rows]
    return spark.range(0, 1, numPartitions=1).select(F.inline(F.array(*structs)))


def has_stem(text: Column) -> Column:
    """Does ``text`` have a word of licensing?  Its lower case is worked out once."""
    def any_stem(lower):
        found = lower.contains(STEMS[0])
        for stem in STEMS[1:]:
            found = found | lower.contains(stem)
        return found

    return F.coalesce(F.exists(F.array(F.lower(text)), any_stem) | text.rlike(CAPITAL_NAME), F.lit(False))


def stretches(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc_id, run, whole, first, last, passage``: sentences or lines with words of licensing.

    ``first`` and ``last`` number the sentences of the document from 0.  Neighbours have the
    same ``run``, and a run of several sentences is also given as a ``whole``.  Sentences with
    such words keep their number and a mark, all others shrink to a gap, and the text is cut at
    the gaps, so the work grows with the length of a text however many notices it has.
    """
    gap, number, end = "\x1d", "\x1f", "\x1e"
    plain = F.translate(F.col(text), gap + number + end, "   ")
    marked = F.transform(F.split(plain, r"\n|(?<=[.!?])\s+(?=\p{Lu})"), lambda sentence, at: F.when(
        has_stem(sentence), F.concat(at.cast("string"), F.lit(number), sentence, F.lit(end))).otherwise(gap))
    found = docs.where(has_stem(F.col(text))).select(
        F.col(key).alias("doc_id"), F.explode(F.split(F.array_join(marked, ""), f"{gap}+")).alias("marked"))
    found = found.where(F.col("marked") != "").select(
        "doc_id", F.monotonically_increasing_id().alias("run"),
        F.split(F.regexp_replace("marked", f"{end}$", ""), end).alias("sentences"))

    def place(sentence):
        return F.substring_index(sentence, number, 1).cast("int")

    def words(sentence):
        return F.trim(F.substring_index(sentence, number, -1))

    each = F.transform("sentences", lambda x: F.struct(
        F.lit(False).alias("whole"), place(x).alias("first"), place(x).alias("last"),
        words(x).alias("passage")))
    whole = F.array(F.struct(
        F.lit(True).alias("whole"), place(F.element_at("sentences", 1)).alias("first"),
        place(F.element_at("sentences", -1)).alias("last"),
        F.array_join(F.transform("sentences", words), " ").alias("passage")))
    return found.select("doc_id", "run", F.inline(
        F.when(F.size("sentences") > 1, F.concat(each, whole)).otherwise(each)))


def merged(found: DataFrame) -> DataFrame:
    """Join neighbouring sentences of one family.

    A run without any sentence of a known family is taken as a whole if that has one, as
    the lines of a wrapped notice may say too little by themselves.
    """
    run = Window.partitionBy("run")
    known = F.col("family") != UNKNOWN
    found = (found.withColumn("apart", F.max(known & ~F.col("whole")).over(run))
             .withColumn("together", F.max(known & F.col("whole")).over(run))
             .where(F.col("whole") == (~F.col("apart") & F.col("together"))))
    ordered = run.orderBy("first")
    found = (found.withColumn("new", F.coalesce(F.col("family") != F.lag("family").over(ordered), F.lit(True)))
             .withColumn("part", F.sum(F.col("new").cast("int")).over(ordered)))
    passages = F.array_sort(F.collect_list(F.struct("first", "passage")))
    return found.groupBy("run", "part").agg(
        F.first("doc_id").alias("doc_id"), F.min("first").alias("first"), F.max("last").alias("last"),
        F.first("family").alias("family"), F.min("probability").alias("probability"),
        F.min("similarity").alias("similarity"),
        F.array_join(F.transform(passages, lambda x: x["passage"]), " ").alias("passage")).drop("run", "part")


class LicenceClassifier:
    """The regression, its class names and the temperature of its probabilities."""

    def __init__(self, counts: CountVectorizerModel, regression: LogisticRegressionModel,
                 classes: list[str], temperature: float):
        self.counts, self.regression = counts, regression
        self.classes, self.temperature = classes, temperature

    def guesses(self, passages: DataFrame) -> DataFrame:
        """``passages`` with their ``words``, likeliest class ``guess`` and its ``probability``."""
        prepared = passages.withColumn("words", words_of(F.col("passage")))
        prepared = self.counts.transform(prepared.withColumn("groups", word_groups(F.col("words"))))
        scored = self.regression.transform(prepared).withColumn("raw", vector_to_array("rawPrediction"))
        scored = scored.withColumn("place", F.array_position("raw", F.array_max("raw")).cast("int"))
        return scored.select(*passages.columns, "words",
                             F.element_at(F.lit(self.classes), F.col("place")).alias("guess"),
                             F.exp(-surprise(F.col("raw"), F.col("place"), self.temperature))
                             .alias("probability"))


def surprise(raw: Column, place: Column, temperature: float) -> Column:
    """Minus the logarithm of the softmax of ``raw / temperature`` at ``place``, from 1."""
    total = F.aggregate(raw, F.lit(0.0), lambda so_far, x: so_far + F.exp((x - F.element_at(
        raw, place)) / temperature))
    return F.log(total)


def train(docs: DataFrame, text: str = "text", corpus_rows: int = CORPUS_ROWS) -> LicenceClassifier:
    """Fit to the known notices and mentions, and to at most ``corpus_rows`` ordinary sentences.

    These are the first sentences with the least hashes, so every run learns the same.  The notices are learnt whole and in halves, as texts are often cut.  A third of the
    rows is kept for the temperature.
    """
    spark = docs.sparkSession
    classes = [UNKNOWN, *NOTICES]
    rows = []
    for family, texts in [*NOTICES.items(), (UNKNOWN, MENTIONS)]:
        for own in texts:
            words = own.split(" ")
            rows += [(family, own), (family, own + " Copyright (c) the authors.")]
            if len(words) > 16:
                half = len(words) // 2
                rows += [(family, " ".join(words[:half])), (family, " ".join(words[half:]))]
    given = literal_rows(spark, rows, ("family", "passage"))
    first = F.substring_index(F.substring_index(text, "\n", 1), ". ", 1)
    ordinary = (docs.where(F.col(text).isNotNull())
                .select(F.lit(UNKNOWN).alias("family"), first.alias("passage"))
                .where((F.length("passage") <= SAMPLE_CHARS) & ~has_stem(F.col("passage")))
                .orderBy(F.xxhash64("passage"), "passage").limit(corpus_rows)
                .checkpoint())  # else their words are worked out before the limit, for all documents
    counts = CountVectorizerModel.from_vocabulary(vocabulary(), "groups", "features")
    counts.setBinary(True)
    worded = given.union(ordinary).withColumn("words", words_of(F.col("passage")))
    sample = counts.transform(worded.withColumn("groups", word_groups(F.col("words")))).select(
        (F.array_position(F.lit(classes), F.col("family")) - 1).cast("double").alias("label"),
        "features", "passage").checkpoint()
    learner = LogisticRegression(family="multinomial", regParam=3e-4, elasticNetParam=0.2, maxIter=80,
                                 standardization=False)
    kept = F.pmod(F.xxhash64("passage"), F.lit(3)) == 0
    trial = learner.fit(sample.where(~kept)).transform(sample.where(kept)).select(
        "label", vector_to_array("rawPrediction").alias("raw"))
    choices = [0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0]
    losses = trial.agg(*(F.avg(surprise(F.col("raw"), (F.col("label") + 1).cast("int"), t))
                         for t in choices)).first()
    best = min(zip([1e9 if x is None else x for x in losses], choices))[1]
    return LicenceClassifier(counts, learner.fit(sample), classes, best)


def notice_pairs(spark: SparkSession) -> DataFrame:
    """``known, notices, own``: a family, the word pairs of each notice, and those of no other family."""
    rows = literal_rows(spark, [(f, t) for f, texts in NOTICES.items() for t in texts], ("known", "notice"))
    rows = (rows.withColumn("words", words_of(F.col("notice")))
            .select("known", word_pairs(F.col("words")).alias("pairs")))
    own = (rows.select("known", F.explode("pairs").alias("pair")).groupBy("pair")
           .agg(F.collect_set("known").alias("families")).where(F.size("families") == 1)
           .groupBy(F.get("families", F.lit(0)).alias("known")).agg(F.collect_list("pair").alias("own")))
    return rows.groupBy("known").agg(F.collect_list("pairs").alias("notices")).join(own, "known")


def find_licences(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Licence notices: ``doc_id, first, last, family, probability, similarity, passage``.

    One row for each stretch of sentences with words of licensing and the same family, which
    is *unknown* if the classifier is not sure, or if the family's notices do not confirm it.
    ``probability`` and ``similarity`` are those of the least sure sentence.  Documents
    without such words (NULL and empty ones too) give no row; repeated documents give
    theirs each.
    """
    model = train(docs, text)
    found = (model.guesses(stretches(docs, text, key))
             .withColumn("pairs", word_pairs(F.col("words")))
             .join(F.broadcast(notice_pairs(docs.sparkSession)), F.col("guess") == F.col("known"), "left"))
    shares = F.transform("notices", lambda own: F.size(F.array_intersect("pairs", own))
                         / F.least(F.size("pairs"), F.size(own)))
    found = found.withColumn("similarity", F.coalesce(F.array_max(shares), F.lit(0.0)))
    sure = ((F.col("probability") >= LEAST_PROBABILITY) & (F.col("similarity") >= LEAST_SIMILARITY)
            & F.arrays_overlap("pairs", "own"))
    return merged(found.select("run", "whole", "doc_id", "first", "last", F.when(sure, F.col("guess"))
                               .otherwise(UNKNOWN).alias("family"), "probability", "similarity", "passage"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in the ``documents`` table."""
    return find_licences(spark.read.parquet(f"{folder}/documents.parquet"))
