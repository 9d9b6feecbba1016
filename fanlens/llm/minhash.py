"""Near-duplicate documents by dart MinHash.

The words of a text give overlapping shingles of five words, each weighted by how
often it occurs.  A shingle of weight w throws darts from w layers; a dart's rank and
the coordinate it hits are hashes of the shingle, the layer and the dart's number, and
only darts up to a rank that depends on the text's total weight are thrown.  The
earliest dart of every coordinate is the signature.  Two texts have the same dart in a
coordinate with a probability equal to the weighted Jaccard similarity of their
shingles.  The cost per text is its length plus k ln k, not their product.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanlens.llm.batches import text_slices
from fanlens.llm.components import connected_components
from fanlens.llm.textcodes import chunks, codes_of, mix, ragged, text_hashes, word_spans
from fanlens.session import run_folder

COORDINATES, BAND_ROWS = 256, 8
SHINGLE_WORDS = 5
SIMILARITY = 0.8
DOUBT = 5  # standard errors of a signature's estimate within which shingles are compared
BLOCK_ROWS = 2048  # most texts compared with each other in one group
GOLD = np.uint64(0x9E3779B97F4A7C15)
FREE = np.uint64(2**64 - 1)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words of all texts, in order, and the text of each."""
    hashes, rows = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    for joined, offsets, owner in chunks([t.lower() for t in texts]):
        codes = codes_of(joined)
        starts, ends = word_spans(codes, offsets)
        hashes.append(text_hashes(codes, starts, ends))
        rows.append(owner[np.searchsorted(offsets, starts, side="right") - 1])
    return np.concatenate(hashes), np.concatenate(rows)


def shingles(words: np.ndarray, rows: np.ndarray, size: int = SHINGLE_WORDS):
    """Hashes of ``size`` words in a row, and the text of each; a shorter text has one shingle."""
    n = len(words)
    total = np.zeros(n, dtype=np.uint64)
    whole = np.zeros(n, dtype=bool)
    whole[:max(0, n - size + 1)] = rows[size - 1:] == rows[:max(0, n - size + 1)]
    for k in range(size):  # a text's last shingles lack words and are dropped below
        after = np.zeros(n, dtype=np.uint64)
        if k < n:
            after[:n - k] = np.where(rows[k:] == rows[:n - k], words[k:], np.uint64(0))
        total = total * np.uint64(0xD6E8FEB86659FD93) + after
    first = np.ones(len(words), dtype=bool)
    first[1:] = rows[1:] != rows[:-1]
    keep = whole | first
    return mix(total[keep]), rows[keep]


def dart_signatures(elements: np.ndarray, rows: np.ndarray, n: int,
                    k: int = COORDINATES) -> np.ndarray:
    """The earliest dart of each of ``k`` coordinates for ``n`` weighted sets.

    An element's weight is how often it is repeated in its set.  Empty sets keep ``FREE``.
    """
    # Number the repetitions of an element in its set: they are its layers of weight.
    order = np.lexsort((elements, rows)) if n > 1 << 20 else None
    if order is None:
        packed = np.sort(rows.astype(np.uint64) << np.uint64(44) | elements >> np.uint64(20))
        rows = (packed >> np.uint64(44)).astype(np.int64)
        new = np.ones(len(packed), dtype=bool)
        new[1:] = packed[1:] != packed[:-1]
        elements = packed & np.uint64((1 << 44) - 1)
    else:
        elements, rows = elements[order] >> np.uint64(20), rows[order]
        new = np.ones(len(rows), dtype=bool)
        new[1:] = (elements[1:] != elements[:-1]) | (rows[1:] != rows[:-1])
    seeds = _layered(elements, new)
    weights = np.bincount(rows, minlength=n)
    found = np.full(n * k, FREE, dtype=np.uint64)
    reach = k * (math.log(k) + 2) / np.maximum(weights, 1)  # highest rank per set
    begin = np.zeros(n)
    while len(rows):
        _throw(seeds, rows, begin, reach, found, k)
        # Sets that left a coordinate free throw further.
        open_ = (found.reshape(n, k) == FREE).any(axis=1) & (weights > 0)
        keep = open_[rows]
        seeds, rows = seeds[keep], rows[keep]
        begin, reach = np.floor(reach), 2 * reach + 1
    return found.reshape(n, k)


def _layered(elements: np.ndarray, new: np.ndarray) -> np.ndarray:
    """A hash of each element and the number of its repetition; ``new`` marks each first one."""
    index = np.arange(len(elements))
    layer = index - np.maximum.accumulate(np.where(new, index, 0))
    return mix(elements + mix(layer.astype(np.uint64)))


def _throw(seeds, rows, begin, reach, found, k) -> None:
    """Throw the darts with ranks from ``begin`` to ``reach``: one in each unit of rank."""
    number = begin[rows]
    limit = reach[rows]
    while len(seeds):
        dart = mix(seeds + (number.astype(np.uint64) + np.uint64(1)) * GOLD)
        rank = number.astype(np.uint64) << np.uint64(40) | dart >> np.uint64(24)
        near = rank < (limit * 2.0**40).astype(np.uint64)
        np.minimum.at(found, rows[near] * k + (dart[near] & np.uint64(k - 1)).astype(np.int64),
                      rank[near])
        number = number + 1
        more = number < limit
        if not more.all():
            seeds, rows, number, limit = seeds[more], rows[more], number[more], limit[more]


def order_hashes(words: np.ndarray, rows: np.ndarray, n: int) -> list[np.ndarray]:
    """Two hashes of the words of each of ``n`` texts in their order."""
    count = np.bincount(rows, minlength=n)
    place = np.arange(len(rows)) - np.repeat(np.cumsum(count) - count, count)
    order = mix(words + place.astype(np.uint64) * GOLD)
    sums = [np.zeros(n, dtype=np.uint64) for _ in range(2)]
    for total, values in zip(sums, (order, mix(order + GOLD))):
        np.add.at(total, rows, values)
    return sums


def document_signatures(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per document: two hashes of its words in order, its signature in bytes, its bands.

    Texts without words have hashes of all their characters and no bands; NULL texts have
    NULL hashes.
    """
    def sign(batches):
        for part, texts in text_slices(batches, size=2 << 20):
            n = len(texts)
            words, rows = word_hashes(texts)
            elements, owners = shingles(words, rows)
            signature = dart_signatures(elements, owners, n)
            sums = order_hashes(words, rows, n)
            empty = np.bincount(rows, minlength=n) == 0
            for row in np.flatnonzero(empty):
                whole = hashlib.blake2b(texts[row].encode("utf-8", "surrogatepass"), digest_size=16)
                for total, value in zip(sums, np.frombuffer(whole.digest(), dtype=np.uint64)):
                    total[row] = value
            absent = part.column("text").is_null().to_numpy(zero_copy_only=False)
            bands = np.zeros((n, COORDINATES // BAND_ROWS), dtype=np.uint64)
            for row in range(BAND_ROWS):
                bands = mix(bands * GOLD + signature[:, row::BAND_ROWS])
            bands += mix(np.arange(bands.shape[1], dtype=np.uint64))
            ends = np.append(0, np.cumsum(np.where(empty, 0, bands.shape[1]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                part.column(0), *(pa.array(x.view(np.int64), mask=absent) for x in sums),
                pa.array([row.tobytes() for row in (mix(signature) >> np.uint64(56)).astype(np.uint8)],
                         pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(bands[~empty].ravel().view(np.int64)))],
                names=["doc_id", "words1", "words2", "signature", "bands"])

    return (docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(sign, "doc_id long, words1 long, words2 long, signature binary, "
                              "bands array<long>"))


def document_shingles(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc, words1, shingles``: the ascending hashes of a text's shingles as 64-bit numbers.

    A repeated shingle has another hash each time, so common hashes count common weight.
    ``words1`` is that of ``document_signatures``.
    """
    def collect(batches):
        for part, texts in text_slices(batches, size=2 << 20):
            words, rows = word_hashes(texts)
            elements, owners = shingles(words, rows)
            order = np.lexsort((elements, owners))
            elements, owners = elements[order], owners[order]
            new = np.ones(len(owners), dtype=bool)
            new[1:] = (elements[1:] != elements[:-1]) | (owners[1:] != owners[:-1])
            elements = _layered(elements, new)
            elements = elements[np.lexsort((elements, owners))]
            ends = np.cumsum(np.bincount(owners, minlength=len(texts)))
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array(order_hashes(words, rows, len(texts))[0].view(np.int64)),
                pa.array([x.tobytes() for x in np.split(elements, ends[:-1])], pa.binary())],
                names=["doc", "words1", "shingles"])

    return (docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
            .mapInArrow(collect, "doc long, words1 long, shingles binary")
            .dropDuplicates(["doc", "words1"]))


def _agreement(similarity: float, errors: float) -> int:
    """How many signature bytes agree at a similarity, moved by some of its standard errors."""
    moved = similarity + errors * math.sqrt(similarity * (1 - similarity) / COORDINATES)
    moved += (1 - moved) / 256  # one in 256 bytes is equal by chance
    return math.ceil(moved * COORDINATES - 1e-9)


def _by_group(work):
    """Give ``work`` the rows of whole groups, from a partition sorted by group."""
    def run(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            groups = np.stack([table.column(c).to_numpy() for c in ("bucket", "cell")])
            if (groups[:, 0] == groups[:, -1]).all():
                held = table
                continue
            last = int(np.flatnonzero((groups != groups[:, -1:]).any(axis=0))[-1]) + 1
            yield from work(table.slice(0, last), groups[:, :last])
            held = table.slice(last).combine_chunks()
        if held is not None and held.num_rows:
            yield from work(held, np.stack([held.column(c).to_numpy() for c in ("bucket", "cell")]))

    return run


def _pairs(table, groups, own, least: int):
    """Pairs of rows of one group but different ``own`` with ``least`` equal bytes, and how many."""
    marks = np.frombuffer(b"".join(table.column("signature").to_pylist()), dtype=np.uint8)
    marks = marks.reshape(len(own), -1)
    at, step = np.arange(len(own) - 1), 1
    while len(at):
        at = at[at < len(own) - step]
        at = at[(groups[:, at] == groups[:, at + step]).all(axis=0)]
        for part in np.array_split(at, len(at) // 8192 + 1):
            part = part[own[part] != own[part + step]]
            equal = np.count_nonzero(marks[part] == marks[part + step], axis=1)
            near = equal >= least
            if near.any():
                yield part[near], part[near] + step, equal[near].astype(np.int16)
        step += 1


def _edges(a, b):
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _links(least: int, across: bool):
    """A forest of links between the rows of each group with ``least`` equal signature bytes.

    With ``across``, rows of the same component are not compared.
    """
    def forest(table, groups):
        docs = table.column("doc").to_numpy()
        own = table.column("component").to_numpy() if across else np.arange(len(docs))
        names, label = np.unique(docs, return_inverse=True)
        links = []
        for a, b, _ in _pairs(table, groups, own, least):
            links.append(np.stack([label[a], label[b]]))
            if len(links) > 64:
                links = [_star(np.concatenate(links, axis=1), len(names))]
        if links:
            a, b = _star(np.concatenate(links, axis=1), len(names))
            yield _edges(names[a], names[b])

    return _by_group(forest)


def _undecided(least: int):
    """``doc, bucket`` of rows that a row of another component in their group may be similar to."""
    def find(table, groups):
        seen = np.zeros(table.num_rows, dtype=bool)
        for a, b, _ in _pairs(table, groups, table.column("component").to_numpy(), least):
            seen[a] = seen[b] = True
        if seen.any():
            yield _edges(table.column("doc").to_numpy()[seen], groups[0][seen])

    return _by_group(find)


def _exact_links(similarity: float, least: int):
    """Links between components whose texts have shingles of ``similarity`` or more.

    The likeliest pairs come first, and a pair is left out once its components are joined.
    """
    def forest(table, groups):
        names, own = np.unique(table.column("component").to_numpy(), return_inverse=True)
        pairs = list(_pairs(table, groups, own, least))
        if not pairs:
            return
        a, b, equal = (np.concatenate(x) for x in zip(*pairs))
        order = np.argsort(-equal, kind="stable")
        a, b = a[order], b[order]
        sets = ShingleSets(table.column("shingles").to_pylist())
        links, size = [], 64
        while len(a):
            now = slice(0, max(1, int(np.searchsorted(np.cumsum(sets.sizes[a[:size]]), 1 << 21))))
            similar = sets.similarities(a[now], b[now]) >= similarity
            if similar.any():
                links.append(np.stack([own[a[now][similar]], own[b[now][similar]]]))
                nodes, least_of = _star(links[-1], len(names))
                root = np.arange(len(names))
                root[nodes] = least_of
                own = root[own]
            a, b = a[now.stop:], b[now.stop:]
            apart = own[a] != own[b]
            a, b = a[apart], b[apart]
            size = min(2 * size, 1 << 16)
        if links:
            a, b = _star(np.concatenate(links, axis=1), len(names))
            yield _edges(names[a], names[b])

    return _by_group(forest)


class ShingleSets:
    """Weighted sets from ``document_shingles``, for the similarities of many pairs at once."""

    def __init__(self, sets: list[bytes]):
        self.sizes = np.array([len(x) // 8 for x in sets], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        values, self.places = np.unique(np.frombuffer(b"".join(sets), dtype=np.uint64),
                                        return_inverse=True)
        self.span = len(values)
        # Rows ascend, and so do the elements of a row.
        self.keys = np.repeat(np.arange(len(sets)), self.sizes) * self.span + self.places

    def similarities(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The weighted Jaccard similarity of each pair of rows."""
        sizes = self.sizes[a]
        wanted = np.repeat(b, sizes) * self.span + self.places[ragged(self.starts[a], sizes)]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        pair = np.repeat(np.arange(len(a)), sizes)
        shared = np.bincount(pair[self.keys[at] == wanted], minlength=len(a))
        return shared / (sizes + self.sizes[b] - shared)


def _star(links: np.ndarray, n: int) -> np.ndarray:
    """Edges from every linked node to the least node of its component."""
    least = np.arange(n)
    a, b = links
    while True:
        low = np.minimum(least[a], least[b])
        if (least[a] == low).all() and (least[b] == low).all():
            break
        np.minimum.at(least, least[a], low)
        np.minimum.at(least, least[b], low)
        np.minimum.at(least, a, low)
        np.minimum.at(least, b, low)
        least = least[least]
    nodes = np.flatnonzero(least != np.arange(n))
    return np.stack([nodes, least[nodes]])


def _compare(rows: DataFrame, work) -> DataFrame:
    return (rows.repartition("bucket", "cell").sortWithinPartitions("bucket", "cell")
            .mapInArrow(work, "a long, b long"))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, text: str = "text",
                           key: str = "doc_id", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``doc_id, class_id, copies``: each document's class of near copies, named by its least id.

    Two texts are linked when the weighted Jaccard similarity of their five-word shingles
    is ``similarity`` or more.  Signatures decide where their estimate is far from that
    value; near it the shingles themselves are compared.  Classes are connected components.  ``copies`` is the number of documents with the same words in
    the same order.  Only one document for each such word sequence is compared.
    Documents without words are in one class if their texts are equal; one with a NULL text
    is a class of its own.  Rows with a NULL key are left out.

    Texts that share a band of eight coordinates are compared in groups of at most
    ``block_rows``.  A larger bucket is dealt over several groups; afterwards only texts
    of it that are still in different components are compared across groups, so a very
    large set of near copies, which is one component by then, takes no further work.
    """
    spark = docs.sparkSession
    path = run_folder(spark, "signatures")
    document_signatures(docs.where(F.col(key).isNotNull()), text, key).write.parquet(path)
    signed = spark.read.parquet(path)
    words = signed.where("words1 is not null").groupBy("words1", "words2").agg(
        F.min("doc_id").alias("doc"), F.count("*").alias("copies"),
        F.min_by(F.struct("signature", "bands"), "doc_id").alias("of"))
    path = run_folder(spark, "texts")
    words.select("words1", "words2", "doc", "copies", "of.*").write.parquet(path)
    texts = spark.read.parquet(path)
    entries = texts.select("doc", "words1", F.explode("bands").alias("bucket"))
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    path = run_folder(spark, "buckets")
    groups = F.ceil(F.col("size") / block_rows)
    (entries.join(sizes, "bucket")
     .select("doc", "words1", "bucket", groups.cast("int").alias("groups"),
             F.pmod(F.xxhash64("doc", "bucket"), groups).cast("int").alias("cell"))
     .join(texts.select("doc", "words1", "signature"), ["doc", "words1"]).write.parquet(path))
    buckets = spark.read.parquet(path)
    path = run_folder(spark, "links")
    alike = _agreement(similarity, DOUBT)
    _compare(buckets.drop("groups"), _links(alike, across=False)).write.parquet(path)
    links = spark.read.parquet(path)
    components = connected_components(links)
    wide = buckets.where("groups > 1")
    if wide.limit(1).count():
        links = links.union(_across(wide, components, alike))
        components = connected_components(links)
    least = _agreement(similarity, -DOUBT)
    rest = _apart(buckets, components)
    close = _grid(rest, _undecided(least)).distinct().checkpoint()
    if close.limit(1).count():
        wanted = close.select(F.col("a").alias(key)).distinct()
        own = document_shingles(docs.join(wanted, key, "left_semi"), text, key)
        rest = (rest.join(close.toDF("doc", "bucket"), ["doc", "bucket"], "left_semi")
                .join(own, ["doc", "words1"]))
        links = links.union(_grid(rest, _exact_links(similarity, least)).checkpoint())
        components = connected_components(links)
    classes = texts.select("words1", "words2", "doc", "copies").join(
        components.withColumnRenamed("node", "doc"), "doc", "left").select(
        "words1", "words2", "copies", F.coalesce("component", "doc").alias("class_id"))
    return (signed.where("words1 is not null").join(classes, ["words1", "words2"])
            .select("doc_id", "class_id", "copies")
            .union(signed.where("words1 is null")
                   .select("doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("long"))))


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components.withColumnRenamed("node", "doc"), "doc", "left").withColumn(
        "component", F.coalesce("component", "doc"))


def _apart(rows: DataFrame, components: DataFrame) -> DataFrame:
    """The rows, with their components, of the buckets that hold several components."""
    known = _with_components(rows, components)
    mixed = known.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return known.join(mixed.select("bucket"), "bucket")


def _across(wide: DataFrame, components: DataFrame, least: int) -> DataFrame:
    """Links between the groups of large buckets, where those hold several components."""
    known = _with_components(wide, components)
    # First one text of each component in each bucket; that joins most of them.
    heads = known.groupBy("bucket", "component").agg(
        F.min_by(F.struct("doc", "signature", "cell", "groups"), "doc").alias("of"))
    work = _links(least, across=True)
    first = _grid(heads.select("bucket", "component", "of.*"), work).checkpoint()
    merged = connected_components(
        first.union(components.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    return first.union(_grid(_apart(wide, merged), work).checkpoint())


def _grid(rows: DataFrame, work) -> DataFrame:
    """Compare texts of different components over all pairs of groups of their bucket."""
    other = F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("other")
    cell = F.least("cell", "other") * F.col("groups") + F.greatest("cell", "other")
    return _compare(rows.select("*", other).withColumn("cell", cell.cast("int"))
                    .drop("groups", "other", "words1"), work)


def without_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, text: str = "text",
                            key: str = "doc_id") -> DataFrame:
    """One document of each class of near copies, with all columns: that with the least key.

    Of rows with equal keys one stays; rows with a NULL key all stay.
    """
    classes = near_duplicate_classes(docs, similarity, text, key)
    first = classes.where("doc_id = class_id").select(F.col("doc_id").alias(key))
    return docs.join(first, key, "left_semi").dropDuplicates([key]).select(docs.columns).union(
        docs.where(F.col(key).isNull()))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The classes of near copies in the ``documents`` table."""
    return near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet"))
