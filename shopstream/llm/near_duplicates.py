"""Near-duplicate texts by weighted MinHash, verified by weighted or plain Jaccard similarity.

Texts are compared as sets of five-word shingles weighted by TF-IDF.  Shingles of a large
group of copies weigh little, so the plain similarity counts as well:

1. One pass counts in how many texts each shingle occurs.  The counts go to a table
   of fixed size, since only shingles in over one text of twenty get a lower weight,
   and for those the error of a shared counter stays small at any number of texts.
2. Improved consistent weighted sampling draws ``BANDS * ROWS`` samples of each text.
   Texts that agree in a whole band are candidates.
3. Every candidate is compared with the most central text of each bucket, so a large
   group of copies costs one comparison per member.  Links become classes.
4. Buckets that still hold several classes are compared exhaustively across classes,
   in blocks of bounded size that never leave their task.

Only candidates' texts are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.components import connected_components
from shopstream.llm.storage import stored
from shopstream.llm.text_arrays import mix, shingles, slices

WIDTH = 5
SIMILARITY = 0.8
BANDS, ROWS = 9, 3
COUNTERS, COUNTER_BLOCK = 1 << 18, 1 << 12
COMMON_SHARE = 0.05
BLOCK_CHARS = 1_000_000

_GRID = (np.arange(1 << 16) + 0.5) / (1 << 16)


def _gamma_quantiles() -> np.ndarray:
    """Quantiles of the Gamma(2, 1) distribution on a grid of 2^16 probabilities."""
    low, high = np.zeros(len(_GRID)), np.full(len(_GRID), 50.0)
    for _ in range(60):
        x = (low + high) / 2
        below = 1 - np.exp(-x) * (1 + x) < _GRID
        low, high = np.where(below, x, low), np.where(below, high, x)
    return low.astype(np.float32)


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for part in slices(batch, "text"):
            counts += np.bincount((shingles(part.column(0), WIDTH)[1] % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
    if counts.any():
        blocks = counts.reshape(-1, COUNTER_BLOCK)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array([x.astype("<i8").tobytes() for x in blocks], pa.binary())], ["block", "counts"])


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            total[block] = total.get(block, 0) + np.frombuffer(counts, "<i8")
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([x.astype("<i8").tobytes() for x in total.values()], pa.binary())], ["block", "counts"])


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency by shingle hash modulo ``COUNTERS``, over all texts: 1 for a
    shingle of every text, rising to a limit at a share of ``COMMON_SHARE``."""
    texts = docs.where(F.col("text").isNotNull()).count()
    parts = docs.select("text").mapInArrow(_count_shingles, "block int, counts binary")
    counts = np.zeros((COUNTERS // COUNTER_BLOCK, COUNTER_BLOCK), np.int64)
    for block, found in parts.repartition("block").mapInArrow(_add_counts, "block int, counts binary").collect():
        counts[block] = np.frombuffer(found, "<i8")
    common = np.maximum(counts.ravel(), max(1.0, COMMON_SHARE * texts))
    return (1 + np.log((1 + max(texts, 1)) / (1 + np.minimum(common, max(texts, 1))))).astype(np.float32)


def _samples(row: np.ndarray, hashes: np.ndarray, weights: np.ndarray, rows: int, gamma: np.ndarray) -> np.ndarray:
    """Band keys of ``rows`` texts: one column of 64-bit keys per band; all rows have shingles."""
    logs = np.log(weights)
    first = np.searchsorted(row, np.arange(rows))
    keys = np.zeros((rows, BANDS), np.uint64)
    where = np.arange(len(hashes), dtype=np.uint64)
    low = np.uint64(0xFFFF)
    shift = [np.uint64(16 * i) for i in range(4)]
    scale = np.float32(1 / (1 << 16))
    for k in range(BANDS * ROWS):
        bits = mix(hashes + np.uint64((k + 1) * 0xD6E8FEB86659FD93 % 2**64))
        r = gamma[(bits & low).astype(np.int64)]
        beta = ((bits >> shift[1]) & low).astype(np.float32) * scale
        c = -np.log(((((bits >> shift[2]) & low).astype(np.float32) + np.float32(0.5)) * scale) * (((bits >> shift[3]).astype(np.float32) + np.float32(0.5)) * scale))
        t = np.floor(logs / r + beta)
        a = c * np.exp(-r * (t - beta + np.float32(1)))
        # Positive floats sort like their bits, so one minimum finds the least value's place.
        best = np.minimum.reduceat((a.view(np.uint32).astype(np.uint64) << np.uint64(32)) | where, first) & np.uint64(0xFFFFFFFF)
        best = best.astype(np.int64)
        sample = mix(hashes[best] ^ (t[best].astype(np.int64).astype(np.uint64) << np.uint64(48)))
        keys[:, k // ROWS] = mix(keys[:, k // ROWS] + sample + np.uint64(k + 1))
    return keys


def _sketch(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """``doc_id``, ``text_key`` and the band keys ``b0``, ``b1``, ... of every text with words."""
    shared = docs.sparkSession.sparkContext.broadcast(idf)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gamma = _gamma_quantiles()
        for batch in batches:
            for part in slices(batch, "text", 1 << 19):
                row, hashes, counts = shingles(part.column(2), WIDTH)
                full, row = np.unique(row, return_inverse=True)
                if len(full):
                    weights = counts.astype(np.float32) * shared.value[(hashes % np.uint64(COUNTERS)).astype(np.int64)]
                    keys = _samples(row, hashes, weights, len(full), gamma).view(np.int64)
                    kept = part.take(pa.array(full))
                    yield pa.RecordBatch.from_arrays([kept.column(0), kept.column(1), *(pa.array(keys[:, i]) for i in range(BANDS))], ["doc_id", "text_key", *(f"b{i}" for i in range(BANDS))])

    return docs.select("doc_id", F.md5("text").alias("text_key"), "text").mapInArrow(
        run, "doc_id long, text_key string, " + ", ".join(f"b{i} long" for i in range(BANDS)))


def _weighted(column: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row, hashes, counts = shingles(column, WIDTH)
    return row, hashes, counts * idf[(hashes % np.uint64(COUNTERS)).astype(np.int64)].astype(np.float64)


def similarity(left: pa.Array, right: pa.Array, idf: np.ndarray) -> np.ndarray:
    """The greater of the weighted and the plain Jaccard similarity, for each row's pair of texts."""
    rows = len(left)
    (i, a, u), (j, b, v) = _weighted(left, idf), _weighted(right, idf)
    x, y = (i.astype(np.uint64) << np.uint64(48)) | a, (j.astype(np.uint64) << np.uint64(48)) | b
    at = np.minimum(np.searchsorted(y, x), max(len(y) - 1, 0))
    both = y[at] == x if len(y) else np.zeros(len(x), bool)
    least = np.bincount(i[both], np.minimum(u[both], v[at[both]]), rows)
    total = np.bincount(i, u, rows) + np.bincount(j, v, rows)
    common = np.bincount(i[both], minlength=rows)
    either = np.bincount(i, minlength=rows) + np.bincount(j, minlength=rows) - common
    return np.maximum(least / np.maximum(total - least, 1e-300), common / np.maximum(either, 1))


def _star_links(pairs: DataFrame, texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts are similar enough."""
    shared = pairs.sparkSession.sparkContext.broadcast(idf)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "left"):
                similar = similarity(part.column(2), part.column(3), shared.value) >= SIMILARITY
                yield part.select(["a", "b"]).filter(pa.array(similar))

    both = pairs.join(texts.select(F.col("text_key").alias("a"), F.col("text").alias("left")), "a").join(
        texts.select(F.col("text_key").alias("b"), F.col("text").alias("right")), "b")
    return both.select("a", "b", "left", "right").mapInArrow(run, "a string, b string")


def _across_classes(members: list[dict], others: list[dict], idf: np.ndarray) -> Iterator[tuple[str, str]]:
    """Pairs of different classes with similar texts, of one block or between two blocks."""
    same = others is members
    every = members if same else members + others
    row, hashes, weights = _weighted(pa.array([x["text"] for x in every], pa.large_string()), idf)
    _, code = np.unique(hashes, return_inverse=True)
    bounds = np.searchsorted(row, np.arange(len(every) + 1))
    totals, sizes = np.bincount(row, weights, len(every)), np.diff(bounds)
    classes = np.unique([x["root"] for x in every], return_inverse=True)[1]
    own = np.zeros(code.max(initial=0) + 1)
    for i in range(len(members)):
        rest = i + 1 if same else len(members)
        mine = slice(bounds[i], bounds[i + 1])
        own[code[mine]] = weights[mine]
        later = slice(bounds[rest], bounds[-1])
        theirs = own[code[later]]
        least = np.bincount(row[later] - rest, np.minimum(theirs, weights[later]), len(every) - rest)
        common = np.bincount(row[later][theirs > 0] - rest, minlength=len(every) - rest)
        own[code[mine]] = 0
        similar = (least >= SIMILARITY * (totals[i] + totals[rest:] - least)) | (common >= SIMILARITY * (sizes[i] + sizes[rest:] - common))
        for j in np.flatnonzero(similar & (classes[rest:] != classes[i])):
            yield every[i]["root"], every[rest + j]["root"]


def _rest_links(buckets: DataFrame, classes: DataFrame, texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """Pairs of different classes that share a bucket and have similar texts in it, by their roots."""
    shared = buckets.sparkSession.sparkContext.broadcast(idf)
    rooted = stored(buckets.join(classes, buckets["text_key"] == classes["node"], "left").select(
        "key", "text_key", F.coalesce("root", "text_key").alias("root"), "chars"))
    open_buckets = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.sum("chars").alias("chars")).where(
        "low < high").select("key", F.ceil(F.col("chars") / BLOCK_CHARS).cast("int").alias("blocks"))
    held = rooted.select("key", "text_key", "root").join(open_buckets, "key").join(texts, "text_key")
    block = F.pmod(F.xxhash64("text_key"), F.greatest("blocks", F.lit(1))).cast("int")
    packed = held.groupBy("key", block.alias("block")).agg(F.collect_list(F.struct("text_key", "root", "text")).alias("members"))
    packed = stored(packed)
    alone = packed.select("members", F.lit(None).cast(packed.schema["members"].dataType).alias("others"))
    many = packed.join(open_buckets.where("blocks > 1").select("key"), "key", "left_semi")
    pairs = many.alias("x").join(many.alias("y"), F.expr("x.key = y.key and x.block < y.block")).select(
        F.col("x.members").alias("members"), F.col("y.members").alias("others"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for members, others in zip(frame["members"], frame["others"], strict=True):
                members = [x if isinstance(x, dict) else x.asDict() for x in members]
                others = members if others is None else [x if isinstance(x, dict) else x.asDict() for x in others]
                found += _across_classes(members, others, shared.value)
            yield pd.DataFrame(found, columns=["a", "b"], dtype="object")

    return alone.union(pairs).mapInPandas(run, "a string, b string")


def _classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and class (``root``) of every row whose text has words."""
    idf = shingle_weights(docs)
    bands = [f"b{i}" for i in range(BANDS)]
    rows = stored(_sketch(docs, idf))
    distinct = rows.groupBy("text_key").agg(*(F.min(b).alias(b) for b in bands))
    bucketed = distinct.select("text_key", F.explode(F.array(*(F.xxhash64(F.lit(i), b) for i, b in enumerate(bands)))).alias("key"))
    shared = bucketed.groupBy("key").agg(F.count("*").alias("texts")).where("texts > 1")
    buckets = stored(bucketed.join(shared, "key"))

    central = buckets.groupBy("text_key").agg(F.sum("texts").alias("rank"))
    texts = stored(docs.select(F.md5("text").alias("text_key"), "text").join(central, "text_key").groupBy("text_key").agg(F.first("text").alias("text"), F.first("rank").alias("rank")))
    ranked = stored(buckets.select("key", "text_key").join(texts.select("text_key", "rank", F.length("text").alias("chars")), "text_key"))
    centres = ranked.groupBy("key").agg(F.max(F.struct("rank", "text_key"))["text_key"].alias("centre"))
    pairs = ranked.join(centres, "key").where("text_key <> centre").select(F.col("text_key").alias("a"), F.col("centre").alias("b")).distinct()
    texts = texts.select("text_key", "text")
    classes = connected_components(_star_links(pairs, texts, idf))
    merged = connected_components(_rest_links(ranked, classes, texts, idf)).select(F.col("node").alias("part"), F.col("root").alias("whole"))

    rooted = rows.select("doc_id", "text_key").join(classes, F.col("text_key") == F.col("node"), "left").select(
        "doc_id", "text_key", F.coalesce("root", "text_key").alias("root"))
    return rooted.join(merged, F.col("root") == F.col("part"), "left").select("doc_id", "text_key", F.coalesce("whole", "root").alias("root"))


def _blank(text: Column) -> Column:
    return text.isNull() | ~text.rlike(r"[^\x20\x09-\x0D]")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The class of near copies that each document belongs to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: ``doc_id``, ``class_id`` (least ``doc_id`` of the class), ``class_size``
    (documents in it) and ``kept``, true for one document of each class.

    Two texts are linked if the Jaccard similarity of their five-word shingles, weighted or
    plain, is ``SIMILARITY`` or more, and classes are the connected groups.  Texts of one to
    four words are one shingle.  A null text, or one without words, is a class of its
    own.  Rows with a null ``doc_id`` get the class of their text; if all of a class
    have none, ``class_id`` is null.  Rows that repeat a ``doc_id`` and text all stay
    in their class, and one row of them is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    words = _classes(docs)
    sizes = words.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    per_id = words.groupBy("root", "doc_id").agg(F.count("*").alias("copies")).join(sizes, "root")
    copy = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    grouped = per_id.select("doc_id", "class_id", "class_size", copy.alias("copy")).select(
        "doc_id", "class_id", "class_size", (F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("copy") == 1)).alias("kept"))
    blank = docs.where(_blank(F.col("text"))).select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("class_size"), F.lit(True).alias("kept"))
    return grouped.union(blank)


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with its own columns and one row of each class of near copies.

    It is a row of the least ``doc_id``; one without id stays only if all of its class have
    none.  Rows are told apart by id and text, so repeated and null ids are no obstacle.
    """
    doc_id = F.col("doc_id").cast("long")
    row = lambda key: F.concat_ws(":", doc_id.cast("string"), key)
    least = F.min(F.struct(doc_id.isNull().alias("no_id"), "doc_id", "text_key"))
    chosen = _classes(docs.select(doc_id.alias("doc_id"), "text")).groupBy("root").agg(least.alias("least")).select("least.*").select(row(F.col("text_key")).alias("__row"))
    one = docs.where(~_blank(F.col("text"))).withColumn("__row", row(F.md5("text"))).join(chosen, "__row", "left_semi").dropDuplicates(["__row"])
    return one.select(*docs.columns).union(docs.where(_blank(F.col("text"))))
