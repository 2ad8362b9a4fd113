"""Near-duplicate documents by DartMinHash signatures over weighted word shingles.

A document is the multiset of its runs of five words, each weighted by how
often it occurs. Darts, thrown by a hash and so the same for all documents,
land on every unit of weight at random ranks. Each dart names a coordinate of
the signature, which keeps the dart of lowest rank. Two signatures agree in a
coordinate with a probability equal to the weighted Jaccard similarity.
Documents throw darts only up to a rank that fills the signature, which takes
time in proportion to weight plus signature length, not to their product.

Documents with equal words are collapsed first. The others meet in bands of
the signature. Those that repeat shingles have a second signature, in which
every shingle has weight one, and meet in its bands too: a line repeated many
times does not part a document from its copies. Within a band, each is compared with two hubs, and with two more
among those that also agree in the next band, so that a common passage does not
lead to all pairs. The second hubs follow when the first ones have formed classes:
members of one class need no further comparison. The texts of likely pairs are
compared exactly: those with at least 0.8 of their distinct shingles in common
are linked. Linked documents form a class.

Documents of fewer than five words are one shingle; null texts and texts
without words are equal to each other. Every input row gives one output row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from hirestar.llm.components import components
from hirestar.llm.stored import free_memory, sliced, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 26
ROWS_PER_BAND = 5
COORDINATES = BANDS * ROWS_PER_BAND
# Expected darts per document. A coordinate stays empty once in 150 documents.
_DARTS = COORDINATES * (math.log(COORDINATES) + 5)
_SLICE_WORDS = 1 << 19
# Members of a single coordinate that few share are compared with a second hub.
_FEW = 32
# Pairs whose estimate is so far below the limit are not compared: four standard errors.
_MARGIN = 0.14

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs(words: list[bytes]) -> np.ndarray:
    """A number for each run of SHINGLE_WORDS words."""
    codes = np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words))
    n = max(len(codes) - SHINGLE_WORDS + 1, 1)
    out = np.zeros(n, np.uint64)
    for k in range(min(SHINGLE_WORDS, len(codes))):
        out = _mix(out * _ODD + codes[k : k + n])
    return out


def shingles(words: list[bytes]) -> np.ndarray:
    """A number for each unit of weight: equal shingles differ by their occurrence."""
    own = np.sort(runs(words))
    first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
    nth = np.arange(len(own)) - np.repeat(first, np.diff(np.append(first, len(own))))
    return _mix(own + nth.astype(np.uint64) * _ODD)


def distinct_shingles(words: list[bytes]) -> np.ndarray:
    """The first unit of weight of each shingle."""
    return _mix(np.unique(runs(words)))


def signatures(weights: list[np.ndarray]) -> np.ndarray:
    """One row of COORDINATES numbers per document."""
    sizes = np.array([len(w) for w in weights])
    owner = np.repeat(np.arange(len(weights)), sizes)
    unit = np.concatenate(weights)
    last = (_DARTS / sizes)[owner]
    rank = np.zeros(len(unit))
    lowest = np.full(len(weights) * COORDINATES, _EMPTY)
    while len(unit):
        unit = _mix(unit + _ODD)
        # Ranks of the darts on one unit are an exponential distance apart.
        rank = rank - np.log(((unit >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53))
        on = rank < last
        unit, rank, owner, last = unit[on], rank[on], owner[on], last[on]
        dart = _mix(unit ^ _ODD)
        slot = owner * COORDINATES + (dart % np.uint64(COORDINATES)).astype(np.int64)
        value = rank.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | dart >> np.uint64(32)
        np.minimum.at(lowest, slot, value)
    return lowest.reshape(len(weights), COORDINATES)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The exact-copy digest, the bands of one or two signatures, and a short signature of the distinct shingles."""

    def banded(full: np.ndarray) -> np.ndarray:
        band = np.zeros((len(full), BANDS), np.uint64)
        for k in range(ROWS_PER_BAND):
            band = _mix(band * _ODD + full[:, k::ROWS_PER_BAND])
        return band.view(np.int64)

    def sketched(
        ids: list, keys: list, digests: list[bytes], weights: list[np.ndarray], singles: list[np.ndarray]
    ) -> pa.RecordBatch:
        full = signatures(weights)
        bands = [[own] for own in banded(full)]
        repeating = [i for i, (w, s) in enumerate(zip(weights, singles, strict=True)) if len(s) < len(w)]
        if repeating:
            full[repeating] = signatures([singles[i] for i in repeating])
            for i, own in zip(repeating, banded(full[repeating]), strict=True):
                bands[i].append(own)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(ids),
                pa.array(keys),
                pa.array(digests, pa.binary()),
                pa.array(bands, pa.list_(pa.list_(pa.int64()))),
                pa.array([row.tobytes() for row in (full & np.uint64(0xFF)).astype(np.uint8)], pa.binary()),
            ],
            names=["doc_id", "text_key", "digest", "bands", "signature"],
        )

    for batch in sliced(batches, 2048):
        ids, keys, digests, weights, singles, total = [], [], [], [], [], 0
        for doc_id, key, text in zip(batch["doc_id"], batch["text_key"], batch["text"].to_pylist(), strict=True):
            words = text.lower().encode().split()
            ids.append(doc_id)
            keys.append(key)
            digests.append(xxhash.xxh128_digest(b" ".join(words)))
            weights.append(shingles(words))
            singles.append(distinct_shingles(words))
            total += len(words)
            if total >= _SLICE_WORDS:
                yield sketched(ids, keys, digests, weights, singles)
                ids, keys, digests, weights, singles, total = [], [], [], [], [], 0
        if ids:
            yield sketched(ids, keys, digests, weights, singles)
    free_memory()


@F.pandas_udf(DoubleType())
def _estimate(a: pd.Series, b: pd.Series) -> pd.Series:
    """Similarity from the share of equal coordinates, corrected for short numbers that are equal by chance."""
    left, right = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, COORDINATES) for x in (a, b))
    equal = (left == right).mean(axis=1)
    return pd.Series((equal - 1 / 256) / (1 - 1 / 256))


@F.pandas_udf(DoubleType())
def jaccard(a: pd.Series, b: pd.Series) -> pd.Series:
    """The share of distinct shingles that two texts have in common."""

    def similarity(left: str, right: str) -> float:
        x, y = (np.unique(runs(t.lower().encode().split())) for t in (left, right))
        both = len(np.intersect1d(x, y, assume_unique=True))
        return both / (len(x) + len(y) - both)

    return pd.Series([similarity(x, y) for x, y in zip(a, b, strict=True)], dtype="float64")


def _coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, root, key): one key for each coordinate of two signatures over distinct shingles."""
    places = np.arange(2 * COORDINATES, dtype=np.uint64) * _ODD
    for batch in sliced(batches, 64):
        own = [distinct_shingles(text.lower().encode().split()) for text in batch["text"].to_pylist()]
        both = np.hstack([signatures(own), signatures([_mix(units ^ _ODD) for units in own])])
        row, place = np.nonzero(both != _EMPTY)
        yield pa.RecordBatch.from_arrays(
            [
                batch["row"].take(pa.array(row)),
                batch["root"].take(pa.array(row)),
                pa.array(_mix(both[row, place] + places[place]).view(np.int64)),
            ],
            names=["row", "root", "key"],
        )


def _shared(members: DataFrame) -> DataFrame:
    """The members of keys that several rows have, with their number ``n``."""
    # Stored, so that Spark can split a key with very many members in the join.
    shared = stored(members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shared_keys")
    return stored(members.join(shared, "key"), "band_members")


def band_members(sketches: DataFrame) -> DataFrame:
    """(key, row, n) for every band, and every two successive bands, that a row shares with others."""

    def keys(bands: Column) -> Column:
        single = [F.xxhash64(F.lit(i), bands[i]) for i in range(BANDS)]
        return F.array(*single, *(F.xxhash64(F.lit(BANDS + i), bands[i], bands[i + 1]) for i in range(BANDS - 1)))

    return _shared(sketches.select("row", F.explode(F.array_distinct(F.flatten(F.transform("bands", keys)))).alias("key")))


def _with_hubs(members: DataFrame, few: int | None = None) -> DataFrame:
    """``members`` beside each hub of their key; the second hub only where at most ``few`` rows share the key."""
    # The text that others were copied from meets more rows than any of its copies.
    met = members.groupBy("row").agg(F.sum("n").alias("met"))
    mixed = F.col("row").bitwiseXOR(F.col("key"))  # gives every key a choice of its own
    second = F.min(mixed).bitwiseXOR(F.col("key"))
    if few is not None:
        second = F.when(F.max("n") <= few, second)
    hubs = (
        members.join(met, "row")
        .groupBy("key")
        .agg(F.max_by("row", F.struct("met", "row")).alias("centre"), second.alias("second"))
        .select("key", F.posexplode(F.array_compact(F.array("centre", "second"))).alias("nth", "hub"))
    )
    return members.join(stored(hubs, "hubs"), "key").where("row <> hub")


def _pairs(met: DataFrame) -> DataFrame:
    return met.select(F.greatest("row", "hub").alias("a"), F.least("row", "hub").alias("b")).distinct()


def _apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The ``pairs`` that no class of ``roots`` (row, root) holds both rows of."""
    return (
        pairs.join(roots.select(F.col("row").alias("a"), F.col("root").alias("left")), "a", "left")
        .join(roots.select(F.col("row").alias("b"), F.col("root").alias("right")), "b", "left")
        .where(F.coalesce("left", "a") != F.coalesce("right", "b"))
        .select("a", "b")
    )


def crowded(members: DataFrame, roots: DataFrame) -> DataFrame:
    """(row, root) of rows in a band that has more members than its hubs cover and more than one class."""
    known = members.where("n > 3").join(roots, "row", "left").select("key", "row", F.coalesce("root", "row").alias("root"))
    keys = known.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return known.join(stored(keys.select("key"), "crowded_keys"), "key").select("row", "root").distinct()


def crowd_candidates(crowd: DataFrame) -> DataFrame:
    """(a, b) pairs of different classes that share a coordinate, one of them being a hub of it; ``crowd``: row, root, text."""
    members = _shared(crowd.mapInArrow(_coordinates, "row bigint, root bigint, key bigint"))
    roots = crowd.select(F.col("row").alias("hub"), F.col("root").alias("hub_root"))
    return _pairs(_with_hubs(members, _FEW).join(roots, "hub").where("root <> hub_root"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, text_key, ``class_id`` and ``first``.

    ``class_id`` is the smallest id of the class. ``first`` marks one row of
    each class. ``text_key`` is a hash of the text; with the id it finds the
    row again in ``docs``.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    sketches = stored(
        texts.mapInArrow(
            _sketch,
            f"doc_id {dict(docs.dtypes)['doc_id']}, text_key bigint, digest binary, bands array<array<bigint>>, signature binary",
        ).withColumn("row", F.monotonically_increasing_id()),
        "sketches",
    )
    distinct = stored(sketches.dropDuplicates(["digest"]).drop("digest"), "distinct_sketches")
    short = distinct.select("row", "signature")

    def with_text(rows: DataFrame, job: str) -> DataFrame:
        wanted = rows.join(distinct, "row").select(*rows.columns, F.col("doc_id").alias("id"), F.col("text_key").alias("wanted"))
        found = texts.join(wanted, (texts["text_key"] == wanted["wanted"]) & texts["doc_id"].eqNullSafe(wanted["id"]))
        return stored(found.select(*rows.columns, "text").dropDuplicates(["row"]), job)

    def linked(pairs: DataFrame) -> DataFrame:
        likely = stored(
            pairs.join(short.withColumnsRenamed({"row": "a", "signature": "left"}), "a")
            .join(short.withColumnsRenamed({"row": "b", "signature": "right"}), "b")
            .where(_estimate("left", "right") >= SIMILARITY - _MARGIN)
            .select("a", "b"),
            "likely_pairs",
        )
        found = with_text(likely.select(F.explode(F.array("a", "b")).alias("row")).distinct(), "compared_texts")
        return (
            likely.join(found.withColumnsRenamed({"row": "a", "text": "left"}), "a")
            .join(found.withColumnsRenamed({"row": "b", "text": "right"}), "b")
            .where(jaccard("left", "right") >= SIMILARITY)
            .select("a", "b")
        )

    def classes_of(links: DataFrame) -> DataFrame:
        return stored(components(links).withColumnRenamed("node", "row"), "classes")

    def joined_by(roots: DataFrame, links: DataFrame) -> DataFrame:
        return classes_of(roots.selectExpr("row as a", "root as b").unionByName(links))

    members = band_members(distinct)
    met = _with_hubs(members)
    roots = classes_of(linked(_pairs(met.where("nth = 0"))))
    roots = joined_by(roots, linked(_apart(_pairs(met.where("nth = 1")), roots)))
    crowd = with_text(crowded(members, roots), "crowd")
    roots = joined_by(roots, linked(crowd_candidates(crowd)))
    classes = distinct.select("row").join(roots, "row", "left").select("row", F.coalesce("root", "row").alias("root"))
    # Every row finds its class through the one row kept of its exact copies.
    copies = sketches.select("doc_id", "text_key", "row", "digest")
    kept = copies.join(classes, "row").select("digest", "root")
    classed = stored(copies.join(kept, "digest").select("doc_id", "text_key", "row", "root"), "members")
    heads = stored(classed.groupBy("root").agg(F.min(F.struct("doc_id", "row")).alias("head")), "class_heads")
    return classed.join(heads, "root").select(
        "doc_id", "text_key", F.col("head.doc_id").alias("class_id"), (F.col("row") == F.col("head.row")).alias("first")
    )
