"""Draws the documents that resemble a target corpus, by importance resampling.

Texts are normalised to words as for benchmark passages. The features of a text
are its runs of one to three consecutive words, each hashed into one of 10,000
buckets. A bucket's gain is the logarithm of how much more frequent it is in
the target than in the corpus; a document's weight is the sum of the gains of
its features, looked up in an array. Gumbel noise from the document's id turns
the highest scores into a draw without replacement in proportion to the weights.

The draw is ranked by parallel sorting by regular sampling. Each task sorts its
own run and gives samples at regular distances; these samples yield the
splitters, rows go to the segment between their splitters, each segment is
sorted on its own, and the sizes of the segments before it give exact ranks.
Segments that lie wholly behind the draw are counted but never exchanged.

Null texts have no words, weight 0 and are never drawn. Rows may repeat: each is
a document of its own. Null ids count as the text ``null`` in the noise and come
after equal scores. An empty target or corpus gives every bucket its prior.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirestar.llm.decontaminate import words
from hirestar.llm.stored import sliced, stored

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 5
SEED = 42
# So many runs are sorted at most, and at most about its square of samples reaches the driver.
MAX_RUNS = 1024
_PART_BYTES = 1 << 20
_SEPARATOR = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")


def _parts(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in lists of bounded size."""
    start = 0
    while start < len(text):
        cut = _SEPARATOR.search(text, start + _PART_BYTES)
        end = cut.start() if cut else len(text)
        if own := words(text[start:end]):
            yield own
        start = end


def _extended(spaced: list[bytes], before: list[int]) -> list[int]:
    """Checksums of runs that a word prolongs; ``before`` holds those of the runs that end just before the last words."""
    return list(map(crc32, spaced[len(spaced) - len(before) :], before))


def features(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words and buckets of the features that end at them, for each part of a text."""
    last_one: list[int] = []
    last_two: list[int] = []
    for own in _parts(text):
        spaced = [b" " + w for w in own]
        one = list(map(crc32, own))
        two = _extended(spaced, last_one + one[:-1])
        three = _extended(spaced, last_two + two[:-1])
        yield len(own), np.array(one + two + three, np.int64) % BUCKETS
        last_one, last_two = one[-1:], two[-1:]


def _texts(docs: DataFrame, *columns: str) -> DataFrame:
    text = F.coalesce(docs["text"], F.lit("")).cast("binary")
    return docs.select(*(docs[c] for c in columns), text.alias("text"))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each bucket occurs in the texts of a task."""
    total = np.zeros(BUCKETS, np.int64)
    for batch in sliced(batches):
        for text in batch["text"].to_pylist():
            for _, buckets in features(text):
                total += np.bincount(buckets, minlength=BUCKETS)
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"bucket": found, "n": total[found]})


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """Occurrences of each bucket in all texts."""
    counted = _texts(docs).mapInArrow(_count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS, np.int64)
    for row in counted.collect():
        total[row["bucket"]] = row["n"]
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in the corpus."""
    s, t = corpus.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight of each document."""

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            sums = np.zeros((3, batch.num_rows), np.int64)
            for i, text in enumerate(batch["text"].to_pylist()):
                for n, buckets in features(text):
                    sums[:, i] += (n, len(buckets), gain[buckets].sum())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, sums)], names=["doc_id", "n_words", "n_features", "weight"]
            )

    rows = _texts(docs, "doc_id")
    sums = StructType.fromDDL("n_words bigint, n_features bigint, weight bigint")
    return rows.mapInArrow(weighed, StructType([rows.schema["doc_id"], *sums]))


def noise() -> F.Column:
    """Thousandths of Gumbel noise, fixed by ``doc_id``."""
    name = F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def _segment(splitters: list[tuple[int, int]]):
    """How many splitters stand before a row, by falling score and rising id."""
    scores, ids = np.array(splitters, np.int64).reshape(-1, 2).T

    @F.pandas_udf("int")
    def segment(score: pd.Series, tie: pd.Series) -> pd.Series:
        # Equal rows stand before an equal splitter, so they share a segment.
        order = np.lexsort((np.append(tie, ids), -np.append(score, scores)))
        passed = np.empty(len(order), np.int32)
        passed[order] = np.cumsum(order >= len(score))
        return pd.Series(passed[: len(score)])

    return segment


def rank_highest(scored: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``scored`` (doc_id, score, eligible and others) with ``rank``, 1 for the highest score.

    So many percent of the eligible rows get a rank, the others null. Equal
    scores rank by ``doc_id``, an integer. ``scored`` must be a stored table.
    """
    rows = scored.withColumn("tie", F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)))
    local = rows.where("eligible").coalesce(MAX_RUNS).sortWithinPartitions(F.desc("score"), "tie")
    sizes = [r["count"] for r in local.groupBy(F.spark_partition_id().alias("run")).count().collect()]
    runs, total = len(sizes), sum(sizes)
    drawn = total * percent // 100

    step = max(total // max(runs, 1) ** 2, 1)
    # The lower bits of this id number the rows of a sorted run.
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    samples = local.select("score", "tie", place.alias("place")).where(F.col("place") % step == step // 2)
    ordered = sorted((-r["score"], r["tie"]) for r in samples.collect())
    splitters = [(-score, tie) for score, tie in ordered[runs::runs]] if runs else []

    placed = rows.withColumn("segment", F.when(F.col("eligible"), _segment(splitters)("score", "tie")))
    counts = {r["segment"]: r["count"] for r in placed.where("eligible").groupBy("segment").count().collect()}
    before = [0, *accumulate(counts.get(i, 0) for i in range(len(splitters)))]
    reached = sum(b < drawn for b in before)
    within = F.row_number().over(Window.partitionBy("segment").orderBy(F.desc("score"), "tie"))
    rank = F.array(*map(F.lit, before[: reached or 1]))[F.col("segment")].cast("long") + within
    first = placed.where(F.col("segment") < reached).withColumn("rank", rank)
    behind = placed.where(F.coalesce(F.col("segment") >= reached, F.lit(True))).withColumn("rank", F.lit(None).cast("long"))
    return (
        first.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
        .unionByName(behind)
        .drop("tie", "segment", "eligible")
    )


def resample(docs: DataFrame, target: DataFrame) -> DataFrame:
    """doc_id, n_features, weight, score and rank of each document; undrawn ones have no rank."""
    weighed = weigh(docs, gains(bucket_counts(docs), bucket_counts(target)))
    scored = weighed.select(
        "doc_id", "n_features", "weight", (F.col("weight") + noise()).alias("score"), (F.col("n_words") >= MIN_WORDS).alias("eligible")
    )
    return rank_highest(stored(scored, "importance_scores"))
