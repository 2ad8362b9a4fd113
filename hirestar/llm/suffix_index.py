"""Exact removal of long strings that occur more than once in a corpus.

Every byte inside a string of 200 bytes that also starts elsewhere is removed.
A suffix array of all positions would be many times as large as the corpus. The
index therefore holds a sparse one: of the positions in any 200 bytes, the
suffix whose first 32 bytes (its core) have the smallest hash. Equal strings
choose the same suffix, so each repeated string meets its other occurrences
there. A suffix stands for the run of strings that chose it, its span.

Suffixes are ordered by hashes of core and span, so equal ones are neighbours.
New batches of documents become sorted runs; runs of equal size merge, so the
index is a family of few levels whose sizes double. Documents are merge-scanned
against all levels:

- A span that occurs twice is removed as a whole.
- A span that occurs once while its core occurs elsewhere lies at the edge of a
  repeated passage. Its 200-byte strings are compared one by one with those of
  the other spans of the core: in one task where these are few, else by
  grouping the strings.

Null texts count as empty. Every input row gives one output row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirestar.llm.stored import free_memory, sliced, stored

STRING_BYTES = 200
CORE_BYTES = 32
# A corpus enters the index in so many batches, or in more if they would exceed BATCH_BYTES.
BATCHES = 3
BATCH_BYTES = 256 << 30
# Cores with more spans than this are not compared in one task.
SPANS_PER_TASK = 20_000
# Cores with few spans are compared together, at least so many spans at a time.
_SPANS_AT_ONCE = 4_000
# Long texts are hashed in blocks of so many strings, to bound memory.
_BLOCK = 1 << 20

_CHOICES = STRING_BYTES - CORE_BYTES + 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOW = np.uint64(0xFFFFFFFF)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=64)
def _doubled(base: int, doublings: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    for _ in range(doublings):
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 1 << 64))])
    return out


def _powers(base: int, n: int) -> np.ndarray:
    return _doubled(base, n.bit_length())[:n]


class Hashes:
    """Hashes of any substring of a text in constant time."""

    def __init__(self, text: bytes):
        n = len(text)
        codes = _CODES[np.frombuffer(text, np.uint8)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _powers(_BASE, n), dtype=np.uint64)])
        self.shift = _powers(_INVERSE, n + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.shift[start])


def suffixes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """core, span, and the first and last start of the strings that share each chosen suffix."""
    hashes = Hashes(text)
    starts = np.arange(len(text) - CORE_BYTES + 1)
    cores = hashes.of(starts, starts + CORE_BYTES)
    # The position in the low bits finds the smallest hash again and breaks ties to the left.
    least = cores >> np.uint64(32) << np.uint64(32) | starts.astype(np.uint64)
    width = 1
    while width * 2 <= _CHOICES:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = _CHOICES - width
    least = np.minimum(least[: len(least) - rest], least[rest:])
    chosen = (least & _LOW).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    last = np.append(first[1:], len(chosen)) - 1
    return cores[chosen[first]], hashes.of(first, last + STRING_BYTES), first, last


def _blocks(text: bytes) -> Iterator[tuple[int, bytes]]:
    for start in range(0, len(text) - STRING_BYTES + 1, _BLOCK):
        yield start, text[start : start + _BLOCK + STRING_BYTES - 1]


def _suffix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        for doc_id, key, text in zip(batch["id"], batch["key"], batch["text"], strict=True):
            for offset, block in _blocks(text.as_py()):
                core, span, first, last = suffixes(block)
                n = len(core)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.repeat(doc_id, n),
                        pa.repeat(key, n),
                        pa.array(core.view(np.int64)),
                        pa.array(span.view(np.int64)),
                        pa.array(first + offset),
                        pa.array(last + offset),
                    ],
                    names=["id", "key", "core", "span", "first", "last"],
                )
    free_memory()


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each of the ``spans`` of a document."""
    for batch in sliced(batches):
        for doc_id, key, text, spans in zip(batch["id"], batch["key"], batch["text"], batch["spans"], strict=True):
            data, own = text.as_py(), spans.as_py()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([s["core"] for s in own], pa.int64()),
                    pa.array([s["local"] for s in own], pa.bool_()),
                    pa.repeat(doc_id, len(own)),
                    pa.repeat(key, len(own)),
                    pa.array([s["first"] for s in own], pa.int64()),
                    pa.array([data[s["first"] : s["last"] + STRING_BYTES] for s in own], pa.binary()),
                ],
                names=["core", "local", "id", "key", "first", "context"],
            )


def _strings(context: bytes) -> np.ndarray:
    """The hash of each 200-byte string of ``context``."""
    at = np.arange(len(context) - STRING_BYTES + 1)
    return Hashes(context).of(at, at + STRING_BYTES)


def _string_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, key, first, context in zip(*(batch[c] for c in ("id", "key", "first", "context")), strict=True):
            strings = _strings(context.as_py())
            n = len(strings)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(strings.view(np.int64)),
                    pa.repeat(doc_id, n),
                    pa.repeat(key, n),
                    pa.repeat(first, n),
                    pa.array(np.arange(n) + first.as_py()),
                ],
                names=["string", "id", "key", "first", "at"],
            )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The range of repeated strings in each context, for rows in which equal cores are neighbours."""

    def compared(rows: list[tuple]) -> pa.RecordBatch:
        strings = [_strings(context) for *_, context in rows]
        owner = np.repeat(np.arange(len(rows)), [len(s) for s in strings])
        at = np.concatenate([np.arange(len(s)) for s in strings])
        _, group, counts = np.unique(np.concatenate(strings), return_inverse=True, return_counts=True)
        again = counts[group] > 1
        found, start = np.unique(owner[again], return_index=True)
        end = np.append(start[1:], np.count_nonzero(again)) - 1
        first = np.array([rows[i][2] for i in found], np.int64)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([rows[i][0] for i in found], id_type),
                pa.array([rows[i][1] for i in found], pa.int64()),
                pa.array(first + at[again][start]),
                pa.array(first + at[again][end] + STRING_BYTES),
            ],
            names=["id", "key", "from", "end"],
        )

    held: list[tuple] = []
    last = None
    for batch in batches:
        id_type = batch["id"].type
        for core, *row in zip(*(batch[c].to_pylist() for c in ("core", "id", "key", "first", "context")), strict=True):
            if len(held) >= _SPANS_AT_ONCE and core != last:
                yield compared(held)
                held = []
            held.append(tuple(row))
            last = core
    if held:
        yield compared(held)
    free_memory()


class SuffixIndex:
    """A family of sorted runs whose sizes double."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy("core", "span").agg(F.sum("n").alias("n"))

    def add(self, suffix_rows: DataFrame) -> None:
        """Adds the suffixes of a new batch, merged with the levels that it fills up, in one write."""
        size, runs = 1, [suffix_rows.select("core", "span", F.lit(1).cast("bigint").alias("n"))]
        while self.levels and self.levels[-1][0] == size:
            runs.append(self.levels.pop()[1])
            size *= 2
        run = self._merged(runs).sortWithinPartitions("core", "span")
        self.levels.append((size, stored(run, "suffix_runs")))

    def shared(self) -> DataFrame:
        """core, span, n (occurrences) and ``spans`` (of the core) where the core occurs more than once."""
        # Dealt by core once, for the sums over spans and cores and for the join of both.
        entries = self._merged([reduce(DataFrame.unionByName, (run for _, run in self.levels)).repartition("core")])
        cores = entries.groupBy("core").agg(F.sum("n").alias("total"), F.count("*").alias("spans"))
        return entries.join(cores.where("total > 1").select("core", "spans"), "core")


def _same(a: DataFrame, b: DataFrame) -> Column:
    return a["id"].eqNullSafe(b["id"]) & (a["key"] == b["key"])


def repeated_ranges(docs: DataFrame, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """id, key and ``ranges`` (bytes to remove) of the rows of ``docs`` (id, key, text) that repeat anything."""
    id_type = dict(docs.dtypes)["id"]
    rows = stored(
        docs.mapInArrow(
            _suffix_rows, f"id {id_type}, key bigint, core bigint, span bigint, first bigint, last bigint"
        ),
        "suffixes",
    )
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = max(math.ceil(total / batch_bytes), BATCHES)
    index = SuffixIndex()
    for k in range(batches):
        index.add(rows.where(F.pmod("key", F.lit(batches)) == k))
    hits = stored(rows.join(index.shared(), ["core", "span"]), "shared_suffixes")
    whole = hits.where("n > 1").select("id", "key", F.col("first").alias("from"), (F.col("last") + STRING_BYTES).alias("end"))
    local = (F.col("spans") <= SPANS_PER_TASK).alias("local")
    compared = (
        hits.where("spans > 1")
        .groupBy("core", "span")
        .agg(F.min(F.struct("id", "key", "first", "last")).alias("one"), F.first("spans").alias("spans"))
        .groupBy("one.id", "one.key")
        .agg(F.collect_list(F.struct("core", local, "one.first", "one.last")).alias("spans"))
    )
    contexts = (
        docs.join(compared, _same(docs, compared))
        .select(docs["id"], docs["key"], "text", "spans")
        .mapInArrow(
            _contexts, f"core bigint, local boolean, id {id_type}, key bigint, first bigint, context binary"
        )
    )
    few = (
        contexts.where("local")
        .repartition("core")
        .sortWithinPartitions("core")
        .mapInArrow(_compare, f"id {id_type}, key bigint, from bigint, end bigint")
    )
    many = contexts.where("not local")
    strings = many.mapInArrow(_string_rows, f"string bigint, id {id_type}, key bigint, first bigint, at bigint")
    again = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    # All strings of a span contain its core, so the repeated ones leave no gap.
    rest = (
        strings.join(again, "string")
        .groupBy("id", "key", "first")
        .agg(F.min("at").alias("from"), (F.max("at") + STRING_BYTES).alias("end"))
        .drop("first")
    )
    ranges = reduce(DataFrame.unionByName, (whole, few, rest))
    return ranges.groupBy("id", "key").agg(F.collect_set(F.struct(F.col("from").alias("first"), "end")).alias("ranges"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        kept, counts = [], []
        for text, ranges in zip(batch["text"].to_pylist(), batch["ranges"].to_pylist(), strict=True):
            parts, end, spans = [], 0, 0
            for r in sorted(ranges or [], key=lambda r: r["first"]):
                if r["first"] > end or not spans:
                    parts.append(text[end : r["first"]])
                    spans += 1
                end = max(end, r["end"])
            kept.append(b"".join([*parts, text[end:]]))
            counts.append(spans)
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                pa.array([len(t) for t in batch["text"].to_pylist()], pa.int64()),
                pa.array(counts, pa.int64()),
                pa.array(kept, pa.binary()),
            ],
            names=["doc_id", "n_bytes", "n_spans", "kept"],
        )


def remove_repeats(docs: DataFrame, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Per document: doc_id, n_bytes, n_spans (removed runs) and ``kept``, the remaining bytes."""
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(
        F.col("doc_id").alias("id"), F.xxhash64(text).alias("key"), text.cast("binary").alias("text")
    )
    ranges = repeated_ranges(texts, batch_bytes)
    return (
        texts.join(ranges, _same(texts, ranges), "left")
        .select(texts["id"].alias("doc_id"), "text", "ranges")
        .mapInArrow(_cut, f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes bigint, n_spans bigint, kept binary")
    )
