"""Removal of benchmark passages from training documents.

Texts are normalised to words: A-Z in lower case, every other ASCII character
that is no digit or letter a separator. Each benchmark item gives its windows
of 13 consecutive words; a shorter item is one window. Documents are scanned
against a broadcast set of these windows. The set holds the words themselves,
so a hit is an exact match.

A benchmark too large for one broadcast is scanned in blocks of bounded size.
Null texts have no words. Every input row gives one output row.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirestar.llm.stored import sliced, stored

WINDOW_WORDS = 13
# A document is contaminated when at least one in so many of its words is hit.
MAX_WORDS_PER_HIT = 20
BLOCK_BYTES = 8 << 20

_NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def words(text: bytes) -> list[bytes]:
    """The normalised words of a UTF-8 text."""
    return text.translate(_NORMAL).split()


class Windows:
    """Benchmark windows by length, with the items each occurs in."""

    def __init__(self, items: Iterable[tuple[str, bytes]]):
        self.by_length: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        self.vocabulary: set[bytes] = set()
        for item, text in items:
            own = words(text)
            n = min(WINDOW_WORDS, len(own))
            for i in range(len(own) - n + 1) if n else ():
                self.by_length[n][b" ".join(own[i : i + n])].add(item)
            self.vocabulary.update(own)

    def scan(self, own: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged word ranges of ``own`` that windows cover, and the items they come from."""
        known = bytes(map(self.vocabulary.__contains__, own))
        found, items = [], set()
        for n, windows in self.by_length.items():
            run = b"\x01" * n
            i = known.find(run)
            while i >= 0:
                if hit := windows.get(b" ".join(own[i : i + n])):
                    found.append((i, i + n))
                    items |= hit
                i = known.find(run, i + 1)
        merged: list[tuple[int, int]] = []
        for start, end in sorted(found):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((start, end))
        return merged, items


@lru_cache(maxsize=1)
def _windows(items: tuple[tuple[str, bytes], ...]) -> Windows:
    return Windows(items)


def _scan(rows: DataFrame, items: tuple[tuple[str, bytes], ...]) -> DataFrame:
    """doc, n_words, hits and items of each of ``rows`` (doc, text)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _windows(items)
        hit_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in sliced(batches):
            counts, hits, found = [], [], []
            for text in batch["text"].to_pylist():
                own = words(text)
                ranges, names = windows.scan(own)
                counts.append(len(own))
                hits.append([{"start": a, "end": b} for a, b in ranges])
                found.append(sorted(names))
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array(counts, pa.int64()), pa.array(hits, hit_type), pa.array(found, pa.list_(pa.string()))],
                names=["doc", "n_words", "hits", "items"],
            )

    found = StructType.fromDDL("n_words bigint, hits array<struct<start:int,end:int>>, items array<string>")
    texts = rows.select("doc", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(scan, StructType([rows.schema["doc"], *found]))


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, carry: tuple[str, ...] = ("doc_id",), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Per document: ``doc``, n_words, ``hits`` (word ranges) and the ``items`` they come from.

    ``doc`` holds the columns named in ``carry``. ``block_bytes`` bounds the
    benchmark text that is collected and broadcast at once.
    """
    items = benchmark.where("text is not null").select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text").cast("binary").alias("text")
    )
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(total / block_bytes) or 1
    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))

    def collected(k: int) -> tuple[tuple[str, bytes], ...]:
        return tuple((r["item"], bytes(r["text"])) for r in items.where(block == k).collect())

    rows = docs.select(F.struct(*(docs[c] for c in carry)).alias("doc"), docs["text"])
    if blocks == 1:
        return _scan(rows, collected(0))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "scanned_documents")
    numbered = rows.select(F.struct("row").alias("doc"), "text")
    found = _scan(numbered, collected(0))
    for k in range(1, blocks):
        found = found.unionByName(_scan(numbered, collected(k)))
    merged = found.groupBy("doc.row").agg(
        F.max("n_words").alias("n_words"),
        F.flatten(F.collect_list("hits")).alias("hits"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
    )
    return rows.select("row", "doc").join(merged, "row").drop("row")


def contamination(found: DataFrame) -> DataFrame:
    """``doc``, hit words, benchmark items with occurring windows, and the verdict."""
    positions = F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["end"] - 1)))
    n_hit = F.size(F.array_distinct(positions)).cast("long")
    return found.select(
        "doc",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
    ).withColumn("contaminated", F.expr(f"n_hit > 0 and {MAX_WORDS_PER_HIT} * n_hit >= n_words"))
