"""Document quality by counts over its words, and by lines shared across a host.

Menus, notices and licence lines recur on many pages of a host. Lines are
normalised (white space and case) and hashed, and the distinct documents of
each host are counted per line; exact copies of a document count once. Lines
in more than a share of the host's documents are removed, and so are lines in
more than a fixed number of them, however large the host is. A document is
rejected when this leaves less than half of its words.

Null texts have no words; null sources form one host. Every input row gives
one output row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestar.llm.stored import sliced, stored

MAX_SHARE = 0.05
MAX_DOCUMENTS = 100
MIN_DOCUMENTS = 10
MIN_WORDS = 50
MIN_WORDS_LEFT = 0.5

_SPACE = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of three words that occur twice or more."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    pairs = codes[:-1] * len(numbers) + codes[1:]
    if len(numbers) >= 1 << 20:  # three codes would not fit in 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(numbers) + codes[2:]
    order = np.sort(windows)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(twice):
        return 0
    inside = np.zeros(len(words) + 1, dtype=np.int64)
    at = np.flatnonzero(np.isin(windows, twice))
    np.add.at(inside, at, 1)
    np.add.at(inside, at + 3, -1) if at[-1] + 3 <= len(words) else None
    return int(np.count_nonzero(np.cumsum(inside)[:-1]))


def profile(text: bytes) -> dict:
    """Counts over the words of a UTF-8 text, and its lines as (hash, words)."""
    raw = text.split(b"\n")
    split = [line.split() for line in raw]
    worded = [line for line, own in zip(raw, split, strict=True) if own]
    words = list(chain.from_iterable(split))
    signed = lambda own: xxhash.xxh64_intdigest(b" ".join(own).lower()) - (1 << 63)
    return {
        "n_words": len(words),
        "word_chars": len(text.translate(None, _SPACE).decode()),
        "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
        "n_dup_lines": len(worded) - len(set(worded)),
        "n_repeat_words": repeated_words(words),
        "lines": [{"line": i, "hash": signed(own), "words": len(own)} for i, own in enumerate(split) if own],
    }


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    line = pa.struct([("line", pa.int32()), ("hash", pa.int64()), ("words", pa.int32())])
    for batch in sliced(batches):
        rows = [profile(t) for t in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [
                *(batch[c] for c in ("doc_id", "host", "text_hash")),
                *(pa.array([r[c] for r in rows], pa.int64()) for c in _COUNTS),
                pa.array([r["lines"] for r in rows], pa.list_(line)),
            ],
            names=["doc_id", "host", "text_hash", *_COUNTS, "lines"],
        )


def common_lines(profiles: DataFrame) -> DataFrame:
    """(host, hash) of the lines in more distinct documents of a host than the share or the number allows."""
    once = profiles.dropDuplicates(["host", "text_hash"])
    hosts = once.groupBy("host").agg(F.count("*").alias("host_documents"))
    return (
        once.select("host", F.explode(F.array_distinct("lines.hash")).alias("hash"))
        .groupBy("host", "hash")
        .agg(F.count("*").alias("documents"))
        .where(F.col("documents") >= MIN_DOCUMENTS)
        .join(hosts, "host")
        .where((F.col("documents") > MAX_SHARE * F.col("host_documents")) | (F.col("documents") > MAX_DOCUMENTS))
        .select("host", "hash")
    )


def judge_documents(docs: DataFrame) -> DataFrame:
    """Per document: the counts, ``common`` (numbers of lines to remove, from 0) and the verdicts."""
    texts = docs.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("host"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    ).withColumn("text_hash", F.xxhash64("text"))
    counts = ", ".join(f"{c} bigint" for c in _COUNTS)
    profiles = stored(
        texts.mapInArrow(
            _profiles,
            f"doc_id {dict(docs.dtypes)['doc_id']}, host string, text_hash bigint, {counts}, "
            "lines array<struct<line:int,hash:bigint,words:int>>",
        ).withColumn("row", F.monotonically_increasing_id()),
        "document_profiles",
    )
    removed = (
        profiles.select("row", "host", F.inline("lines"))
        .join(common_lines(profiles), ["host", "hash"])
        .groupBy("row")
        .agg(F.sum("words").alias("n_common_words"), F.sort_array(F.collect_list("line")).alias("common"))
    )
    failed = F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > 50 * n_words")
    return (
        profiles.drop("lines", "text_hash", "host")
        .join(removed, "row", "left")
        .withColumn("n_common_words", F.coalesce("n_common_words", F.lit(0)))
        .withColumn("base_failed", failed)
        .select(
            "doc_id",
            *_COUNTS,
            "base_failed",
            (~F.col("base_failed") & (F.col("n_words") - F.col("n_common_words") >= MIN_WORDS_LEFT * F.col("n_words"))).alias(
                "kept"
            ),
            "n_common_words",
            F.coalesce("common", F.array().cast("array<int>")).alias("common"),
        )
    )
