"""Byte-level BPE encoding and decoding of whole documents.

A long document is cut into overlapping chunks that are pre-tokenised in
parallel. A chunk starts in the middle of a word, so its first boundaries may
be wrong, but the split pattern looks at nothing left of a boundary: from the
first boundary that two neighbouring chunks share, they agree. The document is
cut there, the pieces are encoded on their own, and their ids are joined in
order. The result equals encoding the document at once.

A document whose chunks never agree within an overlap (one word or one run of
white space longer than it) is encoded as one piece. Null texts count as empty
and give no tokens. Rows may repeat and ``doc_id`` may be null: every input row
gives one output row.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestar.llm.stored import free_memory, sliced, stored

# The split pattern that belongs to the published rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 1 << 11
# Near the end of a chunk, text that follows could still change a boundary.
_UNSURE_CHARS = 8


@lru_cache(maxsize=2)
def rank_encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks",
        pat_str=PATTERN,
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
        special_tokens={},
    )


def _ids(encoding: tiktoken.Encoding, text: str) -> bytes:
    return np.array(encoding.encode_ordinary(text), dtype="<u4").tobytes()


def boundaries(text: str, start: int, end: int) -> list[int]:
    """Ends of pre-tokens of ``text`` in [start, end) at which it can be cut.

    Only boundaries after a visible character count: how a run of white space
    is divided depends on what follows it.
    """
    ends = (m.end() for m in regex.finditer(PATTERN, text))
    return [e for e in ends if start <= e < end and not text[e - 1].isspace()]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overlapping chunks of each document."""
    step = CHUNK_CHARS - OVERLAP_CHARS
    for batch in batches:
        for row, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist(), strict=True):
            starts = range(0, max(len(text) - OVERLAP_CHARS, 1), step)
            yield pa.RecordBatch.from_pydict(
                {
                    "row": [row] * len(starts),
                    "chunk": list(range(len(starts))),
                    "chunk_text": [text[s : s + CHUNK_CHARS] for s in starts],
                }
            )


def _chunk_boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Boundaries, as positions in the document, in both overlaps of each chunk."""
    step = CHUNK_CHARS - OVERLAP_CHARS
    for batch in batches:
        head, tail = [], []
        for chunk, text in zip(batch["chunk"].to_pylist(), batch["chunk_text"].to_pylist(), strict=True):
            at = boundaries(text, 1, len(text) - _UNSURE_CHARS)
            head.append([chunk * step + e for e in at if e < OVERLAP_CHARS])
            tail.append([chunk * step + e for e in at if e >= step])
        yield pa.RecordBatch.from_arrays(
            [batch["row"], batch["chunk"], pa.array(head, pa.list_(pa.int64())), pa.array(tail, pa.list_(pa.int64()))],
            names=["row", "chunk", "head", "tail"],
        )


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each document between its cuts."""
    for batch in batches:
        for row, text, cuts in zip(*(batch[c].to_pylist() for c in ("row", "text", "cuts")), strict=True):
            at = [0, *sorted(cuts or []), len(text)]
            yield pa.RecordBatch.from_pydict(
                {
                    "row": [row] * (len(at) - 1),
                    "piece": list(range(len(at) - 1)),
                    "text": [text[a:b] for a, b in zip(at, at[1:], strict=False)],
                }
            )


def _encode(df: DataFrame, keys: list[str], ranks: bytes) -> DataFrame:
    """``df`` with its ``text`` replaced by ``ids``, little-endian unsigned 32-bit integers."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = rank_encoding(ranks)
        for batch in sliced(batches):
            ids = pa.array([_ids(encoding, t) for t in batch["text"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[k] for k in keys), ids], names=[*keys, "ids"])
        free_memory()

    kinds = dict(df.dtypes)
    schema = ", ".join([*(f"{k} {kinds[k]}" for k in keys), "ids binary"])
    return df.select(*keys, "text").mapInArrow(encode, schema)


def cuts(long: DataFrame) -> DataFrame:
    """Per ``row`` of ``long`` (row, text): where its neighbouring chunks resynchronise.

    Rows with two neighbours that do not are left out.
    """
    spread = long.mapInArrow(_chunks, "row bigint, chunk bigint, chunk_text string").repartition("row", "chunk")
    marked = spread.mapInArrow(_chunk_boundaries, "row bigint, chunk bigint, head array<bigint>, tail array<bigint>")
    # The tail of a chunk and the head of the next one cover the same text.
    tails = marked.select("row", F.col("chunk").alias("gap"), F.col("tail").alias("ends"))
    heads = marked.where("chunk > 0").select("row", (F.col("chunk") - 1).alias("gap"), F.col("head").alias("ends"))
    shared = (
        tails.unionByName(heads)
        .groupBy("row", "gap")
        .agg(F.collect_list("ends").alias("sides"))
        .where(F.size("sides") == 2)
        .select("row", F.array_min(F.array_intersect(F.col("sides")[0], F.col("sides")[1])).alias("cut"))
    )
    return (
        shared.groupBy("row")
        .agg(F.collect_list("cut").alias("cuts"), F.count_if(F.col("cut").isNull()).alias("open"))
        .where("open = 0")
        .drop("open")
    )


def encode_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id`` and the token ``ids`` (binary, little-endian 32-bit) of each document.

    ``ranks_file`` is a vocabulary in tiktoken's rank format that the driver
    can read; its contents travel with the tasks.
    """
    ranks = Path(ranks_file).read_bytes()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.length("text") > CHUNK_CHARS
    short = _encode(texts.where(~is_long), ["doc_id"], ranks)
    long = stored(texts.where(is_long).withColumn("row", F.monotonically_increasing_id()), "long_documents")
    pieces = (
        long.select("row", "text")
        .join(cuts(long.select("row", "text")), "row", "left")
        .mapInArrow(_pieces, "row bigint, piece bigint, text string")
        .repartition("row", "piece")
    )
    joined = (
        _encode(pieces, ["row", "piece"], ranks)
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("piece", "ids"))).alias("parts"))
        .select("row", F.unhex(F.array_join(F.transform("parts", lambda p: F.hex(p["ids"])), "")).alias("ids"))
    )
    return short.unionByName(long.select("row", "doc_id").join(joined, "row").select("doc_id", "ids"))


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``decoded``, the raw bytes of its tokens."""
    ranks = Path(ranks_file).read_bytes()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = rank_encoding(ranks)
        for batch in sliced(batches):
            out = [encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist()) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["ids"], pa.array(out, pa.binary())], names=["doc_id", "ids", "decoded"]
            )
        free_memory()

    schema = f"doc_id {dict(encoded.dtypes)['doc_id']}, ids binary, decoded binary"
    return encoded.select("doc_id", "ids").mapInArrow(decode, schema)


def token_digests(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Per document: token count, digests of the ids and of the decoded bytes, and the ids."""
    decoded = decode_documents(encode_documents(docs, ranks_file), ranks_file)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )
