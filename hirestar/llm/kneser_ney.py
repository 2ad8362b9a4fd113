"""Text quality as perplexity under an interpolated modified Kneser-Ney model of words.

The model is trained on trusted documents. Its counts of words and word pairs
grow with the trusted text and stay sharded.

Documents are packed into blocks that are written once and never move again. A
block sends its distinct word pairs to the shards of the counts, each as a 44-bit
hash, together with how often it has them in trusted text. A shard adds up what
all blocks sent and answers each with the totals, in the order asked. A second
exchange does the same for words: in how many different pairs each ends, and what
follows it. The blocks are a bucketed table, so joining answers to them moves the
answers only. From the counts follow the discounted probabilities of pairs, mixed
with those of their words.

A fifth of the trusted documents, chosen by text, is held out of the training.
A document is rejected when its perplexity exceeds a quantile of the held-out
ones in its language by more than a margin; languages without such documents
use the quantile over all languages, and without any, nothing is too high.
Documents without words have no perplexity and are rejected. Null languages
form one language. Every input row gives one output row; ids may repeat or be null.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from hirestar.llm.stored import free_memory, sliced, stored
from hirestar.llm.suffix_index import Hashes
from hirestar.session import run_folder

ORDER = 2
QUANTILE = 0.995
MARGIN = 1.25
FOLDS = 5
# Bytes of documents in a block, and of all blocks for each shard of the counts.
BLOCK_BYTES = 8 << 20
SHARD_BYTES = 8 << 20
_SLICE_BYTES = 1 << 20
_CODE_BITS = 44

# Stands before each text; no UTF-8 text holds this byte.
_START = b"\xff"
# Words are runs of letters, digits and other scripts (1); each punctuation mark is a word too (2).
_KIND = np.array(
    [0 if c <= 32 or c == 127 else 1 if c < 255 and (c >= 128 or chr(c).isalnum()) else 2 for c in range(256)], np.uint8
)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Words per text, their places, and the n-gram of each length up to ORDER that ends at each place.

    ORDER - 1 empty words stand before each text, so that no n-gram spans two texts.
    """
    data = b"".join(_START * (ORDER - 1) + t.lower().encode("utf-8", "replace") for t in texts)
    kind = np.concatenate([[0], _KIND[np.frombuffer(data, np.uint8)], [0]])
    own, word = kind[1:-1], kind == 1
    first = np.flatnonzero((own == 2) | (word[1:-1] & ~word[:-2]))
    end = np.flatnonzero((own == 2) | (word[1:-1] & ~word[2:])) + 1
    empty = np.frombuffer(data, np.uint8)[first] == 255
    flat = np.where(empty, np.uint64(0), Hashes(data).of(first, end))
    places = np.flatnonzero(~empty)
    text = (np.cumsum(empty)[places] - 1) // (ORDER - 1)
    by_length = [_mix(flat + _ODD)]
    for k in range(1, ORDER):
        before = np.concatenate([np.zeros(k, np.uint64), flat])[: len(flat)]
        by_length.append(_mix(by_length[-1] * _ODD + before))
    return np.bincount(text, minlength=len(texts)), places, by_length


class Tokens(NamedTuple):
    """Words of some texts. Codes are sorted and distinct; ``word`` and ``pair`` hold places in them."""

    counts: np.ndarray
    places: np.ndarray
    word: np.ndarray
    pair: np.ndarray
    words: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None]) -> Tokens:
        shift, parts, start, offset = np.uint64(64 - _CODE_BITS), [], 0, 0
        while start < len(texts) or not parts:
            end, size = start, 0
            while end < len(texts) and size < _SLICE_BYTES:
                size += len(texts[end] or "")
                end += 1
            counts, places, (one, two) = grams([t or "" for t in texts[start:end]])
            parts.append((counts, places + offset, one >> shift, two[places] >> shift))
            start, offset = end, offset + len(one)
        counts, places, one, two = map(np.concatenate, zip(*parts, strict=True))
        # Each column is let go once it is sorted, which takes most of the memory.
        parts.clear()
        words, word = np.unique(one, return_inverse=True)
        one, word = None, word.astype(np.int32)
        pairs, pair = np.unique(two, return_inverse=True)
        return cls(counts, places, word, pair.astype(np.int32), words, pairs)

    @property
    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def discounts(counts: list[int]) -> list[float]:
    """Discounts for n-grams seen once, twice and more often, from how many n-grams occur 1 to 4 times."""
    n1, n2, n3, n4 = counts
    if not n1 or not n2:
        return [0.5, 0.5, 0.5]
    y = n1 / (n1 + 2 * n2)
    raw = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3 if n3 else 2.0]
    return [min(max(d, 0.1), i + 0.9) for i, d in enumerate(raw)]


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers, compressed; bytes of equal weight lie together, so small numbers take little."""
    numbers = np.concatenate(columns).astype("<u8")
    return zstandard.ZstdCompressor(level=1).compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpacked(data: bytes, columns: int = 1) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").astype(np.int64).reshape(columns, -1)


def _documents(packed: pa.Table) -> pa.Table:
    with pa.ipc.open_stream(packed["packed"][0].as_buffer()) as reader:
        return reader.read_all()


def pack(docs: DataFrame, block_bytes: int | None = None) -> DataFrame:
    """(block, ids, bytes, packed): neighbouring rows of ``docs`` in blocks of bounded size, bucketed by block."""

    limit = block_bytes or BLOCK_BYTES

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32

        def written(rows: list[pa.RecordBatch], size: int) -> pa.RecordBatch:
            table, sink = pa.Table.from_batches(rows).combine_chunks(), pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as out:
                out.write_table(table)
            ids = pa.ListArray.from_arrays([0, len(table)], table["doc_id"].combine_chunks())
            columns = [pa.array([number]), ids, pa.array([size]), pa.array([sink.getvalue().to_pybytes()], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        rows, size = [], 0
        for batch in sliced(batches):
            rows.append(batch)
            size += batch.nbytes
            if size >= limit:
                yield written(rows, size)
                number, rows, size = number + 1, [], 0
        if rows:
            yield written(rows, size)
        rows = []
        free_memory()

    ids = StructField("ids", ArrayType(docs.schema["doc_id"].dataType))
    schema = StructType([*StructType.fromDDL("block bigint"), ids, *StructType.fromDDL("bytes bigint, packed binary")])
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"packed_documents_{uuid.uuid4().hex}"
    writer = docs.mapInArrow(packed, schema).write.bucketBy(buckets, "block").format("parquet")
    writer.option("path", run_folder(spark, "packed_documents")).saveAsTable(name)
    # Its schema is asked for so that the table is looked up now: the catalog only records the buckets, the files stay.
    blocks = spark.table(name)
    if blocks.schema:
        spark.sql(f"drop table {name}")
    return blocks


def _joined(blocks: DataFrame, answers: DataFrame, function: Callable, schema: StructType | str) -> DataFrame:
    """``function`` of each block and its answers; only the answers are shuffled."""

    def of_block(packed, own):
        free_memory()
        result = function(packed, own)
        free_memory()
        return result

    return blocks.select("block", "packed").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(of_block, schema)


_ASKED = "shard int, block bigint, codes binary, counts binary"
_ANSWER = "block bigint, about string, shard int, answer binary"


def _questions(block: int, codes: np.ndarray, counts: np.ndarray, shards: int) -> pa.Table:
    """Rows (shard, block, codes, counts): the sorted codes cut where the shards' ranges end."""
    ends = (np.arange(shards + 1, dtype=np.uint64) << np.uint64(_CODE_BITS)) // np.uint64(shards)
    cuts = np.searchsorted(codes, ends)
    rows = [
        (k, block, _packed(np.diff(codes[a:b], prepend=np.uint64(0))), _packed(*counts[:, a:b]))
        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
        if a < b
    ]
    return _rows(rows, _ASKED)


def _rows(rows: list[tuple], ddl: str) -> pa.Table:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    fields = [c.split() for c in ddl.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
    return pa.table({name: pa.array(c, kinds[kind]) for (name, kind), c in zip(fields, columns, strict=True)})


def _answers(answers: pa.Table, about: str, columns: int) -> np.ndarray:
    """What the shards answered, in the order of the codes asked."""
    own = sorted((r["shard"], r["answer"]) for r in answers.to_pylist() if r["about"] == about)
    return np.concatenate([np.zeros((columns, 0), np.int64), *(_unpacked(a, columns) for _, a in own)], axis=1)


def _asked(questions: pa.Table, columns: int) -> tuple[list[dict], np.ndarray, np.ndarray, np.ndarray]:
    """Questions by block, where each ends, the place of each code among all distinct ones, and the counts sent."""
    rows = sorted(questions.to_pylist(), key=lambda r: r["block"])
    codes = [np.cumsum(_unpacked(r["codes"])[0]) for r in rows]
    place = np.unique(np.concatenate(codes), return_inverse=True)[1]
    return rows, np.cumsum([len(c) for c in codes]), place, np.concatenate([_unpacked(r["counts"], columns) for r in rows], axis=1)


def _sum(place: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.bincount(place, counts).astype(np.int64)


def _replies(about: str, rows: list[dict], ends: np.ndarray, values: np.ndarray) -> list[tuple]:
    parts = np.split(values, ends[:-1], axis=1)
    return [(r["block"], about, r["shard"], _packed(*part)) for r, part in zip(rows, parts, strict=True)]


def _answer_pairs(questions: pa.Table) -> pa.Table:
    """Total count of each pair; the lowest bit marks the first block that has it, which reports it for its words."""
    rows, ends, place, counts = _asked(questions, 1)
    total, having = _sum(place, counts[0]), np.flatnonzero(counts[0])
    first = having[np.unique(place[having], return_index=True)[1]]
    reply = 2 * total[place]
    reply[first] += 1
    return _rows(_replies("pairs", rows, ends, reply[None]), _ANSWER)


# Reported for each word: pairs that it ends; then, of the pairs that it begins, the sum of their counts, how many
# there are, and how many occur once, twice, three and four times.
_REPORTED = 7


def _answer_words(questions: pa.Table) -> pa.Table:
    rows, ends, place, counts = _asked(questions, _REPORTED)
    total = np.array([_sum(place, c) for c in counts])
    before = total[0]
    # Block -1 collects what the discounts need.
    overall = [*total[3:].sum(axis=1), *((before == i).sum() for i in range(1, 5)), (before > 2).sum(), (before > 0).sum(), before.sum()]
    summary = (-1, "all", rows[0]["shard"], _packed(np.array(overall)))
    return _rows([*_replies("words", rows, ends, total[:5, place]), summary], _ANSWER)


def _held_out(texts: list[str | None]) -> np.ndarray:
    return np.array([crc32((t or "").encode("utf-8", "replace")) % FOLDS == 0 for t in texts], bool)


def perplexities(blocks: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """(block, place, lang, perplexity, held_out) of each document; ``place`` is its number in the block."""
    shards = math.ceil((blocks.agg(F.sum("bytes")).first()[0] or 1) / SHARD_BYTES)
    # The ids grow with the corpus, so they are never broadcast.
    ids = trusted_ids.select("doc_id").where("doc_id is not null").distinct().hint("merge")
    trusted = stored(
        blocks.select("block", F.posexplode("ids").alias("place", "doc_id")).join(ids, "doc_id").select("block", "place"),
        "trusted_documents",
    )

    def ask_pairs(packed: pa.Table, marks: pa.Table) -> pa.Table:
        texts = _documents(packed)["text"].to_pylist()
        tokens, learned = Tokens.of(texts), np.zeros(len(texts), bool)
        learned[marks["place"].to_numpy()] = True
        learned &= ~_held_out(texts)
        counts = np.bincount(tokens.pair[learned[tokens.owner]], minlength=len(tokens.pairs))
        return _questions(packed["block"][0].as_py(), tokens.pairs, counts[None], shards)

    pairs = _joined(blocks, trusted, ask_pairs, _ASKED).groupBy("shard").applyInArrow(_answer_pairs, _ANSWER)
    pairs = stored(pairs, "pair_counts")

    def ask_words(packed: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = Tokens.of(_documents(packed)["text"].to_pylist())
        answer = _answers(answers, "pairs", 1)[0]
        own, n = np.flatnonzero(answer & 1), answer >> 1
        at = np.empty(len(tokens.pairs), np.int64)
        at[tokens.pair] = tokens.places
        first, last, n = tokens.word[at[own] - 1], tokens.word[at[own]], n[own]
        size = len(tokens.words)
        counts = [np.bincount(last, minlength=size), np.bincount(first, n, size), np.bincount(first, minlength=size)]
        counts += [np.bincount(first[n == i], minlength=size) for i in range(1, 5)]
        return _questions(packed["block"][0].as_py(), tokens.words, np.array(counts).astype(np.int64), shards)

    words = _joined(blocks, pairs, ask_words, _ASKED).groupBy("shard").applyInArrow(_answer_words, _ANSWER)
    words = stored(words, "word_counts")
    overall = sum(
        (_unpacked(bytes(r["answer"]))[0] for r in words.where("about = 'all'").select("answer").toLocalIterator()), np.zeros(11, np.int64)
    )
    of_pairs, of_words = discounts(overall[:4].tolist()), discounts(overall[4:8].tolist())
    more, known, types = overall[8:].tolist()
    left = (of_words[0] * overall[4] + of_words[1] * overall[5] + of_words[2] * more) / types if types else 1.0
    unseen = left / (known + 1)

    def scored(packed: pa.Table, answers: pa.Table) -> pa.Table:
        docs = _documents(packed)
        texts = docs["text"].to_pylist()
        tokens = Tokens.of(texts)
        n = _answers(answers, "pairs", 1)[0] >> 1
        before, total, after, once, twice = _answers(answers, "words", 5)
        alone = (before - np.array([0, *of_words])[np.minimum(before, 3)]) / max(types, 1) + unseen
        taken = of_pairs[0] * once + of_pairs[1] * twice + of_pairs[2] * (after - once - twice)
        back_off = np.where(total > 0, taken / np.maximum(total, 1), 1.0)
        seen = n - np.array([0, *of_pairs])[np.minimum(n, 3)]
        context, word = tokens.word[tokens.places - 1], tokens.word[tokens.places]
        chance = seen[tokens.pair] / np.maximum(total, 1)[context] + back_off[context] * alone[word]
        bits = np.bincount(tokens.owner, -np.log2(chance), len(texts))
        mean = bits / np.maximum(tokens.counts, 1)
        return pa.table(
            {
                "block": pa.repeat(packed["block"][0], len(texts)),
                "place": pa.array(np.arange(len(texts), dtype=np.int32)),
                "lang": docs["lang"].cast(pa.string()).fill_null("") if "lang" in docs.column_names else pa.repeat("", len(texts)),
                "perplexity": pa.array(2.0**mean, mask=tokens.counts == 0),
                "held_out": _held_out(texts),
            }
        )

    schema = "block bigint, place int, lang string, perplexity double, held_out boolean"
    scores = _joined(blocks, pairs.unionByName(words.where("block >= 0")), scored, schema)
    marks = trusted.withColumn("trusted", F.lit(True))
    return scores.join(marks, ["block", "place"], "left").select(
        "block", "place", "lang", "perplexity", (F.col("held_out") & F.col("trusted").isNotNull()).alias("held_out")
    )


def judge(docs: DataFrame, trusted_ids: DataFrame, block_bytes: int | None = None) -> DataFrame:
    """doc (the whole row), perplexity, limit and ``kept`` of each document.

    Smaller blocks than BLOCK_BYTES take less memory and more exchange; the result is the same.
    """
    blocks = pack(docs, block_bytes)
    scores = stored(perplexities(blocks, trusted_ids), "perplexities")
    limit = (F.percentile_approx("perplexity", QUANTILE, 10000) * MARGIN).alias("limit")
    measured = scores.where("held_out")
    limits = stored(measured.groupBy("lang").agg(limit), "perplexity_limits")
    overall = measured.agg(limit).first()["limit"] or math.inf
    verdicts = scores.join(limits, "lang", "left").select(
        "block", "place", "perplexity", F.coalesce("limit", F.lit(overall)).alias("limit")
    )

    def joined(packed: pa.Table, verdict: pa.Table) -> pa.Table:
        rows = _documents(packed).combine_chunks()
        verdict = verdict.sort_by("place")
        doc = rows.to_struct_array()
        return pa.table({"doc": doc, "perplexity": verdict["perplexity"], "limit": verdict["limit"]})

    schema = StructType([StructField("doc", docs.schema), *StructType.fromDDL("perplexity double, limit double")])
    kept = F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(False)).alias("kept")
    return _joined(blocks, verdicts, joined, schema).select("*", kept)
