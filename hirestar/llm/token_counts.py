"""Token counts of whole documents under a word-level BPE vocabulary, without encoding them.

A vocabulary with word ends splits a text into pre-tokens and encodes each on
its own, so the count of a text is the sum over its pre-tokens. Their lengths
come from two tiers, both where the text lies, and no pre-token is shuffled:

* a broadcast table of frequent pre-tokens: the whole words of the vocabulary,
  which are there because they were frequent. Its size is bounded by the
  vocabulary's.
* a cache of each worker for all others; what it lacks is encoded once.

Lowering and splitting are cheap for scripts whose characters have kept their
properties; words with any other character go through the tokenizer whole, and
through the same cache. Special strings inside a text count as the special tokens they name, as
is the tokenizer's default. Null texts count as empty and have no tokens. Every
input row gives one output row; ids may repeat or be null.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from hirestar.llm.stored import sliced

MAX_TOKENS = 2048

# Characters that need no composing, and that Python and the tokenizer lower and classify alike:
# Latin, Cyrillic, common punctuation and Han.
_PLAIN = r"\x00-ʯЀ-ҁ‐-‧€、-】一-龥"
_UNUSUAL = regex.compile(f"[^{_PLAIN}]")
_UNUSUAL_WORD = regex.compile(rf"(?<![^ \t\n])[{_PLAIN}--[ \t\n]]*+[^{_PLAIN}][^ \t\n]*+", regex.V1)

_CACHED = 1 << 20
_CACHED_CHARS = 64


class PreTokens(dict):
    """Token counts by pre-token: the frequent ones, and a bounded cache of the others behind them."""

    def __init__(self, frequent: dict[str, int], definition: str):
        super().__init__(frequent)
        self.tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        self.split = regex.compile(_split_pattern(spec))
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.cache: dict[str, int] = {}

    def __missing__(self, pre_token: str) -> int:
        n = self.cache.get(pre_token)
        if n is None:
            n = len(self.tokenizer.encode(pre_token, add_special_tokens=False).ids)
            if len(pre_token) <= _CACHED_CHARS:
                if len(self.cache) >= _CACHED:
                    self.cache.clear()
                self.cache[pre_token] = n
        return n

    def count(self, text: str) -> int:
        """How many tokens the tokenizer gives for ``text``."""
        n = 0
        for special in self.special:
            if special in text:
                n += text.count(special)
                # No pre-token reaches across a special string, nor across white space.
                text = text.replace(special, "\n")
        if not text.isascii() and _UNUSUAL.search(text):
            n += sum(map(self.__getitem__, _UNUSUAL_WORD.findall(text)))
            text = _UNUSUAL_WORD.sub("\n", text)
        return n + sum(map(self.__getitem__, self.split.findall(text.lower())))


def _split_pattern(spec: dict) -> str:
    """The pattern whose matches are the pre-tokens."""
    steps = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
    split = next((s for s in steps if s["type"] == "Split" and s["behavior"] == "Removed" and s["invert"]), None)
    if split is None or not spec["model"].get("end_of_word_suffix"):
        raise ValueError("the vocabulary does not encode the matches of a split pattern one by one")
    return split["pattern"]["Regex"]


def frequent_lengths(definition: str) -> dict[str, int]:
    """Token counts of the whole words in a vocabulary."""
    model, tokenizer = json.loads(definition)["model"], Tokenizer.from_str(definition)
    end = model["end_of_word_suffix"]
    words = [w[: -len(end)] for w in model["vocab"] if w.endswith(end) and w[: -len(end)].isascii() and w != end]
    return {w: len(e.ids) for w, e in zip(words, tokenizer.encode_batch(words, add_special_tokens=False), strict=True)}


@lru_cache(maxsize=2)
def _pre_tokens(definition: str, frequent: tuple[tuple[str, int], ...]) -> PreTokens:
    return PreTokens(dict(frequent), definition)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of each document.

    ``tokenizer_file`` is a tokenizer definition in JSON that the driver can
    read; its contents travel with the tasks.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    shared = docs.sparkSession.sparkContext.broadcast((definition, tuple(frequent_lengths(definition).items())))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The tasks of an executor already use all its cores.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        pre_tokens = _pre_tokens(*shared.value)
        for batch in sliced(batches):
            n = pa.array([pre_tokens.count(t) for t in batch["text"].to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], n], names=["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select(docs["doc_id"], F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    counted = StructType([rows.schema["doc_id"], *StructType.fromDDL("n_bytes bigint, n_tokens bigint")])
    return rows.mapInArrow(count, counted).withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
