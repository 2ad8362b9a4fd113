"""Secrets in documents: known formats, and random strings that tokenise badly.

A BPE vocabulary spends few tokens on words and many on random characters. A
long run of key characters with few characters per token is therefore
reported, unless it has the form of a digest, a UUID or a plain number, which
are random but public. Words next to a secret, as in a URL, do not hide it: where
the run as a whole passes, its parts between separators are judged too.

Positions count code points from 0; ends are exclusive. Null texts count as
empty. Every input row gives one output row.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import groupby
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirestar.llm.bpe import rank_encoding
from hirestar.llm.stored import sliced

# In the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 in hex, UUIDs, numbers.
_PUBLIC = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9_=+/-]+)",
    re.IGNORECASE,
)

# The same inside a longer run.
_PUBLIC_PART = re.compile(
    r"(?<![A-Z0-9])(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9]{20,}"
    r"|[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})(?![A-Z0-9])",
    re.IGNORECASE,
)
_PART = re.compile(r"[A-Za-z0-9]+")

MIN_ASSIGNED = 12
MIN_RANDOM = 20
MAX_CHARS_PER_TOKEN = 1.9

Span = tuple[int, int, int]


def format_spans(text: str) -> list[Span]:
    """(start, kind, end) of the secrets with a known format."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= MIN_ASSIGNED]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def _densest(scores: list[float]) -> list[tuple[int, int]]:
    """(first, last) of the disjoint stretches with the largest positive sums (Ruzzo and Tompa)."""
    found: list[tuple[int, int, float, float]] = []  # with the sums before and up to the end
    total = 0.0
    for i, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        first = i
        while True:
            k = next((k for k in range(len(found) - 1, -1, -1) if found[k][2] < before), None)
            if k is None or found[k][3] >= total:
                break
            first, before = found[k][0], found[k][2]
            del found[k:]
        found.append((first, i, before, total))
    return [(first, last) for first, last, _, _ in found]


def random_spans(text: str, count_tokens, known: list[Span]) -> list[Span]:
    """(start, kind, end) of random strings that touch no span of ``known``."""

    def excess(start: int, end: int) -> float:
        """Positive for strings with too few characters per token."""
        return MAX_CHARS_PER_TOKEN * count_tokens(text[start:end]) - (end - start)

    def is_random(start: int, end: int) -> bool:
        return end - start >= MIN_RANDOM and not _PUBLIC.fullmatch(text, start, end) and excess(start, end) > 0

    found = []
    for m in _RUN.finditer(text):
        start, end = m.span()
        touched = [(a, b) for a, _, b in known if a < end and start < b]
        if not touched and is_random(start, end):
            found.append((start, 3, end))
            continue
        touched += [p.span() for p in _PUBLIC_PART.finditer(text, start, end)]
        parts = [p.span() for p in _PART.finditer(text, start, end)]
        if len(parts) < 2:
            continue
        # No stretch of parts reaches across what is known or public.
        scores = [-math.inf if any(a < y and x < b for a, b in touched) else excess(x, y) for x, y in parts]
        for open_, group in groupby(range(len(parts)), lambda i: scores[i] > -math.inf):
            own = list(group) if open_ else []
            for first, last in _densest([scores[i] for i in own]):
                stretch = [parts[i] for i in own[first : last + 1]]
                whole = (stretch[0][0], stretch[-1][1])
                found += [(x, 3, y) for x, y in ([whole] if is_random(*whole) else stretch) if is_random(x, y)]
    return found


def find_secrets(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id`` and ``spans``, an array of (kind, start, end) by start and kind."""
    ranks = Path(ranks_file).read_bytes()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = rank_encoding(ranks)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in sliced(batches):
            out = []
            for text in batch["text"].to_pylist():
                known = format_spans(text)
                spans = sorted(known + random_spans(text, lambda s: len(encoding.encode_ordinary(s)), known))
                out.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(out, kind)], names=["doc_id", "spans"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        scan, f"doc_id {dict(docs.dtypes)['doc_id']}, spans array<struct<kind:string,start:int,end:int>>"
    )


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(found: DataFrame) -> DataFrame:
    """Per document: secrets of each known format, a digest of their spans, and all spans as text."""
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_joined(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
        count("random").alias("n_random"),
    )
