"""Token counts against the tokenizer library itself."""

import os
import random

from docs import documents, odd
from tokenizers import Tokenizer

from hirestar.llm import token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_equals_the_tokenizer(spark):
    random.seed(1)
    pool = "aB1 '\n\t!?éÉßİΣσς́̈👍\U0001f3fdह中ｱﾞ‍　İǅ<|>sdẞKΩ"
    texts = ["".join(random.choices(pool, k=random.randint(1, 40))) for _ in range(3000)]
    texts += [None, "", "  ", "x" * 50_000, "word " * 3000, "Don't, we'll", "한국어", "हिन्दी 12३"]
    # Special strings inside a text are made up for the test.
    texts += ["<|endoftext|>a<|startoftext|> <|endoftext|><|endo"]
    tokenizer = Tokenizer.from_file(FILE)
    got = {r["doc_id"]: r for r in token_counts.count_tokens(odd(documents(spark, texts)), FILE).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert tuple(got[i]) == (i, len((text or "").encode()), n, n > 2048), text


def test_plain_characters_are_lowered_and_split_alike():
    """Every character on the fast path, between others, gives what the tokenizer gives."""
    plain = "".join(chr(c) for c in range(0xD800) if not token_counts._UNUSUAL.match(chr(c)))
    definition = open(FILE, encoding="utf-8").read()
    counts = token_counts.PreTokens(token_counts.frequent_lengths(definition), definition)
    for start in range(0, len(plain), 500):
        text = "a".join(plain[start : start + 500]) + " " + " ".join(plain[start : start + 500])
        assert counts.count(text) == len(counts.tokenizer.encode(text, add_special_tokens=False).ids)


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = spark.createDataFrame([(None, "a b"), (1, "c"), (1, "c")], "doc_id bigint, text string")
    got = token_counts.count_tokens(rows, FILE).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"]) for r in got) == [(0, 2), (1, 1), (1, 1)]
    assert token_counts.count_tokens(documents(spark, []), FILE).count() == 0
