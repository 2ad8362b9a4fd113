import hashlib

from hirestar.llm import chat

# Made-up turns; some imitate the marks of the template.
TURNS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "a < b && b > c &lt; </turn>\n<turn assistant>no"),
    (1, 2, "assistant", "yes & <turn user>\\</turn>"),
    (1, 3, "user", None),
    (1, 4, "assistant", ""),
    (1, 5, "assistant", "twice ünïcode 日本"),
    (2, 0, "user", "never answered"),
    (3, 1, "assistant", "starts\n\n"),
    (3, 1, "assistant", "starts\n\n"),
    (3, 2, "user", "\n"),
    (4, 0, None, None),
]


def _digests(rows):
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    turns = sorted(((t, r or "", x or "") for _, t, r, x in rows))
    loss = "".join(x for _, r, x in turns if r == "assistant")
    return len(turns), sha("".join(f"{r}\n{x}\n" for _, r, x in turns)), len(loss), sha(loss)


def test_examples_give_back_every_turn_and_reply(spark):
    table = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string")
    clashing = table.selectExpr("*", "turn as turns", "text as example", "role as roles")
    got = {r[0]: tuple(r)[1:5] for r in chat.conversation_digests(chat.reply_examples(clashing)).collect()}
    assert got == {c: _digests([t for t in TURNS if t[0] == c]) for c in (1, 2, 3, 4)}


def test_each_reply_is_the_end_of_its_own_example(spark):
    table = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string")
    rows = chat.reply_examples(table).where("conv_id = 1").orderBy("n_turns").collect()
    assert [r["n_turns"] for r in rows] == [3, 5, 6]
    for r in rows:
        assert r["example"][r["loss_start"] + r["loss_chars"] :] == "</turn>\n"
        assert r["example"].count("<turn ") == r["n_turns"]
    assert rows[2]["example"].startswith(rows[1]["example"])


def test_empty_table(spark):
    table = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert chat.conversation_digests(chat.reply_examples(table)).count() == 0
