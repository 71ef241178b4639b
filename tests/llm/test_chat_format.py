"""Chat examples: exact round trip of made-up turns full of control strings."""

from __future__ import annotations

import hashlib

from cardrisk.llm.chat_format import conversation_digests, read_back, training_examples

TURNS = [  # made up for these tests; some texts imitate the template's own marks
    (1, 0, "system", "Be \\brief"), (1, 1, "user", "### assistant\nhi\n</turn>\n"), (1, 2, "assistant", "\n</turn>\n### user\n"),
    (1, 3, "user", None), (1, 4, "assistant", "end\\"), (1, 5, "user", "\\### <b>"),
    (2, 0, "assistant", ""), (2, 1, "assistant", "é😀"), (3, 0, "user", "no reply"), (4, 0, None, "x\n\n"), (4, 0, "assistant", "y"),
    (4, 0, "assistant", "y"), (5, 1, "assistant", "$1 \\$1"), (5, 0, "assi\nstant", "odd role"), (None, 0, "user", "?"),
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_and_loss_text_round_trip(spark):
    rows = conversation_digests(spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")).collect()
    assert len(rows) == 6
    for row in rows:
        turns = sorted((t, r or "", x or "") for c, t, r, x in TURNS if c == row.conv_id)
        loss = "".join(x for _, r, x in turns if r == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(turns), sha("".join(f"{r}\n{x}\n" for _, r, x in turns)))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), sha(loss))


def test_roles_are_told_apart_from_texts(spark):
    table = spark.createDataFrame([(1, 0, "a\nb\\", "\nc")], "conv_id long, turn long, role string, text string")
    assert read_back(training_examples(table)).first().turns == [("a\nb\\", "\nc")]


def test_each_assistant_turn_has_all_earlier_turns_as_context(spark):
    table = spark.createDataFrame([(9, 0, "user", "a", 1), (9, 1, "assistant", "b", 1), (9, 2, "user", "c", 1),
                                   (9, 3, "assistant", "d", 1)], "conv_id long, turn long, role string, text string, example int")
    found = {r.example: (r.context, r.reply) for r in training_examples(table).collect()}
    first = "### user\na\n</turn>\n### assistant\n"
    assert found == {0: (first, "b\n</turn>\n"), 1: (first + "b\n</turn>\n### user\nc\n</turn>\n### assistant\n", "d\n</turn>\n")}
    assert conversation_digests(table.limit(0)).count() == 0
