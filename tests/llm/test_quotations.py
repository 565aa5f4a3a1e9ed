"""Conversations rebuilt from quotations, on invented exchanges."""

from __future__ import annotations

import random

from voltlake.llm.quotations import conversations, quote_levels


def quoted(text: str) -> str:
    return "\n".join(("> " if not line.startswith(">") else ">") + line for line in text.split("\n"))


def test_levels():
    assert quote_levels("a\n> b\n>> c\n> > d\n>e\n\nf") == ["a\n\nf", "b\ne", "c\nd"]
    assert quote_levels("") == [""]


def rows(spark, messages):
    found = conversations(spark.createDataFrame(messages, "message_id long, text string, top string")).collect()
    return {r.message_id: (r.conversation_id, r.position, r.parent_id, r.body) for r in found}


def test_random_trees_are_rebuilt(spark):
    r, texts, expected = random.Random(3), {}, {}
    for i in range(200):
        parent = r.choice([None, *range(i)]) if i % 10 else None
        body = f"message {i}\nsecond line {r.random()}"
        texts[i] = body if parent is None else f"{quoted(texts[parent])}\n{body}"
        top = expected.get(parent, (i, -1))
        expected[i] = (top[0], top[1] + 1, parent, body)
    assert rows(spark, [(i, t, "x") for i, t in texts.items()]) == expected


def test_parts_of_a_message_are_linked(spark):
    texts = [
        "Hello.\nThe pump is broken. Who can mend it?\nIt leaks.",
        "Hello.\nLunch is at noon.",
        "> The pump is broken.\nI can.",
        "> Hello.\n> It leaks.\n> Who can mend it?\nSo it does.",
        "> Lunch is at noon.\nThanks",
    ]
    found = rows(spark, [(i, t, None) for i, t in enumerate(texts)])
    assert [found[i][2] for i in range(5)] == [None, None, 0, 0, 1]


def test_equal_openers_start_conversations_of_their_own(spark):
    messages = [(4 * i + j, t, None) for i in range(300) for j, t in enumerate(["Hello", f"> Hello\nfirst {i}", "> Hello\nsame", "> same\n> > Hello\nend"])]
    assert {i: x[:3] for i, x in rows(spark, messages).items()} == {
        4 * i + j: (4 * i, position, parent if parent is None else 4 * i + parent)
        for i in range(300)
        for j, (position, parent) in enumerate([(0, None), (1, 0), (1, 0), (2, 2)])
    }


def test_long_exchange_and_odd_rows(spark):
    chain = [(i, f"m{i}\n> m{i - 1}" if i else "m0", None) for i in range(70)]
    odd = [(100, None, None), (101, "", None), (102, "> unknown", None), (103, "> m5", None), (104, "m5", None), (105, "yes\n>  m5 ", None)]
    found = rows(spark, chain + odd)
    assert all(found[i][:2] == (0, i) for i in range(70))
    # 103 comes before 104, so it answers 5; 105 quotes a message that quotes nothing itself, which is 104
    assert [found[i][:3] for i in range(100, 106)] == [(100, 0, None), (101, 0, None), (102, 0, None), (0, 6, 5), (104, 0, None), (104, 1, 104)]
    assert rows(spark, []) == {}
