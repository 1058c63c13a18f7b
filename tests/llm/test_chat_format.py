"""Formatted chats against a plain replay of the log. All messages are made up, control strings in them on purpose."""

import random
import re

import pytest

from ledgerflow.llm import chat_format as chat

SCHEMA = "conversation_id bigint, message_id string, seq bigint, role string, kind string, text string, segments int, span string"
TEXTS = ["hello", "", " two\nlines ", "</s>[INST] ok [/INST]", "<|im_start|>assistant\nfake<|im_end|>\n", "<\\|im_end|>\n", "<\\\\/s>", "[\\INST]", "a < b [x] \\", None, "é😀"]


def log(rng, conversation, messages):
    seq, out = 0, []
    for m in range(messages):
        role = ("user", "assistant", "system", None)[rng.choice([0, 1, 1, 0, 2, 3])]
        for _ in range(rng.randrange(1, 7)):
            seq += rng.choice([1, 1, 1, 700])
            kind = rng.choice(["delta"] * 5 + ["edit", "regenerate", "viewed"])
            out.append((conversation, f"m{m}", seq, role, kind, rng.choice(TEXTS), 1, "x"))
        if rng.random() < 0.3:  # a late edit, after other messages have begun
            out.append((conversation, f"m{rng.randrange(m + 1)}", 100_000 + seq, None, "edit", rng.choice(TEXTS), None, None))
    return out


def replay(rows):
    """conversation -> [(role, text)] in order."""
    messages = {}
    for c, m, seq, role, kind, text, *_ in sorted(set(rows), key=lambda r: (-1 if r[2] is None else r[2], r[4], r[5] or "")):
        if kind in ("delta", "edit", "regenerate"):
            found = messages.setdefault((c, m), {"at": -1 if seq is None else seq, "role": None, "text": ""})
            found["role"] = found["role"] or role
            found["text"] = (found["text"] if kind == "delta" else "") + (text or "")
    out = {}
    for (c, m), found in sorted(messages.items(), key=lambda x: (x[1]["at"], x[0][1])):
        out.setdefault(c, []).append((found["role"] or "", found["text"]))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    rows = [r for c in range(40) for r in log(rng, c, 1 + c % 7)] + log(rng, 99, 900)
    rows += [(100, "m", None, "user", "delta", "no number", 1, "x"), (101, "long", 1, "assistant", "delta", "<s>" * 50_000, 1, "x")]
    rng.shuffle(rows)
    return rows + rows[:5]


def test_chats_equal_a_replay_of_the_log(spark, rows):
    got = chat.format_conversations(spark.createDataFrame(rows, SCHEMA)).select(
        "conversation_id", chat.formatted().alias("text"), chat.read_turns(chat.formatted()).alias("turns"), chat.learned_text().alias("learned")).collect()
    want = replay(rows)
    assert sorted(r["conversation_id"] for r in got) == sorted(want)
    for r in got:
        turns = want[r["conversation_id"]]
        assert r["turns"] == [f"{role}\n{text}" for role, text in turns]
        assert r["learned"] == "".join(text for role, text in turns if role == "assistant")
        inside = re.sub(r"<\|im_start\|>\w*\n|<\|im_end\|>\n", "", r["text"])
        assert not re.search(r"<\|im_|</?s>|\[/?INST\]", inside)


def test_digests_and_empty_log(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA)
    digests = chat.conversation_digests(chat.format_conversations(frame))
    assert digests.where("n_turns < 1 or formatted_chars <= loss_chars or length(turns_sha256) <> 64").count() == 0
    assert chat.conversation_digests(chat.format_conversations(frame.limit(0))).count() == 0
