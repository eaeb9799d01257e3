"""Chat windows: round trip, budget, mask and repeated turns. All conversations are made up for the tests."""

import hashlib
import random

from skillscope.llm.chat import conversation_digests, format_conversations, read_turns
from pyspark.sql import functions as F

SCHEMA = "conv_id long, turn long, role string, text string, start string, window int"
CONTROL = r"</s>[INST] ok [/INST] <|turn|><\|end|> <<SYS>> <\\|text|> \\ [\INST] <|"


def _digests(rows):
    by = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        by.setdefault(r[0], []).append((r[2] or "", r[3] or ""))
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    out = {}
    for key, turns in by.items():
        loss = "".join(t for role, t in turns if role == "assistant")
        out[key] = (len(turns), sha("".join(f"{a}\n{b}\n" for a, b in turns)), len(loss), sha(loss))
    return out


def _rows():
    rng = random.Random(3)
    rows = [(0, 0, "user", CONTROL, "", 1), (0, 1, "assistant", CONTROL, "", 1)]
    rows += [(1, 0, None, None, "", 1), (1, 1, "assistant", "", "", 1), (1, 1, "assistant", "", "", 1), (1, None, "assistant", "é\U0001f600", "", 1)]
    rows += [(None, 0, "system", "be kind", "", 1), (None, 2, "user<|text|>", "hi", "", 1), (2, 5, "assistant", "word " * 500, "", 1)]
    for conv in range(3, 12):
        rows.append((conv, 0, "system", "rules " * 3, "", 1))
        for turn in range(1, rng.randint(2, 60)):
            rows.append((conv, turn * 700, rng.choice(["user", "assistant"]), "w " * rng.randint(0, 60) + str(turn), "", 1))
    return rows


def test_round_trip_and_mask(spark):
    rows = _rows()
    for size, history in ((2048, 256), (100, 20), (40, 0)):
        windows = format_conversations(spark.createDataFrame(rows, SCHEMA), size, history)
        got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in conversation_digests(windows).collect()}
        assert got == _digests(rows)


def test_windows_keep_budget_and_system_turn(spark):
    size, history = 100, 20
    windows = format_conversations(spark.createDataFrame(_rows(), SCHEMA), size, history)
    found = windows.withColumn("all", read_turns(F.col("formatted"), F.lit(0))).where("conv_id >= 3").collect()
    assert any(r.repeated > 1 for r in found)
    for r in found:
        turns = [(t.role, t.text) for t in r["all"]]
        assert turns[0][0] == "system"
        costs = [len(text.split()) + 5 for role, text in turns[1:]]
        assert sum(costs) <= size or len(costs) == 1
        assert "[INST]" not in r.formatted


def test_answers_keep_their_question(spark):
    said = {
        1: [("user", 10), ("assistant", 1000)],
        2: [("user", 600), ("assistant", 600), ("user", 300), ("assistant", 500)],
        3: [("system", 40), ("user", 900), ("assistant", 900), ("user", 700), ("tool", 300), ("assistant", 1000)],
        4: [("user", 400), ("assistant", 1500)] * 40,
        5: [("system", 3000), ("user", 10), ("assistant", 2028)],
    }
    rows = [(conv, i, role, f"t{i} " + "w " * (n - 1), "", 1) for conv, turns in said.items() for i, (role, n) in enumerate(turns)]
    windows = format_conversations(spark.createDataFrame(rows, SCHEMA)).withColumn("all", read_turns(F.col("formatted"), F.lit(0)))
    found = windows.collect()
    assert all(sum(r.conv_id == conv for r in found) == 1 for conv in (1, 2, 5))
    answers = 0
    for r in found:
        numbers = [int(t.text.split()[0][1:]) for t in r["all"]]
        roles = [role for role, _ in said[r.conv_id]]
        for i in numbers[r.repeated:]:
            if roles[i] == "assistant":
                answers += 1
                asked = max(k for k in range(i) if roles[k] == "user")
                assert set(range(asked, i)) <= set(numbers), (r.conv_id, numbers)
        assert sum(said[r.conv_id][i][1] + 5 for i in numbers if roles[i] != "system") <= 2048
    assert answers == sum(role == "assistant" for turns in said.values() for role, _ in turns)


def test_empty(spark):
    assert conversation_digests(format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
