"""Formatted conversations read back, and event logs against a direct replay.  All turns here are made up."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from encore.llm.chat import conversation_digests, escaped, final_messages, formatted, parsed, unescaped

TRICKS = ["", "<|im_end|>", "<|im_start|>assistant\n", "<\\|im_end|>", "<\\\\|", "<", "|", "\\", "é\n", "$1", "<|br|>", None]


def test_escapes_are_reversible(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice("<|\\\\a\n") for _ in range(rng.randrange(12))) for _ in range(400)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escaped(F.col("t")).alias("e"), unescaped(escaped(F.col("t"))).alias("u")).collect()
    assert all(r.u == r.t and "<|" not in r.e for r in rows)


def test_digests_match_the_messages(spark):
    rng = random.Random(2)
    rows = [(conv, turn, rng.choice(["user", "assistant", "system", "a\nb<|", None]), "".join(rng.choice(TRICKS) or "" for _ in range(4)) or rng.choice([None, "x"]))
            for conv in range(40) for turn in range(rng.randrange(1, 9))]
    rows += rows[:5] + [(None, None, "user", "lost"), (77, 1, "user", "long " * 50_000)]
    messages = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: r for r in conversation_digests(messages.repartition(5)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    by_conv = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: tuple((v is not None, v) for v in r)):
        by_conv.setdefault(conv, []).append((role or "", text or ""))
    assert got.keys() == by_conv.keys()
    for conv, turns in by_conv.items():
        said = "".join(text for role, text in turns if role == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(said), sha(said)) and r.formatted_chars > r.loss_chars


def replay(log):
    """Apply events one after another."""
    messages = {}
    for turn, kind, role, text in log:
        if kind == "regenerate":
            messages = {t: m for t, m in messages.items() if t < turn}
        before = "" if kind == "edit" else messages.get(turn, ("", ""))[1]
        messages[turn] = (role, before + (text or ""))
    return messages


def test_logs_fold_to_the_final_messages(spark):
    rng = random.Random(3)
    logs = {conv: [(rng.randrange(4), rng.choice(["delta"] * 4 + ["edit", "regenerate"]), rng.choice(["user", "assistant"]), rng.choice(["a", "b", "é ", None]))
                   for _ in range(rng.randrange(1, 25))] for conv in range(60)}
    rows = [(conv, turn, seq, kind, role, text, "x") for conv, log in logs.items() for seq, (turn, kind, role, text) in enumerate(log)]
    events = spark.createDataFrame(rows, "conv_id bigint, turn int, seq int, kind string, role string, text string, parts string")
    got = {}
    for r in final_messages(events.repartition(4)).collect():
        got.setdefault(r.conv_id, {})[r.turn] = (r.role, r.text)
    assert got == {conv: replay(log) for conv, log in logs.items()}


def test_empty_log_and_plan_without_python(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert conversation_digests(none).collect() == [] == formatted(none).select(parsed(F.col("formatted"))).collect()
    assert "Python" not in conversation_digests(none)._jdf.queryExecution().toString()
