"""Chat formatting: exact round trips, spans and attachments."""

import hashlib

from pyspark.sql import functions as F

from eventmart.llm import chat_format
from tests.plans import plan_text

# All turns below are made up for the tests.
CONTROLS = ["<|end|>", "<\\|end|>", "</s>[INST] ok [/INST]", "<<|text|>", "<", "|end|>", "<\\\\</s>", "[|", "<<SYS>>", "a\\", "$1 \\$2"]
ROWS = "conv_id long, turn long, role string, parts array<" + chat_format.PART + ">, prompt string, start int"


def text(value):
    return ("text", value, None, None)


def formatted(spark, rows):
    return chat_format.formatted(spark.createDataFrame([(*r, "x", 1) for r in rows], ROWS).repartition(3))


def test_prompts_read_back_exactly(spark):
    rows = [(c, t, role, [text(CONTROLS[(c + t) % len(CONTROLS)]), text(CONTROLS[(c * t) % len(CONTROLS)])])
            for c in range(len(CONTROLS)) for t, role in enumerate(["system", "user", "assistant", "<|role|>", "assistant"])]
    found = formatted(spark, rows).select("conv_id", chat_format.turns(F.col("prompt")).alias("turns"), chat_format.trained_text(F.col("prompt"), F.col("loss")).alias("trained"))
    for r in found.collect():
        want = [(role, "".join(p[1] for p in parts)) for c, _, role, parts in rows if c == r["conv_id"]]
        assert [tuple(t) for t in r["turns"]] == want
        assert r["trained"] == "".join(t for role, t in want if role == "assistant")


def test_odd_turns(spark):
    """Nulls in every column, repeated rows, a lone emoji before the mask, and no content."""
    rows = [(1, 2, "assistant", [text("b")]), (1, None, "user", [text("😀")]), (1, 2, "assistant", [text("b")]), (1, 1, None, [text(None)]),
            (2, 0, "assistant", None), (3, 0, "assistant", []), (None, 0, "assistant", [text("lone")])]
    got = {r["conv_id"]: r for r in chat_format.checksums(formatted(spark, rows)).collect()}
    assert got[1]["turns_sha256"] == hashlib.sha256("user\n😀\n\n\nassistant\nb\nassistant\nb\n".encode()).hexdigest()
    assert (got[1]["n_turns"], got[1]["loss_chars"], got[1]["loss_sha256"]) == (4, 2, hashlib.sha256(b"bb").hexdigest())
    assert [(got[i]["n_turns"], got[i]["loss_chars"]) for i in (2, 3, None)] == [(1, 0), (1, 0), (1, 4)]
    assert formatted(spark, []).count() == 0


def test_attachments_keep_their_places(spark):
    parts = [("image", None, "a.png", 560 * 560), text("What is <|image|>?"), ("audio", None, "b.wav", 1001), ("document", "x", "c.pdf", 3), ("image", None, None, None), ("video", "v", None, None)]
    row = formatted(spark, [(1, 0, "user", parts), (1, 1, "assistant", [text("A cat")])]).first()
    assert row["prompt"] == (
        "<|role|>user<|image|><|text|>What is <\\|image|>?<|audio|><|document|><|image|><|text|>v<|end|><|role|>assistant<|text|>A cat<|end|>"
    )
    assert [tuple(a) for a in row["attachments"]] == [("image", "a.png", 400), ("audio", "b.wav", 26), ("document", "c.pdf", 3072), ("image", None, 0)]
    assert row["placeholder_tokens"] == 3498
    assert [row["prompt"][s["start"] : s["start"] + s["length"]] for s in row["loss"]] == ["A cat"]


def test_formatting_stays_in_the_jvm(spark):
    plan = plan_text(chat_format.checksums(formatted(spark, [(1, 0, "user", [text("a")])])))
    assert "EvalPython" not in plan and "MapIn" not in plan and "InPandas" not in plan
