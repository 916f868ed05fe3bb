"""Chat formatting of conversations whose turns consist of typed parts.

A turn's content is a list of parts: text, images, audio and documents. Every
part becomes a mark of its kind, followed by the text if it is one, so that a
model's input has a placeholder exactly where each attachment stood. Marks that
occur inside texts are escaped, which makes the format reversible: ``turns``
reads conversations back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A part: its kind, its text, or where its attachment lies and that one's size in the kind's unit.
PART = "struct<kind:string,text:string,ref:string,size:bigint>"

#: Units of an attachment that make one token of a model: pixels of an image (patches of 28 by 28), milliseconds of audio.
UNITS_PER_TOKEN = {"image": 28 * 28, "audio": 40}

#: Tokens of each page of a document.
PAGE_TOKENS = 1024

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
KINDS = ("image", "audio", "document")

#: What opens a control string of this template or of common models', the escapes in it so far, and the rest.
CONTROL = r"([<\[])(\\*)(?=\||/?s>|/?INST\]|/?SYS>)"
ESCAPED = r"([<\[])\\(\\*)(?=\||/?s>|/?INST\]|/?SYS>)"


def escaped(text: Column) -> Column:
    """``text`` with one backslash more inside every control string; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), CONTROL, r"$1\\$2")


def unescaped(text: Column) -> Column:
    """Undoes ``escaped``."""
    return F.regexp_replace(text, ESCAPED, "$1$2")


def text_part(text: Column) -> Column:
    """The content of a turn that is one text."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), none.alias("ref"), none.alias("size"))).cast(f"array<{PART}>")


def visited(part: Column) -> Column:
    """What a part adds to the prompt: its mark, its text, and for an attachment the tokens its placeholder expands to."""
    size = F.greatest(F.coalesce(part["size"], F.lit(0)), F.lit(0))
    tokens = {kind: F.ceil(size / units) for kind, units in UNITS_PER_TOKEN.items()} | {"document": size * PAGE_TOKENS}
    cases = [(part["kind"] == kind, F.lit(f"<|{kind}|>"), tokens[kind]) for kind in KINDS]
    mark = reduce(lambda rest, case: F.when(case[0], case[1]).otherwise(rest), cases, F.lit(TEXT))
    count = reduce(lambda rest, case: F.when(case[0], case[2]).otherwise(rest), cases, F.lit(None).cast("long"))
    text = F.when(mark == TEXT, escaped(part["text"])).otherwise("")
    return F.struct(mark.alias("mark"), text.alias("text"), part["kind"].alias("kind"), part["ref"].alias("ref"), count.alias("tokens"))


def formatted(conversations: DataFrame, trained: str = "assistant") -> DataFrame:
    """One prompt for each conversation, with its loss mask and attachments.

    ``conversations`` has conv_id, turn, role and parts (an array of ``PART``).
    Returns conv_id, prompt, loss (spans of the prompt, start from 0 and length
    in code points: the texts of the role ``trained``), attachments (kind, ref
    and tokens in the order of their placeholders) and placeholder_tokens.

    Turns are ordered by number, null first; rows that share one are all kept,
    ordered by role and parts. A null role or text counts as empty, null parts
    as none, and a part of unknown kind as text. Rows without a conv_id form
    one conversation.
    """
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("parts", F.array()).alias("parts"))
    rows = rows.withColumn("seen", F.transform("parts", visited))
    head = F.concat(F.lit(ROLE), escaped(F.col("role")))
    body = F.array_join(F.transform("seen", lambda p: F.concat(p["mark"], p["text"])), "")
    rows = rows.withColumn("head", F.length(head)).withColumn("piece", F.concat(head, body, F.lit(END)))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "parts").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)))

    def span(part: Column, place: Column) -> Column:
        earlier = F.aggregate(F.slice("seen", F.lit(1), place), F.lit(0), lambda n, p: n + F.length(p["mark"]) + F.length(p["text"]))
        start = F.col("start") + F.col("head") + earlier + F.length(part["mark"])
        return F.struct(start.alias("start"), F.length(part["text"]).alias("length"), (part["mark"] == TEXT).alias("text"))

    spans = F.filter(F.transform("seen", span), lambda s: s["text"])
    spans = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length")))
    files = F.filter("seen", lambda p: p["tokens"].isNotNull())
    files = F.transform(files, lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), p["tokens"].alias("tokens")))
    rows = rows.select("conv_id", "start", "piece", F.when(F.col("role") == trained, spans).otherwise(F.array()).alias("loss"), files.alias("files"))
    turns = F.sort_array(F.collect_list(F.struct("start", "piece", "loss", "files")))  # no two turns start at one place
    whole = rows.groupBy("conv_id").agg(turns.alias("turns"))
    whole = whole.select(
        "conv_id",
        F.array_join("turns.piece", "").alias("prompt"),
        F.flatten("turns.loss").alias("loss"),
        F.flatten("turns.files").alias("attachments"),
    )
    return whole.withColumn("placeholder_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def turns(prompt: Column) -> Column:
    """The turns of a prompt, read back: an array of role and text, attachments left out."""
    pieces = F.filter(F.split(prompt, r"<\|end\|>"), lambda p: p != "")

    def turn(piece: Column) -> Column:
        parts = F.split(piece, r"<\|(?=(?:text|image|audio|document)\|>)")
        texts = F.filter(F.slice(parts, F.lit(2), F.size(parts)), lambda p: p.startswith("text|>"))
        role = F.substring(parts[0], F.lit(len(ROLE) + 1), F.length(parts[0]))
        text = F.array_join(F.transform(texts, lambda t: unescaped(F.substring(t, F.lit(len("text|>") + 1), F.length(t)))), "")
        return F.struct(unescaped(role).alias("role"), text.alias("text"))

    return F.transform(pieces, turn)


def trained_text(prompt: Column, loss: Column) -> Column:
    """All text under the loss mask, read back from the prompt."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substring(prompt, (s["start"] + 1).cast("int"), s["length"]))), "")


def checksums(prompts: DataFrame) -> DataFrame:
    """What the prompts of ``formatted`` hold, read back from them, to compare with their source.

    Returns conv_id, n_turns, turns_sha256 (over role, line feed, text and line
    feed of every turn), loss_chars and loss_sha256 (all text under the mask)
    and formatted_chars.
    """
    rows = prompts.select("conv_id", "prompt", turns(F.col("prompt")).alias("turns"), trained_text(F.col("prompt"), F.col("loss")).alias("trained"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("prompt").cast("long").alias("formatted_chars"),
    )
