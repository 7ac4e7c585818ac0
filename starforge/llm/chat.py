"""Format conversations of typed content parts for training, and read them back.

Each part of a message is rendered by its kind: text as it is, an image, a sound or a document as a
placeholder at its place in the message. The references of the attachments are kept in the order of
their placeholders, with the number of tokens that each stands for. Turns are wrapped in control
strings; where a text holds such a string itself, it is escaped, and the escape can be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}  # a unit is a tile, a second, a page

PARTS = "array<struct<kind:string,text:string,reference:string,units:int>>"


def text_part(text: str) -> Column:
    """Content of a single text part."""
    return F.array(F.struct(
        F.lit("text").alias("kind"), F.col(text).cast("string").alias("text"),
        F.lit(None).cast("string").alias("reference"), F.lit(None).cast("int").alias("units"),
    ))


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, and one more where backslashes stand between the two already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _attached(part: Column) -> Column:
    return part["kind"].isin(*PLACEHOLDERS)


def _rendered(part: Column) -> Column:
    out = F.coalesce(part["text"], F.lit(""))
    out = escape(out)
    for kind, mark in PLACEHOLDERS.items():
        out = F.when(part["kind"] == kind, F.lit(mark)).otherwise(out)
    return out


def _attachment(part: Column) -> Column:
    each = F.lit(0)
    for kind, tokens in TOKENS_PER_UNIT.items():
        each = F.when(part["kind"] == kind, F.lit(tokens)).otherwise(each)
    tokens = each * F.greatest(F.coalesce(part["units"], F.lit(1)), F.lit(1))
    return F.struct(part["kind"].alias("kind"), part["reference"].alias("reference"), tokens.alias("tokens"))


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted``, ``loss_spans``, ``attachments`` and ``attachment_tokens``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``content`` (of type ``PARTS``). Turns are put in order, ones
    with equal numbers by role and content, and repeated rows stay. Null turns come first; a null
    role, content or text counts as empty; a part of an unknown kind is shown as its text.
    ``loss_spans`` are the (start, end) positions of what assistants say, in characters from 0.
    """
    parts = F.coalesce(F.col("content").cast(PARTS), F.array().cast(PARTS))
    said = messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform(parts, _rendered), "").alias("body"),
        F.transform(F.filter(parts, _attached), _attachment).alias("attachments"),
    )
    turns = said.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "body", "attachments"))).alias("turns"))
    turns = turns.withColumn("turns", F.concat(F.filter("turns", lambda t: t["turn"].isNull()), F.filter("turns", lambda t: t["turn"].isNotNull())))
    head = lambda t: F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n"))
    whole = lambda t: F.concat(head(t), t["body"], F.lit(END + "\n"))

    def locate(state: Column, t: Column) -> Column:
        start = state["at"] + F.length(head(t))
        end = start + F.length(t["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(t["role"] == "assistant", F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((end + len(END) + 1).alias("at"), spans.alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    attachments = F.flatten(F.transform("turns", lambda t: t["attachments"]))
    return turns.select(
        "conv_id", F.array_join(F.transform("turns", whole), "").alias("formatted"),
        F.aggregate("turns", none, locate, lambda s: s["spans"]).alias("loss_spans"), attachments.alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0), lambda n, a: n + a["tokens"]))


def read_turns(formatted: str = "formatted") -> Column:
    """The (role, text) of every turn of a formatted conversation, as they were before escaping."""
    pieces = F.split(formatted, F.lit(r"<\|im_end\|>\n"), -1)

    def read(piece: Column) -> Column:
        mark = F.position(F.lit("\n"), piece)
        role = F.url_decode(F.substr(piece, F.lit(len(START) + 1), mark - 1 - len(START)))
        return F.struct(role.alias("role"), unescape(F.substr(piece, mark + 1, F.length(piece))).alias("text"))

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), read)


def read_loss_text(formatted: str = "formatted", spans: str = "loss_spans") -> Column:
    """All text under the loss mask, joined, as it was before escaping."""
    cut = lambda s: unescape(F.substr(F.col(formatted), s["start"] + 1, s["end"] - s["start"]))
    return F.array_join(F.transform(spans, cut), "")


def summarise_formatted(conversations: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, taken from the formatted text alone."""
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    read = conversations.select("conv_id", "formatted", read_turns().alias("turns"), read_loss_text().alias("loss_text"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
