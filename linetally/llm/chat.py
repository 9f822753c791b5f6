r"""Training texts from the event log of a chat service.

A log has one row per event: ``conv_id, turn, part, role, seq, event, text``; ``part``
tells messages of one turn apart. A message
grows by ``delta`` events, an ``edit`` replaces all of it, and a ``regenerate``
discards it, to be streamed anew. Messages are put together first, each from its
own events, so a long conversation is spread over tasks until its finished
messages form one text.

Each turn is rendered as ``<|start|>role<|text|>message<|end|>``. A marker that
occurs inside a message gets one more backslash after its ``<``, which reading
takes away again, so every text survives unchanged. The loss mask lists, for each
assistant message, the turn's place and the range of its text within the turn.

Null texts are empty. A message has the role of its first event that names one, or
an empty one. A null conversation id is a conversation of its own. An event that is
logged twice applies once; different events of equal ``seq`` apply in order of their
event and text. An empty log gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
#: Special strings of common chat templates are escaped too, as tokenizers treat them as control tokens.
_CONTROL = r"(\|(?:start|text|end|im_start|im_end|endoftext)\||/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    """``text`` with one more backslash inside every control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def messages(events: DataFrame) -> DataFrame:
    """``conv_id, turn, part, role, text``: every message as its events left it."""
    event = F.struct("seq", "event", F.coalesce("text", F.lit("")).alias("text"))
    folded = events.groupBy("conv_id", "turn", "part").agg(
        F.array_sort(F.collect_set(event)).alias("events"),
        F.min_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
    )
    # What counts begins with the last event that is no delta; a regeneration adds no text of its own.
    start = F.array_max(F.transform("events", lambda e, i: F.when(e["event"] != "delta", i).otherwise(0)))
    live = F.slice("events", start + 1, F.size("events"))
    texts = F.transform(live, lambda e: F.when(e["event"] == "regenerate", "").otherwise(e["text"]))
    return folded.select("conv_id", "turn", "part", "role", F.array_join(texts, "").alias("text"))


def render(finished: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """``conv_id, formatted, loss_mask`` from finished messages, turns in order."""
    role = F.url_encode(F.coalesce("role", F.lit("")))
    head = F.concat(F.lit(START), role, F.lit(TEXT))
    text = escaped(F.coalesce("text", F.lit("")))
    turns = finished.select(
        "conv_id",
        F.struct(
            "turn",
            "part",
            F.concat(head, text, F.lit(END)).alias("block"),
            F.when(F.col("role") == learned_role, F.char_length(head)).alias("start"),
            F.char_length(text).alias("length"),
        ).alias("t"),
    )
    together = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    mask = F.transform("turns", lambda t, i: F.struct(i.alias("place"), t["start"].alias("start"), t["length"].alias("length")))
    return together.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: t["block"]), "").alias("formatted"),
        F.filter(mask, lambda m: m["start"].isNotNull()).alias("loss_mask"),
    )


def read_back(rendered: DataFrame) -> DataFrame:
    """``conv_id, formatted, turns, learned``: roles and texts, and the texts under the loss mask."""
    blocks = F.split("formatted", r"(?<=<\|end\|>)", -1)
    split = rendered.withColumn("_blocks", F.filter(blocks, lambda b: b != ""))

    def turn(block: Column) -> Column:
        head = F.substring_index(block, TEXT, 1)
        body = block.substr(F.char_length(head) + len(TEXT) + 1, F.char_length(block) - F.char_length(head) - len(TEXT) - len(END))
        return F.struct(
            F.url_decode(head.substr(F.lit(len(START) + 1), F.char_length(head))).alias("role"),
            unescaped(body).alias("text"),
        )

    under_mask = F.transform(
        "loss_mask",
        lambda m: unescaped(F.element_at("_blocks", m["place"] + 1).substr(m["start"] + 1, m["length"])),
    )
    return split.select("conv_id", "formatted", F.transform("_blocks", turn).alias("turns"), under_mask.alias("learned"))


def chat_digests(events: DataFrame) -> DataFrame:
    """Format a whole log and read the result back: turns and learned text per conversation, as digests."""
    read = read_back(render(messages(events)))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
