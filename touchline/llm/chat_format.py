"""Training text for chat models, rebuilt from event logs.

A chat service logs events, not messages: a message is opened, streamed in
deltas, edited, or regenerated from scratch. Events are partitioned by
conversation and folded in order of their sequence numbers into the final
messages, which are then rendered with a template.

The fold is associative: a run of events leaves either a longer text or, after
an edit or regeneration, a new one. Long messages are therefore folded in
blocks of the sequence first, and long conversations joined in blocks, so
that one task never holds all events of a conversation.

The template marks turns with control strings. Where a text has such a string
itself, a backslash is put before it; markers are always next to a space, so
escaped text can't be taken for a marker, and removing that one backslash
restores the text.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 1024       # sequence numbers folded together first
CONTROL = r"(</?s>|\[/?INST\]|<</?(?:SYS|ROLE|SAYS)>>)"
# Role -> what stands before and after a turn's text. Other roles are named.
TURNS = {"user": ("<s>[INST] ", " [/INST]"), "system": ("<<SYS>> ", " <</SYS>>"), "assistant": (" ", " </s>")}
OTHER = ("<<ROLE>> ", " <<SAYS>> ", " <</ROLE>>")


def _folded(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per key: first ``seq``, ``role``, and ``text`` from the last row
    that starts anew (``fresh``) on."""
    event = F.struct("seq", "fresh", "text", "role")
    grouped = rows.groupBy(*keys).agg(F.array_sort(F.collect_list(event)).alias("events"))
    last = F.array_max(F.transform("events", lambda e, i: F.when(e["fresh"], i + 1).otherwise(0)))
    kept = F.slice("events", F.greatest(last, F.lit(1)), F.size("events"))
    roles = F.filter(F.transform("events", lambda e: e["role"]), lambda r: r.isNotNull())
    return grouped.select(
        *keys, F.col("events")[0]["seq"].alias("seq"), (last > 0).alias("fresh"),
        F.array_join(F.transform(kept, lambda e: F.coalesce(e["text"], F.lit(""))), "").alias("text"),
        F.get(roles, F.lit(0)).alias("role"))


def final_messages(events: DataFrame) -> DataFrame:
    """Messages as they stood at the end of the log: conv_id, message_id, seq
    (of the opening event), role and text.

    ``events`` has conv_id, message_id, seq, kind, role and text. ``open``
    starts a message and names its role, ``delta`` appends text, ``edit``
    replaces it, ``regenerate`` starts again. A null text counts as empty, and
    events of an unknown kind change nothing. Numbers may have gaps.
    """
    known = events.filter(F.col("kind").isin("open", "delta", "edit", "regenerate")).select(
        "conv_id", "message_id", F.coalesce("seq", F.lit(-1)).cast("bigint").alias("seq"),
        (F.col("kind") != "delta").alias("fresh"), "text", "role")
    blocks = _folded(known.withColumn("block", F.floor(F.col("seq") / BLOCK)), "conv_id", "message_id", "block")
    return _folded(blocks, "conv_id", "message_id").drop("fresh")


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"\\$1")


def unescaped(text: str) -> str:
    return re.sub(r"\\" + CONTROL, r"\1", text)


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, ``formatted`` and ``loss``.

    ``loss`` tells which characters a model is trained on, as pairs of how many
    to skip and how many to take; these are the assistant's texts. Messages
    go by ``seq``, ties by ``message_id``. Null roles are roles without name.
    """
    body, role = escaped(F.coalesce("text", F.lit(""))), F.coalesce("role", F.lit(""))
    before = F.concat(F.lit(OTHER[0]), escaped(role), F.lit(OTHER[1]))
    after = F.lit(OTHER[2])
    for name, (opening, closing) in TURNS.items():
        before = F.when(role == name, opening).otherwise(before)
        after = F.when(role == name, closing).otherwise(after)
    parts = messages.select("conv_id", "message_id", "seq", (role == "assistant").alias("learn"),
                            before.alias("before"), body.alias("body"), after.alias("after"))
    whole = F.length("before") + F.length("body") + F.length("after")
    runs = F.when(F.col("learn"), F.array(
        F.struct(F.length("before").alias("skip"), F.length("body").alias("take")),
        F.struct(F.length("after").alias("skip"), F.lit(0).alias("take")),
    )).otherwise(F.array(F.struct(whole.alias("skip"), F.lit(0).alias("take"))))
    turns = parts.select("conv_id", "seq", "message_id", F.floor(F.col("seq") / BLOCK).alias("block"),
                         F.concat("before", "body", "after").alias("formatted"), runs.alias("loss"))

    def joined(rows, order, *keys):
        piece = F.struct(*order, "formatted", "loss")
        grouped = rows.groupBy(*keys).agg(F.array_sort(F.collect_list(piece)).alias("p"))
        return grouped.select(*keys, F.array_join("p.formatted", "").alias("formatted"),
                              F.flatten("p.loss").alias("loss"))

    return joined(joined(turns, ["seq", "message_id"], "conv_id", "block"), ["block"], "conv_id")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a rendered conversation."""
    turns, at = [], 0

    def until(mark):
        nonlocal at
        end = formatted.index(mark, at)
        found, at = formatted[at:end], end + len(mark)
        return unescaped(found)

    while at < len(formatted):
        for role, (opening, closing) in TURNS.items():
            if formatted.startswith(opening, at):
                at += len(opening)
                turns.append((role, until(closing)))
                break
        else:
            at += len(OTHER[0])
            role = until(OTHER[1])
            turns.append((role, until(OTHER[2])))
    return turns


def learned_texts(formatted: str, loss) -> list[str]:
    """The texts under the loss mask, as they were before escaping."""
    texts, at = [], 0
    for run in loss:
        at += run["skip"]
        if run["take"]:
            texts.append(unescaped(formatted[at:at + run["take"]]))
        at += run["take"]
    return texts


def digests(rendered: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of rendered conversations, read back from
    the text and its loss mask: of all turns (role, newline, text, newline)
    and of what a model is trained on."""
    from hashlib import sha256

    def read(batches):
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns = read_turns(row["formatted"])
                learned = "".join(learned_texts(row["formatted"], row["loss"]))
                rows.append({
                    "conv_id": row["conv_id"], "n_turns": len(turns),
                    "turns_sha256": sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                    "loss_chars": len(learned), "loss_sha256": sha256(learned.encode()).hexdigest(),
                    "formatted_chars": len(row["formatted"])})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))

    return rendered.select("conv_id", "formatted", "loss").mapInArrow(
        read, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
