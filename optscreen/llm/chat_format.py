"""Turn chat records of different layouts into one marked-up text with a loss mask.

A record is a JSON object. The hash of its nested field paths selects the
mapping that reads its turns, so new layouts are added by naming their paths.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role: string, text: string>>"

# Field paths of a layout, and the SQL that reads its turns from column ``record``.
LAYOUTS = {
    ("messages", "messages.content", "messages.role"): "transform(from_json(record, 'messages array<struct<role: string, content: string>>').messages, m -> struct(m.role as role, m.content as text))",
    ("conversations", "conversations.from", "conversations.value"): """transform(from_json(record, 'conversations array<struct<`from`: string, value: string>>').conversations,
        m -> struct(case m.`from` when 'human' then 'user' when 'gpt' then 'assistant' else m.`from` end as role, m.value as text))""",
    ("instruction", "output"): "array(struct('user' as role, record:instruction as text), struct('assistant' as role, record:output as text))",
    ("input", "instruction", "output"): "array(struct('user' as role, concat_ws('\\n\\n', record:instruction, nullif(record:input, '')) as text), struct('assistant' as role, record:output as text))",
    ("prompt", "response"): "array(struct('user' as role, record:prompt as text), struct('assistant' as role, record:response as text))",
    ("completion", "prompt"): "array(struct('user' as role, record:prompt as text), struct('assistant' as role, record:completion as text))",
}
LISTS = ("conversations", "messages")

# Strings that steer a model in common chat templates, after their first character.
_CONTROL = r"(\|im_start\||\|im_end\||/?s>|</?SYS>>|/?INST\])"


def _json_fields(sql: str) -> str:
    """Replace ``record:name`` by a lookup of a top-level text field."""
    return re.sub(r"record:(\w+)", r"get_json_object(record, '$.\1')", sql)


def field_paths(record: Column) -> Column:
    """Sorted known field paths of a JSON record, those of a list read from its first element."""

    def below(name: str) -> Column:
        keys = F.json_object_keys(F.get_json_object(record, f"$.{name}[0]"))
        return F.transform(keys, lambda key: F.concat(F.lit(f"{name}."), key))

    known = sorted({p for paths in LAYOUTS for p in paths})
    none = F.array().cast("array<string>")
    paths = F.concat(*[F.coalesce(p, none) for p in (F.json_object_keys(record), *map(below, LISTS))])
    return F.array_sort(F.array_intersect(paths, F.array(*map(F.lit, known))))


def canonical_turns(records: DataFrame) -> DataFrame:
    """Add ``turns``, a list of ``role, text``, to rows with a JSON column ``record``.

    Unknown fields are ignored. A record that fits no layout, an empty list and
    a null record have null turns; null roles and texts read as empty.
    """
    layout = F.xxhash64(F.concat_ws(",", field_paths(F.col("record"))))
    turns = F.lit(None).cast(TURNS)
    for paths, mapping in LAYOUTS.items():
        turns = F.when(F.col("layout") == F.xxhash64(F.lit(",".join(sorted(paths)))), F.expr(_json_fields(mapping)).cast(TURNS)).otherwise(turns)
    filled = F.transform("turns", lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    return records.withColumn("layout", layout).withColumn("turns", turns).withColumn("turns", filled).drop("layout")


def escape(text: Column) -> Column:
    """Put a backslash after the first character of each control string, and one more where some are there."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def format_chats(chats: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Write each row's ``turns`` as one text, ``formatted``, with ``loss_spans``.

    A turn reads ``<|im_start|>role, line feed, text, <|im_end|>, line feed``.
    Control strings inside texts are escaped and roles are URL-encoded, so
    ``read_chats`` gets back what went in. ``loss_spans`` lists ``start, length``
    in code points of the texts that count in training, in order.
    """
    pieces = F.transform(
        "turns",
        lambda t: F.struct(F.concat(F.lit("<|im_start|>"), F.url_encode(t["role"]), F.lit("\n")).alias("head"), escape(t["text"]).alias("body"), (t["role"] == trained_role).alias("trained")),
    )
    tail = "<|im_end|>\n"
    spans = F.aggregate(
        "pieces",
        F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans")),
        lambda s, p: F.struct(
            (s["at"] + F.length(p["head"]) + F.length(p["body"]) + len(tail)).alias("at"),
            F.when(p["trained"], F.array_append(s["spans"], F.struct((s["at"] + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length")))).otherwise(s["spans"]).alias("spans"),
        ),
        lambda s: s["spans"],
    )
    formatted = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(tail))), "")
    return chats.withColumn("pieces", pieces).withColumns({"formatted": formatted, "loss_spans": spans}).drop("pieces")


def read_chats(formatted: DataFrame) -> DataFrame:
    """Read ``turns`` and ``loss_texts`` back from ``formatted`` and ``loss_spans``."""
    parts = F.split("formatted", r"<\|im_end\|>\n")
    turns = F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda p: F.struct(F.url_decode(F.substring_index(F.substr(p, F.lit(13)), "\n", 1)).alias("role"), unescape(F.substr(p, F.position(F.lit("\n"), p) + 1)).alias("text")),
    )
    losses = F.transform("loss_spans", lambda s: unescape(F.substr(F.col("formatted"), s["start"], s["length"])))
    return formatted.withColumns({"turns": turns, "loss_texts": losses})


def conversation_records(rows: DataFrame) -> DataFrame:
    """One JSON record of messages per ``conv_id``, from rows ``conv_id, turn, role, text`` in the order of their turns."""
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    messages = F.transform(F.sort_array(F.collect_list(message)), lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content")))
    return rows.groupBy("conv_id").agg(messages.alias("messages")).select("conv_id", F.to_json(F.struct("messages")).alias("record"))


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Format conversations and digest what is read back from the output.

    Returns per ``conv_id``: ``n_turns``, ``turns_sha256`` (role, line feed,
    text, line feed per turn), ``loss_chars``, ``loss_sha256`` (all trained
    text) and ``formatted_chars``. Null texts read as empty; rows of one turn
    are ordered by role and text; repeated rows are turns of their own.
    """
    back = read_chats(format_chats(canonical_turns(conversation_records(rows))).select("conv_id", "formatted", "loss_spans"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("loss_texts", "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
