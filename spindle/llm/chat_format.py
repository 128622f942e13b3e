"""One training template for conversations that arrive in many JSON layouts.

Chat corpora name the same things differently: ``messages`` with ``role`` and
``content``, ``conversations`` with ``from`` and ``value``, or flat ``prompt`` and
``response`` fields.  A record's layout shows in which field paths it fills.  The
hash of those paths, its fingerprint, selects a declarative mapping to canonical
turns.  A new layout is one more :class:`Layout`.

The template wraps each turn in control strings.  ``&``, ``<`` and ``[`` inside
roles and texts are escaped, so that no text can close a turn or forge one, in
this or another common template, and reading back gives the exact text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "<|turn|>", "<|text|>", "<|end|>"
#: Escaped characters, in the order of escaping; reading back takes them in reverse.
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), ("[", "&#91;"))

#: All fields that any layout reads.
RECORD_SCHEMA = """
    messages array<struct<role: string, content: string>>,
    conversations array<struct<`from`: string, value: string>>,
    system string, prompt string, response string, instruction string, input string, output string
"""
#: Field path -> SQL condition that the parsed record fills it.
PATHS = {
    "messages": "r.messages is not null",
    "messages[].role": "exists(r.messages, m -> m.role is not null)",
    "messages[].content": "exists(r.messages, m -> m.content is not null)",
    "conversations": "r.conversations is not null",
    "conversations[].from": "exists(r.conversations, m -> m.`from` is not null)",
    "conversations[].value": "exists(r.conversations, m -> m.value is not null)",
} | {f: f"r.{f} is not null" for f in ("system", "prompt", "response", "instruction", "input", "output")}


@dataclass(frozen=True)
class Layout:
    """Paths that records of a layout always fill, paths they may fill, and their turns as SQL."""

    name: str
    required: tuple[str, ...]
    optional: tuple[str, ...]
    turns: str


def _flat(*turns: tuple[str, str]) -> str:
    made = ", ".join(f"named_struct('role', '{role}', 'text', {text})" for role, text in turns)
    return f"filter(array({made}), t -> t.text is not null)"


LAYOUTS = (
    Layout(
        "messages", ("messages",), ("messages[].role", "messages[].content"),
        "transform(r.messages, m -> named_struct('role', m.role, 'text', m.content))",
    ),
    Layout(
        "conversations", ("conversations",), ("conversations[].from", "conversations[].value"),
        "transform(r.conversations, m -> named_struct('role', case m.`from` when 'human' then 'user' "
        "when 'gpt' then 'assistant' else m.`from` end, 'text', m.value))",
    ),
    Layout(
        "prompt", ("prompt", "response"), ("system",),
        _flat(("system", "r.system"), ("user", "r.prompt"), ("assistant", "r.response")),
    ),
    Layout(
        "instruction", ("instruction", "output"), ("input", "system"),
        _flat(("system", "r.system"), ("user", "concat_ws('\\n\\n', r.instruction, nullif(r.input, ''))"),
              ("assistant", "r.output")),
    ),
)


def _fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(paths, "\n"))


def layout_table(spark, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``fingerprint`` and ``layout`` name for every set of paths that a layout allows."""
    rows = [
        (layout.name, [p for p in PATHS if p in layout.required or p in extra])
        for layout in layouts
        for n in range(len(layout.optional) + 1)
        for extra in combinations(layout.optional, n)
    ]
    table = spark.createDataFrame(rows, "layout string, paths array<string>")
    return table.select("layout", _fingerprint(F.col("paths")).alias("fingerprint"))


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Turn JSON records of mixed layouts into ``record_id``, ``layout`` and ``turns``.

    ``records`` has ``record_id`` and the JSON text ``record``; other columns are left out.  ``turns``
    is an array of ``role`` and ``text`` in order, null ones read as empty.  Fields that no layout
    knows don't matter.  Null, malformed and unknown records keep their row, with a null layout and
    no turns.
    """
    filled = F.array_compact(F.array(*[F.when(F.expr(test), F.lit(path)) for path, test in PATHS.items()]))
    parsed = records.select(
        "record_id", F.from_json("record", RECORD_SCHEMA, {"maxStringLen": str(2**31 - 1)}).alias("r")
    ).withColumn("fingerprint", _fingerprint(filled))
    turns = F.lit(None)
    for layout in layouts:
        turns = F.when(F.col("layout") == layout.name, F.expr(layout.turns)).otherwise(turns)
    return (
        parsed.join(layout_table(records.sparkSession, layouts), "fingerprint", "left")
        .select("record_id", "layout", F.coalesce(turns, F.expr("array()")).alias("turns"))
        .withColumn("turns", F.transform("turns", lambda t: F.struct(
            F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))))
    )


def escape(text: Column) -> Column:
    """Take the control characters out of a text, reversibly."""
    for plain, escaped in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def format_turns(conversations: DataFrame) -> DataFrame:
    """Add ``segments`` to canonical turns: the formatted conversation in pieces, with its loss mask.

    A segment has ``text`` and ``loss``.  The texts joined are the training text; ``loss`` marks what
    a model is trained to say, which is each assistant turn's text alone.
    """

    def pieces(turn: Column) -> Column:
        head = F.concat(F.lit(TURN_START), escape(turn["role"]), F.lit(ROLE_END))
        def piece(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        return F.array(
            piece(head, F.lit(False)),
            piece(escape(turn["text"]), turn["role"] == "assistant"),
            piece(F.lit(TURN_END), F.lit(False)),
        )

    return conversations.withColumn("segments", F.flatten(F.transform("turns", pieces)))


def formatted_text(segments: Column) -> Column:
    """The training text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """Read the turns (``role``, ``text``) back from a training text."""
    turns = F.filter(F.split(formatted, r"<\|end\|>"), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(F.substring(t, len(TURN_START) + 1, 2**31 - 1), ROLE_END, 1)).alias("role"),
        unescape(F.substring_index(t, ROLE_END, -1)).alias("text"),
    ))


def format_digest(records: DataFrame) -> DataFrame:
    """Format JSON records and describe the output, read back from its text and loss mask.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline, text, newline per turn),
    ``loss_chars`` and ``loss_sha256`` (of the unescaped text under the mask), ``formatted_chars`` and
    the ``layout``.
    """
    made = format_turns(canonical_turns(records)).select(
        "record_id", "layout", formatted_text(F.col("segments")).alias("formatted"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
        .alias("loss"),
    ).withColumn("turns", read_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.select(
        F.col("record_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "layout",
    )
