"""Conversations of any known layout as training text with a loss mask.

Data sets keep conversations as one row per turn, as nested message lists, or as
prompt and answer columns. A layout states declaratively which nested fields hold
the roles and texts; it is chosen by the hash of the field paths that the table
shares with it (``fingerprint``), so a new data set needs no code of its own.

The template writes a turn as ``### role: text</turn>`` and a line break. The
strings that mark turns are escaped inside roles and texts with backslashes, so
the formatted text can be read back exactly and no text can pose as a turn.
Everything here is built-in column expressions.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEAD = "###"
END = "</turn>"


@dataclass(frozen=True)
class Layout:
    """Where a kind of table keeps its turns.

    ``turns`` are (role, text path) pairs in order; a role starting with ``=``
    is a path too. Paths into a list of messages start with ``list[].``. Roles
    are renamed by ``roles``. Texts of ``optional`` paths give no turn when null
    or empty.
    """

    turns: tuple[tuple[str, str], ...]
    roles: tuple[tuple[str, str], ...] = ()
    optional: tuple[str, ...] = ()

    def paths(self) -> set[str]:
        return {path for role, text in self.turns for path in (role[1:] if role.startswith("=") else text, text)}


LAYOUTS = (
    Layout((("=role", "text"),)),
    Layout((("=role", "content"),)),
    Layout((("=messages[].role", "messages[].content"),)),
    Layout((("=conversations[].from", "conversations[].value"),), roles=(("human", "user"), ("gpt", "assistant"))),
    Layout((("user", "instruction"), ("user", "input"), ("assistant", "output")), optional=("input",)),
    Layout((("user", "instruction"), ("assistant", "response"))),
    Layout((("user", "instruction"), ("assistant", "output"))),
    Layout((("system", "system"), ("user", "prompt"), ("assistant", "response")), optional=("system",)),
    Layout((("user", "prompt"), ("assistant", "response"))),
    Layout((("user", "prompt"), ("assistant", "completion"))),
    Layout((("user", "question"), ("assistant", "answer"))),
)


def field_paths(schema: T.DataType, prefix: str = "") -> set[str]:
    """Paths of all leaf fields; ``[]`` stands for the elements of a list."""
    if isinstance(schema, T.StructType):
        return {path for f in schema.fields for path in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)}
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, f"{prefix}[]")
    return {prefix}


def fingerprint(paths: set[str]) -> str:
    """Hash of a set of field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def find_layout(schema: T.StructType, layouts: tuple[Layout, ...] = LAYOUTS) -> Layout:
    """The layout with the most fields among those whose fingerprint the table's own fields reproduce.

    Further columns do not matter. Between layouts with equally many fields the
    first one listed counts.
    """
    paths = field_paths(schema)
    fitting = [x for x in layouts if fingerprint(paths & x.paths()) == fingerprint(x.paths())]
    if not fitting:
        raise ValueError(f"no layout for the fields {sorted(paths)}")
    return max(fitting, key=lambda x: len(x.paths()))


def _renamed(role: Column, layout: Layout) -> Column:
    for old, new in layout.roles:
        role = F.when(role == old, F.lit(new)).otherwise(role)
    return F.coalesce(role, F.lit(""))


def canonical_turns(df: DataFrame, conversation: str, turn: str | None = None, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """One row (conversation, turn, part, role, text) per turn, from a table of any known layout.

    ``turn`` names the column that orders the rows of a conversation, if it
    spans several; ``part`` orders the turns that come from one row. Null roles
    and texts become empty. Rows without messages give no turns.
    """
    layout = find_layout(df.schema, layouts)
    role_path, text_path = layout.turns[0]
    if "[]." in text_path:
        messages, text_field = text_path.split("[].")
        role_field = role_path.split("[].")[1]
        turns = F.transform(
            messages,
            lambda m: F.struct(_renamed(m[role_field], layout).alias("role"), F.coalesce(m[text_field], F.lit("")).alias("text")),
        )
    else:
        made = []
        for role, text in layout.turns:
            said = F.col(role[1:]) if role.startswith("=") else F.lit(role)
            one = F.struct(_renamed(said, layout).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            made.append(F.when(F.length(text) > 0, one) if text in layout.optional else one)
        turns = F.filter(F.array(*made), lambda t: t.isNotNull()) if layout.optional else F.array(*made)
    order = F.col(turn).cast("bigint") if turn else F.lit(0).cast("bigint")
    rows = df.select(F.col(conversation).alias("conversation"), order.alias("turn"), F.posexplode(turns).alias("part", "said"))
    return rows.select("conversation", "turn", "part", "said.role", "said.text")


def escape(text: Column) -> Column:
    """``text`` with backslashes doubled and one put into every string that marks a turn."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit(HEAD), F.lit("\\" + HEAD))
    return F.replace(text, F.lit(END), F.lit("<\\" + END[1:]))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """(conversation, text, loss_spans) from canonical turns.

    ``text`` is the whole formatted conversation. ``loss_spans`` lists (start,
    length) in characters of the escaped texts of ``learned_role``, the parts a
    model is trained to produce. Turns are ordered by turn and part; null turns
    come first and ties are ordered by role and text, so repeated rows are all
    kept. A conversation is one value of the result and must fit one row.
    """
    head = F.concat(F.lit(HEAD + " "), F.replace(escape(F.col("role")), F.lit(":"), F.lit("\\:")), F.lit(": "))
    body = escape(F.col("text"))
    pieces = turns.select("conversation", "turn", "part", "role", "text", head.alias("head"), body.alias("body"))
    pieces = pieces.withColumn("piece", F.concat("head", "body", F.lit(END + "\n")))
    order = Window.partitionBy("conversation").orderBy("turn", "part", "role", "text")
    pieces = pieces.select(
        "conversation",
        "piece",
        F.row_number().over(order).alias("at"),
        F.coalesce(F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.length("head").alias("skip"),
        F.when(F.col("role") == learned_role, F.length("body")).alias("learned"),
    )
    listed = F.array_sort(F.collect_list(F.struct("at", "piece", "before", "skip", "learned")))
    whole = pieces.groupBy("conversation").agg(listed.alias("pieces"))
    learned = F.filter("pieces", lambda p: p["learned"].isNotNull())
    return whole.select(
        "conversation",
        F.array_join(F.col("pieces.piece"), "").alias("text"),
        F.transform(learned, lambda p: F.struct((p["before"] + p["skip"]).alias("start"), p["learned"].cast("bigint").alias("length"))).alias("loss_spans"),
    )


def read_turns(text: Column) -> Column:
    """The (role, text) turns of a formatted conversation, as they were before escaping."""
    pieces = F.filter(F.split(text, END + "\n", -1), lambda p: p != "")
    head = r"(?s)^### ((?:[^\\:]|\\.)*+): (.*)$"
    return F.transform(
        pieces,
        lambda p: F.struct(unescape(F.regexp_extract(p, head, 1)).alias("role"), unescape(F.regexp_extract(p, head, 2)).alias("text")),
    )


def learned_texts(text: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, as they were before escaping."""
    return F.transform(
        loss_spans, lambda s: unescape(F.substring(text, s["start"].cast("int") + 1, s["length"].cast("int")))
    )
