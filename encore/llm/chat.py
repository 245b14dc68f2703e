r"""Chat formatting that reads back exactly.

A formatted conversation is a run of turns, each ``### role: text`` closed by
a line ``</turn>``. A text may hold these control strings itself: one
backslash before such a string marks it as text, and the reader removes one.
A colon in a role is written as ``%3A``, and a percent sign as ``%25``.
The formatter reads every turn that it has written back with that reader and
escapes the turns that come back changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

START = "### "
END = "</turn>"
CLOSE = f"\n{END}\n"
# A control string inside a text, with the backslashes before it.
CONTROL = rf"(\\*(?:{START}|{END}))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\" + CONTROL, "$1")


def _write_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit(":"), F.lit("%3A"))


def _read_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%3A"), F.lit(":")), F.lit("%25"), F.lit("%"))


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit(": "), text, F.lit(CLOSE))


def _written_turns(formatted: Column) -> Column:
    """The written turns, each without its closing mark; a mark has no backslash before it."""
    parts = F.split(formatted, rf"(?<!\\){END}\n")
    return F.slice(parts, 1, F.size(parts) - 1)


def _marked_turns(formatted: Column) -> Column:
    """The written turns, each without its start mark and its closing line."""
    return F.transform(_written_turns(formatted), lambda t: F.substr(t, F.lit(len(START) + 1), F.length(t) - len(START) - 1))


def read_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (role, text).

    The role ends at the first ": "; written roles hold no such string, because
    the formatter encodes colons in them.
    """
    return F.transform(
        _marked_turns(formatted),
        lambda t: F.struct(
            _read_role(unescape(F.substring_index(t, ": ", 1))).alias("role"),
            unescape(F.substr(t, F.locate(": ", t) + 2)).alias("text"),
        ),
    )


def format_turn(turn: Column) -> Column:
    """Write one turn plainly if it reads back unchanged, and escaped otherwise."""
    role = _write_role(turn.role)
    plain = _render(role, turn.text)
    escaped = _render(escape(role), escape(turn.text))
    same = lambda written: F.coalesce(read_turns(written) == F.array(F.struct(turn.role.alias("role"), turn.text.alias("text"))), F.lit(False))
    failed = F.raise_error(F.concat(F.lit("a turn does not read back: "), turn.text)).cast("string")
    return F.when(same(plain), plain).when(same(escaped), escaped).otherwise(failed)


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """Format whole conversations and mark the text to learn from.

    ``turns`` holds conv_id, turn, role and text; other columns are ignored.
    Rows are taken by turn, NULL turns first, and rows that share a turn by
    role and text; repeated rows stay. A NULL role or text counts as empty.
    Returns conv_id, formatted and loss_spans, one for each text of
    ``loss_role``: start (from 1) and length in code points within formatted,
    and the same text's turn (from 0) and turn_start (from 1) within that turn.
    Empty tables give no rows.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    written = rows.withColumn("line", format_turn(F.struct("role", "text")))
    order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    written = written.select(
        "conv_id",
        "line",
        (F.row_number().over(order) - 1).alias("turn"),
        F.sum(F.length("line")).over(order.rowsBetween(W.unboundedPreceding, 0)).alias("end"),
        (F.col("role") == loss_role).alias("learned"),
    )
    # A turn's text lies between its mark and its closing line.
    head = F.locate(": ", F.col("line")) + 1
    span = F.struct(
        (F.col("end") - F.length("line") + head + 1).cast("int").alias("start"),
        (F.length("line") - head - len(CLOSE)).alias("length"),
        "turn",
        (head + 1).alias("turn_start"),
    )
    written = written.select("conv_id", F.struct("turn", "line", F.when(F.col("learned"), span).alias("span")).alias("written"))
    gathered = written.groupBy("conv_id").agg(F.sort_array(F.collect_list("written")).alias("written"))
    return gathered.select(
        "conv_id",
        F.array_join(F.col("written.line"), "").alias("formatted"),
        F.filter(F.col("written.span"), lambda s: s.isNotNull()).alias("loss_spans"),
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest what they say.

    Per conversation: conv_id, n_turns, turns_sha256 (role, line break, text,
    line break per turn), loss_chars and loss_sha256 (all text to learn from),
    and formatted_chars.
    """
    # Texts are cut from their own turns, since finding a place in a long string takes time in proportion.
    cut = lambda turns: F.transform("loss_spans", lambda s: unescape(F.substr(F.get(turns, s.turn), s.turn_start, s.length)))
    read = formatted.select(
        "conv_id",
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.get(F.transform(F.array(_written_turns(F.col("formatted"))), cut), F.lit(0)), "").alias("loss"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
