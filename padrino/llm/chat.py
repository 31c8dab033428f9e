r"""Render conversations as chat-marked text and prove that they can be read back.

Grammar of a formatted conversation::

    conversation = turn*
    turn         = "<|im_start|>" role "\n" text "<|im_end|>" "\n"

Roles and texts hold no ``<|``.  A turn is first rendered as it is and parsed again; where
the parser does not recover the source, control strings are escaped: ``<|`` becomes ``<\|``,
``<\|`` becomes ``<\\|`` and so on, and a line end in a role becomes ``<|nl|>``.  Reading takes
one backslash away again.  Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|nl|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END))


def _read_turn(after_start: Column) -> Column:
    """Role and text of what follows a start mark; null where the grammar is broken."""
    size = F.length(after_start) - len(END)
    body = F.substring(after_start, F.lit(1), size)
    role = F.substring_index(body, "\n", 1)
    text = F.substring(body, F.length(role) + 2, F.length(body))
    legal = after_start.endswith(END) & body.contains("\n") & ~F.replace(role, F.lit(LINE), F.lit("")).contains("<|") & ~text.contains("<|")
    return F.when(legal, F.struct(unescape(F.replace(role, F.lit(LINE), F.lit("\n"))).alias("role"), unescape(text).alias("text")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    pieces = F.split(formatted, r"<\|im_start\|>", -1)
    return F.transform(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))), _read_turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation with its formatted text and loss mask.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are ordered by ``turn`` (null first), then role and text; repeated rows are repeated
    turns, and a null role or text is empty.  Rows without a ``conv_id`` form one conversation.

    Returns ``conv_id``, ``formatted`` and ``loss_spans``: start and end, in code points of
    ``formatted``, of each text by the assistant.  A conversation that cannot be recovered from
    its own text stops the job.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    role, text = F.col("role"), F.col("text")
    plain = _turn(role, text)
    read = _read_turn(F.substring(plain, F.lit(len(START) + 1), F.length(plain)))
    kept = F.coalesce((read["role"] == role) & (read["text"] == text), F.lit(False))
    rows = rows.withColumn("out_role", F.when(kept, role).otherwise(F.replace(escape(role), F.lit("\n"), F.lit(LINE))))
    rows = rows.withColumn("out_text", F.when(kept, text).otherwise(escape(text)))
    rows = rows.withColumn("line", _turn(F.col("out_role"), F.col("out_text")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("end", F.sum(F.length("line")).over(order))
    stop = F.col("end") - len(END)
    turn = F.struct("end", "line", "role", "text", (stop - F.length("out_text")).alias("from"), stop.alias("to"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    whole = whole.withColumn("formatted", F.array_join(F.col("turns.line"), ""))
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    learned = F.transform(
        F.filter("turns", lambda t: t["role"] == TRAINED_ROLE), lambda t: F.struct(t["from"].alias("start"), t["to"].alias("end"))
    )
    same = F.coalesce(read_turns(F.col("formatted")) == source, F.lit(False))
    checked = F.when(same, F.col("formatted")).otherwise(F.raise_error(F.lit("a formatted conversation does not read back as its source")))
    return whole.select("conv_id", checked.alias("formatted"), learned.alias("loss_spans"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Turn and loss digests of each conversation, read back from the formatted text."""
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(
        "loss_spans",
        lambda s: unescape(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))),
    )
    read = formatted.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"), turns.alias("turns"), F.array_join(learned, "").alias("loss"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
