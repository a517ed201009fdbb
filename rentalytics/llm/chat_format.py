"""Turn conversations into training examples: one per assistant turn.

An example holds all turns before the assistant's turn as context and that
turn's text as the only part to learn. Turns are marked in the ChatML way:
``<|im_start|>role``, a line end, the text, ``<|im_end|>`` and a line end. A
text that itself holds such marks would break the format, so in every ``<|``
of a role or text a backslash is put between the two characters (one more, if
there already are some); reading takes it out again. Ordinary text, backslashes
included, stays as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape_marks(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_marks(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def training_examples(turns: DataFrame) -> DataFrame:
    """Examples ``(conv_id, example, n_turns, text, loss_start, loss_length)``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; further columns
    are ignored. Turns go by ``turn`` (nulls first), equals by role and text;
    repeated rows count as turns of their own. Null roles and texts are empty.
    ``loss_start`` (from 0) and ``loss_length`` say, in code points, which part
    of the example's text is learnt: the reply without its marks. If no
    assistant turn ends a conversation, its last example holds all turns and
    nothing to learn, so that the examples hold every turn. Rows with a null
    ``conv_id`` form one conversation.

    The turns of one conversation meet in one row; the examples, whose total
    length grows with the square of the number of turns, are made row by row.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    head = lambda t: F.concat(F.lit(START), escape_marks(t["role"]), F.lit("\n"))
    marked = whole.select(
        "conv_id", F.transform("turns", lambda t: t["role"]).alias("roles"),
        F.transform("turns", head).alias("heads"),
        F.transform("turns", lambda t: escape_marks(t["text"])).alias("texts"))
    formatted = F.zip_with("heads", "texts", lambda h, t: F.concat(h, t, F.lit(END)))
    last = F.size("roles")
    targets = F.filter(F.sequence(F.lit(1), last),
                       lambda i: (F.get("roles", i - 1) == "assistant") | (i == last))
    each = marked.withColumn("formatted", formatted).select(
        "conv_id", "roles", "heads", "texts", "formatted", F.posexplode(targets).alias("example", "upto"))
    reply = F.get("roles", F.col("upto") - 1) == "assistant"
    before = F.array_join(F.slice("formatted", F.lit(1), F.col("upto") - 1), "")
    return (each.withColumn("context", before).select(
        "conv_id", "example", F.col("upto").cast("long").alias("n_turns"),
        F.concat("context", F.get("formatted", F.col("upto") - 1)).alias("text"),
        (F.length("context") + F.length(F.get("heads", F.col("upto") - 1))).alias("loss_start"),
        F.when(reply, F.length(F.get("texts", F.col("upto") - 1))).otherwise(0).alias("loss_length")))


def read_turns(text: Column) -> Column:
    """The turns of an example's text, each as role, line end, text, line end."""
    marked = F.filter(F.split(text, r"<\|im_start\|>"), lambda t, i: i > 0)
    return F.transform(marked, lambda t: F.concat(
        unescape_marks(F.substring(t, F.lit(1), F.length(t) - len(END))), F.lit("\n")))


def read_reply(text: Column, start: Column, length: Column) -> Column:
    """The part of an example that is learnt, as it was written."""
    return unescape_marks(F.substring(text, start + 1, length))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their texts.

    ``turns_sha256`` is over role, line end, text and line end of every turn,
    ``loss_sha256`` over all that is learnt, in order.
    """
    reply = read_reply(F.col("text"), F.col("loss_start"), F.col("loss_length"))
    longest = F.max_by("text", "n_turns")
    learnt = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", reply.alias("reply")))),
                                      lambda r: r["reply"]), "")
    read = examples.groupBy("conv_id").agg(
        read_turns(longest).alias("turns"), learnt.alias("learnt"),
        F.sum(F.length("text")).cast("long").alias("formatted_chars"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars")
