"""Exact duplicates by distributed radix partitioning on the texts' own bytes.

Texts are split by their leading bytes, from the most significant on. A text
alone in its group is unique and is done. Texts that end within these bytes are
grouped apart from longer ones that begin with them, so the rest of their group
equals them, and they are done as well. The others go on to the
next level, which looks at 16 times as many bytes. Texts are compared as they
are; no digest decides equality.

Each level counts its groups with partial sums, so a group of copies of any
size costs one row per task, and joins the counts back to the rows, where
adaptive execution splits a hot group over many tasks. Only rows that share
their leading bytes with another row are moved again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalytics.llm.store import free_name, read_table, stored

FIRST_BYTES, STEP = 32, 16


def normalised(text: Column) -> Column:
    """Runs of ASCII white space become one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                row: Column | None = None) -> DataFrame:
    """For every row ``(row, doc_id, keep_id, group_size, kept, text_sha256)``.

    Texts are equal if they are after :func:`normalised`. Of equal texts the row
    with the smallest id stays (null ids last); where an id repeats within a
    group, one of its rows does. An empty table gives an empty result. Other
    columns are ignored. ``row`` holds the row numbers of a table that the caller has
    stored, which is then read as it is; other rows are numbered and stored first.
    """
    number = F.monotonically_increasing_id() if row is None else row
    text = normalised(F.col(text_col))
    rows = (docs.select(number.alias("row"), F.col(id_col).alias("doc_id"), text.alias("text"))
            .withColumn("text_sha256", F.sha2("text", 256)).withColumn("text", F.encode("text", "UTF-8")))
    if row is None:
        rows = stored(rows, "equal-texts-rows")
    active, size, done = rows, FIRST_BYTES, []
    while True:
        lead = F.substring(F.col("text"), F.lit(1), F.lit(size))
        ended = F.octet_length("text") <= size
        order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
        groups = (active.groupBy(lead.alias("lead"), ended.alias("ended"))
                  .agg(F.count("*").alias("n"), F.min(order).alias("first")).where("n > 1"))
        groups = stored(groups, "equal-texts-groups")
        # A row moves as its leading bytes and the rest. Merging at every size keeps the cost of a
        # level in proportion, and lets Spark split a hot group.
        split = active.select("row", "doc_id", "text_sha256", lead.alias("lead"), ended.alias("ended"),
                              F.substring(F.col("text"), F.lit(size + 1), F.lit(2**31 - 1)).alias("rest"))
        found = split.join(groups.hint("merge"), ["lead", "ended"], "left").select(
            "row", "doc_id", "text_sha256",
            F.when(F.col("n").isNotNull() & ~F.col("ended"), F.concat("lead", "rest")).alias("text"),
            F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
            F.when(F.col("n").isNull(), F.lit(1)).otherwise(F.col("n")).cast("long").alias("group_size"),
            F.when(F.col("n").isNull(), F.lit(True)).otherwise(F.col("first.row") == F.col("row")).alias("kept"))
        found = stored(found, "equal-texts-level")
        done.append(found.where("text IS NULL").drop("text"))
        active = found.where("text IS NOT NULL").select("row", "doc_id", "text", "text_sha256")
        if active.isEmpty():
            return reduce(DataFrame.unionByName, done)
        size *= STEP


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that stay when exact duplicates go, with all their columns."""
    row = free_name(docs, "row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    gone = equal_texts(numbered, id_col, text_col, F.col(row)).where(~F.col("kept")).select(F.col("row").alias(row))
    gone = stored(gone, "equal-texts-gone")  # with its size known, Spark moves the texts only if it has to
    return numbered.join(gone, row, "left_anti").drop(row)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal documents: which row stays, and how many there are."""
    return equal_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
