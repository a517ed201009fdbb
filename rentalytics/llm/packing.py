"""Pack tokenised documents into sequences of a fixed capacity, nearly without gaps.

The method is minimum bin slack: for each sequence, a subset-sum search finds
the fullest combination of the lengths that are still there, which is then taken
away. Sums are the bits of one integer, so a length is added to all sums at once
by a shift. The search needs only to know how many pieces there are of each
length, a table no longer than the capacity, and uses up a combination as often
as its pieces last. So the plan takes the driver the same small time for any
number of documents, and Spark deals the pieces out to the planned places.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentalytics.llm.store import read_table, runs_in_workers, stored
from rentalytics.llm.token_ids import read_tokenizer, text_encoder

CAPACITY, END_ID = 4096, 1
PIECE_SCHEMA = ("piece int, start long, length long, ids_crc32 long, ids binary, part int, nth long")


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise each text, add ``end_id`` and cut what is longer than ``capacity``.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` within the
    document, ``length``, ``ids`` (little-endian unsigned 16-bit numbers, or
    32-bit for larger vocabularies) and ``ids_crc32`` over the ids as 32-bit
    numbers. A null text is empty and gives the end id alone. ``part`` and
    ``nth`` count the pieces of equal length that a task has met.
    """
    source = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))

    def run(batches):
        encoder, part = text_encoder(source.value), TaskContext.get().partitionId()
        small = encoder.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16
        met = [0] * (capacity + 1)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                rows, taken = [], []
                for i, ids in enumerate(encoder.encode([t.as_py() or "" for t in some.column(1)])):
                    ids = np.append(ids, np.uint32(end_id))
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        own = ids[start:start + capacity]
                        rows.append((piece, start, len(own), zlib.crc32(own.astype("<u4")),
                                     own.astype("<u2" if small else "<u4").tobytes(), part, met[len(own)]))
                        met[len(own)] += 1
                        taken.append(i)
                types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(taken, pa.int32())), *map(pa.array, zip(*rows), types)],
                    ["doc_id", *(c.split()[0] for c in PIECE_SCHEMA.split(", "))])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"doc_id {kind}, {PIECE_SCHEMA}")


def fullest(counts: np.ndarray, room: int) -> list[tuple[int, int]]:
    """The lengths, with how many of each, whose sum comes closest to ``room`` from below.

    Longer lengths are tried first, and the search ends when the room can be filled.
    """
    sums, steps, wanted = 1, [], 1 << room
    mask = (wanted << 1) - 1
    for length in np.flatnonzero(counts[:room + 1])[::-1].tolist():
        left, step = min(int(counts[length]), room // length), 1
        while left and not sums & wanted:
            step = min(step, left)
            steps.append((length, step, sums))
            sums |= sums << length * step & mask
            left, step = left - step, step * 2
        if sums & wanted:
            break
    total, used = sums.bit_length() - 1, {}
    for length, step, before in reversed(steps):
        if not before >> total & 1:
            total -= length * step
            used[length] = used.get(length, 0) + step
    return sorted(used.items(), reverse=True)


def packing_plan(counts: np.ndarray) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: ``(length, from, to, each, sequence, offset)``.

    ``counts[n]`` is the number of pieces of length ``n``; the last entry is for
    the capacity. The pieces ``from`` to ``to`` (exclusive) of a length go, ``each`` at a
    time, into the sequences from ``sequence`` on, beginning at ``offset``. Every
    sequence starts with the longest piece left, so each gets at least that.
    """
    capacity = len(counts) - 1
    left, taken, plan, sequence = counts.copy(), np.zeros_like(counts), [], 0
    while (there := np.flatnonzero(left)).size:
        longest = int(there[-1])
        left[longest] -= 1
        filling = dict(fullest(left, capacity - longest))
        left[longest] += 1
        filling[longest] = filling.get(longest, 0) + 1
        times, offset = min(int(left[n]) // each for n, each in filling.items()), 0
        for n, each in sorted(filling.items(), reverse=True):
            plan.append((n, int(taken[n]), int(taken[n]) + times * each, each, sequence, offset))
            taken[n] += times * each
            left[n] -= times * each
            offset += n * each
        sequence += times
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the rows of :func:`token_pieces`, read from a stored table.

    Each sequence is filled without gaps from 0. No piece is dropped or cut.
    """
    spark = pieces.sparkSession
    parts = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "packing-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for row in parts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row per length
        counts[row["length"]] = row["n"]
    plan = spark.createDataFrame(packing_plan(counts),
                                 "length long, first long, last long, each long, sequence long, place long")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = stored(parts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")),
                   "packing-counts")
    number = F.col("base") + F.col("nth")
    at = number - F.col("first")
    # There are more bases with every task, so they are shuffled. The plan's size is bounded by the
    # capacity, whatever the number of pieces.
    return (pieces.join(bases.hint("shuffle_hash"), ["length", "part"])
            .join(F.broadcast(plan.withColumnRenamed("length", "n")),
                  (F.col("length") == F.col("n")) & (number >= F.col("first")) & (number < F.col("last")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("sequence") + F.floor(at / F.col("each"))).alias("sequence_id"),
                    (F.col("place") + at % F.col("each") * F.col("length")).alias("offset"), "ids"))


def packed_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents as sequences of at most 4096 tokens of the lower-case word tokenizer."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(stored(token_pieces(docs, tokenizer), "token-pieces"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document goes; its ids are checked by their CRC-32."""
    return packed_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("ids")


runs_in_workers(__name__)
