"""Near duplicates by SimHash fingerprints, compared exactly, tile by tile.

Two fingerprints within ``radius`` bits also have bit counts that differ by no
more than that, and so do the bit counts of their quarters, added up. All
different fingerprints are therefore put into tiles by the bit counts of their
four quarters, and only tiles whose counts are close enough meet. Numpy compares
a pair of tiles whole: exclusive or, then bit counts. Nothing within the radius
is missed.

Rows with equal fingerprints are folded before the comparison, tiles have a
bounded size, and of the matches of two tiles only as many links are kept as
connect them. So neither large groups of copies nor of near copies make all
their pairs.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalytics.llm.store import free_name, read_table, runs_in_workers, stored
from rentalytics.operators.components import component_labels

SHINGLE_WORDS, RADIUS, SEED = 3, 3, 42
TILE = 4096
HASHES_AT_ONCE = 1 << 16


def text_simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """A bit is set if it is in over half of the XXH64 hashes of the word shingles.

    A-Z are lower-cased, words end at ASCII white space, and repeated shingles
    count each time. A text of fewer words is one shingle; one without words has
    fingerprint 0.
    """
    import xxhash
    w = (text or "").encode("utf-8", "replace").lower().split()
    if not w:
        return 0
    line = b" ".join(w)
    ends = np.cumsum([len(x) + 1 for x in w]) - 1
    last = ends[min(words, len(w)) - 1:].tolist()
    first = [0, *(ends + 1).tolist()][:len(last)]
    h, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(last), HASHES_AT_ONCE):
        part = np.array([h(line[a:b], SEED) for a, b in
                         zip(first[at:at + HASHES_AT_ONCE], last[at:at + HASHES_AT_ONCE])], "<u8")
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(last), bitorder="little").view("<u8")[0])


def add_simhash(docs: DataFrame, text_col: str = "text", into: str = "simhash",
                words: int = SHINGLE_WORDS) -> DataFrame:
    """Replace the text by its fingerprint, a signed 64-bit number; other columns stay."""
    rest = docs.drop(text_col, into)

    def run(batches):
        for batch in batches:
            prints = np.fromiter((text_simhash(t.as_py(), words) for t in batch.columns[-1]),
                                 np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(prints.view(np.int64))],
                                             [*batch.schema.names[:-1], into])

    return docs.select(*rest.columns, F.col(text_col).alias(free_name(docs, "input"))).mapInArrow(
        run, rest.withColumn(into, F.lit(0).cast("long")).schema)


def tile_links(a: np.ndarray, b: np.ndarray, radius: int, same: bool) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of two tiles which lie within ``radius`` bits."""
    label, links = np.arange(len(b)), []
    # Of a signed number, numpy counts the bits of the absolute value.
    bits_a, bits_b = a.view(np.uint64), b.view(np.uint64)
    for at in range(0, len(a), 128):
        near = np.bitwise_count(bits_a[at:at + 128, None] ^ bits_b[None, :]) <= radius
        for i in np.flatnonzero(near.sum(axis=1) > same):
            labels, first = np.unique(label[near[i]], return_index=True)
            found = np.flatnonzero(near[i])[first]
            links += [(int(a[at + i]), int(b[j])) for j in found if a[at + i] != b[j]]
            if len(labels) > 1:
                label[np.isin(label, labels)] = labels[0]
    return links


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``(a, b)``: links between the different values of ``simhash``, enough to connect what is near.

    Every pair within ``radius`` bits is joined by these links, directly or over others.
    """
    quarters = [F.bit_count(F.shiftrightunsigned("simhash", 16 * q).bitwiseAND(0xFFFF)) for q in range(4)]
    cell = sum(q * 32**i for i, q in enumerate(quarters))
    cells = prints.select("simhash", cell.cast("int").alias("cell"))
    # At most 17^4 cells exist, so their sizes may be broadcast at any scale.
    sizes = cells.groupBy("cell").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    tiles = stored(
        cells.join(F.broadcast(sizes), "cell")
        .withColumn("tile", F.pmod(F.xxhash64("simhash"), F.col("tiles")))
        .groupBy("cell", "tile").agg(F.collect_list("simhash").alias("prints")), "simhash-tiles")
    steps = [s for s in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius]
    ahead = sorted({d for s in steps if (d := sum(x * 32**i for i, x in enumerate(s))) >= 0})
    left = tiles.select("cell", F.col("tile").alias("tile_a"), F.col("prints").alias("a"),
                        F.explode(F.array(*map(F.lit, ahead))).alias("step"))
    left = left.withColumn("cell", F.col("cell") + F.col("step"))
    right = tiles.select("cell", F.col("tile").alias("tile_b"), F.col("prints").alias("b"))
    pairs = (left.join(right, "cell").where("step > 0 OR tile_a <= tile_b")
             .select("a", "b", (F.expr("step = 0 AND tile_a = tile_b")).alias("same")))

    def compare(frames):
        for frame in frames:
            found = [link for a, b, same in zip(frame["a"], frame["b"], frame["same"])
                     for link in tile_links(np.asarray(a, np.int64), np.asarray(b, np.int64), radius, same)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return pairs.mapInPandas(compare, "a long, b long")


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """All rows with ``simhash`` and ``component_id``, the smallest id that links lead to; no text.

    Ids may repeat; null ids are no one's smallest unless a group has no other.
    Null and empty texts, and those of white space only, have fingerprint 0 and
    link as any other does. An empty table gives an empty result.
    """
    rows = stored(add_simhash(docs, text_col, "simhash", words), "simhash-rows")
    prints = stored(rows.groupBy("simhash").agg(F.min(id_col).alias("first_id")), "simhash-prints")
    labels = component_labels(near_links(prints, radius))
    named = prints.join(labels, F.col("simhash") == F.col("node"), "left").select(
        "simhash", "first_id", F.coalesce("label", "simhash").alias("label"))
    named = stored(named, "simhash-labels")
    smallest = named.groupBy("label").agg(F.min("first_id").alias("component_id"))
    found = stored(named.join(smallest, "label").select("simhash", "component_id"), "simhash-groups")
    return rows.drop("component_id").join(found, "simhash")


def keep_one_of_near(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row of each group of near duplicates, with all its columns: that of the smallest id."""
    row = free_name(docs, "row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    pairs = near_groups(numbered.select(F.struct(F.col(id_col).isNull(), id_col, row).alias("place"), text_col),
                        "place", text_col, words, radius)
    gone = pairs.where("place <> component_id").select(F.col(f"place.{row}").alias(row))
    gone = stored(gone, "simhash-gone")  # with its size known, Spark moves the texts only if it has to
    return numbered.join(gone, row, "left_anti").drop(row)


def document_near_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint in hex and its group of near duplicates."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


runs_in_workers(__name__)
