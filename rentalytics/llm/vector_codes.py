"""Vectors compressed to a few bytes: per part, the number of its nearest codebook entry.

Codebooks are learnt from all vectors in rounds: every part goes to its nearest
entry, then each entry becomes the mean of its parts. All of it is integer
arithmetic, so results do not depend on how rows are spread over tasks.

The nearest entry is found with pivots. Each part's distances to a few fixed points
are computed once and stored. As distances obey the triangle inequality, the
difference between the pivot distances of a part and of an entry is a lower bound
of their own distance. Entries are tried in the order of these bounds, and a part
is done as soon as the next bound exceeds the best distance found.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalytics.llm.store import read_table, runs_in_workers, stored

PARTS, ENTRIES, ROUNDS, SCALE, PIVOTS = 4, 256, 4, 1024, 8
LARGEST = 1 << 28  # squared distances of parts with up to 16 such components fit 64 bits
ROWS_AT_ONCE = 4096


@dataclass
class Codebooks:
    """``entries[part]`` has one row of integers per entry; ``pivots[part]`` stays as it was at the start."""

    entries: list[np.ndarray]
    pivots: list[np.ndarray]

    def sha256(self) -> str:
        """Digest of all components in decimal, by part, entry and place, with commas between."""
        return hashlib.sha256(",".join(str(x) for part in self.entries for x in part.ravel().tolist())
                              .encode()).hexdigest()


def is_usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def far_apart(points: np.ndarray, number: int) -> np.ndarray:
    """Up to ``number`` of the points, each as far as possible from those before it."""
    chosen = points[:1]
    while 0 < len(chosen) < min(number, len(points)):
        gaps = ((points[:, None] - chosen) ** 2).sum(2).min(1)
        chosen = np.vstack([chosen, points[gaps.argmax()]])
    return chosen


def distances(parts: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distances from every part to every point."""
    return np.stack([np.sqrt(((parts - p) ** 2).sum(1)) for p in points], 1)


def nearest(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each part's nearest entry; ties go to the lower number."""
    from_pivots = distances(entries, pivots).astype(np.float32)
    bounds = np.zeros((len(parts), len(entries)), np.float32)
    for p in range(len(pivots)):
        np.maximum(bounds, np.abs(to_pivots[:, p, None] - from_pivots[:, p]), out=bounds)
    # Room for the rounding of the stored distances, so that no bound is ever too high.
    bounds -= 1e-6 * (to_pivots.max(1, keepdims=True) + from_pivots.max())
    order = np.argsort(bounds, 1)
    found, least = order[:, 0].copy(), ((parts - entries[order[:, 0]]) ** 2).sum(1)
    rows = np.arange(len(parts))
    for nth in range(1, len(entries)):
        tried = order[rows, nth]
        bound = bounds[rows, tried]
        open_ = (bound <= 0) | (bound.astype(np.float64) ** 2 <= least[rows])
        rows, tried = rows[open_], tried[open_]
        if not len(rows):
            break
        squared = ((parts[rows] - entries[tried]) ** 2).sum(1)
        better = (squared < least[rows]) | ((squared == least[rows]) & (tried < found[rows]))
        found[rows[better]], least[rows[better]] = tried[better], squared[better]
    return found, least


def matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if np.unique(np.diff(column.offsets.to_numpy())).size > 1:
        raise ValueError("vectors of different lengths have no common codebooks")
    return flat.reshape(len(column), -1)


def in_parts(vectors: np.ndarray, parts: int) -> list[np.ndarray]:
    if vectors.shape[1] % parts:
        raise ValueError(f"vectors of {vectors.shape[1]} components have no {parts} equal parts")
    if np.abs(vectors).max(initial=0) > LARGEST:
        raise ValueError(f"components above {LARGEST / SCALE:.0f} are out of range")
    return np.split(vectors, parts, 1)


def prepare(vectors: DataFrame, start: Codebooks, vector_col: str) -> DataFrame:
    """Store the integer ``vector`` and its parts' distances ``near`` to the fixed pivots beside the other columns."""
    others = [c for c in vectors.columns if c != vector_col]

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                parts = in_parts(matrix(batch.column(0)), len(start.pivots))
                near = np.concatenate([distances(x, p) for x, p in zip(parts, start.pivots)], 1).astype(np.float32)
                ends = np.arange(0, near.size + 1, near.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[1:], batch.column(0).cast(pa.list_(pa.int32())),
                     pa.ListArray.from_arrays(ends, near.ravel())], [*others, "vector", "near"])

    schema = vectors.select(*others, F.array(F.lit(0)).alias("vector"), F.array(F.lit(0).cast("float")).alias("near")).schema
    return stored(vectors.select(vector_col, *others).mapInArrow(run, schema), "vector-parts")


def assigned(vector: pa.Array, near: pa.Array, books: Codebooks):
    """For blocks of rows: the parts, their nearest entries and squared distances, part by part."""
    for at in range(0, len(vector), ROWS_AT_ONCE):
        parts = in_parts(matrix(vector.slice(at, ROWS_AT_ONCE)).astype(np.int64), len(books.entries))
        to_pivots = np.split(matrix(near.slice(at, ROWS_AT_ONCE)), len(parts), 1)
        yield parts, [nearest(*x) for x in zip(parts, to_pivots, books.entries, books.pivots)]


def next_round(prepared: DataFrame, books: Codebooks) -> Codebooks:
    """Replace each entry by the mean of its parts, rounded down; an entry without parts stays.

    Each task adds up its own parts, so that only one row per entry and place
    leaves it, however many vectors there are.
    """
    shape = (len(books.entries), len(books.entries[0]), books.entries[0].shape[1])

    def run(batches):
        sums, counts = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for batch in batches:
            for parts, found in assigned(*batch.columns, books):
                for i, (part, (entry, _)) in enumerate(zip(parts, found)):
                    np.add.at(sums[i], entry, part)
                    counts[i] += np.bincount(entry, minlength=shape[1])
        place = np.flatnonzero(np.repeat(counts.ravel(), shape[2]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (place, sums.ravel()[place], counts.ravel()[place // shape[2]])], ["place", "total", "n"])

    means = (prepared.select("vector", "near").mapInArrow(run, "place long, total long, n long")
             .groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
    entries = np.stack(books.entries)
    for row in means.collect():  # one row per component of the codebooks
        entries.reshape(-1)[row["place"]] = row["total"] // row["n"]
    return Codebooks(list(entries), books.pivots)


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS,
             entries: int = ENTRIES, rounds: int = ROUNDS, pivots: int = PIVOTS) -> tuple[DataFrame, Codebooks]:
    """Learn codebooks and encode all vectors: adds ``code`` (one byte per part) and ``error``.

    Components are scaled by 1024 and rounded down. The codebooks start with the vectors of the
    smallest ids. ``error`` is the squared distance between the scaled vector and its entries.

    Rows are left out if their vector is null, empty or holds nulls or numbers that are not
    finite. The others must have equal lengths that ``parts`` divides and components below
    2^18, or the job fails. Repeated rows count each time. Fewer vectors than ``entries`` make smaller
    codebooks, and an empty table gives an empty result. Other columns are kept, but for ``code``,
    ``error``, ``vector`` and ``near``.
    """
    if entries > 256:
        raise ValueError("a code has one byte per part, so a codebook has at most 256 entries")
    kept = [c for c in vectors.columns if c != vector_col and c.lower() not in ("code", "error", "vector", "near")]
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE))
    usable = vectors.where(is_usable(F.col(vector_col))).select(*kept, whole.alias("vector"))
    first = usable.orderBy(id_col, "vector").limit(entries).select("vector").collect()
    start = in_parts(np.array([r["vector"] for r in first], np.int64).reshape(len(first), -1) if first
                     else np.zeros((0, parts), np.int64), parts)
    books = Codebooks(start, [far_apart(x, pivots) for x in start])
    prepared = prepare(usable, books, "vector")
    for _ in range(rounds if first else 0):
        books = next_round(prepared, books)

    def encode(batches):
        for batch in batches:
            for i, (_, found) in enumerate(assigned(batch.column(0), batch.column(1), books)):
                codes = np.stack([entry for entry, _ in found], 1).astype(np.uint8)
                error = sum(squared for _, squared in found)
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(i * ROWS_AT_ONCE, ROWS_AT_ONCE) for c in batch.columns[2:]),
                     pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], [*kept, "code", "error"])

    schema = prepared.select(*kept, F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return prepared.select("vector", "near", *kept).mapInArrow(encode, schema), books


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error of each vector and of all vectors of its label."""
    codes, books = compress(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label"))
    codes = stored(codes, "vector-codes")
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(books.sha256()).alias("codebooks_sha256"))


runs_in_workers(__name__)
