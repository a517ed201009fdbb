"""Fill-in-the-middle examples, made by turning blocks of bytes around in place.

A text is cut at two places, and a model learns to write the middle from what
stands before and after it. The text's bytes stay in one array: sentinels go in at
the cuts, then two neighbouring blocks change places by three reversals (each
block, then both together). The same rotation turns an example back into its text.

Cuts, order and the share of untouched texts follow from a hash of the row's id, so
a run can be repeated, on any number of machines, with the same examples.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalytics.llm.store import free_name, read_table, runs_in_workers

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SEED, PLAIN_FROM, SUFFIX_FIRST_BELOW = 1, 90, 20
ROWS_AT_ONCE = 500
MADE = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(),
        "output": pa.string()}


def unit_starts(text: np.ndarray) -> np.ndarray:
    """Where the units of UTF-8 bytes begin: runs of A-Z and a-z, and single other characters."""
    letter = (text | 32) - np.uint8(97) < 26
    starts = ~letter & (text & 0xC0 != 0x80)
    starts[:1] |= letter[:1]
    starts[1:] |= letter[1:] & ~letter[:-1]
    return np.flatnonzero(starts)


def swap_blocks(text: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange ``text[start:middle]`` and ``text[middle:end]`` in place."""
    view = np.frombuffer(text, np.uint8)
    for a, b in ((start, middle), (middle, end), (start, end)):
        view[a:b] = view[a:b][::-1]


def arrange(text: bytes, first: int, second: int, suffix_first: bool) -> bytearray:
    """An example from a text and its two cuts, given in bytes.

    It reads prefix, suffix, middle, or with ``suffix_first`` suffix, prefix, middle, each
    behind its sentinel.
    """
    out = bytearray(text)
    out[second:second], out[first:first], out[:0] = SUFFIX, MIDDLE, PREFIX
    suffix = second + len(PREFIX) + len(MIDDLE)
    swap_blocks(out, 0 if suffix_first else first + len(PREFIX), suffix, len(out))
    return out


def restore(example: bytes, form: str) -> bytes:
    """The text of an example whose form is ``plain``, ``psm`` or ``spm``."""
    if form == "plain":
        return example
    out = bytearray(example)
    if form == "spm":
        swap_blocks(out, 0, out.index(PREFIX), len(out))
    else:
        swap_blocks(out, out.index(SUFFIX), out.index(MIDDLE), len(out))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = out.index(sentinel)
        del out[at:at + len(sentinel)]
    return bytes(out)


def make_example(row_id, text: bytes, seed: int = SEED) -> tuple[int, str, int | None, int | None, bytes]:
    """``(n, form, prefix_chars, middle_chars, output)`` for one text."""
    starts = unit_starts(np.frombuffer(text, np.uint8))
    digest, n = hashlib.sha256(f"{seed}:{row_id}".encode()).hexdigest(), len(starts)
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or h[2] % 100 >= PLAIN_FROM or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    first, second = (int(starts[k]) if k < n else len(text) for k in sorted((h[0] % (n + 1), h[1] % (n + 1))))
    suffix_first = h[3] % 100 < SUFFIX_FIRST_BELOW
    return (n, "spm" if suffix_first else "psm", len(text[:first].decode()), len(text[first:second].decode()),
            bytes(arrange(text, first, second, suffix_first)))


def fill_in_middle(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED) -> DataFrame:
    """Replace ``text_col`` by ``output``, the example made of each row's whole text.

    Also adds ``n`` (units of the text), ``form`` (``plain``, ``psm`` or ``spm``) and the code
    points of prefix and middle (null if plain). A tenth of the texts stays plain, as do empty
    and null ones, whose output is empty, and those that hold a sentinel. Rows with
    equal ids are cut by the same hash. Other columns are kept, but for those with the names
    that are added.
    """
    kept = [c for c in df.columns if c.lower() not in MADE and c != text_col]

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = batch.slice(at, ROWS_AT_ONCE)
                made = [make_example(i.as_py(), (t.as_py() or "").encode(), seed)
                        for i, t in zip(some.column(0), some.column(1))]
                yield pa.RecordBatch.from_arrays(
                    [*some.columns[2:], *(pa.array(x, kind) for x, kind in zip(zip(*made), MADE.values()))],
                    [*kept, *MADE])

    schema = df.select(*kept, *(F.lit(None).cast("string" if kind == pa.string() else "long").alias(c)
                                for c, kind in MADE.items())).schema
    return df.select(F.col(id_col).alias(free_name(df, "id")), F.col(text_col).alias(free_name(df, "input")), *kept).mapInArrow(run, schema)


def restore_texts(examples: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace ``output`` by the exact text that it was made of; needs ``form``."""
    kept = [c for c in examples.columns if c not in ("output", text_col)]

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = batch.slice(at, ROWS_AT_ONCE)
                texts = [restore((x.as_py() or "").encode(), f.as_py()) for x, f in zip(some.column(0), some.column(1))]
                yield pa.RecordBatch.from_arrays([*some.columns[2:], pa.array(texts, pa.string())], [*kept, text_col])

    schema = examples.select(*kept, F.lit("").alias(text_col)).schema
    form = free_name(examples, "as_form")
    return examples.select("output", F.col("form").alias(form), *kept).mapInArrow(run, schema)


def document_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's example and of the text rebuilt from it."""
    examples = fill_in_middle(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return restore_texts(examples.withColumn("output_sha256", F.sha2("output", 256))).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
        F.sha2("text", 256).alias("restored_sha256"))


runs_in_workers(__name__)
