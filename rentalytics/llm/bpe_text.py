"""Byte-level BPE: texts to token ids and back, with the tiktoken library.

The ranks come from a local file of base64 tokens. A long text is cut where the
split pattern would cut it anyway (before a single space between two other
characters) and its parts are encoded in turn, which bounds the memory of one
call without changing an id. Decoding joins the tokens' raw bytes, so ids that
end inside a character still give back the exact bytes.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalytics.llm.store import free_name, read_table, runs_in_workers, worker_cache

# How a text is split before byte pairs are merged, for the 50k rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
PART_CHARS = 100_000
SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")
# So much white space in a row is more than the library's pattern matching can take.
LONG_GAP = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encoding(ranks: bytes, pattern: str):
    """The encoder of a rank file's content, built once per worker."""
    import tiktoken
    cache, key = worker_cache(), ("tiktoken", hash(ranks), pattern)
    if key not in cache:
        pairs = (line.split() for line in ranks.splitlines() if line)
        cache[key] = tiktoken.Encoding("own", pat_str=pattern, special_tokens={}, mergeable_ranks={
            base64.b64decode(token): int(rank) for token, rank in pairs})
    return cache[key]


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a text of over ``size`` characters at the first safe place after each ``size``."""
    at = 0
    while len(text) - at > size and (cut := SAFE_CUT.search(text, at + size)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


def encode_text(enc, text: str) -> list[np.ndarray]:
    """The ids of a text, part by part.

    White space is one piece for the pattern, but for its last character if more text follows,
    which can belong to the next word. A very long gap is merged as that piece directly.
    """
    ids, at = [], 0
    for gap in LONG_GAP.finditer(text) if len(text) > PART_CHARS // 2 else ():
        end = gap.end() - (gap.end() < len(text))
        ids += [enc.encode_to_numpy(p, disallowed_special=()) for p in parts(text[at:gap.start()])]
        ids.append(np.array(enc._encode_single_piece(text[gap.start():end]), np.uint32))
        at = end
    return ids + [enc.encode_to_numpy(p, disallowed_special=()) for p in parts(text[at:])]


def encode_texts(df: DataFrame, rank_file: str, text_col: str = "text", ids_col: str = "ids",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Replace ``text_col`` by the array ``ids_col`` of its token ids.

    Null counts as empty and gives an empty array. Strings that look like special
    tokens are ordinary text. All other columns and all rows are kept.
    """
    ranks = df.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    rest = df.drop(text_col, ids_col)

    def run(batches):
        enc = encoding(ranks.value, pattern)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                ids = [encode_text(enc, t.as_py() or "") for t in some.columns[-1]]
                ends = np.cumsum([0] + [sum(map(len, x)) for x in ids], dtype=np.int32)
                flat = np.concatenate([y for x in ids for y in x] or [np.zeros(0)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*some.columns[:-1], pa.ListArray.from_arrays(ends, flat)],
                    [*some.schema.names[:-1], ids_col])

    schema = rest.withColumn(ids_col, F.array(F.lit(0))).schema
    return df.select(*rest.columns, F.col(text_col).alias(free_name(df, "input"))).mapInArrow(run, schema)


def decode_ids(df: DataFrame, rank_file: str, ids_col: str = "ids", bytes_col: str = "decoded",
               pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``bytes_col``, the bytes that the ids stand for; null ids give no bytes."""
    ranks = df.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    kept = [c for c in df.columns if c != bytes_col]

    def run(batches):
        enc = encoding(ranks.value, pattern)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                texts = [enc.decode_bytes(x.values.to_numpy().tolist() if x.is_valid else [])
                         for x in some.column(ids_col)]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.binary())],
                                                 [*some.schema.names, bytes_col])

    schema = df.select(*kept).withColumn(bytes_col, F.lit(b"")).schema
    return df.select(*kept).mapInArrow(run, schema)


def document_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and of the decoded bytes."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
    return decode_ids(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


runs_in_workers(__name__)
