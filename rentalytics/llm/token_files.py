"""Token ids as Arrow stream files of equal-length sequences.

Documents are dealt out by ranges of their id, so that every task writes one run
of the collection in order. A file holds record batches with two fixed-size
lists per row: ``ids``, a sequence of token ids, and ``mask``, true where there
is one (only a file's last sequence has padding). Mapped into memory, any sequence
can be read without copying. A second file beside it lists the documents with
their place. Tasks stream through both, so memory is bounded by a batch. Files get
names of their own, and only those of finished tasks are listed in the result;
what a lost task has written is never read.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentalytics.llm.store import read_table, runs_in_workers, stored
from rentalytics.llm.token_ids import read_tokenizer, text_encoder
from rentalytics.session import new_run_dir

SEQUENCE, END_ID = 2048, 0
SEQUENCES_A_BATCH = 256
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def open_folder(uri: str):
    """File system and path of a folder in any store that pyarrow knows."""
    from pyarrow.fs import FileSystem
    return FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and
                               not uri.startswith("file://") else uri)


class SequenceWriter:
    """Cuts a stream of ids into sequences and writes them in batches."""

    def __init__(self, sink, length: int, dtype):
        self.length, self.dtype, self.waiting, self.held, self.total = length, np.dtype(dtype), [], 0, 0
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(self.dtype), length)),
                                 ("mask", pa.list_(pa.bool_(), length))])
        self.out = pa.ipc.new_stream(sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.dtype))
        self.held += len(ids)
        self.total += len(ids)
        if self.held >= self.length * SEQUENCES_A_BATCH:
            self.flush(self.held // self.length * self.length)

    def flush(self, size: int) -> None:
        ids = np.concatenate(self.waiting)
        self.waiting, self.held = [ids[size:]], max(0, len(ids) - size)
        ids = ids[:size]
        for at in range(0, size, self.length * SEQUENCES_A_BATCH):
            part = ids[at:at + self.length * SEQUENCES_A_BATCH]
            full = np.zeros(-(-len(part) // self.length) * self.length, self.dtype)
            full[:len(part)] = part
            mask = np.arange(len(full)) < len(part)
            self.out.write_batch(pa.RecordBatch.from_arrays(
                [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (full, mask)],
                schema=self.schema))

    def close(self) -> None:
        if self.held:
            self.flush(self.held)
        self.out.close()


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, length: int = SEQUENCE,
                      end_id: int = END_ID) -> DataFrame:
    """Write the ids of all texts and return the files: ``(part, path, n_tokens, first_token)``.

    ``docs`` has ``doc_id``, a whole number, and ``text``; a null text is empty and gives the end
    id alone, null ids come first, and rows of equal id go by a hash of their text.
    ``first_token`` counts the ids in all files before. Without documents there are no files.
    """
    source = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))

    def run(batches):
        encoder, part = text_encoder(source.value), TaskContext.get().partitionId()
        small = encoder.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16
        store, root = open_folder(folder)
        store.create_dir(root)
        path, first = f"{root}/{part:06d}-{uuid.uuid4().hex}", next(batches, None)
        if first is None:
            return
        with store.open_output_stream(f"{path}.arrows") as a, store.open_output_stream(f"{path}.docs.arrows") as b:
            sequences, index = SequenceWriter(a, length, "<u2" if small else "<u4"), pa.ipc.new_stream(b, DOCUMENTS)
            for batch in (x for y in ([first], batches) for x in y):
                for at in range(0, batch.num_rows, 500):
                    some, rows = batch.slice(at, 500), []
                    texts = [t.as_py() or "" for t in some.column(1)]
                    for doc, ids in zip(some.column(0).to_pylist(), encoder.encode(texts)):
                        rows.append((doc, sequences.total, len(ids) + 1))
                        sequences.add(np.append(ids, np.uint32(end_id)))
                    if rows:
                        index.write_batch(pa.RecordBatch.from_arrays(
                            [pa.array(x, pa.int64()) for x in zip(*rows)], schema=DOCUMENTS))
            sequences.close()
            index.close()
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [path],
                                          "n_tokens": pa.array([sequences.total], pa.int64())})

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, *order).sortWithinPartitions(*order)
    files = stored(ordered.mapInArrow(run, "part int, path string, n_tokens long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("first_token", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


class SequenceFile:
    """The sequences of a local file by their number, as views of the file mapped into memory."""

    def __init__(self, path: str):
        with pa.ipc.open_stream(pa.memory_map(path)) as stream:
            self.batches = list(stream)  # only their places: no ids are read here
        self.ends = np.cumsum([b.num_rows for b in self.batches], dtype=np.int64)

    def __len__(self) -> int:
        return int(self.ends[-1]) if len(self.ends) else 0

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """The ids of a sequence and its mask, both without a copy."""
        if not 0 <= number < len(self):
            raise IndexError(number)
        at = int(np.searchsorted(self.ends, number, "right"))
        row = number - int(self.ends[at]) + self.batches[at].num_rows
        ids, mask = (column[row].values for column in self.batches[at].columns)
        return ids.to_numpy(), mask


def read_documents(store, path: str) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    """Each document of a file: id, place in the file, and its ids as views of the batches."""
    with store.open_input_file(f"{path}.arrows") as a, store.open_input_file(f"{path}.docs.arrows") as b:
        batches, ids = iter(pa.ipc.open_stream(a)), np.zeros(0, np.uint16)
        for index in pa.ipc.open_stream(b):
            for doc, start, size in zip(*(c.to_pylist() for c in index.columns)):
                views = []
                while size:
                    if not len(ids):
                        batch = next(batches)
                        ids = batch.column("ids").flatten().to_numpy()[:batch.column("mask").flatten().true_count]
                    views.append(ids[:size])
                    size, ids = size - len(views[-1]), ids[size:]
                yield doc, start, views


def token_file_digests(files: DataFrame, folder: str) -> DataFrame:
    """Read the files back: place, length and CRC-32 (over 32-bit ids) of every document."""
    def run(batches):
        store = open_folder(folder)[0]
        for batch in batches:
            for path, first in zip(batch.column("path").to_pylist(), batch.column("first_token").to_pylist()):
                rows = []
                for doc, start, views in read_documents(store, path):
                    check = 0
                    for ids in views:
                        check = zlib.crc32(ids.astype("<u4"), check)
                    rows.append((doc, first + start, sum(map(len, views)), check))
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")
    return spread.select("path", "first_token").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenised_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as byte-level ids and report on each from the files."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = new_run_dir(spark, "token-sequences")
    files = write_token_files(read_table(spark, tables_dir, "documents"), tokenizer, folder)
    return token_file_digests(files, folder)


runs_in_workers(__name__)
