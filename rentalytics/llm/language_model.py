"""A word-pair language model in a Bloom filter that holds counts by their logarithm.

The counts of all neighbouring words of the training texts are rounded to levels: exact
up to 20, then in steps of a tenth. A pair is put into the filter once for each level
up to its own, and its count is read back by probing for the highest level that is there.
Counts of single words stay exact in a table, since every text's base score needs them.

The filter is made in slices of a bounded size, as many as the counts need, and nothing is
left out. To score, the slices are broadcast in passes of ``PASS_BYTES``. Texts are
first turned into lists of their different pairs, filed by pass, so that each pass reads
only the pairs it can answer and the whole work grows with the texts, not with their square.

Probabilities mix the pair's share of its first word with the word's own share;
a part as large as that of the words seen once is shared evenly by all words, seen and
unseen. As many unseen words are expected as were seen once, so one of them is always
less likely than any seen word. After any word, all next words have a probability of 1
together, but for the rounding of large counts and for pairs that the filter takes
for seen once, about one unseen pair in 250.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalytics.llm.store import read_table, runs_in_workers, stored
from rentalytics.session import new_run_dir

END = b"\n"  # no word holds white space, so this stands for the end of a text
TOKENS_AT_ONCE = 600_000
CHARS_PER_SLICE = 4_000_000
PASS_BYTES = 32_000_000
ROWS_PER_FILE = 4  # of blocks and slices, which take megabytes each
HASHES = 8
PAIR_WEIGHT = 0.1


def level_counts() -> np.ndarray:
    """The count that each level stands for, from level 1 on."""
    counts = [1]
    while counts[-1] < 1 << 50:
        counts.append(max(counts[-1] + 1, counts[-1] * 11 // 10))
    return np.array(counts)


LEVELS = level_counts()


class Words(dict):
    """Numbers the words of some texts; the end is number 0."""

    def __init__(self):
        self[END] = 0

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def number(self, text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "replace").lower().split()
        words.append(END)
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))

    def hashes(self) -> np.ndarray:
        import xxhash
        return np.fromiter(map(xxhash.xxh64_intdigest, self), np.uint64, len(self))


def mix(a: np.ndarray, b) -> np.ndarray:
    """Hash two arrays of 64-bit numbers into one."""
    x = (a ^ (a >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + np.asarray(b, np.uint64)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(29))


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """48-bit hashes of pairs of hashed words, in the upper bits; shorter keys make less to shuffle."""
    return mix(left, right) & np.uint64(0xFFFFFFFFFFFF0000)


def planes(numbers: np.ndarray, kind=np.int64) -> bytes:
    """The first bytes of all numbers, then the second ones and so on, which compress well."""
    width = np.dtype(kind).itemsize
    return numbers.astype(kind, copy=False).view(np.uint8).reshape(-1, width).T.tobytes() if len(numbers) else b""


def from_planes(data: bytes, kind=np.int64) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def slice_of(keys: np.ndarray, slices: int) -> np.ndarray:
    """The slice of each key; larger keys are never in an earlier slice."""
    return ((keys >> np.uint64(40)) * np.uint64(slices) >> np.uint64(24)).astype(np.int64)


def filter_places(keys: np.ndarray, level, sizes) -> Iterator[np.ndarray]:
    """The bits of each key at a level, one array per hash function; ``sizes`` are below 2^32."""
    first = mix(keys, level)
    step, sizes = mix(first, 1), np.asarray(sizes, np.uint64)
    for _ in range(HASHES):
        yield ((first >> np.uint64(32)) * sizes >> np.uint64(32)).astype(np.int64)
        first = first + step


def make_filter(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """A filter of the different ``keys``, half of whose bits are set."""
    level_of = np.searchsorted(LEVELS, counts, "right")
    bits = np.zeros(8 * (1 + int(level_of.sum() * HASHES / np.log(2)) // 8), bool)
    for level in range(1, level_of.max(initial=0) + 1):
        keys, level_of = keys[level_of >= level], level_of[level_of >= level]
        for place in filter_places(keys, level, len(bits)):
            bits[place] = True
    return np.packbits(bits).tobytes()


class Filters:
    """The filters of some neighbouring slices, end to end."""

    def __init__(self, slices: list[int], filters: list[bytes]):
        order = np.argsort(slices)
        self.slices, self.bits = np.array(slices)[order], np.frombuffer(b"".join(filters[i] for i in order), np.uint8)
        self.sizes = np.array([8 * len(filters[i]) for i in order], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def has(self, keys: np.ndarray, level, which: np.ndarray) -> np.ndarray:
        """Whether each key was put in at a level; ``which`` is the place of its slice."""
        sizes, starts, open_ = self.sizes[which], self.starts[which], np.arange(len(keys))
        for place in filter_places(keys, level, sizes):
            at = starts[open_] + place[open_] if len(open_) < len(keys) else starts + place
            open_ = open_[(self.bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).view(bool)]
        there = np.zeros(len(keys), bool)
        there[open_] = True
        return there

    def counts(self, keys: np.ndarray, slices: int) -> np.ndarray:
        """The rounded count of each key, 0 for most that were never put in.

        A key is in the filter at all levels up to its own. Levels are tried in doubling steps
        up to the first that is missing, and then by halves.
        """
        own = slice_of(keys, slices)
        which = np.minimum(np.searchsorted(self.slices, own), len(self.slices) - 1)
        low, high = np.zeros(len(keys), np.int64), np.full(len(keys), len(LEVELS) + 1)
        open_ = np.flatnonzero(self.slices[which] == own) if len(self.slices) else np.zeros(0, np.int64)
        level = 1
        while len(open_) and level <= len(LEVELS):
            there = self.has(keys[open_], level, which[open_])
            high[open_[~there]] = level
            open_ = open_[there]
            low[open_] = level
            level *= 2
        open_ = np.flatnonzero((low > 0) & (high - low > 1))
        while len(open_):
            middle = (low[open_] + high[open_]) // 2
            there = self.has(keys[open_], middle, which[open_])
            low[open_[there]], high[open_[~there]] = middle[there], middle[~there]
            open_ = open_[high[open_] - low[open_] > 1]
        return np.append(0, LEVELS)[low]


def is_held_out(doc_id: Column) -> Column:
    """Whether the model may not learn from a document: CRC-32 of its id's text divisible by 10."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 10 == 0


def slices_for(texts: DataFrame) -> int:
    """So many slices that each stays small, whatever the number of texts."""
    return 8 + (texts.agg(F.sum(F.char_length("text"))).first()[0] or 0) // CHARS_PER_SLICE


def count_ngrams(texts: DataFrame, slices: int) -> DataFrame:
    """Counts of the words and pairs of ``text``, one row per slice of the hash space.

    ``words`` are joined by spaces, with ``word_counts``; ``pairs`` is the filter of the
    slice's pairs. ``tokens``, ``types`` and ``once`` are totals.
    """
    def gather(words: Words, tokens: list[np.ndarray]):
        flat = np.concatenate([np.zeros(1, np.uint64), *tokens])
        hashes, names = words.hashes(), np.array(list(words), object)
        seen = np.bincount(flat[1:].astype(np.int64), minlength=len(words))
        codes, times = np.unique(flat[:-1] << np.uint64(32) | flat[1:], return_counts=True)
        pairs = pair_keys(hashes[codes >> np.uint64(32)], hashes[codes & np.uint64(0xFFFFFFFF)])
        order = np.argsort(hashes)
        word_cuts = np.searchsorted(slice_of(hashes[order], slices), np.arange(slices + 1))
        names, seen = names[order], seen[order]
        single, several = np.sort(pairs[times == 1]), times > 1
        by_hash = np.argsort(pairs[several])
        pairs, times = pairs[several][by_hash], times[several][by_hash]
        single_cuts = np.searchsorted(slice_of(single, slices), np.arange(slices + 1))
        pair_cuts = np.searchsorted(slice_of(pairs, slices), np.arange(slices + 1))
        rows = [(s, b" ".join(names[a:b]), seen[a:b].tobytes(), planes(single[c:d].view(np.int64)),
                 planes(pairs[e:f].view(np.int64)), planes(times[e:f]))
                for s, a, b, c, d, e, f in zip(range(slices), word_cuts, word_cuts[1:], single_cuts, single_cuts[1:],
                                               pair_cuts, pair_cuts[1:])]
        return pa.RecordBatch.from_arrays(
            [pa.array(x, pa.int32() if i == 0 else pa.binary()) for i, x in enumerate(zip(*rows))],
            ["slice", "words", "word_counts", "single", "pairs", "pair_counts"])

    def count(batches):
        words, tokens, held = Words(), [], 0
        for batch in batches:
            for text in batch.column(0):
                tokens.append(words.number(text.as_py()))
                held += len(tokens[-1])
                if held >= TOKENS_AT_ONCE:
                    yield gather(words, tokens)
                    words, tokens, held = Words(), [], 0
        if held:
            yield gather(words, tokens)

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        words: Counter = Counter()
        for names, counts in zip(frame["words"], frame["word_counts"]):
            if counts:
                # The end is a line end, so only spaces part the words.
                words.update(dict(zip(names.split(b" "), np.frombuffer(counts, np.int64).tolist())))
        numbers = np.fromiter(words.values(), np.int64, len(words))
        single = np.concatenate([from_planes(x, np.uint64) for x in frame["single"]])
        keys = np.concatenate([single, *[from_planes(x, np.uint64) for x in frame["pairs"]]])
        times = np.concatenate([np.ones(len(single), np.int64), *[from_planes(x) for x in frame["pair_counts"]]])
        order = np.argsort(keys, kind="stable")
        keys, times = keys[order], times[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
        times = np.add.reduceat(times, first) if len(first) else times
        return pd.DataFrame({
            "slice": [frame["slice"].iloc[0]], "words": [b" ".join(words)], "word_counts": [numbers.tobytes()],
            "pairs": [make_filter(keys[first], times)], "tokens": [int(numbers.sum())], "types": [len(words)],
            "once": [int((numbers == 1).sum())]})

    parts = texts.mapInArrow(count, "slice int, words binary, word_counts binary, single binary, pairs binary, "
                                    "pair_counts binary")
    return parts.groupBy("slice").applyInPandas(
        merge, "slice int, words binary, word_counts binary, pairs binary, tokens long, types long, once long")


def word_counts(ngrams: DataFrame) -> DataFrame:
    """The exact counts as rows ``(word, n)``."""
    def unfold(batches):
        for batch in batches:
            for words, counts in zip(batch.column(0), batch.column(1)):
                if counts.as_py():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(words.as_py().split(b" "), pa.binary()),
                         pa.array(np.frombuffer(counts.as_py(), np.int64))], ["word", "n"])

    return ngrams.select("words", "word_counts").mapInArrow(unfold, "word binary, n long")


def number_blocks(docs: DataFrame) -> DataFrame:
    """Texts in blocks: ``doc_ids``, ``lengths``, the different ``words`` and the ``tokens`` as their numbers."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def number(batches):
        def block_of(ids: list, words: Words, tokens: list[np.ndarray]):
            row = (block, ids, planes(np.array([len(t) for t in tokens])), b" ".join(words),
                   planes(np.concatenate(tokens), np.uint32))
            kinds = [pa.int64(), pa.list_(id_type), *[pa.binary()] * 3]
            return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds)],
                                              ["block", "doc_ids", "lengths", "words", "tokens"])

        block, ids, words, tokens, held = TaskContext.get().partitionId() << 32, [], Words(), [], 0
        for batch in batches:
            id_type = batch.column(0).type
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc_id.as_py())
                tokens.append(words.number(text.as_py()))
                held += len(tokens[-1])
                if held >= TOKENS_AT_ONCE:
                    yield block_of(ids, words, tokens)
                    block, ids, words, tokens, held = block + 1, [], Words(), [], 0
        if held:
            yield block_of(ids, words, tokens)

    return docs.select("doc_id", "text").mapInArrow(
        number, f"block long, doc_ids array<{kind}>, lengths binary, words binary, tokens binary")


def token_numbers(tokens: pa.Scalar) -> np.ndarray:
    """The stored tokens of a block, which take half the room that work on them needs."""
    return from_planes(tokens.as_py(), np.uint32).astype(np.int64)


def keys_of(words: list[bytes], tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a block's words and of its different pairs, and which pair ends at each token."""
    import xxhash
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    codes, place = np.unique(np.append(0, tokens[:-1]) << 32 | tokens, return_inverse=True)
    return hashes, pair_keys(hashes[codes >> 32], hashes[codes & 0xFFFFFFFF]), place


def word_counts_for_blocks(blocks: DataFrame, ngrams: DataFrame, slices: int) -> DataFrame:
    """The exact counts of each block's words, by slice and in the order of their hashes."""
    def ask(batches):
        import xxhash
        for batch in batches:
            for block, words in zip(*batch.columns):
                names = words.as_py().split(b" ")
                hashes = np.fromiter(map(xxhash.xxh64_intdigest, names), np.uint64, len(names))
                order = np.argsort(hashes, kind="stable")
                names, parts = np.array(names, object)[order], slice_of(hashes[order], slices)
                there, first = np.unique(parts, return_index=True)
                kinds = [pa.int32(), pa.int64(), pa.binary()]
                rows = [there, [block.as_py()] * len(there), [b" ".join(x) for x in np.split(names, first[1:])]]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(rows, kinds)], ["slice", "block", "words"])

    def answer(asked: pa.Table, model: pa.Table) -> pa.Table:
        count_of = {}
        for words, counts in zip(model.column("words").to_pylist(), model.column("word_counts").to_pylist()):
            if counts:  # one row, or none
                count_of = dict(zip(words.split(b" "), np.frombuffer(counts, np.int64).tolist()))
        found = [planes(np.array([count_of.get(w, 0) for w in words.split(b" ")], np.int64))
                 for words in asked.column("words").to_pylist()]
        return pa.table({"part": asked.column("slice"), "block": asked.column("block"), "word_counts": pa.array(found, pa.binary()),
                         "pair_counts": pa.nulls(len(found), pa.binary())})

    asked = blocks.select("block", "words").mapInArrow(ask, "slice int, block long, words binary")
    return asked.groupBy("slice").cogroup(ngrams.select("slice", "words", "word_counts").groupBy("slice")).applyInArrow(
        answer, "part int, block long, word_counts binary, pair_counts binary")


def pair_counts_for_blocks(blocks: DataFrame, ngrams: DataFrame, slices: int, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """The filter's counts of each block's different pairs, by pass and in the order of their hashes."""
    spark = blocks.sparkSession
    size = ngrams.agg(F.sum(F.octet_length("pairs"))).first()[0] or 0
    passes = min(slices, 1 + size // pass_bytes)

    def ask(batches):
        for batch in batches:
            for block, words, tokens in zip(*batch.columns):
                pairs = np.sort(keys_of(words.as_py().split(b" "), token_numbers(tokens))[1])
                cuts = np.searchsorted(slice_of(pairs, slices) * passes // slices, np.arange(passes + 1))
                rows = [(i, block.as_py(), planes(pairs[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                kinds = [pa.int32(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], ["part", "block", "pairs"])

    asked, answered = (new_run_dir(spark, f"language-model-{x}") for x in ("pairs", "counts"))
    schema = "part int, block long, word_counts binary, pair_counts binary"
    spark.createDataFrame([], schema).write.parquet(answered)
    (blocks.select("block", "words", "tokens").mapInArrow(ask, "part int, block long, pairs binary")
     .write.partitionBy("part").option("compression", "zstd").option("maxRecordsPerFile", passes * ROWS_PER_FILE)
     .parquet(asked))
    questions = spark.read.schema("block long, pairs binary, part int").parquet(asked)
    for i in range(passes):
        own = ngrams.where(F.floor(F.col("slice").cast("long") * passes / slices) == i).select("slice", "pairs").toArrow()
        shared = spark.sparkContext.broadcast(Filters(own.column("slice").to_pylist(), own.column("pairs").to_pylist()))

        def answer(batches, shared=shared, i=i):
            for batch in batches:
                found = [planes(shared.value.counts(from_planes(x.as_py(), np.uint64), slices)) for x in batch.column("pairs")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i] * len(found), pa.int32()), batch.column("block"), pa.nulls(len(found), pa.binary()),
                     pa.array(found, pa.binary())], ["part", "block", "word_counts", "pair_counts"])

        (questions.where(F.col("part") == i).select("block", "pairs").mapInArrow(answer, schema)
         .write.mode("append").option("compression", "zstd").parquet(answered))
        shared.destroy()
    return spark.read.schema(schema).parquet(answered)


def score_texts(docs: DataFrame, ngrams: DataFrame, slices: int, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Score every text by the stored counts ``ngrams``; ``docs`` has ``doc_id`` and ``text`` and is read once.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` (exact word counts, 0.1 added to each) and ``score``, the log10
    probability by the model. Null texts are empty: only their end is scored. Without
    training texts all words are unknown.
    """
    total = ngrams.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("tokens", "types", "once")]).first()
    n, types = total["tokens"], total["types"]
    unknown = min(0.5, (total["once"] + 1) / (n + 1))
    even = unknown / (types + total["once"] + 1)
    whole = n + 0.1 * (types + 1)

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        def counts(what: str, keys: np.ndarray) -> np.ndarray:
            have = np.zeros(len(keys), np.int64)
            found = [from_planes(x.as_py()) for x in answers.column(what) if x.is_valid]
            have[np.argsort(keys, kind="stable")] = np.concatenate(found)
            return have

        answers = answers.sort_by("part")
        lengths, right = from_planes(texts.column("lengths")[0].as_py()), token_numbers(texts.column("tokens")[0])
        starts, left = np.cumsum(lengths) - lengths, np.append(0, right[:-1])
        hashes, pairs, place = keys_of(texts.column("words")[0].as_py().split(b" "), right)
        seen = counts("word_counts", hashes)
        after = np.minimum(counts("pair_counts", pairs)[place] / np.maximum(seen[left], 1), 1)
        share = (1 - unknown) * seen / max(n, 1) + even
        logs = np.log10(np.where(seen[left] > 0, (1 - PAIR_WEIGHT) * share[right] + PAIR_WEIGHT * after, share[right]))
        base = np.log10((seen + 0.1) / whole)[right]
        return pa.Table.from_arrays(
            [texts.column("doc_ids").combine_chunks().flatten(), pa.array(lengths),
             pa.array(np.add.reduceat((seen > 0)[right].astype(np.int64), starts)),
             pa.array(np.full(len(lengths), n, np.int64)),
             pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(logs, starts))],
            ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    blocks = stored(number_blocks(docs), "language-model-texts", ROWS_PER_FILE)
    answers = word_counts_for_blocks(blocks, ngrams, slices).unionByName(
        pair_counts_for_blocks(blocks, ngrams, slices, pass_bytes))
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model of those that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    train = docs.where(~is_held_out(F.col("doc_id"))).select("text")
    slices = slices_for(train)
    ngrams = stored(count_ngrams(train, slices), "ngram-counts", ROWS_PER_FILE)
    scored = score_texts(docs, ngrams, slices)
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


runs_in_workers(__name__)
