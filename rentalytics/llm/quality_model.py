"""Text quality from raw bytes, by a small convolutional network in numpy.

Learned filters slide over the bytes of the whole text. Their answers are
averaged over overlapping chunks of 128 bytes, a hidden layer judges each chunk,
and the strongest judgement of each kind (max-pooling over all chunks) leads to
one probability. Beside its learned values, each byte has one fixed input: does
the text repeat itself here, that is, do the next four bytes also stand up to 48
bytes before.

The network is fitted in one task on a sample of bounded size and then scores
every text in full, wherever it lies.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentalytics.llm.store import free_name, read_table, runs_in_workers

HALF, WIDTH, HOP = 64, 8, 4  # bytes: half a chunk, a filter, its step
VALUES, FILTERS, HIDDEN = 8, 24, 16
REPEAT_WITHIN = 48
#: The network learns from so many labelled texts at most, and takes no more once they reach so many bytes.
SAMPLE_ROWS, SAMPLE_BYTES = 2000, 32 << 20
STEPS, BATCH, BATCH_BYTES, RATE = 400, 32, 1 << 18, 4e-3
THRESHOLD = 0.3
BYTES_AT_ONCE = 1 << 20


def lay_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts in one array, each from a multiple of ``HALF`` on; their first halves and their lengths."""
    sizes = np.array([len(t) for t in texts])
    halves = -(-(sizes + WIDTH) // HALF)
    data = b"".join(t.ljust(n * HALF, b"\0") for t, n in zip(texts, halves.tolist()))
    return np.frombuffer(data + bytes(WIDTH), np.uint8), np.cumsum(halves) - halves, sizes


def repeats(data: np.ndarray) -> np.ndarray:
    grams = np.zeros(len(data), np.uint32)
    for i in range(4):
        grams[:len(data) - i] |= data[i:].astype(np.uint32) << np.uint32(8 * i)
    again = np.zeros(len(data), bool)
    for lag in range(2, REPEAT_WITHIN + 1):
        again[lag:] |= grams[lag:] == grams[:-lag]
    return again & (grams != 0)


def initial_weights(seed: int = 7) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    shapes = {"bytes": (256, VALUES), "filters": (WIDTH * (VALUES + 1), FILTERS), "filter_bias": (FILTERS,),
              "hidden": (FILTERS, HIDDEN), "hidden_bias": (HIDDEN,), "out": (HIDDEN,), "out_bias": (1,)}
    return {k: (np.zeros(s) if "bias" in k else rng.normal(0, 1 / np.sqrt(s[0] if k != "bytes" else 4), s)
                ).astype(np.float32) for k, s in shapes.items()}


def forward(w: dict[str, np.ndarray], texts: list[bytes]) -> dict[str, np.ndarray]:
    """All layers for some texts; ``p`` is the probability of good quality."""
    data, first, sizes = lay_out(texts)
    x = np.empty((len(data), VALUES + 1), np.float32)
    x[:, :VALUES], x[:, VALUES] = w["bytes"][data], repeats(data)
    n = (len(data) - WIDTH) // HOP
    windows = np.lib.stride_tricks.sliding_window_view(x.reshape(-1), WIDTH * (VALUES + 1))[::HOP * (VALUES + 1)][:n]
    windows = np.ascontiguousarray(windows)
    answers = np.maximum(windows @ w["filters"] + w["filter_bias"], 0)
    inside = (data[:n * HOP:HOP] > 0).astype(np.float32)
    answers *= inside[:, None]
    sums = answers.reshape(-1, HALF // HOP, FILTERS).sum(axis=1)
    counts = inside.reshape(-1, HALF // HOP).sum(axis=1)
    # A chunk is a half and the next one of the same text.
    inner = np.ones(len(sums), np.float32)
    inner[np.append(first[1:], len(sums)) - 1] = 0
    total = np.maximum(counts + np.append(counts[1:], 0) * inner, 1)
    chunks = (sums + np.vstack([sums[1:], sums[:1]]) * inner[:, None]) / total[:, None]
    hidden = np.maximum(chunks @ w["hidden"] + w["hidden_bias"], 0)
    pooled = np.maximum.reduceat(hidden, first)
    p = 1 / (1 + np.exp(-np.clip(pooled @ w["out"] + w["out_bias"], -30, 30)))
    return locals()


def gradients(w: dict[str, np.ndarray], f: dict[str, np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss, back through all layers."""
    off = ((f["p"] - labels) / len(labels)).astype(np.float32)
    g = {"out": f["pooled"].T @ off, "out_bias": off.sum(keepdims=True)}
    text_of = np.repeat(np.arange(len(labels)), np.diff(np.append(f["first"], len(f["hidden"]))))
    strongest = (f["hidden"] == f["pooled"][text_of]) & (f["hidden"] > 0)
    shared = np.maximum(np.add.reduceat(strongest, f["first"], dtype=np.float32), 1)
    d = strongest * (off[:, None] * w["out"] / shared)[text_of]
    g |= {"hidden": f["chunks"].T @ d, "hidden_bias": d.sum(axis=0)}
    d = (d @ w["hidden"].T) / f["total"][:, None]
    later = d * f["inner"][:, None]
    d[1:] += later[:-1]
    d = np.repeat(d, HALF // HOP, axis=0) * (f["answers"] > 0)
    g |= {"filters": f["windows"].T @ d, "filter_bias": d.sum(axis=0)}
    d = (d @ w["filters"].T).reshape(len(d), WIDTH, VALUES + 1)[:, :, :VALUES]
    x = np.zeros((len(f["data"]), VALUES), np.float32)
    for i in range(WIDTH):
        x[i:i + len(d) * HOP:HOP] += d[:, i]
    g["bytes"] = np.stack([np.bincount(f["data"], x[:, k], 256) for k in range(VALUES)], axis=1)
    return g


def parts_of(text: bytes) -> list[bytes]:
    """A text of any length in parts of about ``BYTES_AT_ONCE`` that overlap by a chunk."""
    return [text[at:at + BYTES_AT_ONCE + HALF] for at in range(0, max(1, len(text) - HALF), BYTES_AT_ONCE)]


def strongest_part(w: dict[str, np.ndarray], text: bytes) -> bytes:
    """The part with the strongest judgements, which alone would learn through the max-pooling."""
    parts = parts_of(text)
    return parts[0] if len(parts) == 1 else max(parts, key=lambda p: forward(w, [p])["pooled"].sum())


def fit(texts: list[bytes], labels: np.ndarray, seed: int = 7) -> dict[str, np.ndarray]:
    """Weights after a fixed number of steps of Adam over one text or more; the same for the same input.

    A step takes ``BATCH`` texts, or fewer when they reach ``BATCH_BYTES``.
    """
    w, rng = initial_weights(seed), np.random.default_rng(seed)
    mean, square, order = {k: 0.0 for k in w}, {k: 0.0 for k in w}, np.zeros(0, int)
    sizes = np.array([len(t) for t in texts])
    for step in range(1, STEPS + 1):
        while len(order) < BATCH:
            order = np.append(order, rng.permutation(len(texts)))
        taken = min(BATCH, 1 + int(np.searchsorted(np.cumsum(sizes[order[:BATCH]]), BATCH_BYTES)))
        some, order = order[:taken], order[taken:]
        g = gradients(w, forward(w, [strongest_part(w, texts[i]) for i in some]), labels[some])
        for k in w:
            mean[k] = 0.9 * mean[k] + 0.1 * g[k]
            square[k] = 0.99 * square[k] + 0.01 * g[k] ** 2
            w[k] = (w[k] - RATE * (1 - step / (STEPS + 1)) * (mean[k] / (1 - 0.9**step)) / (
                np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return w


def score(w: dict[str, np.ndarray], texts: list[bytes]) -> np.ndarray:
    """Probabilities for any number of texts of any length.

    Texts go through in groups of about ``BYTES_AT_ONCE`` bytes. A longer one is cut into parts; the
    strongest judgement over its parts is that over the text.
    """
    step, parts, owner = BYTES_AT_ONCE, [], []
    for i, text in enumerate(texts):
        own = parts_of(text)
        parts += own
        owner += [i] * len(own)
    pooled, at = np.zeros((len(texts), HIDDEN), np.float32), 0
    while at < len(parts):
        end, size = at, 0
        while end < len(parts) and (end == at or size + len(parts[end]) <= step):
            size, end = size + len(parts[end]), end + 1
        np.maximum.at(pooled, owner[at:end], forward(w, parts[at:end])["pooled"])
        at = end
    return 1 / (1 + np.exp(-np.clip(pooled @ w["out"] + w["out_bias"], -30, 30).astype(float)))


def held_out(doc_id) -> F.Column:
    """Whether a document is kept from learning: CRC-32 of its id's text divisible by 5."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def fit_quality(docs: DataFrame, labels: DataFrame) -> dict[str, np.ndarray] | None:
    """Fit the network on a sample of the labelled documents that are not held out.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, else ignored). The sample goes by a
    hash of the id, whatever the length of a text, and is bounded by ``SAMPLE_ROWS`` and
    ``SAMPLE_BYTES``. None if no document has such a label.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    drawn = (docs.select("doc_id").join(known, "doc_id").distinct()
             .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(SAMPLE_ROWS))
    order = Window.orderBy(F.xxhash64("doc_id"), "doc_id", "text", "quality")  # over the sample alone
    sample = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(drawn), "doc_id")
              .withColumn("nth", F.row_number().over(order))
              .withColumn("before", F.sum(F.octet_length("text")).over(order.rowsBetween(Window.unboundedPreceding, -1)))
              .where((F.col("nth") <= SAMPLE_ROWS) & (F.coalesce("before", F.lit(0)) < SAMPLE_BYTES)))

    def learn(frames):
        if found := [x for x in frames if len(x)]:
            rows = pd.concat(found)
            w = fit([t.encode("utf-8", "replace") for t in rows["text"]], rows["quality"].to_numpy(np.float32))
            yield pd.DataFrame({"weights": [pickle.dumps(w)]})

    fitted = sample.select("text", "quality").mapInPandas(learn, "weights binary").head()
    return pickle.loads(fitted["weights"]) if fitted else None


def add_quality(docs: DataFrame, weights: dict[str, np.ndarray] | None, text_col: str = "text",
                into: str = "score") -> DataFrame:
    """Add each text's probability of good quality; null counts as empty. All rows and columns stay.

    Without weights nothing is known of any text, and each gets 0.5.
    """
    if weights is None:
        return docs.withColumn(into, F.lit(0.5))

    @F.pandas_udf("double")
    def probability(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in columns:
            found = [score(weights, [(t or "").encode("utf-8", "replace") for t in texts.iloc[i:i + 1000]])
                     for i in range(0, len(texts), 1000)]
            yield pd.Series(np.concatenate(found) if found else [], dtype=float)

    return docs.withColumn(into, probability(F.col(text_col)))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose quality reaches the threshold, with all their columns.

    Without any label to learn from, every document stays.
    """
    weights = fit_quality(docs, labels)
    if weights is None:
        return docs
    into = free_name(docs, "score")
    return add_quality(docs, weights, into=into).where(F.col(into) >= threshold).drop(into)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality as learnt from the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = add_quality(docs, fit_quality(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


runs_in_workers(__name__)
