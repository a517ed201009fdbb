"""The jobs over a folder with a table of documents, each against a plain version of its whole result.

All texts are made up for the tests.
"""

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import tokenizers
import xxhash

from rentalytics.llm import bpe_text, language_model, packing, quality_model, radix_dedup, simhash, token_files

TOKENIZERS = os.environ["TOKENIZER_DIR"]
GAP = r"[\x20\x09-\x0D]+"


def made_up():
    rng = random.Random(7)
    words = [a + b for a in ("Tal", "mor", "ki", "ñu", "ösk") for b in ("a", "en", "", "ist")]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(50)]
    texts += texts[:4] + [t.replace(" ", "\t\n", 2) for t in texts[:3]] + [t + " end" for t in texts[10:20]]
    return texts + [None, "", " ", " ", "Привет 你好 🚗", "it's\n\n  two", " ".join(rng.choices(words, k=12_000))]


@pytest.fixture(scope="module")
def texts():
    """By id; the ids are not in the order of the rows."""
    return {(i * 7) % 1009: t or "" for i, t in enumerate(made_up())}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [((i * 7) % 1009, t, "en", "src", len(t or "")) for i, t in enumerate(made_up())]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
         .repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(r[0], int(r[0] % 2 == 0), 0) for r in rows[::2]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def result(job, spark, folder):
    return {r[0]: tuple(r)[1:] for r in job(spark, folder).collect()}


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def components(prints, radius):
    """The smallest id that each can reach over links between fingerprints, found by walking all of them."""
    found = {}
    for start in sorted(prints):
        ahead = [] if start in found else [start]
        while ahead:
            at = ahead.pop()
            found[at] = start
            ahead += [o for o in prints if o not in found and (prints[at] ^ prints[o]).bit_count() <= radius]
    return found


def test_packed_documents(spark, folder, texts):
    library = tokenizers.Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json")
    rows = packing.packed_documents(spark, folder).collect()
    ids = {k: library.encode(t, add_special_tokens=False).ids + [1] for k, t in texts.items()}
    pieces = {(k, i): (at, min(4096, len(x) - at), crc(x[at:at + 4096]))
              for k, x in ids.items() for i, at in enumerate(range(0, len(x), 4096))}
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == pieces and len(rows) == len(pieces)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096 and len(ends) == math.ceil(sum(map(len, ids.values())) / 4096)


def test_tokenised_documents(spark, folder, texts):
    library = tokenizers.Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    expected, start = {}, 0
    for k in sorted(texts):
        ids = library.encode(texts[k], add_special_tokens=False).ids + [0]
        expected[k] = (start, len(ids), crc(ids))
        start += len(ids)
    assert result(token_files.tokenised_documents, spark, folder) == expected


def test_document_round_trip(spark, folder, texts):
    with open(f"{TOKENIZERS}/byte_bpe_50k.tiktoken", "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=bpe_text.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = {k: library.encode_ordinary(t) for k, t in texts.items()}
    assert result(bpe_text.document_round_trip, spark, folder) == {
        k: (len(x), sha(" ".join(map(str, x))), sha(texts[k])) for k, x in ids.items()}


def test_document_copies(spark, folder, texts):
    plain = {k: re.sub(GAP, " ", t) for k, t in texts.items()}
    groups = {t: [k for k in plain if plain[k] == t] for t in plain.values()}
    assert result(radix_dedup.document_copies, spark, folder) == {
        k: (min(groups[t]), len(groups[t]), k == min(groups[t]), sha(t)) for k, t in plain.items()}


def test_document_near_groups(spark, folder, texts):
    def fingerprint(text):
        words = [w for w in re.split(GAP, re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {k: fingerprint(t) for k, t in texts.items()}
    groups = components(prints, 3)
    assert len(set(groups.values())) < len(set(texts.values()))
    assert result(simhash.document_near_groups, spark, folder) == {k: (f"{p:016x}", groups[k]) for k, p in prints.items()}


def test_document_likelihood(spark, folder, texts):
    def tokens(text):
        return [w for w in re.split(GAP, re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w] + ["\n"]

    held_out = {k: zlib.crc32(str(k).encode()) % 10 == 0 for k in texts}
    counts = Counter(w for k, t in texts.items() if not held_out[k] for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    found = result(language_model.document_likelihood, spark, folder)
    assert found.keys() == texts.keys() and any(held_out.values())
    for k, text in texts.items():
        own = tokens(text)
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own)
        assert found[k][:4] == (held_out[k], len(own), sum(counts[w] > 0 for w in own), n)
        assert found[k][4] == pytest.approx(base) and found[k][5] < 0


def test_document_quality(spark, folder, texts):
    found = result(quality_model.document_quality, spark, folder)
    assert found.keys() == texts.keys()
    for k, (held_out, score, predicted) in found.items():
        assert held_out == (zlib.crc32(str(k).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
