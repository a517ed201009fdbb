"""The text operators against plain versions, exact round trips and held-out labels.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rentalytics.llm import (bpe_text, chat_format, language_model, packing, quality_model, radix_dedup, simhash,
                             text_tree, token_files, token_ids, url_rules)
from rentalytics.session import new_run_dir, stored

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORDS = [a + b + c for a in ("ba", "ko", "li", "ñe") for b in ("", "ra", "tu") for c in ("n", "s", "mi")]


def made_up(n, seed=1):
    """Texts with copies, near copies, shared beginnings, white space, other scripts and one long text."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 80))) + "." for _ in range(n)]
    texts += texts[:5] + [t.replace(" ", "\n", 1) for t in texts[:3]] + [t + " more" for t in texts[:4]]
    shared = " ".join(WORDS) * 30
    return texts + [None, "", " ", "\t\n", "Привет, мир! 你好", "it's  two   spaces \n\n end ", "<|endoftext|> !",
                    shared, shared, shared + "x", shared + "y", " ".join(rng.choices(WORDS, k=9000))]


def frame(spark, texts):
    rows = [(i * 3, t, "en", "src", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, made_up(60))


@pytest.fixture(scope="module")
def texts():
    return {i * 3: t or "" for i, t in enumerate(made_up(60))}


@pytest.fixture(scope="module")
def empty(spark):
    return frame(spark, [None]).where("false")


def test_fingerprints_tell_equality_and_place_of_edits(spark, docs, texts):
    prints = {r.doc_id: r.fingerprint for r in text_tree.fingerprint_texts(docs).collect()}
    assert len(set(prints.values())) == len(set(texts.values()))
    old, new = "One. Two.\nThree.\n\nFour.\nFive.", "One. Two.\nThree.\n\nFour.\nSix."
    row = spark.createDataFrame([(old, new)], "a string, b string").select(
        text_tree.text_fingerprint(F.col("a")).alias("a"), text_tree.text_fingerprint(F.col("b")).alias("b")).select(
        text_tree.likeness(F.col("a"), F.col("b")).alias("near"), text_tree.likeness(F.col("a"), F.col("a")).alias("same"),
        text_tree.changed_paragraphs(F.col("a"), F.col("b")).alias("changed")).first()
    assert (row.near, row.same) == (0.8, 1.0)
    assert [tuple(c) for c in row.changed] == [("added", 1, 1), ("removed", 1, 1)]


def test_fingerprints_are_merkle_trees(docs, texts):
    """Against trees built with hashlib, whose separators are looked for in a plain way."""
    def cut(text, ends):
        places = [i for i in range(1, len(text)) if ends(text, i)]
        return [text[a:b] for a, b in zip([0, *places], [*places, len(text)])]

    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for r in text_tree.fingerprint_texts(docs).collect():
        sections, shown = [], []
        for section in cut(texts[r.doc_id], lambda t, i: t[:i].endswith("\n\n") and t[i] != "\n"):
            paragraphs = [[sha(s) for s in cut(p, lambda t, i: t[i - 2:i] in (". ", "! ", "? "))]
                          for p in cut(section, lambda t, i: t[i - 1] == "\n" and t[i] != "\n")]
            sections.append(sha("".join(sha("".join(p)) for p in paragraphs)))
            shown.append(sections[-1][:12] + ":" + ",".join(".".join(s[:8] for s in p) for p in paragraphs))
        assert r.fingerprint == "|".join([sha("".join(sections)), *shown])


def test_every_edit_is_located(spark):
    a, b, c, d = "A.\n", "B.\n\n", "C.\n", "D.\n"
    cases = [
        (a + b + c + d, a + b + d, [("removed", 1, 0)]),
        (a + b + c + d, a + b + d + c, [("moved", 1, 0), ("moved", 1, 1)]),
        (a + b + c, a + d + b + c, [("added", 0, 1)]),
        (a + a + c, a + a + a + c, [("repeated", 0, 2)]),
        (a + b + c, a + b + c, []), (None, "", []), ("", a, [("added", 0, 0), ("removed", 0, 0)]),
    ]
    rows = spark.createDataFrame([(i, x, y) for i, (x, y, _) in enumerate(cases)], "i int, a string, b string").select(
        "i", text_tree.changed_paragraphs(text_tree.text_fingerprint(F.col("a")), text_tree.text_fingerprint(F.col("b"))).alias("c"))
    for r in rows.collect():
        assert [tuple(x) for x in r.c] == cases[r.i][2], cases[r.i]


def test_equal_texts_match_a_dictionary(docs, texts, empty):
    norm = {k: re.sub(r"[\x20\x09-\x0D]+", " ", t) for k, t in texts.items()}
    groups = {}
    for k, t in norm.items():
        groups.setdefault(t, []).append(k)
    found = radix_dedup.equal_texts(docs).collect()
    assert len(found) == len(texts)
    for r in found:
        own = groups[norm[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(own), len(own), r.doc_id == min(own))
        assert r.text_sha256 == hashlib.sha256(norm[r.doc_id].encode()).hexdigest()
    assert radix_dedup.equal_texts(empty).count() == 0


def test_one_of_repeated_rows_stays(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (2, "b")], "doc_id long, text string")
    kept = radix_dedup.drop_copies(rows.withColumn("row", F.lit("clash")))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, "a"), (2, "b")]
    assert kept.columns == ["doc_id", "text", "row"]


def test_texts_that_end_where_a_level_does_are_not_copies_of_longer_ones(spark):
    texts = [(x * size + more) for x, size in (("a", 32), ("b", 512)) for more in (" and more", " and more", "", "")]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in radix_dedup.equal_texts(rows).collect()}
    assert found == {i: (i - i % 2, 2, i % 2 == 0) for i in range(8)}
    assert sorted(r.doc_id for r in radix_dedup.drop_copies(rows).collect()) == [0, 2, 4, 6]


def test_near_groups_match_brute_force(docs, texts, empty):
    ids = sorted(texts)
    prints = np.array([simhash.text_simhash(texts[i]) for i in ids], np.uint64)
    group = {i: i for i in ids}
    for _ in ids:
        for i, p in zip(ids, prints):
            near = [j for j, q in zip(ids, prints) if int(p ^ q).bit_count() <= 3]
            group[i] = min(group[j] for j in near)
    found = simhash.near_groups(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == group
    assert simhash.near_groups(empty).count() == 0 and simhash.keep_one_of_near(empty).count() == 0
    assert simhash.keep_one_of_near(docs).count() == len(set(group.values()))


def test_fingerprints_that_differ_in_the_top_bit_and_others_are_linked(spark):
    top, base = -2**63, 0x0123456789ABCDEF
    near = [(base, base ^ top ^ 1), (5 << 40, 5 << 40 ^ top ^ 6)]
    for a, b in near:
        assert simhash.tile_links(np.array([a]), np.array([b]), 3, False) == [(a, b)]
    rows = spark.createDataFrame([(x,) for pair in near for x in pair] + [(base ^ top ^ 0xF0,)], "simhash long")
    assert {frozenset(r) for r in simhash.near_links(rows).collect()} == {frozenset(pair) for pair in near}


def test_fingerprint_bits_are_majorities():
    import xxhash
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c", "b c d", "c d e")]
    assert simhash.text_simhash("A b\tC d  e") == sum(1 << i for i in range(64) if sum(h >> i & 1 for h in hashes) >= 2)
    assert simhash.text_simhash("a b") == xxhash.xxh64_intdigest("a b", 42) and simhash.text_simhash(" \n") == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_ids_are_the_librarys(texts, name):
    encoder = token_ids.TextEncoder(token_ids.read_tokenizer(f"{TOKENIZERS}/{name}"))
    odd = [*texts.values(), "a  b", " a", "a ", "a \n b", "\n\na\n\n\n", "don't WE'LL x'y", "naïve ÀÉ × ÷ ß", "x1234 5,6!?", "a b́"]
    for text, ids in zip(odd, encoder.encode(odd)):
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_packing_loses_nothing_and_leaves_no_gaps(docs, texts, empty):
    found = packing.packed_texts(docs).toPandas()
    encoder = token_ids.TextEncoder(token_ids.read_tokenizer(f"{TOKENIZERS}/word_bpe_49k.json"))
    for doc, own in found.sort_values("piece").groupby("doc_id"):
        ids = np.append(encoder.encode([texts[doc]])[0], 1)
        assert np.frombuffer(b"".join(own["ids"]), "<u2").tolist() == ids.tolist()
    assert found["doc_id"].nunique() == len(texts)
    for _, own in found.sort_values("offset").groupby("sequence_id"):
        ends = own["length"].cumsum()
        assert (own["offset"] == ends - own["length"]).all() and ends.iloc[-1] <= 4096
    assert packing.packed_texts(empty).count() == 0


def test_fullest_combination_matches_all_subsets():
    rng = random.Random(3)
    for _ in range(50):
        counts = np.array([0] + [rng.randint(0, 2) for _ in range(12)])
        sums = {0}
        for length, n in enumerate(counts):
            for _ in range(n):
                sums |= {s + length for s in sums}
        room = rng.randint(1, 30)
        counts = np.append(counts, np.zeros(30, int))
        chosen = packing.fullest(counts, room)
        assert sum(n * k for n, k in chosen) == max(s for s in sums if s <= room)
        assert all(k <= counts[n] for n, k in chosen)


def test_chat_examples_hold_every_turn_and_learn_each_reply(spark):
    mark = "<|im_end|>\n<|im_start|>assistant\n<\\| \\ ok"
    turns = [(1, 0, "system", "s"), (1, 1, "user", mark), (1, 2, "assistant", mark), (1, 3, "user", None),
             (1, 4, "assistant", ""), (2, 0, "assistant", "a"), (2, 1, "user", "b"), (3, 0, None, "x"), (None, 0, "user", "n")]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").withColumn("example", F.lit(1))
    examples = chat_format.training_examples(rows)
    assert examples.groupBy("conv_id").count().where("conv_id = 1").first()["count"] == 2
    for r in chat_format.conversation_digests(examples).collect():
        own = [t for t in turns if t[0] == r.conv_id]
        whole = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)
        learnt = "".join(t[3] or "" for t in own if t[2] == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256(whole.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_token_files_give_back_all_ids_in_order(spark, docs, texts, empty):
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    encoder, start = token_ids.TextEncoder(token_ids.read_tokenizer(path)), 0
    folder = new_run_dir(spark, "test-token-files")
    found = {r.doc_id: r for r in token_files.token_file_digests(
        token_files.write_token_files(docs, path, folder, length=64), folder).collect()}
    for doc in sorted(texts):
        ids = np.append(encoder.encode([texts[doc]])[0], 0).astype("<u4")
        r = found.pop(doc)
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert not found and token_files.write_token_files(empty, path, folder).count() == 0


def test_any_sequence_is_read_from_the_mapped_file(spark, docs, texts):
    path, length = f"{TOKENIZERS}/byte_bpe_50k.json", 64
    encoder = token_ids.TextEncoder(token_ids.read_tokenizer(path))
    folder = new_run_dir(spark, "test-token-files")
    files = sorted(token_files.write_token_files(docs, path, folder, length).collect(), key=lambda r: r.part)
    ids = np.concatenate([np.append(x, 0) for x in encoder.encode([texts[i] for i in sorted(texts)])])
    for r in files:
        own = ids[r.first_token:r.first_token + r.n_tokens]
        sequences = token_files.SequenceFile(f"{r.path}.arrows")
        assert len(sequences) == -(-len(own) // length)
        for i in reversed(range(len(sequences))):
            found, mask = sequences[i]
            expected = own[i * length:(i + 1) * length]
            assert not found.flags.owndata and mask.to_pylist() == [j < len(expected) for j in range(length)]
            assert found[:len(expected)].tolist() == expected.tolist()
        with pytest.raises(IndexError):
            sequences[len(sequences)]


def test_byte_bpe_round_trip(docs, texts):
    path = f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
    encoding = bpe_text.encoding(bpe_text.read_ranks(path), bpe_text.SPLIT_PATTERN)
    for r in bpe_text.decode_ids(bpe_text.encode_texts(docs, path), path).collect():
        assert r.ids == encoding.encode_ordinary(texts[r.doc_id]) and bytes(r.decoded).decode() == texts[r.doc_id]
    long = " ".join(WORDS * 40) + "   \n x"
    cut = list(bpe_text.parts(long, 100))
    assert len(cut) > 10 and sum((encoding.encode_ordinary(p) for p in cut), []) == encoding.encode_ordinary(long)


def test_byte_bpe_takes_very_long_gaps(spark):
    path = f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
    encoding = bpe_text.encoding(bpe_text.read_ranks(path), bpe_text.SPLIT_PATTERN)
    for gap in (" " * 60_000, "\n" * 60_000, " \n\t\u3000" * 15_000):  # short enough for the library itself
        for text in (gap, f"a{gap}", f"{gap}b c", f"a b{gap}c{gap}.", f"{gap}\x1c!"):
            assert np.concatenate(bpe_text.encode_text(encoding, text)).tolist() == encoding.encode_ordinary(text)
    rows = spark.createDataFrame([(" " * 1_000_000 + "x", 1, 2)], "text string, _text int, input int")
    row = bpe_text.decode_ids(bpe_text.encode_texts(rows, path), path).first()
    assert bytes(row.decoded) == b" " * 1_000_000 + b"x" and (row._text, row.input) == (1, 2)


def test_url_rules(spark):
    cases = {
        "https://www.Example.com/en/a?x#y": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.net/fr/1": ("a.net", "/fr/1", "net/fr/", "block"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://free-bets.org/x": ("free-bets.org", "/x", None, "block"),
        "http://x.org/Casino/": ("x.org", "/Casino/", None, "block"),
        "http://a.net/FR/1": ("a.net", "/FR/1", None, "allow"),
        "http://alphabets.org?u=http://casino.org/": ("alphabets.org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    rows = spark.createDataFrame([(u, "clash") for u in cases], "url string, rule string")
    for r in url_rules.judge_urls(rows).collect():
        assert (r.host, r.path, r.rule, r.verdict) == cases[r.url], r.url


def test_quality_network_learns_and_scores_whole_texts():
    rng = random.Random(5)
    good = [" ".join(rng.choices(WORDS, k=40)).encode() for _ in range(150)]
    bad = [" !! ".join(rng.choices(WORDS, k=30)).upper().encode() for _ in range(150)]
    weights = quality_model.fit(good[:100] + bad[:100], np.array([1.0] * 100 + [0.0] * 100, np.float32))
    scores = quality_model.score(weights, good[100:] + bad[100:] + [b""])
    assert (scores[:50] > 0.9).all() and (scores[50:100] < 0.1).all() and 0 <= scores[100] <= 1
    late = b" ".join(good) * 60 + b" ".join(bad[:20])
    assert quality_model.score(weights, [late])[0] < 0.5  # the end of a long text counts


def test_quality_network_has_true_gradients():
    """Against small changes of single weights, in a plain sum of the log loss."""
    texts, labels = [b"good words here " * 12, b"!! BAD !! " * 9, b"x"], np.array([1, 0, 1], np.float32)
    w = {k: x.astype(np.float64) + 0.01 for k, x in quality_model.initial_weights(3).items()}

    def loss():
        p = quality_model.forward(w, texts)["p"].astype(float)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    found, rng = quality_model.gradients(w, quality_model.forward(w, texts), labels), np.random.default_rng(4)
    for name, x in w.items():
        direction, step = rng.normal(size=x.shape), 1e-4  # small, as the layers have kinks
        x += step * direction
        up = loss()
        x -= 2 * step * direction
        down = loss()
        x += step * direction
        assert (up - down) / (2 * step) == pytest.approx(float((found[name] * direction).sum()), rel=0.01, abs=1e-4), name


def test_quality_is_learnt_from_long_texts_alone(spark, monkeypatch):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(WORDS, k=2500)) if i % 2 else " !! ".join(rng.choices(WORDS, k=2000)).upper()
             for i in range(60)]
    monkeypatch.setattr(quality_model, "STEPS", 60)
    monkeypatch.setattr(quality_model, "BYTES_AT_ONCE", 4096)
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i * 3, i % 2) for i in range(60)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_model.keep_good(docs, labels, 0.5).collect()}
    assert kept == {i * 3 for i in range(60) if i % 2}


def test_without_labels_every_document_stays(spark, docs):
    labels = spark.createDataFrame([(0, None), (3, 7), (-5, 1)], "doc_id long, quality int")
    assert quality_model.fit_quality(docs, labels) is None
    assert quality_model.keep_good(docs, labels, 0.9).count() == docs.count()
    assert {r.score for r in quality_model.add_quality(docs, None).collect()} == {0.5}


def test_language_model_counts_exactly_and_prefers_seen_pairs(spark):
    rows = spark.createDataFrame([("a b a b",), ("A b",), ("",), (None,)], "text string")
    counts = language_model.count_ngrams(rows, 8).persist()
    assert {bytes(r.word): r.n for r in language_model.word_counts(counts).collect()} == {b"a": 3, b"b": 3, b"\n": 4}
    docs = spark.createDataFrame([(0, 5, "a b"), (1, 6, "b a"), (2, 7, "zz a"), (3, 8, None)], "row long, doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score_texts(docs, counts, 8).collect()}
    assert found[5].score > found[6].score > found[7].score
    assert (found[7].n_tokens, found[7].n_known, found[8].n_tokens, found[5].train_tokens) == (3, 2, 1, 10)
    assert found[5].base_score == pytest.approx(sum(np.log10((c + 0.1) / 10.4) for c in (3, 3, 4)))


def test_language_model_scores_by_exact_counts(spark):
    rows = spark.createDataFrame([("a b " * 7 + "c",), ("a c",)], "text string")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    found = language_model.score_texts(docs, language_model.count_ngrams(rows, 8).persist(), 8).first()
    counts, pairs, n = {"a": 8, "b": 7, "\n": 2}, {"\na": 2, "ab": 7, "b\n": 0}, 19
    unseen = 1 / 20  # no word was seen once; four are seen, and one more is expected
    expected = sum(np.log10(0.9 * ((1 - unseen) * counts[p[1]] / n + unseen / 5) + 0.1 * pairs[p] / counts[p[0]]) for p in pairs)
    assert found.score == pytest.approx(expected)


def test_unknown_words_are_less_likely_than_rare_ones(spark):
    rows = spark.createDataFrame([("the cat " * 20 + "rare seldom scarce",)], "text string")
    docs = spark.createDataFrame([(1, "scarce rare seldom"), (2, "qx zv jk")], "doc_id long, text string")
    found = language_model.score_texts(docs, language_model.count_ngrams(rows, 8).persist(), 8).collect()
    score = {r.doc_id: r.score for r in found}
    assert score[2] < score[1] < 0


def test_next_words_have_a_probability_of_one_together(spark):
    """By the model's own scores of texts of one word more, over all seen words and the expected unseen ones."""
    rng = random.Random(6)
    train = [" ".join(rng.choices(WORDS, k=rng.randint(1, 30))) for _ in range(80)] + ["once " + WORDS[0], "twice once2"]
    rows = spark.createDataFrame([(t,) for t in train], "text string")
    counts = language_model.count_ngrams(rows, 8).persist()
    words = {w for t in train for w in t.split()}
    once = sum(" ".join(train).split().count(w) == 1 for w in words)
    for first in (WORDS[0], WORDS[5], "once"):
        docs = spark.createDataFrame([("", first), *((w, f"{first} {w}") for w in [*words, "unseen"])], "doc_id string, text string")
        score = {r.doc_id: r.score for r in language_model.score_texts(docs, counts, 8).collect()}
        seen = language_model.score_texts(docs, counts, 8, pass_bytes=50)
        assert {r.doc_id: r.score for r in seen.collect()} == score  # many passes give what one gives
        tokens = [x for t in train for x in [*t.split(), "\n"]]
        pairs = list(zip(["\n", *tokens], tokens))
        n, types = len(tokens), len(words) + 1
        unknown = min(0.5, (once + 1) / (n + 1))

        def p(a, b):
            share = (1 - unknown) * tokens.count(b) / n + unknown / (types + once + 1)
            return 0.9 * share + 0.1 * pairs.count((a, b)) / tokens.count(a) if a in tokens else share

        assert sum(p(first, w) for w in [*words, "\n"]) + (once + 1) * p(first, "unseen") == pytest.approx(1)
        expected = {w: np.log10(p("\n", first) * p(first, w) * p(w, "\n")) for w in [*words, "unseen"]}
        # The filter takes a few unseen pairs for seen ones, and never a seen one for unseen.
        assert all(score[w] > x - 1e-6 for w, x in expected.items())
        assert sum(score[w] > x + 1e-6 for w, x in expected.items()) <= 2


def test_language_model_stores_few_blocks_in_a_file(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TOKENS_AT_ONCE", 3)
    docs = frame(spark, ["a b c"] * 20).coalesce(1)
    counts = language_model.count_ngrams(docs.select("text"), 8).persist()
    files = []
    monkeypatch.setattr(language_model, "stored", lambda *a: files.append(stored(*a)) or files[-1])
    assert language_model.score_texts(docs, counts, 8).count() == 20
    per_file = files[0].groupBy(F.input_file_name()).count()
    assert per_file.agg(F.sum("count"), F.max("count")).first() == (20, language_model.ROWS_PER_FILE)


def test_filter_gives_back_rounded_counts():
    rng = np.random.default_rng(7)
    keys = rng.integers(0, 2**64, 20_000, np.uint64)
    counts = np.minimum(rng.zipf(1.5, len(keys)), 10**6)
    parts = language_model.slice_of(keys, 4)
    filters = language_model.Filters([3, 1, 0], [language_model.make_filter(keys[parts == i], counts[parts == i]) for i in (3, 1, 0)])
    found, held = filters.counts(keys, 4), parts != 2
    assert (found[~held] == 0).all() and (found >= np.where(held & (counts <= 20), counts, 0)).all()
    assert (np.abs(found - counts)[held] <= 0.1 * counts[held]).mean() > 0.98
    assert (filters.counts(rng.integers(0, 2**64, 20_000, np.uint64), 4) > 0).mean() < 0.01


def test_pipeline_on_made_up_documents(spark, tmp_path):
    frame(spark, made_up(40)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i * 3, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
        assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert 40 <= packed.select("doc_id").distinct().count() < docs.count()
