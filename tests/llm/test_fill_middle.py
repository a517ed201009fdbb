"""Fill-in-the-middle examples against a plain version on strings. All texts are made up for the test."""

import hashlib
import random
import re

from rentalytics.llm import fill_middle

TEXTS = [None, "", " ", "a", "one two  three", "naïve café\n你好 ✓ end", "holds <S> already", "<P", "P> <", "😀" * 9,
         "x" * 40, " ".join(["long", "téxt", "42"] * 30_000)]


def plain_example(doc_id, text):
    """By slices of the list of units, without any rotation."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    h = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i:i + 8], 16) for i in (0, 8, 16, 24))
    n = len(units)
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_match_a_plain_version_and_give_back_their_texts(spark):
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choices("ab é<P>SM\n你", k=rng.randint(0, 30))) for _ in range(300)]
    rows = spark.createDataFrame([(i, t, "clash", i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, form string, input long").repartition(3)
    examples = fill_middle.fill_in_middle(rows)
    forms = set()
    for r in examples.collect():
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_example(r.doc_id, texts[r.doc_id] or "")
        assert r.input == r.doc_id
        forms.add(r.form)
    assert forms == {"plain", "psm", "spm"}
    assert {r.doc_id: r.text for r in fill_middle.restore_texts(examples).collect()} == {
        i: t or "" for i, t in enumerate(texts)}


def test_empty_table_repeated_rows_and_null_ids(spark):
    rows = spark.createDataFrame([(1, "a b c d")] * 3 + [(None, "e f")], "doc_id long, text string")
    found = fill_middle.fill_in_middle(rows).collect()
    assert len(found) == 4 and len({r.output for r in found if r.doc_id == 1}) == 1
    assert fill_middle.fill_in_middle(rows.where("false")).count() == 0


def test_query_gives_digests_of_whole_documents(spark, tmp_path):
    texts = dict(enumerate(TEXTS))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = fill_middle.document_examples(spark, str(tmp_path)).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r.doc_id] or ""
        n, form, prefix, middle, output = plain_example(r.doc_id, text)
        assert tuple(r) == (r.doc_id, n, form, prefix, middle, *(hashlib.sha256(x.encode()).hexdigest() for x in (output, text)))
