"""Fingerprints of documents: a Merkle tree over sections and paragraphs.

A document divides into sections (after blank lines), a section into paragraphs
(lines) and a paragraph into its sentences, the leaves. Every piece keeps its
separators, so the pieces joined give the text. A leaf's digest is the SHA-256
of its text, that of a branch the SHA-256 of its parts' digests, up to the root.
Equal roots mean equal texts; where roots differ, only sections and paragraphs
with differing digests need a look.

A fingerprint is one string: the root, then each section's digest with the
digests of its leaves by paragraph, ``root|section:leaf.leaf,leaf|section:...``.
The root is whole; below it the first 12 hex digits of each section and 8 of
each leaf are kept, enough to compare two documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalytics.llm.store import free_name

SECTION_ENDS = r"(?<=\n\n)(?=[^\n])"
PARAGRAPH_ENDS = r"(?<=\n)(?=[^\n])"
SENTENCE_ENDS = r"(?<=[.!?] )(?=[\s\S])"


def text_fingerprint(text: Column) -> Column:
    """The fingerprint of a text; null counts as empty."""
    def branch(parts: Column) -> Column:
        return F.sha2(F.array_join(F.transform(parts, lambda p: p["digest"]), ""), 256)

    def leaf(sentence: Column) -> Column:
        digest = F.sha2(sentence, 256)
        return F.struct(digest.alias("digest"), F.substring(digest, 1, 8).alias("shown"))

    def node(parts: Column, sep: str) -> Column:
        return F.struct(branch(parts).alias("digest"),
                        F.array_join(F.transform(parts, lambda p: p["shown"]), sep).alias("shown"))

    paragraph = lambda p: node(F.transform(F.split(p, SENTENCE_ENDS), leaf), ".")
    section = lambda s: node(F.transform(F.split(s, PARAGRAPH_ENDS), paragraph), ",")
    sections = F.transform(F.split(F.coalesce(text, F.lit("")), SECTION_ENDS), section)
    named = lambda s: F.concat(F.substring(s["digest"], 1, 12), F.lit(":"), s["shown"])
    # One aggregate reads the sections once for both the root and the list.
    joined = F.aggregate(sections, F.struct(F.lit("").alias("digests"), F.lit("").alias("shown")),
                         lambda acc, s: F.struct(F.concat(acc["digests"], s["digest"]).alias("digests"),
                                                 F.concat(acc["shown"], F.lit("|"), named(s)).alias("shown")),
                         lambda acc: F.concat(F.sha2(acc["digests"], 256), acc["shown"]))
    return joined


def leaves(fingerprint: Column) -> Column:
    """The leaf digests of a fingerprint, in the order of the text."""
    shown = F.regexp_replace(fingerprint, r"^[0-9a-f]+\||\|?[0-9a-f]{12}:", ",")
    return F.filter(F.split(shown, "[,.|]"), lambda x: x != "")


def likeness(a: Column, b: Column) -> Column:
    """How many different leaves two fingerprints share, as a part of those of the longer one.

    1 for equal texts, 0 where no leaf is the same; null if either is null.
    """
    x, y = F.array_distinct(leaves(a)), F.array_distinct(leaves(b))
    return F.when(a == b, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(x, y)) / F.greatest(F.size(x), F.size(y), F.lit(1)))


def paragraphs(fingerprint: Column) -> Column:
    """All paragraphs of a fingerprint in order: ``(digest, section, paragraph)``, both counted from 0."""
    sections = F.filter(F.split(fingerprint, r"\|"), lambda x, i: i > 0)
    return F.flatten(F.transform(sections, lambda s, i: F.transform(
        F.split(F.substring(s, 14, 2**31 - 1), ","),
        lambda p, j: F.struct(p.alias("digest"), i.alias("section"), j.alias("paragraph")))))


def changed_paragraphs(old: Column, new: Column) -> Column:
    """Where a text was edited: an array of ``(change, section, paragraph)``, empty for equal texts.

    ``added`` paragraphs stand in the new text only and ``removed`` ones in the old one only; each is
    named by its place there. ``moved`` ones, by their place in the new text, are in both but follow
    another of the common paragraphs than before. Where texts differ in nothing but how often they
    repeat a paragraph, ``repeated`` names the first place in the new text, or behind it, that differs.
    """
    def common(ps: Column, other: Column) -> Column:
        return F.filter(ps, lambda p: F.array_contains(other["digest"], p["digest"]))

    def follows(ps: Column) -> Column:
        return F.transform(ps, lambda p, i: F.concat(
            F.when(i > 0, F.get(ps, i - 1)["digest"]).otherwise(""), F.lit(">"), p["digest"]))

    def named(change: str, ps: Column) -> Column:
        return F.transform(ps, lambda p: F.struct(F.lit(change).alias("change"), p["section"], p["paragraph"]))

    def compare(pair: Column) -> Column:
        a, b = pair["a"], pair["b"]
        only = lambda ps, other: F.filter(ps, lambda p: ~F.array_contains(other["digest"], p["digest"]))
        both = common(b, a)
        before, after = follows(common(a, b)), follows(both)
        moved = F.filter(both, lambda p, i: ~F.array_contains(before, F.get(after, i)))
        found = F.concat(named("added", only(b, a)), named("removed", only(a, b)), named("moved", moved))
        first = F.array_position(F.zip_with(a["digest"], b["digest"], lambda x, y: F.when(
            x.eqNullSafe(y), F.lit(0)).otherwise(F.lit(1))), 1).cast("int") - 1
        place = F.coalesce(F.get(b, first), F.get(a, first))
        return F.when((F.size(found) > 0) | (first < 0), found).otherwise(named("repeated", F.array(place)))

    # One element, so that each fingerprint is taken apart once.
    pairs = F.array(F.struct(paragraphs(old).alias("a"), paragraphs(new).alias("b")))
    return F.get(F.transform(pairs, compare), 0)


def fingerprint_texts(df: DataFrame, text_col: str = "text", into: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of every row's text; all rows and other columns stay."""
    into = into if into in df.columns else free_name(df, into)
    return df.withColumn(into, text_fingerprint(F.col(text_col)))
