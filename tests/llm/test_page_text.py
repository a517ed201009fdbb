"""Main text of pages. All pages are made up for the test."""

import pytest

from rentalytics.llm import page_text as P


def page(i, body, host="a.org"):
    return i, f"https://{host}/{i}", body


def marked_up(i):
    """A page whose template is told apart by its markup."""
    return (f"<!DOCTYPE html><html><head><title>Title {i}</title><script>if (1 < 2) '</p>'</script></head><body>"
            f"<header>Daily {i}</header><nav><ul><li><a href=/a>One {i}</a><li><a href=/b>Two</a></ul></nav><div class='ad'>Buy {i}!</div>"
            f"<article><h1>Head &amp; tail {i}</h1><p><b>First\n  line {i}<br><p>Second &eacute;&#233; {i}</p>"
            f"<form><p>Your mail</p></form><aside>Also {i}</aside><ul><li>Point<li>Point {i}</ul>"
            f"<div id='comments-list'><p>Nice, {i}</p></div></article><footer>&copy; {i}</footer>")


def unmarked(i):
    """A page of plain ``div`` elements: only other pages show what is template."""
    return (f"<body><div>Our site</div><div><div><a href=/x{i}>Entry {i}</a></div><div><a href=/y>Entry</a></div></div>"
            f"<div><h2>News {i}</h2><p>Words that change {i} {'and go on ' * i}</p><p>Same words</p><div>Read it all</div></div>"
            f"<div>All rights reserved</div></body>")


def texts(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    return {r.page_id: r.text for r in P.extract_text(df).collect()}


@pytest.mark.parametrize("n", [1, 20])
def test_marked_up_pages(spark, n):
    found = texts(spark, [page(i, marked_up(i)) for i in range(n)])
    assert found == {i: f"Head & tail {i}\nFirst line {i}\nSecond éé {i}\nPoint\nPoint {i}" for i in range(n)}


def test_the_template_is_learnt_from_other_pages(spark):
    found = texts(spark, [page(i, unmarked(i)) for i in range(20)])
    for i, text in found.items():
        assert text == "\n".join([f"News {i}", f"Words that change {i} {'and go on ' * i}".strip(), "Same words"])


def test_copies_keep_their_article(spark):
    """A page that a host serves many times over is no template."""
    found = texts(spark, [page(i, marked_up(7)) for i in range(30)])
    assert set(found.values()) == {"Head & tail 7\nFirst line 7\nSecond éé 7\nPoint\nPoint 7"}


def test_odd_pages(spark):
    long = "<p>" + "word &lt; " * 100_000 + "</p>"
    rows = [(1, None, None), (2, None, ""), (3, "no scheme", "just text"), (4, "http://b.org", "<p>a<p>b</div></p> c &am"),
            (5, "http://c.org", long), (5, "http://c.org", long), (6, "http://d.org", "<nav>x</nav>"),
            (7, "http://e.org", "<p>cut <b")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'clash' AS text", "1 AS host", "2 AS wrapper")
    found = P.extract_text(df)
    assert found.columns == ["page_id", "url", "host", "wrapper", "text"]
    got = {r.page_id: r.text for r in found.collect()}
    assert found.count() == 8 and P.extract_text(df.where("false")).count() == 0
    assert got == {1: "", 2: "", 3: "just text", 4: "a\nb\nc &am", 5: ("word < " * 100_000).strip(), 6: "", 7: "cut"}


def test_deeply_nested_pages_keep_their_text():
    page = P.outline(P.read_page("<article><p>a</p>" + "<div>x" * 5000 + "</div>" * 5000 + "<p>b</p></article><footer>c</footer>"))
    assert P.page_text(page, page, P.article_slot(page)).replace("\n", "") == "a" + "x" * 5000 + "b"


def test_tree_matching_pairs_the_most_nodes():
    def tree(tag, *inner):
        return P.Slot(tag, 1, 1, 0, 1, list(inner))
    left = [tree("p"), tree("div", tree("p"), tree("ul")), tree("p")]
    right = [tree("div", tree("p"), tree("ul")), tree("p"), tree("p")]
    pairs = [(x and x.tag, y and y.tag) for x, y in P.match(left, right)]
    assert [p for p in pairs if None not in p] == [("div", "div"), ("p", "p")]
    assert [s.tag for s in P.fold([tree(t) for t in "p h2 p h2 p p ul".split()])] == ["p", "h2", "p", "ul"]


def test_query_counts_code_points(spark, tmp_path):
    rows = [page(i, marked_up(i)) for i in range(3)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    for r in P.page_main_text(spark, str(tmp_path)).collect():
        assert r.n_chars == len(r.text) and r.url.endswith(f"/{r.page_id}") and f"éé {r.page_id}" in r.text
