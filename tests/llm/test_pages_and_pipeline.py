"""Main text of pages, and the corpus pipeline as a whole."""

import random

import corpus_pipeline
from citybeat.llm import page_text, page_tree

# Pages made up for the test: a site with a fixed notice between title and text.
PAGE = """<!DOCTYPE html><html><head><title>t</title><script>var a = "</p>";</script></head><body>
<header>Site</header><nav><a href="/{n}">go {n}</a></nav><article><header><h1>Title {n} &amp; more</h1></header>
<p>All rights belong to the site<p>First {n}<br>line &lt;{n}&gt; &nbsp; <b>bold</b><ul><li>one {n}<li>two {n}</ul>
<div class="user-comments"><p>reader {n}</div></article><aside>see also</aside><form><p>sign up</p></form><footer>end</footer>"""


def text(n, fixed=False):
    blocks = [f"Title {n} & more", *["All rights belong to the site"] * fixed, f"First {n} line <{n}> bold", f"one {n}", f"two {n}"]
    return "\n\n".join(blocks)


def test_page_texts(spark):
    pages = [(i, f"https://www.Example.org:80/{i}", PAGE.format(n=i), "x") for i in range(8)]
    pages += [(20, "http://other.example.com", PAGE.format(n=20), "x"), (21, None, "plain  text", "x"), (22, "no url", None, "x"),
              (23, "http://third.example.com/", "", "x"), (24, None, "<p>a<!-- <p>b --><td>c<p hidden>d</p>e", "x")]
    got = {r.page_id: r for r in page_text.page_texts(
        spark.createDataFrame(pages, "page_id long, url string, html string, host string")).collect()}
    assert {i: got[i].text for i in range(8)} == {i: text(i) for i in range(8)}
    assert got[20].text == text(20, fixed=True)
    assert [got[i].text for i in (21, 22, 23, 24)] == ["plain text", "", "", "a c\n\ne"]
    assert all(r.n_chars == len(r.text) for r in got.values()) and got[0].url == pages[0][1]


def extracted(spark, pages):
    rows = [(i, f"http://example.org/{i}", html) for i, html in enumerate(pages)]
    return {r.page_id: r.text for r in page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_copies_of_an_article_are_no_template(spark):
    # Made-up pages: copies of one long article, with other scripts and one edited line, outnumber short articles.
    long = [[f"line {k}" if k != i % 12 or i < 4 else f"edited {i}" for k in range(13)] for i in range(10)]
    articles = long + [[f"own {i} {k}" for k in range(4)] for i in range(6)]
    pages = [f"<script>{i}</script><article>" + "".join(f"<p>{t}</p>" for t in a) + "</article>" for i, a in enumerate(articles)]
    assert extracted(spark, pages) == {i: "\n\n".join(a) for i, a in enumerate(articles)}


def test_each_layout_has_its_template(spark):
    # Made-up pages of one site with two layouts, each with its own notice, and empty ones.
    news = [f"<article class=news><h1>News {i}</h1><p>Printed daily</p><p>text {i}</p></article>" for i in range(6)]
    reviews = [f"<div class=review><h2>Review {i}</h2><div><p>Rated by readers</p></div><p>opinion {i}</p><p>Printed daily</p></div>"
               .replace("<p>Printed daily</p>", "<p>Printed daily</p>" * (i == 0)) for i in range(6)]
    got = extracted(spark, news + reviews + ["", None])
    assert [got[i] for i in range(6)] == [f"News {i}\n\ntext {i}" for i in range(6)]
    # The other layout's notice stays where it is part of a text.
    assert [got[6 + i] for i in range(6)] == [f"Review {i}\n\nopinion {i}" + "\n\nPrinted daily" * (i == 0) for i in range(6)]
    assert got[12] == got[13] == ""


def test_page_texts_of_empty_table(spark):
    assert page_text.page_texts(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_tree_matching_keeps_order():
    a, b = page_tree.parse("<div><p>1</p><ul><li>x</ul><p>2</p></div>"), page_tree.parse("<div><ul><li>y</ul><p>3</p><p>4</p></div>")
    pairs = [(x.tag, "".join(c for c in y.children if isinstance(c, str))) for x, y in page_tree.matched(a, b)]
    assert sorted(pairs) == [("div", ""), ("html", ""), ("li", "y"), ("p", "3"), ("ul", "")]


def test_deep_long_and_unclosed_pages(spark):
    # Made-up pages: deep nesting, thousands of blocks and markup that never ends.
    deep = "<div><article>" + "".join(f"<div>in {i}" for i in range(5000)) + "".join(f"</div>out {i}" for i in range(5000)) + "<p>last</article></div>"
    blocks = [f"in {i}" for i in range(5000)] + [f"out {i}" for i in range(5000)] + ["last"]
    long = ["<article>" + "".join(f"<p>{n} {i}{' <b>x</b>' * (i % n == 0)}" for i in range(20_000)) for n in (3, 7)]
    got = extracted(spark, [deep, *long, "<p>text" + "<a " * 50_000, "<p>text" + "<! " * 50_000, "<p>text" + "<a b='" * 50_001])
    assert got[0] == "\n\n".join(blocks)
    assert [len(got[i].split("\n\n")) for i in (1, 2)] == [20_000, 20_000]
    assert [got[i] for i in (3, 4, 5)] == ["text"] * 3


def brute_force_weight(a, b):
    left, right = a.elements(), b.elements()
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, x in enumerate(left):
        for j, y in enumerate(right):
            pair = best[i][j] + brute_force_weight(x, y) if x.key == y.key else 0
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], pair)
    return 1 + best[-1][-1]


def test_tree_matching_is_the_largest():
    r = random.Random(3)

    def page(depth=0):
        return "".join(f"<{t}>{page(depth + 1) if depth < 3 else ''}</{t}>" for t in r.choices(("div", "span", "b"), k=r.randrange(5)))
    for _ in range(200):
        a, b = page_tree.parse(page()), page_tree.parse(page())
        assert len(page_tree.matched(a, b)) == brute_force_weight(a, b)


def test_pipeline(spark, docs, tmp_path):
    root = str(tmp_path)
    docs.write.parquet(f"{root}/documents.parquet")
    leaked = docs.where("doc_id = 16").select("doc_id", "text").first()
    spark.createDataFrame([(1, leaked.text)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, root)
        assert kept.columns == docs.columns, name
    ids = sorted(r.doc_id for r in corpus_pipeline.run(spark, root).collect() if r.doc_id is not None)
    # Copies (4, 7, 10, 13), the repeated short texts and everything with the leaked passage are gone.
    assert ids == [1, 25, 28, 31, 37, 43, 46, 49, 52, 55, 58]
    assert ids == sorted(r.doc_id for r in kept.collect() if r.doc_id is not None)


def test_edited_copies_are_told_by_all_their_places(spark):
    # Made up for the test: on each host six versions of one long article, which agree in 42 of 80 paragraphs.
    rng, pages = random.Random(5), []
    for host in range(30):
        kept = set(rng.sample(range(80), 42))
        for version in range(6):
            body = "".join(f"<p>Sentence {i} of the story{'' if i in kept else f', version {version}'}.</p>" for i in range(80))
            pages.append((host * 6 + version, f"http://h{host}.example/{version}", f"<html><body><article>{body}</article></body></html>"))
    got = page_text.page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {len(r.text.split("\n\n")) for r in got} == {80}
