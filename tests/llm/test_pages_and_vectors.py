"""Page text, url rules, components and vector search against expected results, on rows made up here."""

import time

import numpy as np
from pyspark.sql import functions as F

from postaudit.llm.components import connected_components
from postaudit.llm.page_templates import extract_main_text, main_text
from postaudit.llm.url_rules import judge_urls, page_links, resolved
from postaudit.llm.vector_search import best_of_block, search

RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]


def page(body, before="<nav><a href=/>Home</a></nav>", after="<div class='comments'>Nice</div><footer>&copy; x</footer>"):
    return f"<html><head><title>T</title><script>var a='</p>'</script></head><body>{before}<article>{body}</article>{after}</body></html>"


def test_article_text_without_the_rest(spark):
    bodies = ["<h1>A &amp; B</h1><p>one\n  two<br>three<p>four", "<p>same</p>", "<p>same</p>", "<aside>no</aside><ul><li>x<li>y</ul>", ""]
    rows = [(i, "http://a.org/x", page(b), "kept") for i, b in enumerate(bodies)]
    rows += [(5, None, None, "kept"), (6, "http://b.org/", "plain text &lt;", "kept"), (7, "http://a.org/y", "<p>no article", "kept")]
    df = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string"))
    got = {r.page_id: r.main_text for r in df.collect()}
    assert got == {0: "A & B\none two three\nfour", 1: "same", 2: "same", 3: "x\ny", 4: "", 5: "", 6: "plain text <", 7: "no article"}
    assert set(df.select("host").distinct().toPandas()["host"]) == {"kept"}
    assert extract_main_text(df.limit(0)).isEmpty()


def test_every_slot_of_the_article_but_no_template(spark):
    """An unclosed <b> takes no text away, on one page or many; lines that a site repeats in every article go."""
    body = "<h1>Title {0}</h1><p>Opening {0}<p><b>Bold {0}.<br><p>Long text of page {0}, longer than all before it.</p><div>Share this</div>"
    rows = [(i, "http://many.org/x" if i else "http://one.org/", page(body.format(i))) for i in range(8)]
    got = {r.page_id: r.main_text.split("\n") for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(8):
        slots = [f"Title {i}", f"Opening {i}", f"Bold {i}.", f"Long text of page {i}, longer than all before it."]
        assert got[i] == (slots if i else [*slots, "Share this"])


def test_no_name_hides_the_article():
    story = "<h1>Title</h1><p>The story.</p>"
    shown = [
        f'<body class="single-post has-sidebar sidebar">{story}</body>', f'<main class="search-enabled search">{story}</main>',
        '<article><div class="entry-header"><h1>Title</h1></div><p>The story.</p></article>', f'<div class="search"><main>{story}</main></div>',
        f'<main><div class="widget"><article>{story}</article></div></main>', f'<form id="page"><div>{story}</div></form>',
    ]
    assert [main_text(p, set()) for p in shown] == ["Title\nThe story."] * len(shown)
    comments = '<div class="comments"><article>A comment that is longer than the whole story.</article></div>'
    assert main_text(f"<article>{story}{comments}</article><div class='x ad'>Buy</div>", set()) == "Title\nThe story."
    assert main_text("<nav>Home</nav><footer>End</footer>", set()) == ""


def test_rules_and_aliases(spark):
    links = '<link rel="canonical" href="http://shop.net/es/1">'
    urls = ["http://WWW.Example.com/en/1?x", "http://m.example.com/en/1", "http://a.com", "http://a.net/es/", "https://other.org/1", "http://other.org/1/#top", None, "no scheme"]
    rows = [(i, u, links if i == 4 else None) for i, u in enumerate(urls)]
    pages = spark.createDataFrame([*rows, rows[1]], "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, page_links(pages), RULES).collect()}
    assert got[0] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got[1] == ("m.example.com", "/en/1", "example.com/en/", "block")
    assert got[2] == ("a.com", "", None, "allow") and got[3] == ("a.net", "/es/", "net/es/", "block")
    assert got[4][2:] == (None, "block") and got[5][2:] == (None, "block")
    assert got[6] == got[7] == ("", "", None, "allow")
    assert judge_urls(pages, page_links(pages), RULES).count() == len(urls) + 1


def test_relative_canonical_links_carry_decisions(spark):
    hrefs = ["/es/1", "//shop.net/es/1", "../es/1", "http://shop.net/es/1"]
    rows = [(i, f"http://shop.net/item/{i}", f'<link rel="canonical" href="{h}">') for i, h in enumerate(hrefs)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.b for r in page_links(pages).collect()} == {"http://shop.net/es/1"}
    assert {r.verdict for r in judge_urls(pages, page_links(pages), RULES).collect()} == {"block"}
    links = {"x?y=http://z/": "https://a.b/c/x?y=http://z/", "?q": "https://a.b/c/d?q", "../../..": "https://a.b/", "mailto:x": None, "": None}
    got = spark.createDataFrame([(k,) for k in links], "k string").select("k", resolved(F.col("k"), F.lit("https://a.b/c/d?e#f")).alias("v"))
    assert {r.k: r.v for r in got.collect()} == links


def test_components_of_chains_rings_and_hubs(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 160)] + [(201, 202), (202, 203), (203, 201), (201, 202), (300, 300), (None, 5)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 160)}, **{i: 201 for i in (201, 202, 203)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(400, 50)).round(2)
    vectors[300:] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 50), (902, [float("nan")] * 50), (903, [float("inf")] * 50)]
    got = [tuple(r) for r in search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect()]
    whole = np.floor(256 * vectors).astype(np.int64)
    want = []
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        want += [(q, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    assert sorted(got) == sorted(want)
    assert search(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)).isEmpty()


def test_best_rows_carry_over_from_batch_to_batch():
    rng = np.random.default_rng(5)
    rows = rng.integers(-9, 9, (9000, 40)).astype(float)
    rows[5000:5600] = rows[0]
    ids = rng.permutation(9000)
    got = best_of_block(rows[:600], rows, ids[:600], ids, 3)
    for q in range(0, 600, 7):
        scores = (rows @ rows[q]).astype(int)
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:3]
        mine = got[got.query_id == ids[q]]
        assert list(zip(mine.vec_id, mine.score, strict=True)) == [(ids[i], scores[i]) for i in best]
    assert len(got) == 1800 and best_of_block(rows[:2], rows[:0], ids[:2], ids[:0], 3).empty


def test_stray_quotes_belong_to_their_tag():
    tags = ['<p title="5" wide">', "<a title=it's href=/x>", "<p class='a>b'>", '<p data-x = "a > b">', "<p '>"]
    for tag in tags:
        assert main_text(f"<article>{tag}The story.</article>", set()) == "The story.", tag
    assert main_text("<article><p>2 < 3, and <3 too</article>", set()) == "2 < 3, and <3 too"


def test_words_of_compound_names_tell_asides():
    names = ["comments-section", "comment-body", "sidebar-inner", "ad-slot", "site_footer", "user-comments", "cookie-banner-2"]
    for name in names:
        assert main_text(f"<main><p>The story.</p><div class='x {name}'>Aside</div></main>", set()) == "The story.", name
    for name in ["entry-header", "has-comments", "leader", "without-ads", "adapted"]:
        assert main_text(f"<main><div class='{name}'>Title</div><p>The story.</p></main>", set()) == "Title\nThe story.", name


def test_broken_markup_takes_linear_time():
    start = time.process_time()
    text = main_text("<article>" + "<b>a</i>" * 130_000 + "</article>", set())
    assert text == "a" * 130_000 and time.process_time() - start < 20


def test_copies_of_one_story_keep_their_text(spark):
    story = "<h1>One story</h1><p>First paragraph of it.</p><p>Second paragraph, which is longer.</p>"
    rows = [(i, "http://copies.org/x", page(story if i < 6 else f"<h1>Story {i}</h1><p>Another text, number {i}, that is long enough.</p>")) for i in range(10)]
    got = {r.page_id: r.main_text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {got[i] for i in range(6)} == {"One story\nFirst paragraph of it.\nSecond paragraph, which is longer."}


def test_queries_name_different_pages(spark):
    rows = [(i, f"http://forum.org/topic.php?id={i}", '<link rel="canonical" href="http://shop.net/es/1">' if i == 1 else "") for i in range(1, 4)]
    rows += [(4, "https://www.forum.org/topic.php?id=1#last", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.verdict for r in judge_urls(pages, page_links(pages), RULES).collect()} == {1: "block", 2: "allow", 3: "allow", 4: "block"}
    clash = judge_urls(pages.withColumn("Verdict", F.lit("old")).withColumn("row", F.lit(1)), page_links(pages), RULES)
    assert clash.columns == ["page_id", "url", "html", "row", "host", "path", "rule", "verdict"]
    assert judge_urls(pages.limit(0), page_links(pages.limit(0)), RULES).isEmpty()
