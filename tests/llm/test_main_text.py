"""Articles of web pages, with the frames of their sites. All pages are made up for the tests."""

import random

from civicledger.llm.main_text import PageBlocks, host_of, main_texts, names_frame

SCHEMA = "page_id long, url string, html string, text string"


def texts(spark, pages):
    rows = spark.createDataFrame([(i, url, html, "clash") for i, url, html in pages], SCHEMA)
    return {r.page_id: r.text for r in main_texts(rows).collect()}


def whole(html):
    return " ".join(text for _, _, text in PageBlocks.of(html))


def test_named_parts_go_and_the_article_stays():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
    <header>Site</header><nav><ul><li><a href="/a">A</a><li>B</ul></nav><div class="ad">Buy</div><div id="cookie-banner">OK?</div>
    <article class="post"><header><h1>Ti&shy;tle &amp; more</h1></header><p><b>Bold</b>ly<br>go <p>on &copy; 2 &lt; 3
    <ul><li>one<li>two</ul><table><tr><td>x<td>y</table><aside>see also</aside><form>Name <input></form></article>
    <section class="comments"><article><p>First!</p></article></section><div class="has-sidebar">rest</div><footer>&copy;</footer>"""
    assert whole(page) == "Ti\xadtle & more Boldly go on © 2 < 3 one two x y rest"


def test_odd_markup():
    assert whole(None) == whole("") == whole("<p> \n </p>") == ""
    assert whole("a < b &amp;amp; c <!-- d --> e") == "a < b &amp; c e"
    assert whole("<p>unclosed <b>one<p>two</div></b></p>three") == "unclosed one two three"
    assert whole("<nav>menu</nav>" + "<div>" * 3000 + "deep") == "deep"
    assert len(whole("<p>" + "long " * 200_000)) == 999_999


def test_names():
    assert all(map(names_frame, ["ad", "site-footer", "x adBox", "comment_list", "sidebar-2"]))
    assert not any(map(names_frame, ["", "shadow", "has-sidebar", "content", "address", "entry-header"]))


def test_what_a_site_repeats_goes(spark):
    rng = random.Random(3)

    def words(n):
        return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))

    articles = {i: [words(6) for _ in range(rng.randrange(1, 6))] for i in range(40)}
    pages = [(i, f"http://One.example.com/{i}", "<div><span>Home</span> About</div><div class='t'>"
              + "".join(f"<p>{p}</p>" for p in paragraphs) + "</div><div class='b'>All rights</div>") for i, paragraphs in articles.items()]
    alone = (100, "http://two.example.com/", "<div>Home About</div><p>text</p>")
    found = texts(spark, pages + [alone, (101, None, "<div>no host</div>"), (102, "x", None), (103, "http://one.example.com/e", "")])
    assert {i: found[i] for i in articles} == {i: " ".join(p) for i, p in articles.items()}
    assert (found[100], found[101], found[102], found[103]) == ("Home About text", "no host", "", "")


def test_copies_of_an_article_stay(spark):
    page = "<nav>menu</nav><article><h1>same</h1><p>text</p></article>"
    found = texts(spark, [(i, "http://a.example.com/", page) for i in range(30)])
    assert len(found) == 30 and set(found.values()) == {"same text"}
    assert texts(spark, []) == {}


def test_hosts(spark):
    urls = ["https://A.example.com:80/x?y", "//b.example.com#z", "http://me@c.example.com", "mailto:x", "", None]
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", host_of("url").alias("host"))
    assert [r.host for r in rows.collect()] == ["a.example.com", "b.example.com", "c.example.com", None, None, None]
