"""Main text: marked articles, sites without marks and broken markup."""

from __future__ import annotations

import os
import re
from html import unescape

from tests.conftest import data_dir

from katalo.llm.page_text import blocks, main_text

SCHEMA = "page_id long, url string, html string"


def result(df):
    return {r.page_id: r.text for r in main_text(df).collect()}


def test_documents_articles(spark):
    df = spark.read.parquet(os.path.join(data_dir("sf0.01"), "pages.parquet"))
    want = {}
    for r in df.collect():
        article = re.search("<article>(.*)</article>", r.html, re.S)[1]
        parts = re.split(r"<br>|</?(?:h1|p)>", re.sub("</?b>", "", article))
        want[r.page_id] = " ".join(" ".join(unescape(p).split()) for p in parts if p.strip())
    assert result(df) == want


def test_marked_article_and_odd_pages(spark):
    page = """<html><head><title>T</title></head><body><header>Top</header><nav>Menu</nav><div class="cookie-notice">Cookies</div>
    <main><h1>A &amp; B&nbsp;&#233;</h1><p>One <b>bo</b>ld <a href="x>y">link</a>.<p>Two<br>lines<!-- <p>no</p> --><script>"</p>"</script>
    <div class='ad slot'>Buy</div><form><p>Mail</p></form><table><tr><td>x<td>y</table><section id="comments"><article class="comment"><p>First!</p></article></section>
    <aside>Side</aside></main><footer>Foot</footer></body></html>"""
    rows = [(1, "http://a.b/x", page), (2, None, None), (3, "", ""), (4, "x", "plain < text & more"), (5, "http://c.d", "<article>ab<p>unclosed <i>end"),
            (6, "http://c.d", "<p title=\"never closed>text"), (7, "http://c.d", "<article>" + "<p>x</p>" * 50000)]
    found = result(spark.createDataFrame(rows, SCHEMA))
    assert found[1] == "A & B é One bold link. Two lines x y"
    assert (found[2], found[3], found[4], found[5]) == ("", "", "plain < text & more", "ab unclosed end")
    assert found[7] == " ".join("x" * 50000)
    assert result(spark.createDataFrame([], SCHEMA)) == {}


def test_site_tree_finds_what_repeats(spark):
    page = "<div><div class=top><span>Home</span> News</div><div class=body><p>Story {0} begins</p>{1}</div><div class=end>All rights {2}</div></div>"
    rows = [(i, "http://Site.example:80/p?x=1", page.format(i, f"<p>More of {i}</p>" * (i % 4), i % 2)) for i in range(40)]
    rows.append((99, "http://other.example/", page.format(1, "", 1)))
    found = result(spark.createDataFrame(rows, SCHEMA))
    assert all(found[i] == " ".join([f"Story {i} begins"] + [f"More of {i}"] * (i % 4)) for i in range(40))
    assert found[99] == "Home News Story 1 begins All rights 1"  # the only page of its host


def test_names_around_the_article_do_not_drop_it():
    texts = lambda page: [text for _, _, text in blocks(page)]
    assert texts('<body class="home has-sidebar"><div class=ad>Buy</div><article>Story</article></body>') == ["Story"]
    assert texts('<body class="widget"><form id=form><div class="content share"><article>Story<p class=ad>Buy</p></article></div></form>') == ["Story"]
    assert texts('<div class="content no-comments">Story</div><div class=comments>First!</div>') == ["Story"]
    assert texts('<div class="search page">Story</div>') == ["Story"]


def test_copies_of_a_page_count_once(spark):
    rows = [(i, f"http://a.example/story?utm_source={i}", "<div><p>Story</p><p>More</p></div>") for i in range(20)]
    assert set(result(spark.createDataFrame(rows, SCHEMA)).values()) == {"Story More"}


def test_site_tree_applies_to_marked_pages(spark):
    page = "<article><h1>Title {0}</h1><p>Story {0}</p><p>Subscribe now</p><div>Rate this</div></article>"
    teasers = "<div><p>Long story {0}</p></div><article>Teaser</article>"
    rows = [(i, "http://a.example/", page.format(i)) for i in range(20)] + [(100 + i, "http://b.example/", teasers.format(i)) for i in range(20)]
    found = result(spark.createDataFrame(rows, SCHEMA))
    assert all(found[i] == f"Title {i} Story {i}" and found[100 + i] == f"Long story {i}" for i in range(20))


def test_repeated_headings_stay_and_notices_go(spark):
    page = "<article><h1>Dish {0}</h1><h2>Ingredients</h2><p>Egg {0}, {1} g of flour</p><h2>Method</h2><p>Stir for {1} minutes, {0}</p><p>Rate this text</p></article>"
    rows = [(100 * n + i, f"http://{n}.example/", page.format(f"no. {i}", 7 * i)) for n in (3, 7, 8, 40) for i in range(n)]
    found = result(spark.createDataFrame(rows, SCHEMA))
    for n in (3, 7, 8, 40):
        for i in range(n):
            want = f"Dish no. {i} Ingredients Egg no. {i}, {7 * i} g of flour Method Stir for {7 * i} minutes, no. {i}"
            assert found[100 * n + i] == want + " Rate this text" * (n < 4)  # too few pages to tell


def test_a_site_of_copies_keeps_its_text(spark):
    text = "".join(f"<p>Part {i} of a story that many addresses have</p>" for i in range(9))
    rows = [(i, "http://a.example/", f"<article>{text}<p>Edition {i}</p></article>") for i in range(12)]
    assert all(t.startswith("Part 0 of") and t.endswith(f"Edition {i}") for i, t in result(spark.createDataFrame(rows, SCHEMA)).items())
