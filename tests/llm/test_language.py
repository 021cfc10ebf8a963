"""Languages of pages: accuracy, and each kind of evidence where the others say nothing."""

from __future__ import annotations

import os

from tests.conftest import data_dir

from katalo.llm.language import page_languages


def test_pages_get_the_language_of_their_article(spark):
    pages, documents = (spark.read.parquet(os.path.join(data_dir("sf0.01"), f"{t}.parquet")) for t in ("pages", "documents"))
    rows = page_languages(pages, documents).collect()
    assert len(rows) == pages.count()
    # The path of each address names the language that the page was written in.
    assert sum(r.lang == r.url.split("/")[3] for r in rows) > 0.98 * len(rows)


def test_weak_text_is_settled_by_declaration_and_host(spark):
    documents = spark.createDataFrame([("en", "the cat and the dog " * 50), ("fr", "le chat et le chien " * 50), (None, "x"), ("en", None)], "lang string, text string")
    english, french = "the dog and the cat", "le chien et le chat"
    rows = [(i, f"http://www.a.fr/{i}", f"<html lang=fr><p>{french}") for i in range(30)]
    rows += [(100 + i, f"http://b.uk/{i}", f"<html lang='en-GB'><p>{english}") for i in range(30)]
    rows += [(200, "http://www.a.fr/x", "<p>42"), (201, "http://b.uk/x", ""), (202, None, "<html lang=fr>"), (203, "http://new.a.fr", None), (204, "http://www.a.fr/y", f"<p>{english * 3}")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.lang for r in page_languages(pages, documents).collect()}
    assert [found[i] for i in (0, 100, 200, 201, 202, 203, 204)] == ["fr", "en", "fr", "en", "fr", "fr", "en"]
    assert {r.lang for r in page_languages(pages, documents.limit(0)).collect()} == {None}
    assert page_languages(pages.limit(0), documents).count() == 0
