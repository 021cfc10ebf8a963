"""License notices against a plain search of every stretch of words."""

from __future__ import annotations

import random
import re

from katalo.llm import licenses
from tests.conftest import data_dir

# Made up for the test: short notices with labels.
TEMPLATES = {"use this red cup freely and often": "red", "no blue cup may be sold": "blue", "the cup is the cup": "twice", "use it as often": "red"}
PHRASES = {"red cup": "red-cup", "may be": "may"}


def words(text):
    return re.findall(licenses.WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, templates, phrases, containment):
    own = words(text)
    places = sorted((i, label) for phrase, label in phrases.items() for i in range(len(own)) if own[i : i + len(phrase.split())] == phrase.split())
    notices = {}
    for template, label in templates.items():
        tokens, n = set(words(template)), len(words(template))
        best = max((len(tokens & set(own[i : i + n])) for i in range(max(1, len(own) - n + 1))), default=0)
        if best * 100 >= containment * len(tokens):
            notices[label] = max(best / len(tokens), notices.get(label, 0))
    return len(own), places, notices


def check(spark, texts, **options):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, words string").repartition(3)
    got = {r.doc_id: (r.n_words, sorted(map(tuple, r.places)), {n.label: n.share for n in r.notices}) for r in licenses.license_notices(rows, **options).collect()}
    settings = {"templates": licenses.TEMPLATES, "phrases": licenses.PHRASES, "containment": licenses.CONTAINMENT} | options
    assert got == {i: plain(t, **settings) for i, t in enumerate(texts)}
    return got


def test_matches_a_search_of_every_stretch(spark):
    pick = random.Random(5)
    vocabulary = "use this red cup freely and often no blue may be sold the is other words here".split()
    texts = [None, "", " .. ", "Red", "İ RED CUPé red cup", *(" ".join(pick.choices(vocabulary, k=pick.randint(1, 60))) for _ in range(300))]
    for containment in (60, 80, 100):
        got = check(spark, texts, templates=TEMPLATES, phrases=PHRASES, containment=containment)
        assert any(notices for _, _, notices in got.values())


def test_notices_of_common_licenses(spark):
    mit = max((t for t, label in licenses.TEMPLATES.items() if label == "mit"), key=len).replace("hereby", "").upper()
    got = check(spark, [f"Some words. {mit} and more words.", "Licensed under CC BY-NC 4.0.", "The license to print money, by the way", "x " * 30_000 + "MIT License"])
    assert [set(got[i][2]) for i in range(4)] == [{"mit"}, {"creative-commons"}, set(), set()]
    assert got[3][1] == [(30_000, "mit")]


def test_job_on_rows_that_repeat_and_lack_values(spark):
    found = licenses.license_notices_job(spark, data_dir("odd"))
    source = spark.read.parquet(data_dir("odd") + "/documents.parquet")
    assert found.count() == source.count()
    assert found.where("not (score between 0 and 1) or (n_base > 0) <> (base_labels <> '')").count() == 0


def test_empty_table(spark):
    assert licenses.license_notices(spark.createDataFrame([], "doc_id long, text string")).collect() == []
