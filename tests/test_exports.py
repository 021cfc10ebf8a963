"""Written outputs: each export's files hold the rows that its job computes."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from katalo.plans import categories, commodities, exports, inputs, labels, shops, tallies
from katalo.sources import sinks
from katalo.sources.text import read_commodity_sequence_file, read_lines
from tests.conftest import data_dir

D = "odd"


def out():
    return tempfile.mkdtemp(prefix="katalo-export-")


def read_text(path):
    text = ""
    for name in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(name, encoding="utf-8", newline="") as fh:
            text += fh.read()
    return text


def as_text(rows):
    return "".join(f"{a}\t{b}\n" for a, b in rows)


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("cleaned", [False, True])
def test_label_frequency(spark, cleaned):
    d, o = data_dir(D), out()
    decor = inputs.skip_list(spark, d, inputs.DECOR) if cleaned else []
    found, totals = exports.export_label_frequency(inputs.category_lines(spark, d), o, not cleaned, decor)
    want = rows((labels.label_frequency_cleaned_job if cleaned else labels.label_frequency_job)(spark, d))
    assert rows(found) == want and read_text(f"{o}/label_frequency") == as_text(want)
    assert totals == {"lines_read": inputs.category_lines(spark, d).count(), "lines_accepted": sum(n for n, _ in want)}


def test_ranked_tallies(spark):
    d, o = data_dir(D), out()
    want = rows(tallies.ranked_label_tallies_job(spark, d))
    assert rows(exports.export_ranked_tallies(inputs.label_tallies(spark, d), o)) == want
    assert read_text(f"{o}/ranked_label_tallies") == as_text(want)


@pytest.mark.parametrize("segmented", [True, False])
def test_shop_documents(spark, segmented):
    d, o = data_dir(D), out()
    lines, decor = inputs.category_lines(spark, d), inputs.skip_list(spark, d, inputs.DECOR)
    found, totals = exports.export_shop_documents(lines, o, decor, inputs.segmenter(spark, d) if segmented else None)
    docs = dict(rows((shops.shop_documents_job if segmented else shops.shop_documents_unsegmented_job)(spark, d)))
    assert dict(rows(found)) == docs and totals["lines_read"] == lines.count()
    for shard in range(3):
        ids = sorted(s for s in docs if (s & 0x7FFFFFFF) % 3 == shard)
        (name,) = glob.glob(f"{o}/shop_documents/part-{shard:05d}-*")
        with open(name, encoding="utf-8", newline="") as fh:
            assert fh.read() == as_text((s, docs[s]) for s in ids)
    rejects = spark.read.parquet(f"{o}/shop_line_rejects").count()
    assert rejects + totals["lines_accepted"] == shops.category_line_counters_job(spark, d).first()["four_field_lines"]


def test_category_records(spark):
    d, o = data_dir(D), out()
    found = exports.export_category_records(inputs.category_lines(spark, d), o)
    assert sorted(rows(found)) == sorted(rows(categories.category_records_job(spark, d)))
    rejects = spark.read.parquet(f"{o}/category_line_rejects")
    assert sorted(rows(rejects), key=repr) == sorted(rows(categories.category_line_rejects_job(spark, d)), key=repr)


def test_commodity_records_and_paths(spark):
    d, o = data_dir(D), out()
    dump = inputs.commodity_dump(spark, d)
    assert sorted(rows(exports.export_commodity_records(dump, o))) == sorted(rows(commodities.commodity_records_job(spark, d)))
    rejects = sorted(rows(spark.read.parquet(f"{o}/commodity_record_rejects")), key=repr)
    assert rejects == sorted(rows(commodities.commodity_record_rejects_job(spark, d)), key=repr)
    want, o = rows(commodities.commodity_paths_job(spark, d)), out()
    assert rows(exports.export_commodity_paths(dump, o)) == want and read_text(f"{o}/commodity_paths") == as_text(want)


def test_distinct_records_and_label_counts_and_totals(spark):
    d = data_dir(D)
    for run, job in ((exports.distinct_commodity_records_run, commodities.distinct_commodity_records_job),
                     (exports.label_counts_export_run, labels.label_counts_export_job),
                     (exports.label_totals_upsert_run, tallies.label_totals_upsert_job)):
        assert sorted(rows(run(spark, d))) == sorted(rows(job(spark, d)))


def test_label_totals_upsert_is_idempotent(spark):
    d, table = data_dir(D), os.path.join(out(), "label_totals")
    exports.upsert_label_totals(spark, d, table)
    first = sorted(rows(exports.label_totals_table(spark, table)))
    exports.upsert_label_totals(spark, d, table)
    assert first == sorted(rows(exports.label_totals_table(spark, table)))


def test_jobs_start_from_raw_files(spark):
    folder = out()
    with open(f"{folder}/part-0", "w", encoding="utf-8", newline="") as fh:  # invented dump lines
        fh.write("1\t0\t7\tTea&amp; \x02\r\n1\t0\tx\tCup\r2\t1\t7\tTea\n\n")
    lines = read_lines(spark, folder)
    found, totals = exports.export_label_frequency(lines, out(), True, ["&[a-z]+;"])
    assert rows(found) == [(1, "Cup"), (2, "Tea")] and totals == {"lines_read": 4, "lines_accepted": 3}
    docs, totals = exports.export_shop_documents(lines, folder + "/documents", ["&[a-z]+;"], None)
    assert rows(docs) == [(7, "tea tea ")]  # an entity gives way to one space
    assert totals == {"lines_read": 4, "lines_accepted": 2}
    assert rows(spark.read.parquet(folder + "/documents/shop_line_rejects")) == [("bad_shop_id", "1\t0\tx\tCup")]

    dump = spark.createDataFrame([(5, "a\x01\nb"), (6, "")], "rec_key long, value string")
    sinks.write_record_file(dump, f"{folder}-records", "rec_key", "value")
    assert sorted(rows(read_commodity_sequence_file(spark, f"{folder}-records"))) == rows(dump)
