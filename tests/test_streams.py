"""Streams over invented files: open windows, late files and compaction between runs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from katalo.functions.segment import Segmenter
from katalo.streaming import changelog, jobs


def folders():
    base = tempfile.mkdtemp(prefix="katalo-stream-")
    return jobs.StreamFolders(os.path.join(base, "landing"), os.path.join(base, "state"))


def land(spark, where, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(where.landing, name))


def lines(day, *labels):
    return [(i, f"catdump/dt={day}/part-0", i, None, f"1\t0\t7\t{label}\x02") for i, label in enumerate(labels)]


def test_windowed_counts_hold_open_windows_and_drop_what_is_too_late(spark):
    f = folders()
    land(spark, f, "a", lines("2026-03-05", "x", "x", "y"), jobs.CATEGORY_LINE_SCHEMA)
    jobs.run_windowed_label_counts(spark, f)
    land(spark, f, "b", lines("2026-03-04", "x") + lines("2026-03-01", "x") + lines("2026-03-06", "z"), jobs.CATEGORY_LINE_SCHEMA)
    jobs.run_windowed_label_counts(spark, f)
    got = {(r.window_start.strftime("%m-%d %H"), r.label): r.cnt for r in jobs.windowed_label_counts(spark, f).collect()}
    assert got == {("03-05 00", "x"): 2, ("03-05 00", "y"): 1, ("03-04 00", "x"): 1, ("03-06 00", "z"): 1}


def test_feed_counts_judge_lateness_by_line(spark):
    at = lambda h, s=0: dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=h, seconds=s)
    row = lambda i, dumped, arrived, label: (i, "f", arrived, dumped, f"1\t0\t7\t{label}")
    f = folders()
    land(spark, f, "a", [row(1, at(1), at(49), "x"), row(2, at(1), at(49, 1), "x"), row(3, at(1, 3599), at(2), "x"), row(4, None, at(2), "x")], jobs.FEED_SCHEMA)
    jobs.run_feed_label_counts(spark, f)
    land(spark, f, "b", [row(5, at(1, 5), at(3), "x"), row(6, at(2), at(3), "x")], jobs.FEED_SCHEMA)
    jobs.run_feed_label_counts(spark, f)
    assert sorted(r.cnt for r in jobs.feed_label_counts(spark, f).collect()) == [1, 3]


def test_compaction_between_two_runs_keeps_the_documents(spark):
    f = folders()
    row = lambda i, key, path: (i, "\x01".join([str(key), *["a"] * 59, path, "", "", "", "v"]))
    land(spark, f, "a", [row(1, 5, "p"), row(2, 5, "p"), row(3, 6, "q"), (4, "")], jobs.COMMODITY_SCHEMA)
    jobs.run_commodity_paths(spark, f)
    jobs.compact_pieces(spark, f.table("path_pieces"), jobs.PATH_PIECE_SCHEMA, 0)
    land(spark, f, "b", [row(7, 5, "o")], jobs.COMMODITY_SCHEMA)
    jobs.run_commodity_paths(spark, f)
    got = {r.commodity_id: r.paths for r in jobs.commodity_paths(spark, f).collect()}
    assert got == {5: "o//v p//v p//v", 6: "q//v"}
    assert [tuple(r) for r in jobs.commodity_rejects(spark, f).collect()] == [(4, "bad_id", 1)]


def test_batches_for_several_tables_are_read_from_files_not_from_memory(spark, monkeypatch):
    plans, write = [], changelog.write_batch

    def noted(df, table, batch_id):
        plans.append(df._jdf.queryExecution().toString())
        write(df, table, batch_id)

    monkeypatch.setattr(changelog, "write_batch", noted)
    f, g, h = folders(), folders(), folders()
    land(spark, f, "a", [*lines("2026-03-05", "x", "y"), (2, "f", 2, None, "no fields"), (3, "f", 3, None, None)], jobs.CATEGORY_LINE_SCHEMA)
    jobs.run_category_ingest(spark, f)
    assert sorted(tuple(r) for r in jobs.ingested_records(spark, f).collect()) == [(0, 1, 0, 7, "x"), (1, 1, 0, 7, "y")]
    assert sorted((r.line_id, r.reason) for r in jobs.ingested_rejects(spark, f).collect()) == [(2, "field_count"), (3, "null_line")]
    land(spark, g, "a", lines("2026-03-05", "x", "y"), jobs.CATEGORY_LINE_SCHEMA)
    jobs.run_shop_documents(spark, g, [], Segmenter(spark, []))
    land(spark, h, "a", [(4, "")], jobs.COMMODITY_SCHEMA)
    jobs.run_commodity_paths(spark, h)
    assert len(plans) == 8 and not [p for p in plans if "InMemoryRelation" in p]
