"""Expected rows worked out by hand for jobs whose rules are easy to misread. All lines are invented."""

from __future__ import annotations

import datetime as dt
import random
import sys

from pyspark.sql import functions as F

from katalo.functions.segment import Segmenter
from katalo.plans import categories, labels, shops, tallies


def category_lines(spark, *rows, day="2026-03-01"):
    """Lines from (category, parent, shop, label) and optionally a day and hours until arrival."""
    out = []
    for i, r in enumerate(rows):
        own = r[4] if len(r) > 4 else day
        arrived = dt.datetime.fromisoformat(own) + dt.timedelta(hours=r[5] if len(r) > 5 else 1)
        out.append((i, f"catdump/dt={own}/part-0", i, arrived.replace(tzinfo=dt.timezone.utc), "\t".join(map(str, r[:4])) + "\x02"))
    return spark.createDataFrame(out, "line_id long, file_name string, line_no long, arrived_at timestamp, line string")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_depths_of_a_long_chain_a_cycle_and_two_roots(spark):
    lines = category_lines(spark, (1, 0, 7, "a"), *((i, i - 1, 7, "a") for i in range(2, 13)), (20, 21, 7, "b"), (21, 20, 7, "b"), (12, 50, 7, "c"))
    got = {r.category_id: (r.depth, r.root_id, r.parents) for r in categories.category_depths(categories.category_records(lines)).collect()}
    want = {i: (i - 1, 1, int(i > 1)) for i in range(1, 12)} | {12: (1, 50, 2), 50: (0, 50, 0), 20: (None, None, 1), 21: (None, None, 1)}
    assert got == want


def plain_subtree_totals(records):
    up = {}
    for category, parent, _ in records:
        up.setdefault(category, set()).update({parent} - {0, category})
        if parent:
            up.setdefault(parent, set())
    below = {node: set() for node in up}
    for node in up:
        waiting, seen = [node], {node}
        while waiting:
            new = up[waiting.pop()] - seen
            seen |= new
            waiting += new
        for above in seen:
            below[above].add(node)
    own = lambda node: [shop for category, _, shop in records if category in below[node]]
    return {node: (len(below[node]), len(own(node)), len(set(own(node)))) for node in up}


def test_subtree_totals_with_shared_children_and_cycles(spark):
    pick = random.Random(4)
    chain = [(i, i - 1, i % 3) for i in range(2, 40)]
    ring = [(i, 50 + (i - 49) % 17, 9) for i in range(50, 67)]
    crossed = [(70, 71, 1), (71, 70, 2), (71, 72, 1), (72, 73, 1), (73, 72, 1), (73, 70, 4), (1, 70, 5), (70, 0, 6), (99, 99, 1), (0, 0, 3)]
    for records in (chain, ring, chain + ring + crossed, [],
                    *([(pick.randint(1, 25), pick.randint(0, 25), pick.randint(1, 5)) for _ in range(n)] for n in (12, 22, 30))):
        rows = spark.createDataFrame([(i, *r, "") for i, r in enumerate(records)], "line_id long, category_id long, parent_id long, shop_id int, label string")
        got = categories.subtree_totals(rows).collect()
        assert {r.category_id: (r.categories, r.lines, r.shops) for r in got} == plain_subtree_totals(records) and len(got) == len({r.category_id for r in got})


def test_child_counts_profile_and_conflicts(spark):
    lines = category_lines(spark, (2, 1, 7, "Tea Cup"), (3, 1, 7, "tea"), (3, 1, 8, "TEA"), (1, 1, 9, "tea"), (3, 0, 8, "mug"))
    records = categories.category_records(lines)
    assert rows(categories.child_counts(records)) == [(1, 2, 3, 4)]
    assert rows(categories.label_conflicts(records)) == [(3, 2, 2, 3, "mug")]
    assert rows(shops.shop_profile(lines, [], Segmenter(spark, None))) == [(7, 2, 2, 2, 0, 3, 2), (8, 2, 1, 2, 1, 2, 2), (9, 1, 1, 1, 0, 1, 1)]


def test_first_seen_history_and_merged_tallies(spark):
    lines = category_lines(spark, (1, 0, 7, "a", "2026-03-02"), (1, 0, 7, "a", "2026-03-01", 60), (1, 0, 7, "b", "2026-03-04", 2), (1, 0, 7, "a", "2026-03-04", 1),
                           (1, 0, 7, "a", "2026-03-09"))
    day = lambda d: dt.date(2026, 3, d)
    first = {r.label: (r.first_day, r.days, r.lines) for r in labels.label_first_seen(lines).collect()}
    assert first == {"a": (day(1), 4, 4), "b": (day(4), 1, 1)}
    assert rows(categories.record_history(lines)) == [
        (7, 1, 0, "a", day(1), day(4)), (7, 1, 0, "a", day(9), None), (7, 1, 0, "b", day(4), day(9))]
    counts = spark.createDataFrame([("f", "a", 2**31 - 1), ("f", "a", 1), ("g", "a", 1), ("g", "b", 1)], "tally_file string, label string, cnt int")
    assert rows(tallies.merged_tallies(counts)) == [(1, "b", 1), (2**31 + 1, "a", 2)]


def test_late_files_do_not_depend_on_the_time_zone(spark):
    lines = category_lines(spark, (1, 0, 7, "a", "2026-03-01", 24), (1, 0, 7, "a", "2026-03-02", 23.9))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Shanghai", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [r.late_seconds for r in labels.late_files(lines).collect()] == [86_400]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_both_segmenting_paths_agree_on_every_character(spark):
    points = spark.range(sys.maxunicode + 1).where("id < 55296 or id > 57343").repartition(8)
    text = points.select(F.concat(F.decode(F.unhex(F.lpad(F.hex("id"), 8, "0")), "UTF-32"), F.lit("a")).alias("t"))
    fast, slow = Segmenter(spark, ["\u7ea2\u8272"]), Segmenter(spark, ["\u7ea2\u8272"], regex_limit=0)
    assert text.where(fast("t") != slow("t")).count() == 0


def test_several_skip_lists_apply_as_one(spark):
    from katalo.functions.patterns import load_skip_lists

    patterns = spark.createDataFrame([(1, "x", 2, "b"), (2, "x", 1, "a"), (3, "y", 1, "a"), (4, "y", 2, ""), (5, "y", 3, "c")],
                                     "pattern_id int, list_name string, line_no int, pattern string")
    assert load_skip_lists(patterns, ["x", "y"]) == ["a", "b", "c"]
