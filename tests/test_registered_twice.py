"""Similar sets and repeated registrations against a comparison of all pairs."""

from __future__ import annotations

import random

from tablecraft.operators.metrics import period_change
from tablecraft.operators.similar import compared_sets, similar_sets
from tablecraft.plans import premises


def test_similar_sets_equal_a_comparison_of_all_pairs(spark):
    dice = random.Random(12)
    words = ["the", "of"] + [f"w{k}" for k in range(25)]
    sets = {k: sorted({"the"} | set(dice.choices(words, k=dice.randint(0, 7)))) for k in range(150)} | {500: [], 501: []}
    table = spark.createDataFrame(list(sets.items()), "id long, members array<string>")
    for part, whole in ((3, 5), (4, 5), (1, 1)):
        got = sorted(tuple(r) for r in similar_sets(table, (part, whole)).collect())
        assert got == sorted((a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
                             and len(set(sets[a]) & set(sets[b])) * whole >= len(set(sets[a]) | set(sets[b])) * part)


def test_sets_of_all_sizes(spark):
    dice = random.Random(5)
    sets = {}
    for k in range(0, 120, 3):
        whole = dice.sample(range(60), dice.randint(1, 45))
        sets |= {k: whole, k + 1: dice.sample(whole, -(-len(whole) * 3 // 5)), k + 2: dice.sample(whole, -(-len(whole) * 4 // 5))}
    got = sorted(tuple(r) for r in similar_sets(spark.createDataFrame(list(sets.items()), "id long, members array<long>")).collect())
    assert got == sorted((a, b) for a in sets for b in sets if a < b
                         and len(set(sets[a]) & set(sets[b])) * 5 >= len(set(sets[a]) | set(sets[b])) * 3)


def test_frequent_members_bring_few_sets_together(spark):
    dice = random.Random(8)
    sets = [(k, [f"{place}-{dice.randrange(12)}" for place in range(7)]) for k in range(3000)]
    assert compared_sets(spark.createDataFrame(sets, "id long, members array<string>")).count() < 40 * len(sets)


def test_registrations_of_the_same_premises(spark):
    # The premises below are made up for this test.
    rows = [("A", "2", "Blue Door Café", "1 Main St.", "Ash"), ("A", "10", "CAFÉ, BLUE DOOR", "1 main st", "ASH"), ("B", "1", "Blue Door Café Bar", "1 Main Street", "Ash"),
            ("B", "3", "Red Door", "9 Elm Rd", "Oak"), ("B", "4", "--", None, ""), ("B", "5", None, None, None)]
    got = {(r.county, r.record): tuple(r)[2:] for r in premises.registered_twice(
        spark.createDataFrame(rows, "county string, record string, name string, address1 string, city string")).collect()}
    blue = ("A", "10", 3)
    assert got == {("A", "2"): blue, ("A", "10"): blue, ("B", "1"): blue, ("B", "3"): ("B", "3", 1), ("B", "4"): ("B", "4", 1), ("B", "5"): ("B", "5", 1)}


def test_every_registration_is_returned_once(spark, odd):
    got = premises.premises_registered_twice(spark, odd)
    rows = got.collect()
    assert len(rows) == sum(spark.read.parquet(f"{odd}/{t}.parquet").count() for t in ("registry_flat", "registry_nested"))
    assert got.columns == ["county", "record", "premises_county", "premises_record", "registrations"]
    assert all((r.premises_county, r.premises_record) <= (r.county, r.record) for r in rows)


def test_excluded_labels_stay_out_of_the_ranking(spark):
    # Made-up yearly values; a total must not rank among its parts.
    wide = spark.createDataFrame([("north", 1.0, 2.0), ("south", 3.0, 1.0), ("total", 4.0, 3.0), ("all", 4.0, 9.0)], "label string, y1 double, y2 double")
    got = [(r.group, r.label) for r in period_change(wide, "label", "y1", "y2", exclude=["total", "all"]).collect()]
    assert sorted(got) == [("decliner", "south"), ("gainer", "north")]
