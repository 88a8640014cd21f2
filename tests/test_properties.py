"""Property tests: round trips, nesting against flattening, and partitioning independence."""

from __future__ import annotations

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablecraft.operators.nested import flatten_lines, nest_children
from tablecraft.sources.files import read_cp1252_csv, read_delimited

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

# Made-up text values, including separators, quotes, line breaks and outer spaces.
texts = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("ab |\"\n,é€ ")), min_size=1, max_size=8))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5), texts, texts), min_size=1, max_size=12))
def test_pipe_csv_round_trip(spark, workdir, rows):
    schema = StructType([StructField("k", StringType()), StructField("a", StringType()),
                         StructField("b", StringType())])
    df = spark.createDataFrame([(str(k), a, b) for k, a, b in rows], schema)
    folder = os.path.join(workdir, f"pipe-{abs(hash(tuple(rows)))}")
    (df.repartition(3).write.option("header", True).option("sep", "|").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder))
    back = read_delimited(spark, folder, schema, sep="|", multiline=True)
    assert _rows(back) == _rows(df)


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(list("aé€‘’“”–—™Ÿœ ,")), min_size=1, max_size=6),
                min_size=1, max_size=6))
def test_cp1252_round_trip(spark, workdir, values):
    folder = os.path.join(workdir, f"cp-{abs(hash(tuple(values)))}")
    os.makedirs(folder)
    body = "name\n" + "".join('"' + v + '"\n' for v in values)
    with open(os.path.join(folder, "part.csv"), "wb") as fh:
        fh.write(body.encode("cp1252"))
    back = read_cp1252_csv(spark, folder, "name string", header=True)
    assert sorted(r.name for r in back.collect()) == sorted(values)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 3), st.integers(-2, 2)), max_size=15))
def test_nesting_then_flattening_gives_the_join(spark, children):
    parents = spark.createDataFrame([(k, f"p{k}") for k in range(4)], "pk int, name string")
    child = spark.createDataFrame(children or [(0, 0, 0)], "ck int, line int, v int")
    if not children:
        child = child.limit(0)
    docs = nest_children(parents, child, "pk", "ck", ["ck", "line", "v"], ["line", "v"], "items")
    flat = flatten_lines(docs, "items")
    joined = parents.join(child, parents.pk == child.ck).select("pk", "name", "ck", "line", "v")
    assert _rows(flat) == _rows(joined)


piece = st.one_of(
    st.builds(lambda a, b, c, d: f"{a:02d}h{b:02d}-{c:02d}h{d:02d}",
              st.integers(0, 25), st.integers(0, 61), st.integers(0, 25), st.integers(0, 61)),
    st.sampled_from(["", "bad", "6h00-7h00", "06h00-07h00 "]),
)


@SETTINGS
@given(st.lists(piece, min_size=1, max_size=4), st.lists(st.integers(0, 86399), min_size=1, max_size=10),
       st.booleans())
def test_literal_and_per_row_range_lists_agree(spark, pieces, seconds, first_only):
    from tablecraft.functions.ranges import in_time_ranges

    ranges = ";".join(pieces)
    df = spark.createDataFrame([(s, ranges) for s in seconds] + [(None, ranges)], "t int, r string")
    got = df.select(in_time_ranges("t", ranges, first_only=first_only).alias("a"),
                    in_time_ranges("t", F.col("r"), first_only=first_only).alias("b")).collect()
    assert all(row.a == row.b for row in got)


def _open_brute_force(text, minute):
    """Plain-Python statement of the opening-hours rule, for comparison."""
    import re

    if text is None:
        return None
    if text.strip(" ").lower() == "closed":
        return False
    for m in re.finditer(r"([0-9]{2}):([0-9]{2})-([0-9]{2}):([0-9]{2})", text):
        h1, m1, h2, m2 = (int(g) for g in m.groups())
        if h1 <= 23 and m1 <= 59 and h2 <= 23 and m2 <= 59 and h1 * 60 + m1 <= minute <= h2 * 60 + m2:
            return True
    return False


hours_text = st.one_of(
    st.none(),
    st.sampled_from(["closed", " CLOSED ", "Closed", "9am-5pm", "09:00 - 17:00", ""]),
    st.lists(st.builds(lambda a, b, c, d: f"{a:02d}:{b:02d}-{c:02d}:{d:02d}", st.integers(0, 25),
                       st.integers(0, 61), st.integers(0, 25), st.integers(0, 61)),
             min_size=1, max_size=3).map(" and ".join),
)


@SETTINGS
@given(st.lists(st.tuples(hours_text, st.integers(0, 1439)), min_size=1, max_size=12))
def test_opening_hours_match_brute_force(spark, rows):
    from tablecraft.functions.ranges import open_in_hours

    df = spark.createDataFrame(rows, "h string, m int")
    got = [r.o for r in df.select(open_in_hours("h", "m").alias("o"), "h", "m").collect()]
    assert got == [_open_brute_force(h, m) for h, m in rows]


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.lists(st.integers(0, 9), max_size=3)),
                          st.one_of(st.none(), st.lists(st.integers(0, 9), max_size=3)),
                          st.booleans()), min_size=1, max_size=6))
def test_flatten_all_multiplies_sibling_arrays(spark, docs):
    import itertools

    from tablecraft.operators.nested import flatten_all

    rows = [(i, (a, None if null_struct else (b, "t"))) for i, (a, b, null_struct) in enumerate(docs)]
    df = spark.createDataFrame(rows, "id int, s struct<a: array<int>, g: struct<b: array<int>, name: string>>")
    out = flatten_all(df)
    assert out.columns == ["id", "s_a", "s_g_b", "s_g_name"]
    expected = []
    for i, (a, b, null_struct) in enumerate(docs):
        b = None if null_struct else b
        name = None if null_struct else "t"
        for x, y in itertools.product(a or [None], b or [None]):
            expected.append((i, x, y, name))
    assert _rows(out) == sorted(expected, key=repr)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(0, 100)),
                          st.one_of(st.none(), st.booleans())), min_size=1, max_size=25))
def test_metrics_match_brute_force(spark, rows):
    from tablecraft.operators.metrics import conditional_share, event_rate, percent_distribution

    df = spark.createDataFrame(rows, "g string, v int, c boolean")
    shares = {r.g: (r.m, r.t, r.r) for r in conditional_share(df, ["g"], F.col("v"), F.col("c"), "m", "t", "r").collect()}
    rates = {r.g: (r.n, r.e, r.rate) for r in event_rate(df, ["g"], F.col("c"), "n", "e", "rate").collect()}
    pcts = {(r.g, r.c): (r["count"], r.pct) for r in percent_distribution(df, ["g"], ["c"]).collect()}
    for g in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == g]
        matched = sum(v for _, v, c in mine if c and v is not None)
        total = sum(v for _, v, _ in mine if v is not None)
        assert shares[g] == (matched, total, matched / total if total else None)
        events = sum(1 for _, _, c in mine if c)
        assert rates[g] == (len(mine), events, events / len(mine))
        for c in {r[2] for r in mine}:
            n = sum(1 for r in mine if r[2] == c)
            assert pcts[(g, c)][0] == n and abs(pcts[(g, c)][1] - round(100 / len(mine) * n, 2)) < 1e-9


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d", None]),
                          st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.integers(0, 3))),
                min_size=1, max_size=20), st.integers(1, 3))
def test_period_change_matches_brute_force(spark, rows, k):
    from tablecraft.operators.metrics import period_change

    wide = spark.createDataFrame([(lab, None if a is None else float(a), None if b is None else float(b))
                                  for lab, a, b in rows], "label string, y1 double, y2 double")
    got = sorted(tuple(r) for r in period_change(wide, "label", "y1", "y2", scale=1, min_gain=0, k=k).collect())
    changes = [(lab, int(b - a)) for lab, a, b in rows if lab is not None and a is not None and b is not None]
    decl = sorted([c for c in changes if c[1] <= 0], key=lambda c: (c[1], c[0]))[:k]
    gain = sorted([c for c in changes if c[1] > 0], key=lambda c: (-c[1], c[0]))[:k]
    expected = sorted([("decliner", i + 1, lab, ch) for i, (lab, ch) in enumerate(decl)]
                      + [("gainer", i + 1, lab, ch) for i, (lab, ch) in enumerate(gain)])
    assert got == expected


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 99), st.floats(0, 1000, allow_nan=False)),
                max_size=12))
def test_json_array_unpacking_round_trip(spark, children):
    from pyspark.sql.types import DoubleType, LongType, StructField, StructType

    from tablecraft.operators.nested import unpack_json_array

    schema = StructType([StructField("k", LongType()), StructField("x", DoubleType())])
    parents = spark.createDataFrame([(p,) for p in range(4)], "p long")
    kids = spark.createDataFrame([(p, k, x) for p, k, x in children] or [(0, 0, 0.0)], "p long, k long, x double")
    kids = kids if children else kids.limit(0)
    docs = parents.join(kids.groupBy("p").agg(F.to_json(F.collect_list(F.struct("k", "x"))).alias("j")), "p", "left")
    docs = docs.select("p", F.coalesce("j", F.lit("[]")).alias("j"))
    got = sorted((tuple(r) for r in unpack_json_array(docs, "j", schema, ["p"]).collect()), key=repr)
    expected = [(p, k, x) for p, k, x in children]
    expected += [(p, None, None) for p in range(4) if p not in {c[0] for c in children}]
    assert got == sorted(expected, key=repr)


def _postal_brute_force(text):
    """Plain-Python statement of the postal-code rule, for comparison."""
    import re

    if text is None:
        return None, None
    body = text.strip(" \t\n\x0b\f\r")
    if not re.fullmatch(r"[+-]?[0-9]+", body):
        return None, None
    value = int(body)
    if not (-(2 ** 31) <= value < 2 ** 31) or not (1000 <= value < 99999):
        return None, None
    return value, value // 1000


def _duration_brute_force(text):
    """Plain-Python statement of the fixed-position duration rule."""
    if text is None:
        return None
    pieces = [text[0:2], text[3:5], text[6:8]]
    if not all(len(p) == 2 and p.isascii() and p.isdigit() for p in pieces):
        return None
    h, m, s = (int(p) for p in pieces)
    return h * 3600 + m * 60 + s


def _time_brute_force(text):
    import re

    if text is None or not re.fullmatch(r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", text):
        return None
    return int(text[0:2]) * 3600 + int(text[3:5]) * 60 + int(text[6:8])


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("0123456789:.-n/a ")), max_size=12),
                          st.builds(lambda h, m, s: f"{h:02d}:{m:02d}:{s:02d}.0000000",
                                    st.integers(0, 99), st.integers(0, 99), st.integers(0, 99))),
                min_size=1, max_size=15))
def test_clock_parsers_match_brute_force(spark, texts):
    from tablecraft.functions.clock import fixed_clock_seconds, time_of_day_seconds

    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [tuple(r) for r in df.select(fixed_clock_seconds("d"), time_of_day_seconds("d")).collect()]
    assert got == [(_duration_brute_force(t), _time_brute_force(t)) for t in texts]


def _ranges_brute_force(second, ranges, first_only):
    import re

    if second is None:
        return None
    pieces = ranges.split(";")[:1] if first_only else ranges.split(";")
    for piece in pieces:
        m = re.fullmatch(r"([01][0-9]|2[0-3])h([0-5][0-9])-([01][0-9]|2[0-3])h([0-5][0-9])", piece)
        if m:
            h1, m1, h2, m2 = (int(g) for g in m.groups())
            if (h1 * 60 + m1) * 60 <= second <= (h2 * 60 + m2) * 60:
                return True
    return False


@SETTINGS
@given(st.lists(piece, min_size=1, max_size=4),
       st.lists(st.one_of(st.none(), st.integers(0, 86399)), min_size=1, max_size=10), st.booleans())
def test_range_lists_match_brute_force(spark, pieces, seconds, first_only):
    from tablecraft.functions.ranges import in_time_ranges

    ranges = ";".join(pieces)
    df = spark.createDataFrame([(s,) for s in seconds], "t int")
    got = [r[0] for r in df.select(in_time_ranges("t", ranges, first_only=first_only)).collect()]
    assert got == [_ranges_brute_force(s, ranges, first_only) for s in seconds]
