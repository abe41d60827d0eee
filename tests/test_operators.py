"""Unit tests of the generic operators on small rows built here, odd rows included."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.functions import half_up_percent, half_up_ratio, parse_date_prefix, parse_utc_timestamp, parse_whole_number
from tarmac.operators import graph
from tarmac.operators.keyed import deduplicate, latest, surplus_rows
from tarmac.operators.quality import Rule, split
from tarmac.plans import network
from tarmac.plans.feeds import FLIGHTS
from tarmac.operators.asof import latest_at_or_before
from tarmac.plans.silver import clean_from, duplicates_from, rejected_from, standardized_from
from tarmac.sources.catalog import publish


def test_time_text_grammar(spark):
    texts = [
        ("2024-01-01T23:30:00-05:00", dt.datetime(2024, 1, 2, 4, 30)),
        ("2024-01-01 10:00:00", dt.datetime(2024, 1, 1, 10, 0)),
        ("2024-01-01", dt.datetime(2024, 1, 1)),
        ("2024-01-21T07:20:00.000Z", dt.datetime(2024, 1, 21, 7, 20)),
        ("01/02/2024 10:00", None),
        ("2024-01-01T10:00", None),
        (" 2024-01-01T00:00:00Z", None),
        ("2024-02-30T00:00:00Z", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(parse_utc_timestamp("t")).collect()]
    assert got == [want for _, want in texts]


def test_whole_number_text(spark):
    texts = [("+0", 0), (" 7", 7), ("-5", -5), ("12.5", None), ("17 min", None), ("soon", None),
             ("99999999999", None), ("", None), ("\t3 ", 3), (None, None)]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    assert [r[0] for r in df.select(parse_whole_number("t")).collect()] == [w for _, w in texts]


def test_date_prefix(spark):
    texts = [("2012-05-17", dt.date(2012, 5, 17)), ("2022-02-03T00:00:00Z", dt.date(2022, 2, 3)),
             ("17.05.2012", None), ("", None), ("2012-05-17x", None)]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    assert [r[0] for r in df.select(parse_date_prefix("t")).collect()] == [w for _, w in texts]


def test_half_up_rounding_is_exact(spark):
    pairs = [(201, 200), (1, 3), (2, 3), (-201, 200), (5, 0), (0, 7), (1005, 1000), (10**15 + 5, 10**3)]
    df = spark.createDataFrame(pairs, "s long, n long")
    got = [r[0] for r in df.select(half_up_ratio("s", "n")).collect()]
    assert got == [1.01, 0.33, 0.67, -1.01, None, 0.0, 1.01, 1000000000000.01]
    pct = df.select(half_up_percent("s", "n")).collect()[1][0]
    assert pct == 33.33


def test_null_rule_fails_and_no_row_is_lost(spark):
    rows = [("a", "OK"), ("b", None), ("c", "BAD")]
    df = spark.createDataFrame(rows, "id string, status string")
    valid, rejected = split(df, [Rule("INVALID_STATUS", F.col("status").isin("OK"))], "reason")
    assert [r.id for r in valid.collect()] == ["a"]
    assert sorted((r.id, r.reason) for r in rejected.collect()) == [("b", "INVALID_STATUS"), ("c", "INVALID_STATUS")]


def test_deduplicate_survivor_is_order_independent(spark):
    rows = [("k", 2, "x"), ("k", 1, None), ("k", 1, "b"), ("k", None, "a"), (None, 5, "n1"), (None, 4, "n2"), ("j", 3, "z")]
    expected = {("k", 1, "b"), (None, 4, "n2"), ("j", 3, "z")}
    for seed in range(3):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        df = spark.createDataFrame(shuffled, "key string, batch int, other string").repartition(3)
        got = {tuple(r) for r in deduplicate(df, ["key"], ["batch"]).collect()}
        assert got == expected
    df = spark.createDataFrame(rows, "key string, batch int, other string")
    assert surplus_rows(df, ["key"]).first()["surplus"] == 4


def test_latest_ranks_null_times_lowest(spark):
    rows = [("A", None, "9"), ("A", 1, "1"), ("A", 1, "2"), ("B", None, "5")]
    df = spark.createDataFrame(rows, "key string, t int, id string")
    got = sorted(tuple(r) for r in latest(df, ["key"], ["t", "id"]).collect())
    assert got == [("A", 1, "2"), ("B", None, "5")]


def test_flight_rows_are_conserved(spark, tables):
    raw = spark.read.parquet(f"{tables}/odd/flight_events.parquet")
    std = standardized_from(raw, FLIGHTS)
    repeats = duplicates_from(std, FLIGHTS).first()["surplus"]
    clean = clean_from(std, FLIGHTS)
    assert clean.count() == clean.select("event_id").distinct().count()
    assert raw.count() == clean.count() + rejected_from(std, FLIGHTS).count() + repeats


def test_facts_without_key_or_time_match_nothing(spark):
    facts = spark.createDataFrame([(1, "A", 10), (2, "A", None), (3, None, 10), (4, "B", 10), (5, "A", 9000)], "id int, place string, s int")
    seen = spark.createDataFrame([("A", 5, "x"), ("A", 11, "y"), (None, 1, "z")], "place string, s int, obs string")
    timed = lambda df: df.withColumn("t", F.timestamp_seconds("s")).drop("s")
    out = latest_at_or_before(timed(facts), timed(seen), "place", "t", "place", "t", "obs", ["obs"])
    assert {r.id: r.match and r.match.obs for r in out.collect()} == {1: "x", 2: None, 3: None, 4: None, 5: "y"}


def _brute_pagerank(edges, lonely, damping=0.85):
    nodes = sorted({a for a, b in edges} | {b for a, b in edges} | {lonely})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = {a: [b for x, b in edges if x == a] for a in nodes}
    m = np.zeros((n, n))
    for a in nodes:
        if out[a]:
            for b in out[a]:
                m[idx[b], idx[a]] += 1.0 / len(out[a])
        else:
            m[:, idx[a]] = 1.0 / n
    g = damping * m + (1 - damping) / n
    vals, vecs = np.linalg.eig(g)
    v = np.real(vecs[:, np.argmax(np.real(vals))])
    v = v / v.sum()
    return {a: v[idx[a]] for a in nodes}


def test_graph_walks_match_brute_force(spark):
    edges = [("A", "B"), ("B", "C"), ("C", "A"), ("C", "D"), ("E", "F"), ("G", "A")]
    df = spark.createDataFrame(edges, "src string, dst string")
    nodes = network.route_airports(spark.createDataFrame([*edges, ("Z", None), (None, None)], "origin_airport string, destination_airport string"))
    ranks = {r.node: r.rank for r in graph.pagerank(df, nodes).collect()}
    want = _brute_pagerank(edges, "Z")
    assert ranks.keys() == want.keys()
    for k in want:
        assert ranks[k] == pytest.approx(want[k], abs=1e-9)
    start = spark.createDataFrame([("A",)], "node string")
    hops = {r.node: r.hops for r in graph.bfs_hops(df, start).collect()}
    assert hops == {"A": 0, "B": 1, "C": 2, "D": 3}
    comps = {r.node: r.component for r in graph.connected_components(df, nodes).collect()}
    assert comps == {"A": "A", "B": "A", "C": "A", "D": "A", "G": "A", "E": "E", "F": "E", "Z": "Z"}


def test_publish_replaces_rows_and_schema(spark):
    first = spark.createDataFrame([(1, "x"), (2, "y")], "a int, b string")
    second = spark.createDataFrame([("p", True), ("p", True)], "c string, d boolean")
    publish(first, "unit_publish_ns.t")
    out = publish(second, "unit_publish_ns.t")
    assert out.columns == ["c", "d"]
    assert sorted(tuple(r) for r in out.collect()) == [("p", True), ("p", True)]
