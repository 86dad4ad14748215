"""Influence, quantiles, histories, coincidences and rises against plain versions on small rows."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from quarry.operators import graph, hashtags, history, purchases, quantiles, words
from quarry.operators.influence import influence

START = datetime(2026, 1, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("seed", [1, 2])
def test_influence_equals_a_dense_solution(spark, scratch, seed):
    rng = random.Random(seed)
    lines = [f"{i} " + " ".join(str(rng.randrange(25)) for _ in range(rng.randrange(4))) for i in range(20)]
    lines += [f"0 {' '.join(map(str, range(12)))}", "77", "78 78", " \t", "90 91"]
    adjacency = graph.parse_adjacency(spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string"))
    links = defaultdict(set)
    for node, *others in (line.split() for line in lines if line.split()):
        links[int(node)] |= {int(o) for o in others if o != node}
        for other in others:
            links[int(other)] |= {int(node)} - {int(other)}
    nodes, n = sorted(links), len(links)
    share = np.array([[(v in links[u]) / len(links[u]) if links[u] else 1 / n for u in nodes] for v in nodes])
    expected = np.linalg.solve(np.eye(n) - 0.85 * share, np.full(n, 0.15 / n))
    got = {r.node_id: r for r in influence(adjacency, scratch).collect()}
    assert sorted(got) == nodes and [got[v].n_neighbors for v in nodes] == [len(links[v]) for v in nodes]
    assert np.allclose([got[v].influence for v in nodes], expected, rtol=1e-10)


def test_influence_without_links(spark, scratch):
    lines = lambda *rows: graph.parse_adjacency(spark.createDataFrame(list(enumerate(rows)), "line_no bigint, line string"))
    assert influence(lines(), os.path.join(scratch, "none")).count() == 0
    got = influence(lines("1", "2 2"), os.path.join(scratch, "alone")).collect()
    assert sorted((r.node_id, r.n_neighbors, round(r.influence, 12)) for r in got) == [(1, 0, 0.5), (2, 0, 0.5)]


def test_exact_quantiles(spark):
    rng = random.Random(3)
    groups = {1: [5], 2: [7, 7, 7, 9], 3: [rng.randrange(10**12) for _ in range(500)], None: [0, 2**62], 4: [3] * 99 + [2**40]}
    rows = [(k, v) for k, values in groups.items() for v in values] + [(5, None)]
    shares = {"q1": (1, 4), "q3": (3, 4), "most": (1, 1)}
    got = quantiles.exact_quantiles(spark.createDataFrame(rows, "k bigint, v bigint"), "k", "v", shares)
    place = lambda values, a, b: sorted(values)[-(-len(values) * a // b) - 1]
    expected = {(k, len(v), *(place(v, a, b) for a, b in shares.values())) for k, v in groups.items()}
    assert set(map(tuple, got.collect())) == expected


def test_unusual_purchases_compare_whole_cents(spark):
    amounts = [0.1, 0.2, 0.2, 0.3, 0.6, 0.61, -5.0, None, 0.0]
    bought = spark.createDataFrame([(i, 1, a) for i, a in enumerate(amounts)], "customer_id bigint, product_id bigint, amount double")
    # Quartiles 0.2 and 0.6: nothing lies above 1.8.
    assert purchases.unusual_purchases(bought).count() == 0
    more = bought.unionByName(bought.where("amount = 0.2")).unionByName(bought.where("amount = 0.2"))
    assert purchases.unusual_purchases(more, reach=0).select("customer_id", "q1", "q3").collect() == [(4, 0.2, 0.3), (5, 0.2, 0.3)]


def test_history_never_looks_ahead(spark):
    rng = random.Random(4)
    rows = [(rng.choice("aab"), START + timedelta(hours=rng.randrange(60)), float(rng.randrange(6))) for _ in range(200)]
    events = spark.createDataFrame(rows, "k string, at timestamp, v double")
    expected = []
    for k, at, v in rows:
        before = [w for other, then, w in rows if other == k and then < at]
        expected.append((k, v, len(before), round(sum(before) / len(before), 9) if before else None))
    for slice_s in (7200, 86400, 10**7):
        got = history.with_history(events, "k", "at", "v", "past", slice_s).collect()
        found = [(r.k, r.v, r.past_n, round(r.past_mean, 9) if r.past_mean is not None else None) for r in got]
        assert sorted(found, key=str) == sorted(expected, key=str)


def test_rising_tags_equal_brute_force(spark):
    rng = random.Random(6)
    posts = [(START + timedelta(seconds=rng.randrange(90)), " ".join(rng.choices(["#a", "#b", "#c", "x"], k=3))) for _ in range(60)]
    got = hashtags.rising_tags(spark.createDataFrame(posts, "posted_at timestamp, text string"), k=2, window_s=10, block_s=30)
    expected = []
    for end in range(120):
        count = lambda tag, lo, hi: sum(text.split().count(tag) for at, text in posts if lo <= (at - START).seconds < hi)
        rises = [(count(t, end - 10, end), count(t, end - 20, end - 10), t) for t in ("#a", "#b", "#c")]
        best = sorted((before - n, t, n, before) for n, before, t in rises if n > before)[:2]
        expected += [(end, rank, t, n, before, -rise) for rank, (rise, t, n, before) in enumerate(best, 1)]
    found = [((r.window_end.replace(tzinfo=timezone.utc) - START).seconds, *r[1:]) for r in got.collect()]
    assert sorted(found) == expected


def test_collocations_stay_in_their_line(spark):
    corpus = spark.createDataFrame([("New York, new york\nnew",), ("old -- york",), ("",), (None,)], "text string")
    got = {(r.word, r.next_word): (r.n, r.lift) for r in words.collocations(corpus).collect()}
    # Four pairs: new york twice, york new and old york once each.
    assert got == {("york", "new"): (1, 4.0)} | {("new", "york"): (2, 4 * 2 / (2 * 3)), ("old", "york"): (1, 4 / 3)}
