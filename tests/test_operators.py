"""Operators on small hand-built tables, including odd rows (nulls, repeats, ties).

All rows here (names, posts, ratings, readings) are made up for the tests.
"""

from __future__ import annotations

import collections
import datetime as dt
import math
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quarry.operators import graph, hashtags, purchases, similarity, tabular, weather, words

UTC = dt.timezone.utc


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_truncated_mean_truncates_toward_zero(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (2, -3), (2, -4), (3, None), (None, 5)], "age int, num_friends int")
    assert rows(tabular.truncated_mean_by(df, "age", "num_friends"), "age", "avg_friends") == [(1, 1), (2, -3)]


def test_age_bounds(spark):
    df = spark.createDataFrame([(i, "n", a, 1) for i, a in enumerate([12, 13, 19, 20, 21, None])],
                               "person_id bigint, name string, age int, num_friends int")
    assert sorted(r.age for r in tabular.age_between(df, 13, 19).collect()) == [13, 19]
    assert sorted(r.age for r in tabular.younger_than(df, 21).collect()) == [12, 13, 19, 20]


def test_value_histogram_keeps_null_group(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "age int")
    got = {r.age: r.n for r in tabular.value_histogram(df, "age").collect()}
    assert got == {1: 2, None: 1}


def test_range_with_copies_counts_repeated_rows(spark):
    df = spark.createDataFrame([(1, "a", 30, 2), (1, "a", 30, 2), (2, "b", 40, 1)],
                               "person_id bigint, name string, age int, num_friends int")
    assert rows(tabular.range_with_copies(df, "person_id", "age", 30, 39), "person_id", "copies") == [(1, 2)]


def obs(spark, data):
    return spark.createDataFrame(data, "station_id string, obs_date string, element string, value double")


def test_temperatures_and_missing_elements(spark):
    df = obs(spark, [("S1", "20240101", "TMIN", -75.0), ("S1", "20240102", "TMIN", -148.0),
                     ("S1", "20240101", "TMAX", 3.0), ("S1", "20240103", "tmin", -999.0),
                     ("S1", "20240104", "TMIN", None), ("S2", "20240101", "PRCP", 5.0)])
    mins = {r.station_id: r.min_temp_c for r in weather.min_temperature(df).collect()}
    maxs = {r.station_id: r.max_temp_c for r in weather.max_temperature(df).collect()}
    assert mins == {"S1": -148.0 * 0.1} and maxs == {"S1": 3.0 * 0.1}
    rng = weather.temperature_range(df).collect()
    assert [(r.station_id, r.range_c) for r in rng] == [("S1", 3.0 * 0.1 - (-148.0 * 0.1))]


def test_wettest_day_tie_takes_the_greatest_date(spark):
    df = obs(spark, [("S1", "20240101", "PRCP", 9.0), ("S1", "20240105", "PRCP", 9.0), ("S1", "20240103", "PRCP", 2.0)])
    assert rows(weather.wettest_day(df), "station_id", "obs_date") == [("S1", "20240105")]


def test_median_temperature_exact_for_small_groups(spark):
    vals = [5.0, 1.0, 3.0, 2.0, 4.0, 4.0]
    df = obs(spark, [("S1", f"2024010{i}", "TMAX", v) for i, v in enumerate(vals)])
    r = weather.median_temperature(df).first()
    ordered = sorted(vals)
    assert r.n == 6 and r.median_c == ordered[math.ceil(0.5 * 6) - 1] * 0.1


def test_exact_decimal_spend(spark):
    df = spark.createDataFrame([(1, 1, 0.10), (1, 2, 0.20), (2, 1, None)], "customer_id bigint, product_id bigint, amount double")
    got = {r.customer_id: r.total for r in purchases.customer_totals(df).collect()}
    assert got == {1: 0.3, 2: None}


def test_top_customers_break_ties_by_id(spark):
    df = spark.createDataFrame([(c, 1, 5.0) for c in [3, 1, 2]] + [(9, 1, None)], "customer_id bigint, product_id bigint, amount double")
    assert rows(purchases.top_customers(df, 2), "rank", "customer_id") == [(1, 1), (2, 2)]


def test_word_counts_keep_the_empty_word(spark):
    corpus = spark.createDataFrame([(1, " a  b  "), (2, ""), (3, "  "), (4, "A\r\nb")], "line_no bigint, text string")
    raw = dict(rows(words.word_counts(corpus, normalize=False), "word", "n"))
    assert raw == {"": 3, "a": 1, "b": 2, "A": 1}
    norm = dict(rows(words.word_counts(corpus, normalize=True), "word", "n"))
    assert norm == {"": 2, "a": 2, "b": 2}
    freq = rows(words.line_frequency(corpus), "word", "n_rows", "n")
    assert freq == [("a", 2, 2), ("b", 2, 2)]


def titles_df(spark, data):
    return spark.createDataFrame([(i, bytearray(t.encode("cp1250")), g) for i, t, g in data],
                                 "movie_id bigint, title binary, genres string")


def rating_rows(spark, data):
    return spark.createDataFrame([(u, m, x, None) for u, m, x in data],
                                 "user_id bigint, movie_id bigint, rating double, rated_at timestamp")


def pair(table, a, b):
    return [(r.score, r.n_pairs) for r in table.where((F.col("movie_a") == a) & (F.col("movie_b") == b)).collect()]


def test_cosine_over_common_raters(spark):
    r = rating_rows(spark, [(1, 1, 1.0), (1, 2, 2.0), (2, 1, 2.0), (2, 2, 1.0), (3, 1, 5.0)])
    [(score, n)] = pair(similarity.similarity_table(r), 1, 2)
    assert n == 2 and abs(score - 0.8) < 1e-12


def test_zero_norm_and_repeated_ratings(spark):
    zero = rating_rows(spark, [(1, 1, 0.0), (1, 2, 3.0)])
    assert pair(similarity.similarity_table(zero), 1, 2) == [(0.0, 1)]
    rep = rating_rows(spark, [(1, 1, 1.0), (1, 1, 3.0), (1, 2, 2.0)])
    [(score, n)] = pair(similarity.similarity_table(rep), 1, 2)
    assert n == 2 and score == 8 / (math.sqrt(10) * math.sqrt(8))


def brute_pairs(data):
    by_user = collections.defaultdict(list)
    for u, m, x in data:
        by_user[u].append((m, x))
    sums = collections.defaultdict(lambda: [0.0, 0.0, 0.0, 0])
    for items in by_user.values():
        for ma, xa in items:
            for mb, xb in items:
                if ma < mb:
                    s = sums[(ma, mb)]
                    s[0] += xa * xb; s[1] += xa * xa; s[2] += xb * xb; s[3] += 1
    out = {}
    for k, (sxy, sxx, syy, n) in sums.items():
        den = math.sqrt(sxx) * math.sqrt(syy)
        out[k] = (sxy / den if den else 0.0, n)
    return out


def random_ratings(seed=3, users=40, movies=12, heavy=1):
    rng = random.Random(seed)
    data = []
    for u in range(users):
        k = movies if u < heavy else rng.randint(1, 5)
        for m in rng.sample(range(movies), k):
            data.append((u, m, float(rng.randint(1, 10)) / 2))
            if rng.random() < 0.2:
                data.append((u, m, float(rng.randint(1, 10)) / 2))
    return data


def test_salted_pairs_equal_brute_force(spark):
    data = random_ratings()
    expected = brute_pairs(data)
    for rows_per_task in (2, 1000):
        got = {(r.movie_a, r.movie_b): (r.score, r.n_pairs)
               for r in similarity.similarity_table(rating_rows(spark, data), rows_per_task).collect()}
        assert got.keys() == expected.keys()
        for k, (s, n) in expected.items():
            assert got[k][1] == n and abs(got[k][0] - s) < 1e-12


def test_targeted_pairs_equal_table_lookup(spark):
    df = rating_rows(spark, random_ratings(seed=8))
    table = similarity.similarity_table(df)
    lookup = rows(similarity.neighbours_of(table, 3), "movie_id", "n_pairs")
    direct = rows(similarity.similar_to(df, 3), "movie_id", "n_pairs")
    assert lookup == direct


def test_sampled_pairs_are_exact_for_little_rated_movies(spark):
    df = rating_rows(spark, random_ratings(seed=4))
    exact = rows(similarity.similarity_table(df), "movie_a", "movie_b", "n_pairs")
    approx = rows(similarity.sampled_similarity_table(df, precision=1e6), "movie_a", "movie_b", "n_pairs")
    assert [(a, b, float(n)) for a, b, n in exact] == approx


def test_strict_thresholds(spark):
    df = spark.createDataFrame([(0.97, 51), (0.98, 50), (0.98, 51)], "score double, n_pairs bigint")
    assert rows(similarity.passing(df, 0.97, 50), "score", "n_pairs") == [(0.98, 51)]


def lines(spark, data):
    return spark.createDataFrame(list(enumerate(data)), "line_no bigint, line string")


def test_degrees_count_tokens_and_skip_blank_lines(spark):
    adj = graph.parse_adjacency(lines(spark, ["5 8 9 8 ", "5 5", "6", "", " \t "]))
    assert rows(graph.node_degrees(adj), "node_id", "degree") == [(5, 4), (6, 0)]


def test_bad_node_id_fails(spark):
    with pytest.raises(PySparkException):
        graph.parse_adjacency(lines(spark, ["x 1 2"])).collect()


def test_name_lines(spark):
    got = rows(graph.parse_names(lines(spark, ['5 ""', '7 "A" "B"', '  8 " X "', 'nope', '9 "Q'])), "node_id", "name")
    assert got == [(7, "A"), (8, " X "), (9, "Q")]


def test_top_and_least_by_degree_with_names(spark):
    adj = graph.parse_adjacency(lines(spark, ["1 2 3", "2 1", "3 1", "4"]))
    names = graph.parse_names(lines(spark, ['1 "B"', '1 "A"', '3 "C"']))
    deg = graph.node_degrees(adj)
    assert rows(graph.top_by_degree(deg, names, 2), "rank", "node_id", "name") == [(1, 1, "A"), (2, 2, None)]
    assert rows(graph.least_by_degree(deg, names), "node_id") == [(4,)]


def random_graph_lines(seed=1, nodes=60, lines_n=45):
    rng = random.Random(seed)
    out = []
    for _ in range(lines_n):
        head = rng.randrange(nodes)
        out.append(" ".join(str(x) for x in [head] + [rng.randrange(nodes) for _ in range(rng.randint(0, 3))]))
    return out


def brute_components(text_lines):
    g = collections.defaultdict(set)
    for ln in text_lines:
        toks = [int(t) for t in ln.split()]
        g[toks[0]]
        for b in toks[1:]:
            g[b]
            if b != toks[0]:
                g[toks[0]].add(b); g[b].add(toks[0])
    comp = {}
    for n in g:
        if n in comp:
            continue
        seen, stack = {n}, [n]
        while stack:
            u = stack.pop()
            for v in g[u] - seen:
                seen.add(v); stack.append(v)
        for v in seen:
            comp[v] = (min(seen), len(seen))
    return g, comp


def test_components_and_distances_equal_brute_force(spark):
    text = random_graph_lines()
    g, comp = brute_components(text)
    adj = graph.parse_adjacency(lines(spark, text))
    got = {r.node_id: (r.component_id, r.component_size) for r in graph.connected_components(adj).collect()}
    assert got == comp and len(set(v[0] for v in comp.values())) > 1
    start = next(iter(g))
    dist, frontier = {start: 0}, [start]
    while frontier:
        nxt = []
        for u in frontier:
            for v in g[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1; nxt.append(v)
        frontier = nxt
    assert {r.node_id: r.distance for r in graph.bfs_distances(adj, start).collect()} == dist


def post_rows(spark, data):
    return spark.createDataFrame(data, "post_id bigint, author_id bigint, posted_at timestamp, received_at timestamp, text string, lang string")


def ts(s):
    """Naive UTC time, as Spark returns timestamps in the UTC session time zone."""
    return dt.datetime(2026, 6, 1, 12, 0) + dt.timedelta(seconds=s)


def test_window_edges(spark):
    p = post_rows(spark, [(1, 1, ts(0.5), ts(1), "#x", None)])
    counts = hashtags.sliding_counts(hashtags.extract_tags(p), 300, 1)
    ends = sorted(r.window_end for r in counts.collect())
    assert ends[0] == ts(1) and ends[-1] == ts(300) and len(ends) == 300


def test_top_per_window_ranks_ties_by_tag(spark):
    df = spark.createDataFrame([(ts(1), "#b", 2), (ts(1), "#a", 2), (ts(1), "#c", 1)], "window_end timestamp, tag string, n bigint")
    assert rows(hashtags.top_per_window(df, 2), "rank", "tag") == [(1, "#a"), (2, "#b")]


def test_first_arrivals_and_late_rows_against_brute_force(spark):
    rng = random.Random(2)
    data = []
    for i in range(300):
        r = rng.randint(0, 200)
        data.append((i % 250, i % 7, ts(r - rng.choice([0, 0, 0, 1, 8, 30])), ts(r), f"#t{i % 5}", None))
    p = post_rows(spark, data)
    first = {r.post_id: r.received_at for r in hashtags.first_arrivals(p).collect()}
    assert first == {pid: min(d[3] for d in data if d[0] == pid) for pid in {d[0] for d in data}}
    expected = []
    for pid, _, posted, received, _, _ in data:
        earlier = [d[2] for d in data if d[3] < received]
        if earlier and posted < max(earlier) - dt.timedelta(seconds=5):
            expected.append((pid, received, (max(earlier) - posted).total_seconds()))
    got = [(r.post_id, r.received_at, r.behind_s) for r in hashtags.late_arrivals(p, 5.0, slice_s=2).collect()]
    assert sorted(got) == sorted(expected) and expected


def test_tag_totals_and_author_activity(spark):
    p = post_rows(spark, [(1, 7, ts(0), ts(0), "#a #a #b", None), (1, 7, ts(0), ts(9), "#a #a #b", None),
                          (2, 7, ts(5), ts(5), None, None)])
    assert rows(hashtags.tag_totals(p), "tag", "n", "n_posts") == [("#a", 4, 1), ("#b", 2, 1)]
    r = hashtags.author_activity(p).first()
    assert (r.n_rows, r.n_posts, r.n_tags, r.first_post, r.last_post) == (3, 2, 6, ts(0), ts(5))


def test_pairs_with_explicit_partitioning_are_unchanged(spark):
    data = random_ratings(seed=11)
    df = rating_rows(spark, data)
    plain = rows(similarity.similarity_table(df), "movie_a", "movie_b", "n_pairs")
    parted = rows(similarity.similarity_table(df, num_partitions=5), "movie_a", "movie_b", "n_pairs")
    assert plain == parted


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_components_on_chains_stars_and_islands(spark, seed):
    rng = random.Random(seed)
    ids = list(range(1, 200))
    rng.shuffle(ids)
    chain = [f"{a} {b}" for a, b in zip(ids[:80], ids[1:81])]
    star = [f"{ids[100]} " + " ".join(str(x) for x in ids[101:140])]
    islands = [f"{ids[150 + i]} {ids[150 + i]}" for i in range(5)] + [f"{ids[160]} {ids[161]} {ids[162]}"]
    text = chain + star + islands
    rng.shuffle(text)
    _, comp = brute_components(text)
    adj = graph.parse_adjacency(lines(spark, text))
    got = {r.node_id: (r.component_id, r.component_size) for r in graph.connected_components(adj).collect()}
    assert got == comp


def test_sliding_counts_with_a_longer_slide_equal_brute_force(spark):
    rng = random.Random(9)
    data = [(i, 1, ts(rng.uniform(0, 60)), ts(0), f"#{rng.choice('abc')}", None) for i in range(80)]
    counts = hashtags.sliding_counts(hashtags.extract_tags(post_rows(spark, data)), window_s=10, slide_s=2, block_s=20)
    got = {(r.window_end, r.tag): r.n for r in counts.collect()}
    expected = collections.Counter()
    for _, _, posted, _, tag, _ in data:
        start = dt.datetime(2026, 6, 1, 12, 0)
        for e in range(0, 80, 2):
            end = start + dt.timedelta(seconds=e)
            if end - dt.timedelta(seconds=10) <= posted < end:
                expected[(end, tag)] += 1
    assert got == dict(expected)


def test_reading_on_an_impossible_day_fails(spark):
    obs = lambda day, value: spark.createDataFrame([("S", "TMIN", day, value)], "station_id string, element string, obs_date string, value double")
    assert weather.coverage_gaps(obs("20230229", None)).count() == 0
    for day in ("20230229", "2023011", "230101", "2023-01-01"):
        with pytest.raises(PySparkException):
            weather.coverage_gaps(obs(day, 1.0)).collect()
