"""Mixing sources: exact budgets, shares by weight and texts that hold the words taken."""

from __future__ import annotations

import random
import re

import pytest

from quarry.llm.mixing import mixed, copies

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up(seed: int, sizes: dict) -> list:
    rng, rows = random.Random(seed), []
    for source, n in sizes.items():
        rows += [(len(rows) + i, source, "\t\n" + "  ".join(f"w{j}é" for j in range(rng.randrange(40)))) for i in range(n)]
    return rows


def fair(sizes: dict, weights: dict, share: float, most: float) -> dict:
    """Share out by weight, again and again, until no source is above its limit."""
    full, budget = set(), share * sum(sizes.values())
    while True:
        left, total = budget - sum(most * sizes[s] for s in full), sum(weights[s] for s in sizes if s not in full)
        target = {s: most * sizes[s] if s in full else left * weights[s] / total for s in sizes}
        over = {s for s in sizes if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("sizes", [{"a": 300, "b": 20, "c": 20, None: 50}, {"é": 5, "Z": 200}, {"a": 20, "b": 20, "c": 20, "d": 20}])
def test_sources_give_their_share(spark, sizes):
    rows = made_up(3, sizes)
    extra = [(5000, "a", None), (5001, None, ""), (5002, "only spaces", " \n"), rows[0], rows[0]]
    schema = "doc_id bigint, source string, text string"
    documents = spark.createDataFrame(rows + extra, schema)
    got = mixed(documents).collect()
    words = lambda text: len(WORD.findall(text or ""))
    assert sorted((r.doc_id, r.size) for r in got) == sorted((i, words(t)) for i, _, t in rows + extra)
    total = {}
    for _, source, text in rows + extra:
        total[source] = total.get(source, 0) + words(text)
    order = sorted((s for s in total if s is not None)) + [None] * (None in total)
    target = fair(total, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 1.5, 2.0)
    for source in total:
        rows_of = [r for r in got if r.source == source]
        assert {r.source_size for r in rows_of} == {total[source]}
        assert all(abs(r.target - target[source]) < 1e-6 and r.taken <= 2 * r.size for r in rows_of)
        assert abs(sum(r.taken for r in rows_of) - target[source]) <= 1
    again = mixed(documents.repartition(5)).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in got)


def test_copies_hold_the_words_taken(spark):
    documents = spark.createDataFrame(made_up(4, {"a": 60, "b": 15}), "doc_id bigint, source string, text string")
    weights = spark.createDataFrame([("a", 1.0), ("b", 9.0)], "source string, weight double")
    mix = mixed(documents, weights, share=1.3, most=3.0)
    texts, held = {r.doc_id: r.text for r in documents.collect()}, {}
    for row in copies(mix).collect():
        held[row.doc_id] = held.get(row.doc_id, 0) + len(WORD.findall(row.text))
        assert row.text == texts[row.doc_id] or row.text in texts[row.doc_id]
    assert held == {r.doc_id: r.taken for r in mix.collect() if r.taken}


def test_no_documents(spark):
    assert mixed(spark.createDataFrame([], "doc_id bigint, source string, text string")).count() == 0
    assert mixed(spark.createDataFrame([(1, "a", None)], "doc_id bigint, source string, text string")).first().taken == 0
