"""Strict formats against plain regular expressions, and the numbers that the trees add.

All names and numbers here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from quarry.llm import personal_data


def luhn(digits: str) -> bool:
    total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def card(rng: random.Random) -> str:
    head = "".join(rng.choices("0123456789", k=15))
    return next(head + d for d in "0123456789" if luhn(head + d))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    makers = [
        lambda: f"+1 ({number(3)}) 555-{number(4)}", lambda: card(rng), lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
        lambda: f"x{number(9)}f",
    ]
    texts = [(i, f"some words {makers[i % 4]()} and more") for i in range(800)]
    return personal_data.learn_numbers(spark.createDataFrame(texts, "doc_id int, text string"))


def found(spark, model, texts: list[str | None]) -> list[list[tuple[str, str]]]:
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = personal_data.personal_spans(frame, model).orderBy("doc_id").collect()
    return [[(s.kind, r.text[s.start : s.end]) for s in r.spans] for r in rows]


def test_numbers_without_strict_marks(spark, model):
    cases = {
        "call 555-123-4567 now": [("phone", "555-123-4567")],
        "10.0.0.1 - 555-123-4567": [("ip", "10.0.0.1"), ("phone", "555-123-4567")],
        "555-123-4567 555-987-6543": [("phone", "555-123-4567"), ("phone", "555-987-6543")],
        "12 4111 1111 1111 1111": [("card", "4111 1111 1111 1111")],
        "on 2024-05-17 or 17.05.2024 12": [],
        "for $ 1 299.00 or 129900.50": [],
        "release 1.204.300": [],
        "id 1700000000": [],
    }
    assert dict(zip(cases, found(spark, model, list(cases)))) == cases


def test_many_numbers_take_linear_time(spark, model):
    (spans,) = found(spark, model, ["call 555-123-4567, " * 20_000])
    assert spans == [("phone", "555-123-4567")] * 20_000


def test_strict_spans_equal_plain_expressions(spark, model):
    rng = random.Random(3)
    parts = ["+1 555 010 0199", "4111 1111-1111 1111", "10.0.0.255", "1.2.3.256", "a.b@mail.example.com", "é", " ", ", ", "7", "-", "+", ".", "@", "x"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(300)]
    digits = lambda m: re.sub("[^0-9]", "", m)
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in personal_data.personal_spans(frame, model).collect():
        right = [(k, m.start(), m.end()) for k, (p, ok) in plain.items() for m in re.finditer(p, row.text) if ok(m[0])]
        assert [tuple(s) for s in row.base] == right, row.text
        assert set(right) <= {tuple(s) for s in row.spans}


def test_clashing_columns_and_repeated_rows(spark, model):
    frame = spark.createDataFrame([(1, "+1 555 010 0199", 5, 6)] * 2 + [(None, None, 5, 6)], "doc_id int, text string, spans int, _text int")
    rows = personal_data.personal_spans(frame, model).select("doc_id", "_text", F.size("spans").alias("n")).collect()
    assert sorted(map(tuple, rows), key=str) == [(1, 6, 1), (1, 6, 1), (None, 6, 0)]


def test_numbers_of_all_texts_are_learned_from(spark):
    number = F.format_string("call +1 555 %03d %04d", (F.col("id") % 1000).cast("int"), F.col("id").cast("int"))
    texts = spark.range(5000).select(F.col("id").alias("doc_id"), number.alias("text"))
    learned = personal_data.examples(texts).where("label = 1").agg(F.sum("weight")).first()[0]
    ways, _ = personal_data.rewritten(F.lit("1 555 010 0199"))
    assert learned == 5000 * len(ways)
