"""Personal data in texts: checked formats, and further numbers chosen by boosted trees.

Strict formats come first and always count. In the rest of the text, generators propose
overlapping spans with high recall: every run of neighbouring digit groups may be a telephone or
a card number. Boosted trees judge each proposal by its format and what stands around it, and
the best of those that overlap is kept. The trees learn from the numbers that the strict formats
confirm, written in other usual ways and without the marks that confirmed them, against dates,
prices, versions, network addresses, identifiers and wrongly cut numbers. All work on texts is
done with built-in column expressions, in time linear in the text's numbers.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.sinks import run_folder, write_table

MARK = "\x01"
#: Strict formats by kind, in the order of reports. They find the same spans as the plain forms
#: but start at the head of a run only and never step back, so long runs take linear time.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = ("card", "phone")
#: Digits of a proposed number of each kind.
DIGITS = {"card": (13, 19), "phone": (7, 15)}
FEATURES = (
    "digits", "groups", "first_group", "last_group", "longest_group", "hyphens", "dots", "brackets", "spaces",
    "checksum", "year", "after_letter", "before_letter", "after_symbol",
)
SPANS = "array<struct<start:int,end:int,found:string,before:string,after:string>>"
#: Array elements that are gathered one by one before they are appended to the others.
PORTION = 256


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def scan(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """Go through an array with a state: ``step(state, item)`` gives the next state and an array of results.

    Returns all results, an array of type ``kind``. They are gathered in portions, as appending
    to one long array would copy it for every item.
    """
    none = F.array().cast(kind)

    def one(gathered: Column, item: Column) -> Column:
        state, out = step(gathered["state"], item)
        return F.struct(state.alias("state"), F.concat(gathered["out"], out).alias("out"))

    def portion(gathered: Column, first: Column) -> Column:
        part = F.aggregate(F.slice(items, first, PORTION), F.struct(gathered["state"].alias("state"), none.alias("out")), one)
        return bind(part, lambda p: F.struct(p["state"].alias("state"), F.concat(gathered["out"], F.array(p["out"])).alias("out")))

    empty = F.struct(start.alias("state"), F.array().cast(f"array<{kind}>").alias("out"))
    firsts = F.sequence(F.lit(1), F.size(items), F.lit(PORTION))
    return F.when(F.size(items) > 0, F.aggregate(firsts, empty, portion, lambda g: F.flatten(g["out"]))).otherwise(none)


def matches(text: Column, pattern: str) -> Column:
    """Leftmost matches that do not overlap: ``start``, ``end`` in characters from 0, ``found``, ``before``, ``after``.

    The matches are marked in the text, which is then split at the marks, so the pattern runs
    once. ``before`` has up to four characters that stand between the match and the last one,
    ``after`` the next character.
    """
    def located(pieces: Column) -> Column:
        ends = scan(
            F.transform(pieces, lambda p: F.length(p)), F.lit(0), lambda at, n: (at + n, F.array(at + n)), "array<int>"
        )
        places = F.sequence(F.lit(1), F.size(pieces) - 2, F.lit(2))
        return bind(ends, lambda end: F.transform(places, lambda i: F.struct(
            F.get(end, i - 1).alias("start"), F.get(end, i).alias("end"), F.get(pieces, i).alias("found"),
            F.right(F.get(pieces, i - 1), F.lit(4)).alias("before"), F.left(F.get(pieces, i + 1), F.lit(1)).alias("after"),
        )))

    pieces = F.split(F.regexp_replace(text, pattern, f"{MARK}$0{MARK}"), MARK)
    return bind(pieces, lambda p: F.when(F.size(p) > 2, located(p)).otherwise(F.array()).cast(SPANS))


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    return F.call_function("luhn_check", number)


def at_most_255(part: Column) -> Column:
    short = F.ltrim(part, F.lit("0"))
    return (F.length(short) < 3) | ((F.length(short) == 3) & (short <= "255"))


#: What a match of each format must fulfil.
CHECKS = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: F.forall(F.split(m, r"\."), at_most_255),
    "card": lambda m: F.length(digits(m)).between(13, 19) & passes_luhn(digits(m)),
    "phone": lambda m: F.length(digits(m)).between(9, 15),
}
#: A cheap condition without which no match is possible.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}


def with_base_spans(documents: DataFrame) -> DataFrame:
    """Add the text as ``_text`` and the checked spans of each kind as ``_email``, ``_ip``, ``_card`` and ``_phone``."""
    text = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), MARK, "\x02")
    frame = documents.withColumn("_text", text).withColumn("_digit", F.col("_text").rlike("[0-9]"))
    for kind, pattern in FORMATS.items():
        needed = F.col("_text").contains(NEEDS[kind]) if kind in NEEDS else F.lit(True)
        needed = needed & F.col("_digit") if kind != "email" else needed
        frame = frame.withColumn(f"_{kind}", F.when(needed, matches(F.col("_text"), pattern)).otherwise(F.array().cast(SPANS)))
        frame = frame.withColumn(f"_{kind}", F.filter(f"_{kind}", lambda m: CHECKS[kind](m["found"])))
    return frame


def features(number: Column, before: Column, after: Column) -> Column:
    """Format and context of a proposed number: an array of doubles in the order of ``FEATURES``."""
    count = lambda chars: F.length(number) - F.length(F.translate(number, chars, ""))
    year = "^(19|20)[0-9]{2}$"

    def values(groups: Column) -> Column:
        first, last = groups[0], F.element_at(groups, -1)
        found = [
            F.length(digits(number)), F.size(groups), F.length(first), F.length(last),
            F.array_max(F.transform(groups, lambda g: F.length(g))), count("-"), count("."), count("()"), count(" "),
            F.coalesce(passes_luhn(digits(number)), F.lit(False)), first.rlike(year) | last.rlike(year),
            before.rlike(r"\p{L}$"), after.rlike(r"^\p{L}"), before.rlike(r"[#$%&*=/_:@\p{Sc}] ?$"),
        ]
        return F.array(*(F.coalesce(v.cast("double"), F.lit(0.0)) for v in found))

    return bind(F.split(number, "[^0-9]+"), values)


def proposals(text: Column) -> Column:
    """Every run of neighbouring digit groups with 7 to 19 digits, as spans in the order of their starts.

    Groups are neighbours if one to three spaces, brackets, dots or hyphens stand between them.
    """
    least, most = min(a for a, _ in DIGITS.values()), max(b for _, b in DIGITS.values())

    def from_group(groups: Column, i: Column) -> Column:
        head = groups[i]
        empty = F.struct(
            F.lit("").alias("found"), F.lit(0).alias("digits"), F.lit(True).alias("open"), F.array().cast(SPANS).alias("out")
        )

        def longer(state: Column, group: Column) -> Column:
            alone = state["digits"] == 0
            n = state["digits"] + F.length(group["found"])
            going = state["open"] & (n <= most) & (alone | group["before"].rlike("^[ ().-]{1,3}$"))
            found = F.when(alone, group["found"]).otherwise(F.concat(state["found"], group["before"], group["found"]))
            span = F.struct(head["start"], group["end"], found, head["before"], group["after"])
            return F.when(going, F.struct(
                found.alias("found"), n.alias("digits"), F.lit(True).alias("open"),
                F.when(n >= least, F.concat(state["out"], F.array(span).cast(SPANS))).otherwise(state["out"]).alias("out"),
            )).otherwise(F.struct(state["found"], state["digits"], F.lit(False).alias("open"), state["out"]))

        return F.aggregate(F.slice(groups, i + 1, most), empty, longer, lambda s: s["out"])

    every = lambda groups: F.flatten(F.transform(groups, lambda _, i: from_group(groups, i)))
    return bind(matches(text, "[0-9]++"), every)


def rewritten(number: Column) -> tuple[list[Column], list[Column]]:
    """A confirmed telephone number in other usual ways, and numbers of other kinds made of its digits."""
    home = F.regexp_replace(number, r"^[0-9]{1,3}[ ().-]+", "")
    joined = lambda text, mark: F.regexp_replace(text, "[^0-9]+", mark)
    right = [number, home, *(joined(n, mark) for n in (number, home) for mark in "-. ")]
    d = digits(number)
    part = lambda at, n: F.substring(d, at, n)
    day = lambda at: F.lpad((part(at, 2).cast("int") % 28 + 1).cast("string"), 2, "0")
    month = F.lpad((part(4, 2).cast("int") % 12 + 1).cast("string"), 2, "0")
    year = F.concat(F.lit("20"), part(7, 2))
    dates = [F.concat_ws("-", year, month, day(2)), F.concat_ws(".", day(2), month, year), F.concat_ws("-", day(2), month, year)]
    other = [
        *dates, *(F.concat(date, F.lit(" "), part(3, 2)) for date in dates), *(F.concat(date, F.lit(" "), year) for date in dates),
        F.concat(part(1, 2), F.lit(" "), part(3, 3), F.lit("."), part(6, 2)), F.concat(part(1, 6), F.lit("."), part(7, 2)),
        F.concat_ws(".", part(1, 1), part(2, 3), part(5, 3)), F.concat_ws(".", part(1, 3), part(4, 3), part(7, 3), F.lit("00")),
        F.concat_ws(".", part(1, 1), part(2, 2), part(4, 4)), F.concat_ws(" ", part(1, 5), part(3, 5)), d, part(1, 7), part(1, 8), part(1, 10),
        *(F.regexp_replace(F.concat(d, part(1, n)), f"([0-9]{{{size}}})(?=[0-9])", "$1 ") for n in (0, 3) for size in (1, 2)),
    ]
    for mark in "-. ":
        plain = joined(home, mark)
        last, rest = F.regexp_extract(plain, "[0-9]+$", 0), F.regexp_replace(plain, "[^0-9]+[0-9]+$", "")
        first, tail = F.regexp_extract(plain, "^[0-9]+", 0), F.regexp_replace(plain, "^[0-9]+[^0-9]+", "")
        other += [tail, F.concat(last, F.lit(" "), rest), F.concat(plain, F.lit(" "), first), F.concat(tail, F.lit(" "), plain)]
    return right, other


def confirmed_numbers(documents: DataFrame) -> DataFrame:
    """Every number of which the strict formats know what it is, once with its surroundings: ``source, s``."""
    frame = with_base_spans(documents.where(F.col("text").rlike("[0-9]")).select("text"))
    glued = F.filter(matches(F.col("_text"), "[0-9]{7,19}+"), lambda m: m["before"].rlike(r"\p{L}$") | m["after"].rlike(r"^\p{L}"))
    frame = frame.withColumn("_identifier", glued)
    known = F.array(*(
        F.transform(f"_{k}", lambda m: F.struct(F.lit(k).alias("source"), m["found"].alias("found"), m["before"].alias("before"), m["after"].alias("after")))
        for k in ("card", "phone", "ip", "identifier")
    ))
    found = frame.select(F.explode(F.flatten(known)).alias("m")).select("m.*").distinct()
    return found.select("source", F.struct("found", "before", "after").alias("s"))


def examples(documents: DataFrame) -> DataFrame:
    """Examples from the numbers of all texts: ``label`` (1 for personal ones), ``kind, fold, values`` and their ``weight``.

    Numbers of which no strict format knows what they are take no part. Examples with equal
    features are one row that weighs as many, so the rows are as many as there are ways to write
    numbers, however many texts there are.
    """
    example = lambda kind, text, label: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), text.alias("number"), F.lit(label).alias("label")
    )

    def told(kind: str, found: Column) -> Column:
        number = F.regexp_replace(found, "^[+]", "")
        if kind == "phone":
            right, other = rewritten(number)
            return F.array(*(example(kind, n, 1.0) for n in right), *(example(k, n, 0.0) for n in other for k in KINDS))
        if kind == "card":
            fours = lambda mark: F.regexp_replace(digits(number), "([0-9]{4})(?=[0-9])", f"$1{mark}")
            right = [number, fours(" "), fours("-"), fours(".")]
            return F.array(*(example(kind, n, 1.0) for n in right), example(kind, F.concat(fours(" "), F.lit(" 12")), 0.0))
        return F.array(*(example(k, number, 0.0) for k in KINDS))

    rows = write_table(confirmed_numbers(documents), run_folder(documents.sparkSession, "confirmed-numbers"))
    every = [
        rows.where(F.col("source") == k).select("s", F.explode(bind(F.col("s.found"), lambda found: told(k, found))).alias("e"))
        for k in ("card", "phone", "ip", "identifier")
    ]
    rows = reduce(DataFrame.unionByName, every)
    rows = rows.where(F.length(digits(F.col("e.number"))) > 0)
    values = features(F.col("e.number"), F.regexp_replace("s.before", r"[+(]$", " "), F.col("s.after"))
    fold = F.pmod(F.xxhash64("s.found"), F.lit(10)) / 10
    told_apart = rows.select(F.col("e.label").alias("label"), F.col("e.kind").alias("kind"), fold.alias("fold"), values.alias("values"))
    return told_apart.groupBy("label", "kind", "fold", "values").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def tree_nodes(node) -> tuple:
    """A fitted regression tree as ``(prediction,)`` or ``(feature, threshold, left, right)``."""
    if node.numDescendants() == 0:
        return (float(node.prediction()),)
    split = node.split()
    return split.featureIndex(), float(split.threshold()), tree_nodes(node.leftChild()), tree_nodes(node.rightChild())


def tree_sql(node: tuple, kind: int) -> str:
    """The tree's prediction for a number of one kind, as SQL over its features ``v``; the last feature is the kind."""
    if len(node) == 1:
        return f"{node[0]!r}D"
    feature, threshold, left, right = node
    if feature == len(FEATURES):
        return tree_sql(left if kind <= threshold else right, kind)
    return f"if(v[{feature}] <= {threshold!r}D, {tree_sql(left, kind)}, {tree_sql(right, kind)})"


class NumberModel:
    """Boosted trees for proposed numbers, with a score threshold for each kind."""

    def __init__(self, trees: GBTClassificationModel | None = None, thresholds: dict[int, float] | None = None):
        self.roots = [(w, tree_nodes(t._call_java("rootNode"))) for w, t in zip(trees.treeWeights, trees.trees)] if trees else []
        self.thresholds = thresholds or {}

    def scores(self, values: str, kind: int) -> Column:
        """The sum of the trees for each element of an array of features; null where the digits don't fit the kind."""
        total = " + ".join(f"{float(weight)!r}D * {tree_sql(root, kind)}" for weight, root in self.roots)
        least, most = DIGITS[KINDS[kind]]
        return F.expr(f"transform({values}, v -> if(v[0] between {least} and {most}, {total}, null))")

    def chosen(self, proposed: str, values: str) -> Column:
        """``kind, start, end`` of the proposals above their kind's threshold; the best of those that overlap.

        Of equal scores the longer number is taken, then the first.
        """
        one = "struct<start:int,end:int,kind:string,score:double>"
        none = F.array().cast(f"array<{one}>")
        if not self.thresholds:
            return none
        opening = lambda n: (n["before"].rlike(r"[+]$") | (n["before"].rlike(r"[(]$") & n["found"].contains(")"))).cast("int")
        # After a plus sign a number starts there and nowhere later.
        sure = lambda n: n["before"].rlike(r"[+]$").cast("double")
        span = lambda kind: lambda n, score: F.struct(n["start"] - opening(n), n["end"], F.lit(kind), score + 2 * sure(n)).cast(one)
        judged = [
            F.filter(F.zip_with(proposed, self.scores(values, i), span(KINDS[i])), lambda n: n["score"] >= least)
            for i, least in self.thresholds.items()
        ]

        def step(best: Column, n: Column) -> tuple[Column, Column]:
            apart = n["start"] >= best["end"]
            longer = (n["score"] == best["score"]) & (n["end"] - n["start"] > best["end"] - best["start"])
            return F.when(apart | (n["score"] > best["score"]) | longer, n).otherwise(best), F.when(
                apart & (best["end"] > 0), F.array(best)
            ).otherwise(none)

        edge = lambda at: F.struct(F.lit(at), F.lit(at), F.lit(""), F.lit(0.0)).cast(one)
        every = F.concat(F.array_sort(F.concat(*judged)), F.array(edge(2**31 - 1)))
        return bind(every, lambda found: scan(found, edge(0), step, f"array<{one}>"))


def learn_numbers(documents: DataFrame, precision: float = 0.99) -> NumberModel:
    """Fit the trees on the numbers of all documents and set each kind's threshold on the part they have not seen.

    The threshold is the lowest score from which at least ``precision`` of the proposals are
    right. Without examples of both answers no number is added to the strict formats.
    """
    path = run_folder(documents.sparkSession, "number-examples")
    rows = write_table(examples(documents), path).coalesce(4)
    fit = rows.where("fold < 0.7").select("label", "weight", array_to_vector(F.concat("values", F.array(F.col("kind").cast("double")))).alias("features"))
    if fit.select("label").distinct().count() < 2:
        return NumberModel()
    model = NumberModel(GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.3, seed=7, weightCol="weight").fit(fit))
    score = F.when(F.col("kind") == 0, model.scores("array(values)", 0)[0]).otherwise(model.scores("array(values)", 1)[0])
    levels = rows.where("fold >= 0.7").withColumn("score", score).where("score is not null")
    levels = levels.groupBy("kind", F.floor(F.col("score") * 50).alias("level")).agg(F.sum(F.col("label") * F.col("weight")), F.sum("weight"))
    thresholds: dict[int, float] = {}
    found: dict[int, list[float]] = {}
    for kind, level, right, n in sorted(levels.collect(), key=lambda r: -r[1]):
        sums = found.setdefault(int(kind), [0.0, 0.0])
        sums[0], sums[1] = sums[0] + right, sums[1] + n
        if sums[0] >= precision * sums[1]:
            thresholds[int(kind)] = max(level / 50, 0.0)
    model.thresholds = thresholds
    return model


def personal_spans(documents: DataFrame, model: NumberModel) -> DataFrame:
    """Add ``spans``: ``kind, start, end`` of all personal data by kind and start, and ``n_<kind>`` of the strict ones.

    ``base`` holds the spans of the strict formats alone. Positions count characters from 0.
    Further numbers never overlap a strict span or each other. A null text is empty and has no
    spans; repeated rows each get their own. Columns of these names are replaced.
    """
    added = ("base", "spans", *(f"n_{k}" for k in FORMATS))
    kept = [F.col(f"_row.{c}").alias(c) for c in documents.columns if c.lower() not in added]
    frame = with_base_spans(documents.select(F.struct(*documents.columns).alias("_row"), "text"))
    plain = lambda spans, kind: F.transform(
        spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    )
    base = F.concat(*(plain(F.col(f"_{k}"), k) for k in FORMATS))
    frame = frame.withColumn("_base", base)
    # Strict spans are blanked out, so that no number is proposed across them.
    rest = replaced(F.col("_text"), F.col("_base"), lambda s, n: F.repeat(F.lit("\x02"), n))
    frame = frame.withColumn("_rest", F.when(F.col("_digit"), rest))
    likely = F.col("_rest").rlike("[0-9](?:[ ().-]{0,3}[0-9]){6}")
    frame = frame.withColumn("_proposed", F.when(likely, proposals(F.col("_rest"))).otherwise(F.array().cast(SPANS)))
    frame = frame.withColumn("_values", F.transform("_proposed", lambda n: features(n["found"], n["before"], n["after"])))
    frame = frame.withColumn("_more", F.when(F.size("_proposed") > 0, model.chosen("_proposed", "_values")))
    more = F.coalesce("_more", F.array().cast("array<struct<start:int,end:int,kind:string,score:double>>"))
    both = lambda k: F.array_sort(F.concat(plain(F.col(f"_{k}"), k), plain(F.filter(more, lambda s: s["kind"] == k), k)))
    return frame.select(
        *kept, *(F.size(f"_{k}").cast("bigint").alias(f"n_{k}") for k in FORMATS),
        F.col("_base").alias("base"), F.concat(*(both(k) for k in FORMATS)).alias("spans"),
    )


def replaced(text: Column, spans: Column, filler: Callable[[Column, Column], Column]) -> Column:
    """The text with ``filler(span, characters)`` in place of every span; of overlapping spans the later fills only its rest."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    far = F.struct(F.length(text), F.length(text), F.lit("")).cast("struct<start:int,end:int,kind:string>")

    def step(at: Column, s: Column) -> tuple[Column, Column]:
        gap = F.substring(text, at + 1, F.greatest(s["start"] - at, F.lit(0)))
        return F.greatest(at, s["end"]), F.array(gap, filler(s.withField("first", s["start"] >= at), s["end"] - F.greatest(at, s["start"])))

    pieces = lambda found: F.array_join(scan(found, F.lit(0), step, "array<string>"), "")
    return F.when(F.size(spans) > 0, bind(F.concat(ordered, F.array(far)), pieces)).otherwise(text)


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in square brackets; overlapping spans become one."""
    name = lambda s, n: F.when(s["first"] & (s["kind"] != ""), F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")
    return replaced(text, spans, name)


def listed(spans: str) -> Column:
    """Spans as ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents: counts of the strict formats, their digest and all spans."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = personal_spans(documents, learn_numbers(documents))
    return found.select(
        "doc_id", *(f"n_{k}" for k in FORMATS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )
