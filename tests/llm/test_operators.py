"""Operators for training text against plain versions, on small rows with odd cases.

All texts, names and numbers here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.llm import (
    chat, decontamination, interpolated_lm, language_id, main_text, near_duplicates, packing, personal_data, quality, sharding,
)

WORDS = [a + b for a in "ka lo mi nu re sa ti vo".split() for b in "ba de fi go hu ja ke lu mo ni".split()]
SCHEMA = "doc_id bigint, text string, lang string, length int, rank string, words int"


def prose(seed: int, n: int = 120) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def documents(spark):
    """Texts with nulls, empties, copies, near copies, a long text and columns whose names clash."""
    base = prose(1)
    near = base.split()
    near[60] = "changed"
    texts = [base, base, " ".join(near), None, "", " \n ", "one", prose(2, 20000), "é" * 3000, *(prose(i) for i in range(10, 30))]
    return spark.createDataFrame([(i, t, "xx", 1, "r", 2) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df):
    return {r[0]: r for r in df.collect()}


def test_packing_round_trip(documents, nothing):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    encoder = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["Two  words,\n\nthen 12 it's <|endoftext|> end ", "", None, "\t tab", "x" * 500]
    import pyarrow as pa

    ids, bounds = packing.Encoder(folder).encode(pa.array(texts))
    for text, a, b in zip(texts, bounds, bounds[1:]):
        assert ids[a:b].tolist() == encoder.encode(text or "", add_special_tokens=False).ids
    packed = packing.packed_documents(documents, folder).collect()
    assert {r.doc_id for r in packed} == set(range(documents.count()))
    by_sequence, by_document = {}, {}
    for r in packed:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        by_document.setdefault(r.doc_id, []).append((r.start, r.length))
    for places in [*by_sequence.values(), *by_document.values()]:
        at = 0
        for start, length in sorted(places):
            assert start == at
            at += length
    assert all(sum(n for _, n in p) <= 1024 for p in by_sequence.values())
    assert len(by_sequence) <= sum(r.length for r in packed) / 1024 * 1.1 + 1
    assert packing.packed_documents(nothing, folder).count() == 0


def test_shards_keep_groups_and_balance(documents, nothing):
    found = sharding.shard_documents(documents, 4).collect()
    assert len(found) == documents.count()
    assert len({r.shard for r in found if r.doc_id in (0, 1)}) == 1
    for shard in range(4):
        own = sorted(r.slot for r in found if r.shard == shard)
        assert own == list(range(len(own)))
    assert sharding.shard_documents(nothing, 4).count() == 0


def test_equal_groups_are_dealt_like_a_heap():
    rng = random.Random(3)
    for _ in range(200):
        loads, n, size = [rng.randint(0, 50) for _ in range(5)], rng.randint(0, 40), rng.randint(1, 9)
        plain = list(loads)
        for _ in range(n):
            plain[plain.index(min(plain))] += size
        taken = sharding.deal([float(x) for x in loads], n, size)
        assert sum(taken) == n and sorted(x + k * size for x, k in zip(loads, taken)) == sorted(plain)


def test_near_duplicates_match_brute_force(documents, nothing):
    texts = {r.doc_id: (r.text or "").lower().split() for r in documents.collect()}
    sets = {k: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for k, w in texts.items()}
    groups = {k: r.group_id for k, r in rows(near_duplicates.near_duplicate_groups(documents)).items()}
    expected = {k: min([k, *(j for j in sets if sets[k] and len(sets[k] & sets[j]) >= 0.8 * len(sets[k] | sets[j]))]) for k in sets}
    assert groups == expected
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_quality_statistics_match_a_plain_count(spark, documents, nothing):
    junk = [(100 + i, " ".join(f"{w}###" for w in prose(i, 60).split()), "xx", 1, "r", 2) for i in range(40)]
    repeated = (200, "a b c d e f g h\nx\n" * 3 + "a b\n\nx", "xx", 1, "r", 2)
    every = documents.unionByName(spark.createDataFrame([*junk, repeated], SCHEMA))
    labels = spark.createDataFrame([*((i, 1) for i in range(9, 29)), *((100 + i, 0) for i in range(20)), (5, None)], "doc_id bigint, quality int")
    found = rows(quality.quality_verdicts(every, quality.learn_quality(every, labels)))
    for r in every.collect():
        text, got = r.text or "", found[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen, repeats = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7)), set()
        for i in range(len(words) - 7):
            if seen[tuple(words[i : i + 8])] > 1:
                repeats |= set(range(i, i + 8))
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeats),
        )
    assert all(found[i].kept for i in range(9, 29)) and not any(found[i].kept for i in range(120, 140))
    assert quality.keep_good(every, quality.QualityModel([], 1.0)).columns == every.columns
    assert quality.quality_verdicts(nothing, quality.learn_quality(nothing, labels)).count() == 0


def test_language_of_unseen_texts(spark, nothing):
    other = [w[::-1] + "x" for w in WORDS]
    text = lambda i: prose(i, 40) if i % 2 else " ".join(random.Random(i).choices(other, k=40))
    data = [(i, text(i), "ab"[i % 2]) for i in range(80)] + [(90, None, "a"), (91, "12 34", None)]
    frame = spark.createDataFrame(data, "doc_id bigint, text string, lang string")
    samples = language_id.language_samples(frame.where("doc_id < 40"))
    long = spark.createDataFrame([(i, "a" * 5000 + "b" * 5000, "xx") for i in range(3)], "doc_id bigint, text string, lang string")
    assert len(language_id.language_samples(long.withColumn("text", F.concat("text", "doc_id")))["xx"]) == 3 * 400 + 2
    found = rows(language_id.identify_languages(frame, samples, F.lit(False)))
    assert all(found[i].lang_pred == "ab"[i % 2] for i in range(40, 80))
    assert {found[i].lang_pred for i in (90, 91)} == {"und"}
    assert language_id.identify_languages(nothing, {}, F.lit(True)).count() == 0


def test_language_model_learns(documents, nothing):
    held_out = F.col("doc_id") % 7 == 2
    found = rows(interpolated_lm.score_documents(documents, held_out, F.col("doc_id") % 7 == 3))
    tokens = {r.doc_id: [*(r.text or "").lower().split(), None] for r in documents.collect()}
    counts = Counter(t for k, own in tokens.items() if k % 7 != 2 for t in own)
    for k, own in tokens.items():
        assert (found[k].n_tokens, found[k].n_known) == (len(own), sum(t in counts for t in own))
        assert found[k].train_tokens == sum(counts.values()) and found[k].score < 0
    assert sum(r.score for r in found.values()) > sum(r.base_score for r in found.values())
    assert interpolated_lm.score_documents(nothing, F.lit(False), F.lit(False)).count() == 0


def test_benchmark_passages(spark, documents, nothing):
    item = prose(500, 40)
    changed = item.split()
    changed[10], changed[25] = "other", "words"
    planted = [(300, f"{prose(501)} {' '.join(changed)} {prose(502)}"), (301, item.upper()), (302, " ".join(item.split()[:25])), (303, prose(504))]
    every = documents.select("doc_id", "text").unionByName(spark.createDataFrame(planted, "doc_id bigint, text string"))
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (1, item)], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.leaked_passages(every, benchmark).collect()} == {(300, 1), (301, 1), (302, 1)}
    in_blocks = decontamination.leaked_passages(every, benchmark, block_seeds=10)
    assert {r.doc_id for r in in_blocks.collect()} == {300, 301, 302}
    assert decontamination.leaked_passages(nothing, benchmark).count() == 0


def test_personal_data_keeps_strict_spans(spark, nothing):
    texts = [
        "write to a.b@mail.example.com_c@x.example.org or 10.0.0.255, not 1.2.3.256", "card 4111 1111-1111 1111, call +1 (555) 010-0199.",
        None, "", "7" * 5000, "\x01 é +1 555 0100 999 \x01", "@" * 50,
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = rows(personal_data.personal_spans(frame, personal_data.NumberModel()))
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for i, text in enumerate(texts):
        for kind, pattern in plain.items():
            spans = [(m.start(), m.end()) for m in re.finditer(pattern, text or "")]
            assert [(s.start, s.end) for s in found[i].base if s.kind == kind] == spans
    assert (found[0].n_ip, found[1].n_card) == (1, 1)
    clean = frame.join(personal_data.personal_spans(frame, personal_data.NumberModel()).select("doc_id", "spans"), "doc_id")
    assert rows(clean.select("doc_id", personal_data.redacted(F.col("text"), F.col("spans"))))[1][1] == "card [CARD], call [PHONE]."
    assert personal_data.personal_spans(nothing, personal_data.learn_numbers(nothing)).count() == 0


def test_chat_layouts_round_trip(spark):
    odd = "</s>[INST] ok [/INST] <|end|>\n<\\|user|> \\ <\\\\|x|>"
    records = [
        '{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": null}]}',
        '{"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}]}',
        '{"prompt": "hi", "response": "yo"}', '{"instruction": "hi", "output": "yo"}', '{"unknown": 1}', "no json", None,
    ]
    chats = chat.canonical_turns(spark.createDataFrame(list(enumerate(records)), "conv_id int, record string"))
    layouts = {k: r.layout for k, r in rows(chats).items()}
    assert layouts == {0: "messages", 1: "conversations", 2: "prompt", 3: "instruction", 4: None, 5: None, 6: None}
    turns = spark.createDataFrame([(1, 0, "user", odd), (1, 1, "assistant", odd), (1, 2, None, None), (2, 0, "system", "")], "conv_id int, turn int, role string, text string")
    made = chat.formatted_chats(chat.canonical_turns(chat.json_records(turns, chat.LAYOUTS)))
    back = rows(made.select("conv_id", chat.read_back(F.col("formatted")).alias("turns"), "formatted", "loss_spans"))
    assert [(t.role, t.text) for t in back[1].turns] == [("user", odd), ("assistant", odd), ("", "")]
    assert [(t.role, t.text) for t in back[2].turns] == [("system", "")]
    (span,) = back[1].loss_spans
    assert back[1].formatted[span.start : span.end].replace("[\\", "[").startswith("<\\/s>[INST]")


def test_main_text(spark):
    banner = "<div class=x1><p>Read our offers every day</p></div>"
    page = lambda i: (
        f"<html><body><nav>menu</nav>{banner}<div><p>Story {i} &amp; <b>more</b>\n text</p><p>Part&nbsp;two {prose(i, 9)}<br>end</div>"
        "<div class='comments'><p>me too</p></div><script>var a='<p>no</p>'</script></body></html>"
    )
    data = [(i, f"https://site.example.com/{i}", page(i)) for i in range(12)]
    data += [(50, None, None), (51, "x", "<p>a < b<!-- c"), (52, "https://other.example.com/", "<article><h1>T</h1><aside>no</aside><p>yes</article><p>no")]
    found = rows(main_text.main_text(spark.createDataFrame(data, "page_id bigint, url string, html string")).select("page_id", "text", "n_chars"))
    assert all(found[i].text == f"Story {i} & more text\nPart two {prose(i, 9)} end" for i in range(12))
    assert (found[50].text, found[51].text, found[52].text) == ("", "a < b", "T\nyes")


def test_main_text_in_marked_wrappers(spark):
    story = f"<p>{prose(700, 60)}</p><p>{prose(701, 60)}</p>"
    text = f"{prose(700, 60)}\n{prose(701, 60)}"
    pages = [
        f'<div class="elementor-widget-wrap">{story}</div><div class="widget">links</div>',
        f'<div class="content has-sidebar">{story}</div><div class="sidebar-right"><p>links</p></div>',
        f'<article class="post no-sidebar">{story}</article>',
        f'<form id="page"><div class="site-header">name</div>{story}<form><p>search</p></form></form>',
        f'<div class="widget">{story}</div><div role="banner"><p>name</p></div>',
    ]
    teaser = f"<div>{story}</div><article><p>Another story</p></article>"
    data = [(i, f"https://s{i}.example.com/", f"<body>{p}</body>") for i, p in enumerate([*pages, teaser])]
    found = rows(main_text.main_text(spark.createDataFrame(data, "page_id bigint, url string, html string")).select("page_id", "text"))
    assert [found[i].text for i in range(len(pages))] == [text] * len(pages)
    assert found[len(pages)].text == f"{text}\nAnother story"


def test_site_templates_with_copies_and_sections(spark):
    banner, side = "<div><p>Read our offers every day</p></div>", f"<div><p>{prose(800, 20)}</p></div>"
    copies = [(i, f"https://copies.example.com/{i}", f"<body>{banner}<p>{prose(i // 5, 30)}</p></body>") for i in range(50)]
    heading = "<div><h2>Summary</h2></div>"
    sections = [
        (100 + i, f"https://large.example.com/{i}", f"<body>{side + heading if i % 5 == 0 else ''}<p>{prose(1000 + i, 30)}</p></body>")
        for i in range(100)
    ]
    frame = spark.createDataFrame(copies + sections, "page_id bigint, url string, html string")
    found = rows(main_text.main_text(frame, many=20).select("page_id", "text"))
    assert all(found[i].text == prose(i // 5, 30) for i in range(50))
    assert all(found[100 + i].text == ("" if i % 5 else "Summary\n") + prose(1000 + i, 30) for i in range(100))


def test_benchmark_passages_with_spaces_and_short_items(spark):
    long, short = prose(900, 40).split(), [f"word{i}" for i in range(10)]
    spaced = "  ".join(" ".join(long[i : i + 10]) for i in range(0, 40, 10)) + "\n\n"
    data = [(0, spaced), (1, "before the\u00a0small  item after"), (2, "the item small")]
    for i in range(10):
        for j in range(i):
            data.append((10 * i + j + 100, " ".join(["x", *("other" if k in (i, j) else w for k, w in enumerate(short)), "y"])))
    documents = spark.createDataFrame(data, "doc_id int, text string")
    items = [(1, " ".join(long)), (2, " ".join(short)), (3, "The small item"), (4, " ")]
    found = decontamination.leaked_passages(documents, spark.createDataFrame(items, "item_id int, text string")).collect()
    assert {(r.doc_id, r.item_id, r.n_words) for r in found} == {(0, 1, 20), (1, 3, 3), *((k, 2, 8) for k, _ in data[3:])}


def test_near_duplicates_with_repeated_passages(spark):
    texts = []
    for seed in range(1100, 1106):
        words = [f"{w}{i}" for i, w in enumerate(prose(seed, 200).split())]
        texts += [" ".join(words + words[:40]), " ".join(words + words[:40] * 50)]
    groups = rows(near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    assert {k: r.group_id for k, r in groups.items()} == {k: k - k % 2 for k in range(len(texts))}


def test_near_duplicates_compare_few_texts_with_a_large_group(spark, monkeypatch):
    # Made-up copies of one text: some are close to it, some just miss it, some are close to a single copy.
    base = [f"{w}{i}" for i, w in enumerate(prose(1200, 150).split())]
    changed = lambda i, places: " ".join(f"new{i}x{k}" if k in places else w for k, w in enumerate(base))
    texts = [changed(i, {5 + i % 140} if i else ()) for i in range(200)]
    texts += [changed(i, {5 + i % 30 + 35 * k for k in range(4)}) for i in range(200, 260)]
    for i in range(10):
        texts.append(changed(300 + i, {10 + i, 50 + i, 90 + i}))
        texts.append(changed(300 + i, {10 + i, 30 + i, 50 + i, 90 + i, 120 + i}))
    sets = [{tuple(w[j : j + 5]) for j in range(len(w) - 4)} for w in map(str.split, texts)]
    expected = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if expected[a] != expected[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, kept = max(expected[a], expected[b]), min(expected[a], expected[b])
                expected = [kept if group == old else group for group in expected]
    compared, verified = [], near_duplicates.verified
    monkeypatch.setattr(near_duplicates, "verified", lambda pairs, *more: compared.append(pairs.count()) or verified(pairs, *more))
    groups = rows(near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    assert [groups[i].group_id for i in range(len(texts))] == expected
    assert sum(compared) < 6 * len(texts)


def test_chats_with_very_long_texts(spark):
    long = F.repeat(F.lit("a"), 20_000_001)
    said = lambda start, end: F.concat(F.lit(start), long, F.lit(end))
    records = spark.range(2).select(
        F.col("id").alias("conv_id"),
        F.when(F.col("id") == 0, said('{"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "', '"}]}'))
        .otherwise(said('{"prompt": "hi", "response": "', '"}')).alias("record"),
    )
    sizes = F.transform("turns", lambda t: F.concat_ws(":", t["role"], F.length(t["text"])))
    found = rows(chat.canonical_turns(records).select("conv_id", "layout", sizes.alias("turns")))
    assert [found[i].layout for i in range(2)] == ["conversations", "prompt"]
    assert all(found[i].turns == ["user:2", "assistant:20000001"] for i in range(2))


def test_long_white_space_is_encoded_whole():
    import pyarrow as pa
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    encoder = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["a  b", "   \n\n\n word", "x   ", "\t\t\t9", "a" + " " * 5000 + "\n\tb", "  \n <|endoftext|>", " " * 300]
    for long_space in (1, 3, 10_000):
        ids, bounds = packing.Encoder(folder, long_space=long_space).encode(pa.array(texts))
        for text, a, b in zip(texts, bounds, bounds[1:]):
            assert ids[a:b].tolist() == encoder.encode(text, add_special_tokens=False).ids
    ids, bounds = packing.Encoder(folder).encode(pa.array(["one" + " " * 1_200_000 + "two"]))
    assert packing.Encoder(folder).encoding.decode(ids.tolist()) == "one" + " " * 1_200_000 + "two"


def test_roles_come_back_under_their_names(spark):
    roles = ["human", "gpt", "bot", "user", "assistant", "system", ""]
    turns = [(chat_id, turn, role, "made up") for chat_id in range(12) for turn, role in enumerate(roles[chat_id % 3 :])]
    records = chat.json_records(spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string"), chat.LAYOUTS)
    made = chat.formatted_chats(chat.canonical_turns(records))
    back = rows(made.select("conv_id", chat.read_back(F.col("formatted"))["role"].alias("roles")))
    assert {i: back[i].roles for i in range(12)} == {i: roles[i % 3 :] for i in range(12)}
