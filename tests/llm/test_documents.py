"""Operators on documents against brute force, on made-up rows with the odd cases: nulls, empty and repeated texts, extra columns."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from daywatch.llm import bpe, decontaminate, domain_score, language, lines, near_duplicates, passages, quality, queries
from daywatch.llm.links import connected_groups

WORDS = [a + b for a in "bcdfghklmnprst" for b in ("a", "e", "io", "un", "ash")]


def prose(seed, size, words=WORDS):
    return " ".join(random.Random(seed).choices(words, k=size))


@pytest.fixture(scope="module")
def texts():
    long = prose(1, 300)
    changed = long.split()
    changed[150] = "other"
    shared = prose(2, 70)
    return {
        1: long,
        2: long,
        3: " ".join(changed),
        4: prose(3, 40) + " " + shared,
        5: shared + "\n" + prose(4, 30),
        6: None,
        7: "",
        8: "",
        9: "one",
        10: "word " * 400,
        11: "word " * 300,
        12: "é漢字 \x0b\tß" * 30,
        13: prose(5, 3000),
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "kept") for i, t in texts.items()], "doc_id long, text string, _id string")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_near_duplicates_equal_brute_force(docs, texts):
    def bag(text):
        words = text.split()
        return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()

    want = {i: i for i in texts}
    for i in texts:
        for j in range(1, i):
            a, b = texts[i], texts[j]
            if a is None or b is None:
                continue
            larger = (bag(a) | bag(b)).total()
            if a == b or larger and (bag(a) & bag(b)).total() >= 0.8 * larger:
                want = {k: min(want[i], want[j]) if v in (want[i], want[j]) else v for k, v in want.items()}
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()} == want
    assert {r.doc_id for r in near_duplicates.one_of_each_class(docs).collect()} == set(want.values())


def test_a_shared_header_does_not_fill_one_task(spark, monkeypatch):
    header, most, build = prose(20, 40), 4000, passages.deep_nodes

    def bounded(words, depth):
        assert len(words) <= 2 * most
        return build(words, depth)

    monkeypatch.setattr(passages, "TASK_WORDS", most)
    monkeypatch.setattr(passages, "deep_nodes", bounded)
    tail = prose(21, 30)
    rows = [(i, f"{header} {tail if i in (7, 90) else prose(1000 + i, 30)} {prose(2000 + i, 20)}") for i in range(400)]
    cut = passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.n_removed for r in cut.where("n_removed > 0").collect()} == {90: 70}


def test_passages_equal_brute_force(docs, texts):
    words = {i: re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode()) for i, t in texts.items()}
    first, want = {}, {}
    for i, w in words.items():
        stays = [True] * len(w)
        for k in range(len(w) - 49):
            if first.setdefault(tuple(w[k : k + 50]), i) < i:
                stays[k : k + 50] = [False] * 50
        want[i] = (len(w), stays.count(False), b" ".join(x for x, y in zip(w, stays, strict=True) if y))
    got = {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept)) for r in passages.drop_repeated_passages(docs).collect()}
    assert got == want


def test_repeated_lines_go(spark):
    line = "the quick brown fox jumps over the lazy dog while seventy old men are watching from a distance and drinking their tea in peace on a fine day"
    rows = [(1, f"{line}\nshort"), (2, f"{line.upper()}!\nsomething quite different stands here"), (3, line.replace("fine", "fin") + "\nshort"), (4, None), (5, "")]
    cut = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.text, r.lines, r.removed_lines) for r in cut.collect()} == {
        1: (rows[0][1], 2, 0),
        2: ("something quite different stands here", 2, 1),
        3: ("", 2, 2),
        4: (None, 0, 0),
        5: ("", 1, 0),
    }


def test_short_lines_and_those_without_blanks_go_if_repeated(spark):
    rows = [(1, "All rights reserved.\n\n---\n漢字仮名交じり文"), (2, "all rights reserved\n\n---\nAll rights"), (3, "漢字仮名交じり文\nnew")]
    cut = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in cut.collect()} == {1: rows[0][1], 2: "\n---\nAll rights", 3: "new"}


def test_slightly_changed_lines_go(spark):
    """Nearly all pairs that brute force finds at the threshold; the lines are made up, with changed words and letters."""
    chance, rows = random.Random(11), []
    for i in range(300):
        words = prose(100 + i, chance.randint(12, 60)).split()
        rows.append((i, " ".join(words)))
        if i % 2:
            words[chance.randrange(len(words))] = "new"
            changed = " ".join(words)
        else:
            letters = list(rows[-1][1])
            for k in chance.sample(range(len(letters)), len(letters) // 25):
                letters[k] = "x"
            changed = "".join(letters)
        rows.append((1000 + i, changed))
    near = {1000 + i for i in range(300) if lines.edit_distance(rows[2 * i][1], rows[2 * i + 1][1]) <= 0.1 * max(len(rows[2 * i][1]), len(rows[2 * i + 1][1]))}
    cut = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    gone = {r.doc_id for r in cut.where("removed_lines = 1").collect()}
    assert len(near) > 280 and gone <= near and len(gone) >= 0.97 * len(near)


def test_lines_are_compared_with_all_near_ones_of_a_bucket(spark):
    """The nearest line by SimHash is another text, and the next one is the same but for a letter."""
    line = "the quick brown fox jumps over the lazy dog while old men are watching from a distance"
    texts = spark.createDataFrame([(1, line), (2, line[::-1]), (3, line.replace("fox", "fix"))], "doc long, text string")
    keys = ", ".join(f"key{n} int" for n in range(lines.KEYS))
    described = texts.mapInArrow(lines._described, f"doc long, line int, id long, bits long, {keys}")
    described = described.withColumns({"bits": F.expr("shiftleft(1L, int(doc)) - 2")} | {f"key{n}": F.lit(n) for n in range(lines.KEYS)})
    ids = {r.doc: r.id for r in described.collect()}
    assert [{r.a, r.b} for r in lines.near_lines(described, texts, 0.9).collect()] == [{ids[1], ids[3]}]


def test_near_lines_of_a_large_bucket_are_linked(spark):
    """All SimHashes are near each other, but only two of the texts are."""
    rows = [(n, prose(n, 12)) for n in range(100)]
    rows[60] = (60, rows[40][1][:-1] + "x")
    texts = spark.createDataFrame(rows, "doc long, text string")
    keys = ", ".join(f"key{n} int" for n in range(lines.KEYS))
    described = texts.mapInArrow(lines._described, f"doc long, line int, id long, bits long, {keys}")
    described = described.withColumns({"bits": F.col("doc")} | {f"key{n}": F.lit(n) for n in range(lines.KEYS)})
    ids = {r.doc: r.id for r in described.collect()}
    assert [{r.a, r.b} for r in lines.near_lines(described, texts, 0.9).collect()] == [{ids[40], ids[60]}]


def test_edits_of_many_pairs_are_told_like_those_of_one():
    pick = random.Random(5)
    texts = ["".join(pick.choices("ab\u00f1\U0001f600", k=pick.randrange(1, 40))) for _ in range(400)]
    texts += [x[:5] + "b" + x[7:] or "a" for x in texts]
    pairs = np.array([(x, (x + 400) % 800) for x in range(800)] + [(x, x + 1) for x in range(700)]).T
    sizes = np.array([len(x) for x in texts])
    letters = np.r_[np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32), 0, 0].astype(np.int64)
    three = letters[:-2] | letters[1:-1] << 21 | letters[2:] << 42
    edits = np.array([pick.randrange(12) for _ in pairs[0]])
    got = lines.within_edits(np.r_[three, 0], (np.cumsum(sizes) - sizes)[pairs], sizes[pairs], edits)
    assert got.tolist() == [lines.edit_distance(texts[x], texts[y]) <= n for x, y, n in zip(*pairs, edits, strict=True)]


def test_edit_distance_equals_table():
    def table(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    chance = random.Random(3)
    for _ in range(2000):
        a, b = ("".join(chance.choices("abc", k=chance.randint(0, 10))) for _ in range(2))
        assert lines.edit_distance(a, b) == table(a, b)


def test_benchmark_items_are_found_in_place(spark):
    item = prose(7, 30).split()
    altered = [w if i % 7 else "replaced" for i, w in enumerate(item)]
    rows = [(1, f"{prose(8, 50)} {' '.join(item).upper()}! {prose(9, 9)}"), (2, " ".join(altered)), (3, prose(10, 400)), (4, None), (5, ""), (6, " ".join(item[:12]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.matched_words) for r in decontaminate.find_passages(docs, items).collect()) == [(1, 1, 30), (2, 1, 25)]
    assert sorted(r.doc_id for r in decontaminate.without_passages(docs, items).collect()) == [3, 4, 5, 6]


def test_short_benchmark_items_with_a_replaced_word_are_found(spark):
    """Made-up items of five to seven words, each with every one of its words replaced in turn."""
    items = {n: prose(50 + n, n).split() for n in (5, 6, 7)}
    rows = [(10 * n + k, " ".join(["before", *item[:k], "other", *item[k + 1 :], "after"])) for n, item in items.items() for k in range(n)]
    docs = spark.createDataFrame([*rows, (1, prose(60, 200))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_passages(docs, benchmark).collect()} == {(i, i // 10) for i, _ in rows}


def test_tokens_equal_those_of_tiktoken(docs, texts):
    tiktoken = pytest.importorskip("tiktoken")
    peer = tiktoken.Encoding("peer", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(bpe.rank_file()), special_tokens={})
    coded = docs.select("doc_id", bpe.encode("text").alias("tokens")).select("*", bpe.decode("tokens").alias("back"))
    for row in coded.collect():
        assert list(memoryview(bytes(row.tokens)).cast("I")) == peer.encode_ordinary(texts[row.doc_id] or "")
        assert row.back == (texts[row.doc_id] or "")


def test_transducer_equals_merging():
    tiktoken = pytest.importorskip("tiktoken")
    ranks = bpe.read_ranks(bpe.rank_file())
    peer = tiktoken.Encoding("peer", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    machine, chance = bpe.Transducer(ranks), random.Random(4)
    for _ in range(5000):
        piece = "".join(chance.choices("aaetino rshl=-é", k=chance.randint(1, 16)))
        assert list(memoryview(machine.encode(piece.encode())).cast("I")) == peer.encode_ordinary(piece)


def test_small_tables_give_the_same_tokens(monkeypatch):
    ranks, chance = bpe.read_ranks(bpe.rank_file()), random.Random(5)
    pieces = ["".join(chance.choices("aetino rshl", k=40)).encode() for _ in range(50)]
    whole = [bpe.Transducer(ranks).encode(piece) for piece in pieces]
    monkeypatch.setattr(bpe, "MAX_PAIRS", 3)
    small = bpe.Transducer(ranks)
    assert [small.encode(piece) for piece in pieces] == whole
    assert sum(map(len, small.states.values())) <= 3 + 1


def test_token_digests_encode_each_text_once(spark, sf001, capsys):
    queries.document_tokens(spark, sf001).explain()
    plan = capsys.readouterr().out
    assert plan.count("packed(text") == plan.count("ArrowEvalPython") == 1


def test_kept_tokens_stand_beside_their_text(docs):
    coded = docs.select(bpe.encode("text").alias("tokens"), bpe.decode(bpe.encode("text"), keep=True).alias("both"), F.coalesce("text", F.lit("")).alias("text"))
    assert coded.where("both.tokens <=> tokens and both.text <=> text").count() == docs.count() > 0


def test_unknown_ids_are_refused():
    with pytest.raises((IndexError, ValueError)):
        bpe.decode_tokens((1 << 20).to_bytes(4, "little"), bpe._vocabulary(bpe.rank_file()))


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    found = language.identify_languages(docs.where("doc_id % 4 = 0").withColumn("score", docs.n_chars), language.fit_languages(docs.where("doc_id % 4 != 0")))
    rows = found.where("text rlike '[a-z]'").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.95 * len(rows)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language.identify_languages(odd, language.fit_languages(docs)).collect()} == {("und", 0.0)}


def test_quality_of_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(os.path.join(sf001, f"{name}.parquet")) for name in ("documents", "labels"))
    model = quality.fit_rules(docs, labels.where("doc_id % 4 != 0"))
    rows = quality.score_rules(docs, model).join(labels, "doc_id").where("doc_id % 4 = 0 and quality is not null").collect()
    assert sum((r.score >= 0.3) == r.quality for r in rows) > 0.9 * len(rows)
    alike = quality.fit_rules(docs, labels.where("quality = 1"))
    assert quality.score_rules(docs, alike).where("score < 0.99").count() == 0


def test_domain_score_prefers_the_target(spark):
    near, far = WORDS[:30], WORDS[30:]
    rows = [(i, prose(i, 200, near if i % 2 else far), bool(i % 2) and i < 20) for i in range(40)] + [(40, None, None), (41, "", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, in_target boolean")
    scored = {r.doc_id: r.score for r in domain_score.score_domain(docs, domain_score.fit_domain(docs, docs.where("in_target"))).collect()}
    assert min(scored[i] for i in range(1, 40, 2)) > 0 > max(scored[i] for i in range(0, 40, 2))
    assert scored[40] == scored[41] == 0


def test_domain_score_tells_words_of_the_same_letters_apart(spark):
    """Made-up texts whose words differ only in digits or in characters of a script without blanks."""
    near, far = (["a1", "b2", "漢字"], ["a3", "b4", "仮名"])
    rows = [(i, " ".join(random.Random(i).choices(near if i % 2 else far, k=100)), bool(i % 2) and i < 10) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, in_target boolean")
    model = domain_score.fit_domain(docs, docs.where("in_target"))
    scored = {r.doc_id: r.score for r in domain_score.score_domain(docs, model).collect()}
    assert min(scored[i] for i in range(1, 20, 2)) > 0 > max(scored[i] for i in range(0, 20, 2))
    # Each character of the last words is one.
    assert len(model.words) == 8


def test_domain_losses_equal_a_plain_model(spark, monkeypatch):
    """Losses from counts in dictionaries, of texts with frequent, rare and unique words and a copy."""
    chance = random.Random(31)
    odd = ["".join(chance.choices("abcdefgh", k=chance.randint(1, 9))) for _ in range(3000)]
    texts = {i: " ".join(chance.choices(WORDS, k=1500) + chance.choices(odd, k=60)) for i in range(60)}
    texts |= {60: texts[7], 61: None, 62: " .", 63: "one", 64: "Ba, BA! ba"}
    inside = {i: i % 3 == 0 for i in texts}
    docs = spark.createDataFrame([(i, t, "kept") for i, t in texts.items()], "doc_id long, text string, _id string")
    target = spark.createDataFrame([(i,) for i in texts if inside[i]], "doc_id long")
    monkeypatch.setattr(domain_score, "FREQUENT", 1 << 12)
    model = domain_score.fit_domain(docs.repartition(3), target.union(target), prior=20.0)
    got = {r.doc_id: r for r in domain_score.score_domain(docs, model).collect()}

    words = {i: re.findall("[a-z]+", (t or "").lower()) for i, t in texts.items()}
    times = Counter(w for ws in words.values() for w in ws)
    least = sum(times.values()) / 65536
    assert least > 1 and model.rare.count() > 0 and len(model.pairs) > 0
    spelled = {w: [w] if n > least else [(w[k : k + 2],) for k in range(0, len(w), 2)] for w, n in times.items()}
    rings = {i: [None, *(x for w in ws for x in spelled[w])] if ws else [] for i, ws in words.items()}
    pairs = {i: Counter(zip(ring, ring[1:] + ring[:1], strict=True)) for i, ring in rings.items()}
    every, target = sum(pairs.values(), Counter()), sum((n for i, n in pairs.items() if inside[i]), Counter())
    scale = target.total() / every.total()
    for side, counts, share, own in (("target_loss", target, 1, inside), ("background_loss", every, scale, dict.fromkeys(texts, True))):
        single, symbols = Counter(), {b for _, b in every}
        for (_, b), n in counts.items():
            single[b] += n * share
        for i, told in pairs.items():
            before, bits = Counter(rings[i]), 0
            for (a, b), n in told.items():
                p = (single[b] + 1) / (single.total() + len(symbols))
                seen, whole = counts[a, b] * share, single[a]
                if own[i]:
                    seen, whole = seen - n * share, whole - before[a] * share
                bits -= n * math.log2((seen + 20 * p) / (whole + 20))
            assert got[i][side] == pytest.approx(bits / max(told.total(), 1), abs=1e-9), (i, side)
    assert all(r._id == "kept" and r.score == r.background_loss - r.target_loss for r in got.values())


def test_empty_tables_give_empty_results(spark, nothing):
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (
        near_duplicates.near_duplicate_classes(nothing),
        passages.drop_repeated_passages(nothing),
        lines.drop_repeated_lines(nothing),
        decontaminate.find_passages(nothing, items),
        nothing.select(bpe.encode("text")),
        quality.score_rules(nothing, quality.fit_rules(nothing, labels)),
        domain_score.score_domain(nothing, domain_score.fit_domain(nothing, nothing)),
        language.identify_languages(nothing, language.fit_languages(nothing.selectExpr("doc_id", "text", "text as lang"))),
    ):
        assert result.count() == 0


def test_connected_groups(spark):
    chain = [(i, i + 1) for i in range(20)] + [(30, 40), (40, 30), (50, 30), (7, 7)]
    groups = connected_groups(spark.createDataFrame(chain, "a long, b long"))
    assert {r.node: r.group for r in groups.collect()} == {i: 0 for i in range(21)} | {30: 30, 40: 30, 50: 30}
