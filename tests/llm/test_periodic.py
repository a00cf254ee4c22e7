"""Periodic runs against brute force, on made-up texts."""

import random

from daywatch.llm.periodic import periodic_runs


def every_run(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(12, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up(seed):
    chance = random.Random(seed)
    words = chance.choices(chance.choice(["ab", "abcdefgh", "é漢", [str(i) for i in range(50)]]), k=chance.randint(1, 60))
    at, period = chance.randrange(len(words)), chance.randint(1, 15)
    return " ".join(words[:at] + (words[at : at + period] * 9)[: chance.randint(0, 60)] + words[at:])


def test_runs_equal_brute_force(spark):
    texts = {i: made_up(i) for i in range(400)} | {400: None, 401: "", 402: " \n", 403: "one\t" * 3000, 404: made_up(1), 405: " ".join([*map(str, range(5000))] * 3)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    for row in docs.select("doc_id", periodic_runs("text").alias("found")).collect():
        words = (texts[row.doc_id] or "").split()
        runs = every_run(words) if len(words) < 10_000 else [(0, 15_000, 5_000)]
        assert [tuple(x) for x in row.found.runs] == runs, texts[row.doc_id]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert (row.found.n_words, bytes(row.found.kept).decode()) == (len(words), " ".join(w for i, w in enumerate(words) if i not in gone))


def test_an_empty_table_has_no_runs(spark):
    assert spark.createDataFrame([], "text string").select(periodic_runs("text")).count() == 0
