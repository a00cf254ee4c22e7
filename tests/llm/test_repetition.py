"""Repetition measures against brute force, on made-up texts."""

import random
import re
from collections import Counter

from daywatch.llm.repetition import judge_repetition


def covered_words(words, size, least):
    """Words in runs of ``size`` that stand there more often; with ``least`` 1 only in those after the first."""
    seen, every = Counter(), Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = set()
    for i in range(len(words) - size + 1):
        run = tuple(words[i : i + size])
        if every[run] > 1 and seen[run] >= least:
            found |= set(range(i, i + size))
        seen[run] += 1
    return found


def told(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, repeated = set(), []
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += [line] if line in seen else []
            seen.add(line)
    runs = [sum(len(words[i]) for i in covered_words(words, size, 1)) for size in range(5, 11)]
    size, twice = sum(map(len, words)), len(covered_words(words, 3, 0))
    line_chars = sum(len(x) for line in repeated for x in re.findall(r"[^\x20\x09-\x0D]+", line))
    failed = len(words) < 50 or 100 * twice > 50 * len(words)
    kept = not failed and line_chars <= 0.3 * size and all(x <= 0.2 * size for x in runs)
    return len(words), size, sum((text or "").count(x) for x in "#*$%&|<>"), len(repeated), twice, failed, kept, runs


def made_up(seed):
    chance = random.Random(seed)
    lines = [" ".join(chance.choices(["a", "be", "sé", "漢字", "#x", "<b>"] + [f"w{i}" for i in range(chance.choice([5, 300]))], k=chance.randint(0, 25))) for _ in range(12)]
    return "\n".join(chance.choices(lines, k=chance.randint(1, 20)))


def test_measures_equal_brute_force(spark):
    texts = {i: made_up(i) for i in range(300)} | {300: None, 301: "", 302: "\n\n \n", 303: made_up(5), 304: "\nab\n" * 60, 305: "same " * 5000}
    docs = spark.createDataFrame([(i, t, "other", 7) for i, t in texts.items()], "doc_id long, text string, _told string, kept int").repartition(2)
    rows = judge_repetition(docs).collect()
    assert len(rows) == len(texts) and {r["_told"] for r in rows} == {"other"}
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed, r.kept, list(r.run_chars)) == told(texts[r.doc_id]), texts[r.doc_id]
    assert {r.kept for r in rows} == {True, False}
    assert judge_repetition(docs.limit(0)).count() == 0
