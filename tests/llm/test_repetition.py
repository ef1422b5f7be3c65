import random
import re

import numpy as np

from mirrorlake.llm import repetition


def plain_runs(words):
    """Every run, by comparing all words at every distance."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i - start + period
                if length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def found_runs(texts):
    codes = np.array([w for t in texts for w in t], "int64")
    starts = np.cumsum([0] + [len(t) for t in texts])
    runs = [[] for _ in texts]
    for s, n, p in repetition.find_runs(codes, starts).tolist():
        i = int(np.searchsorted(starts, s, side="right") - 1)
        runs[i].append((s - starts[i], n, p))
    return runs


def test_runs_equal_those_of_all_comparisons():
    rng = random.Random(4)
    texts = [[], [1], [1] * 23, [1] * 24, [1] * 1000, [1, 2] * 12, [1, 2] * 11]
    for _ in range(700):
        words = [rng.randrange(rng.choice([2, 3, 50])) for _ in range(rng.randrange(400))]
        for _ in range(rng.randrange(4)):
            at, period = rng.randrange(len(words) + 1), rng.randrange(1, 60)
            unit = [rng.randrange(rng.choice([2, 50])) for _ in range(period)]
            words[at:at] = (unit * 9)[:rng.randrange(2 * period, 6 * period + 1)]
        texts.append(words)
    fibonacci = [[1], [1, 2]]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts.append(fibonacci[-1])
    texts.append([bin(i).count("1") % 2 for i in range(1024)])  # holds no cube
    for words, runs in zip(texts, found_runs(texts)):
        assert runs == plain_runs(words), words


def test_collapse_keeps_the_first_period_of_each_run(spark, odd_docs, no_docs):
    rows = {r.doc_id: r for r in repetition.collapse(odd_docs).collect()}
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    assert len(rows) == len(texts)
    for i, text in texts.items():
        if text == "word " * 30_000:
            assert [tuple(r) for r in rows[i].runs] == [(0, 30_000, 1)] and rows[i].collapsed == "word"
        else:
            assert not rows[i].runs and rows[i].collapsed == " ".join(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert repetition.collapse(no_docs).count() == 0
    assert repetition.collapse(odd_docs.union(odd_docs)).count() == 2 * len(texts)


def test_long_repetitive_texts_take_little_time():
    assert found_runs([[1, 2, 3] * 100_000]) == [[(0, 300_000, 3)]]
