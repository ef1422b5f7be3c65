from itertools import product

import numpy as np

from mirrorlake.llm import language_model as lm


def some_model(rng, classes=5):
    share = lambda *shape: (x := rng.gamma(0.5, size=shape) + 1e-3) / x.sum(axis=-1, keepdims=True)
    return lm.Markov(share(lm.STATES), share(lm.STATES, lm.STATES), share(lm.STATES, classes).T)


def test_expected_counts_equal_those_over_all_paths():
    """Each path of hidden states, weighted by its probability."""
    rng = np.random.default_rng(1)
    model, seen = some_model(rng), np.array([1, 4, 0, 2])
    total, first, moves, emissions = 0.0, np.zeros(8), np.zeros((8, 8)), np.zeros((5, 8))
    for path in product(range(lm.STATES), repeat=len(seen)):
        p = model.start[path[0]] * np.prod([model.emit[x, s] for x, s in zip(seen, path)]) * np.prod([model.move[a, b] for a, b in zip(path, path[1:])])
        total += p
        first[path[0]] += p
        for a, b in zip(path, path[1:]):
            moves[a, b] += p
        for x, s in zip(seen, path):
            emissions[x, s] += p
    starts = np.array([0, 4])
    assert np.allclose(lm.forward(model, seen, starts), np.log(total))
    for found, wanted in zip(lm.expected_counts(model, seen, starts), (first, moves, emissions)):
        assert np.allclose(found, wanted / total, atol=1e-5)


def test_runs_count_as_whole_texts():
    rng = np.random.default_rng(2)
    model, starts = some_model(rng), np.cumsum([0, 1, 30, 7, 100, 6, 5])
    seen = rng.integers(0, 5, starts[-1])
    whole = lm.expected_counts(model, seen, starts)
    bounds, continues = lm._runs(starts, 6)
    assert continues.sum() > 15
    for found, wanted in zip(lm.expected_counts(model, seen, bounds, continues), whole):
        assert np.allclose(found, wanted, atol=1e-3)


def test_repeated_ids_keep_their_rows(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (1, "d"), (None, "a"), (None, None)], "doc_id long, text string")
    counts, model = lm.train(docs)
    assert sorted((r.n_tokens, r.n_known) for r in lm.score(docs, counts, model).collect()) == [(1, 1), (2, 2), (2, 2), (4, 4), (4, 4)]
