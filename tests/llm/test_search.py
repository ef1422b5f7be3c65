import math
import random
import re
from collections import Counter

from mirrorlake.llm import search


def plain_ranking(docs, items, best=20):
    """Every document scored for every item, term by term."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
    counted = [(doc, Counter(terms(text))) for doc, text in docs]
    counted = [(doc, c, sum(c.values())) for doc, c in counted if c]
    total, holding = sum(n for _, _, n in counted), Counter(t for _, c, _ in counted for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc, c, n in counted:
            m = 75 + 25 * n * len(counted) // total
            score = sum(math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if t in c)
            if score > 0:
                scores.append((-score, doc is not None, doc))
        found += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:best], 1)]
    return sorted(found, key=str)


def ranking(spark, docs, items, **options):
    docs = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    return sorted(map(tuple, search.search(docs, spark.createDataFrame(items, "item_id long, text string"), **options).collect()), key=str)


def test_ranking_equals_that_of_all_scores(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    text = lambda n: " ".join(words[min(299, int(rng.expovariate(0.03)))] for _ in range(n))
    docs = [(i, text(rng.randrange(80))) for i in range(900)] + [(i, "W1 w2, w3") for i in range(900, 960)] + [(None, "w1-w2"), (5, None)]
    items = [(i, text(rng.randrange(1, 30))) for i in range(12)] + [(3, "w1 w1 w250"), (50, None), (51, "..."), (None, "w7 absent"), (52, "absent")]
    assert ranking(spark, docs, items, block_bytes=4_000) == plain_ranking(docs, items)
    assert ranking(spark, docs, items, best=3, block_bytes=4_000) == plain_ranking(docs, items, 3)


def test_ranking_of_a_table(spark, smallest_dir):
    docs, items = (list(map(tuple, spark.read.parquet(f"{smallest_dir}/{name}.parquet").select(key, "text").collect()))
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, search.benchmark_neighbours(spark, smallest_dir).collect()), key=str) == plain_ranking(docs, items)


def test_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "The FOX"), (2, None)], "item_id long, text string")
    found = search.search(odd_docs, items)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert [r.doc_id for r in found.orderBy("rank").collect()] == [4, 5, 6, 7]
    assert [r.doc_id for r in search.search(odd_docs.union(odd_docs), items).orderBy("rank").collect()] == [4, 4, 5, 5, 6, 6, 7, 7]
    assert search.search(no_docs, items).count() == 0
    assert search.search(odd_docs, items.where("item_id = 2")).count() == 0
