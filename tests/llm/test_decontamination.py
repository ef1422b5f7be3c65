import random
import re
import time

from mirrorlake.llm import decontamination


def plain_leaks(docs, items):
    """Every item at every place of every document, word by word."""
    split = lambda text: [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    found = set()
    for item_id, text in items:
        item = split(text)
        n = len(item)
        for doc_id, doc in docs:
            doc = split(doc)
            for shift in range(-n + 1, len(doc)) if n >= 5 else ():
                pairs = [(doc[shift + i], item[i]) for i in range(max(0, -shift), min(n, len(doc) - shift))]
                equal = [a == b for a, b in pairs]
                if n < 11:
                    seeded = len(equal) == n and all(equal)
                else:
                    seeded = any(all(equal[k + i] for i, bit in enumerate(mask) if bit == "1")
                                 for mask in decontamination.MASKS for k in range(len(equal) - 10))
                if seeded:
                    now = best = 0
                    for same in equal:
                        now = max(0, now + (1 if same else -2 if n > 20 else -1))
                        best = max(best, now)
                    if best >= min(10, -(-n // 2)):
                        found.add((doc_id, item_id))
    return found


def leaked(spark, docs, items):
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in decontamination.leaks(*frames).collect()}


def test_leaks_equal_those_of_all_alignments(spark):
    rng = random.Random(8)
    text = lambda n: [f"w{rng.randrange(400)}" for _ in range(n)]
    items = [text(n) for n in (1, 4, 5, 8, 10, 11, 15, 15, 20, 25, 60)]
    docs = []
    for item in items * 6:
        copy = [w if rng.random() > 0.12 else "other" for w in item] if rng.random() < 0.6 else item
        start = rng.randrange(len(copy) // 3 + 1)
        docs.append(text(rng.choice([0, 3, 250, 600])) + copy[start:] + text(rng.choice([0, 40])))
    docs = [(i, " ".join(d)) for i, d in enumerate(docs)] + [(900, None), (901, ""), (902, " ".join(items[3]).upper())]
    items = [(i, ", ".join(item)) for i, item in enumerate(items)] + [(50, None), (51, "")]
    found = leaked(spark, docs, items)
    assert found == plain_leaks(docs, items) and (902, 3) in found


def test_repetitive_texts_take_little_time(spark):
    began = time.time()
    assert leaked(spark, [(1, "so " * 16_000)], [(1, "so " * 20), (2, "so " * 8)]) == {(1, 1), (1, 2)}
    assert time.time() - began < 30
