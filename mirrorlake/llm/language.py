"""Language identification in two steps: the family first, then the language within it.

Every decision is a linear support vector machine between two classes over hashed letter trigrams:
one for each pair of families, and one for each pair of languages of a family.  The class that
wins most of its pairs is chosen.  Pairs learn side by side from a bounded sample of each language.

Texts that are null or hold no letter get ``und`` and score 0.  A language missing from
``FAMILIES`` is a family of its own.  Without training rows every text gets ``und``.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlake.llm.text import fold, map_arrow, pieces
from mirrorlake.tables import read_table

#: Families of common languages, by ISO 639-1 code.
FAMILIES = {
    "germanic": ["de", "en", "nl", "af", "sv", "da", "no", "nb", "nn", "is"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "be", "bg", "mk", "sr", "hr", "bs", "sl", "sk", "cs", "pl"],
    "baltic": ["lt", "lv"],
    "uralic": ["fi", "et", "hu"],
    "turkic": ["tr", "az", "kk", "uz"],
    "semitic": ["ar", "he", "mt"],
    "indic": ["hi", "ur", "bn", "pa", "mr", "gu", "ne"],
}
FAMILY_OF = {lang: family for family, langs in FAMILIES.items() for lang in langs}
BITS = 11
#: Bytes of text taken at once; each letter needs some fifty bytes of working memory.
PIECE = 3 << 20
#: Training texts of each language, about.
PER_LANGUAGE = 1_000
UNDETERMINED = "und"


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(owner, hashed trigram) of all words in lower case, edges marked; and whether texts have letters."""
    values = pc.utf8_lower(pc.fill_null(texts, "")).to_pylist()
    lengths = np.fromiter(map(len, values), "int64", len(values)) + 2
    chars = np.frombuffer("".join(f" {v} " for v in values).encode("utf-32-le", "surrogatepass"), "<u4")
    owner = np.repeat(np.arange(len(values)), lengths)
    distinct, codes = np.unique(chars, return_inverse=True)
    letters = np.array([chr(c).isalpha() for c in distinct])[codes] if len(distinct) else np.zeros(0, bool)
    has_letters = np.bincount(owner[letters], minlength=len(values)) > 0
    chars = np.where(letters, chars, 32).astype("uint32")
    kept = letters | np.append(False, letters[:-1]) | np.append(letters[1:], False)
    chars, owner, letters = chars[kept], owner[kept], letters[kept]
    h = (chars[:-2] * np.uint32(0x9E3779B1) + chars[1:-1]) * np.uint32(0x85EBCA6B) + chars[2:]
    h = (h ^ (h >> np.uint32(15))) * np.uint32(0xC2B2AE35)
    inside = letters[1:-1]
    return owner[1:-1][inside], (h[inside] >> np.uint32(32 - BITS)).astype("int32"), has_letters


def vectors(batches):
    """Trigram frequencies of each text, as float32 bytes, scaled to length one."""
    for piece in pieces(batches, limit=PIECE):
        owner, at, _ = trigrams(piece.column("text"))
        counts = np.bincount(owner << BITS | at, minlength=piece.num_rows << BITS).reshape(-1, 1 << BITS)
        scaled = counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
        yield pa.record_batch({"lang": piece.column("lang"), "vector": pa.array(
            [row.tobytes() for row in scaled.astype("float32")], pa.binary())})


def learn_pair(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Linear support vector machine between two classes, by averaged stochastic subgradients."""
    x = np.frombuffer(b"".join(rows["vector"]), "float32").reshape(len(rows), -1)
    y = np.where(rows["class"] == key[0], 1.0, -1.0)
    share = np.where(y > 0, (y < 0).mean(), (y > 0).mean()) * 2  # both classes weigh the same
    w, mean, bias, mean_bias = np.zeros(x.shape[1]), np.zeros(x.shape[1]), 0.0, 0.0
    rng, step, strength, rounds = np.random.default_rng(7), 0, 1e-3, 40
    for _ in range(rounds):
        for part in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 32)):
            step += 1
            rate = 1 / (strength * (step + 100))
            wrong = part[y[part] * (x[part] @ w + bias) < 1]
            pull = y[wrong] * share[wrong] / len(part)
            w = (1 - rate * strength) * w + rate * (pull @ x[wrong])
            bias += 0.01 * rate * pull.sum()
            mean += (w - mean) / step
            mean_bias += (bias - mean_bias) / step
    return pd.DataFrame({"first": [key[0]], "second": [key[1]], "weights": [mean.tolist()], "bias": [mean_bias]})


def train(known: DataFrame, per_language: int = PER_LANGUAGE) -> list[tuple[str, str, np.ndarray, float]]:
    """(class, other class, weights, bias) of every pair, from columns ``doc_id``, ``text`` and ``lang``.

    The only language of a family is paired with itself, so that the model names it.
    """
    known = known.select("doc_id", "text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    families: dict[str, list[str]] = {}
    for lang in sorted(counts):
        families.setdefault("family:" + FAMILY_OF.get(lang, lang), []).append(lang)
    pairs = [(a, b, [*families[a], *families[b]]) for a, b in combinations(sorted(families), 2)]
    pairs += [(a, b, [a, b]) for langs in families.values() for a, b in combinations(langs, 2)]
    alone = [(langs[0], langs[0], np.zeros(1 << BITS), 0.0) for langs in families.values() if len(langs) == 1]
    if not pairs:
        return alone
    family = {lang: name for name, langs in families.items() for lang in langs}
    spark = known.sparkSession
    plan = spark.createDataFrame([(a, b, lang, lang if lang in (a, b) else family[lang])
                                  for a, b, langs in pairs for lang in langs], "first string, second string, lang string, class string")
    share = spark.createDataFrame([(k, min(1.0, per_language / n)) for k, n in counts.items()], "lang string, share double")
    sample = known.join(F.broadcast(share), "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.col("share") * (1 << 20))
    found = (map_arrow(sample, ["lang", "text"], vectors, "lang string, vector binary").join(F.broadcast(plan), "lang")
             .groupBy("first", "second").applyInPandas(learn_pair, "first string, second string, weights array<double>, bias double"))
    return alone + [(r["first"], r["second"], np.array(r["weights"]), r["bias"]) for r in found.collect()]


def _choose(classes: list[str], margins: dict[tuple[str, str], np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the class that wins most pairs (then by total margin), and its least sure pair's odds."""
    wins, total, sure = (np.zeros((len(classes), size)) for _ in range(3))
    sure += 1.0
    for i, j in combinations(range(len(classes)), 2):
        m = margins[classes[i], classes[j]]
        for k, own in ((i, m), (j, -m)):
            wins[k] += own > 0
            total[k] += np.clip(own, -5, 5)
            sure[k] = np.minimum(sure[k], 1 / (1 + np.exp(-4 * np.clip(own, -50, 50))))
    best = np.argmax(wins + total / (20 * len(classes)), axis=0)
    return best, sure[best, np.arange(size)]


def classify(texts: pa.Array, pairs: list[tuple[str, str, np.ndarray, float]]) -> tuple[np.ndarray, np.ndarray]:
    """Language of each text and the confidence from 0 to 1 in its family and language."""
    size = len(texts)
    owner, at, has_letters = trigrams(texts)
    cells, counts = np.unique(owner << BITS | at, return_counts=True)
    owner, at = cells >> BITS, cells & ((1 << BITS) - 1)
    length = np.sqrt(np.maximum(np.bincount(owner, counts.astype(float) ** 2, size), 1))
    margins = {(a, b): np.bincount(owner, w[at] * counts, size) / length + bias for a, b, w, bias in pairs}
    names = {name for a, b, _, _ in pairs for name in (a, b)}
    families = {name: [] for name in sorted(names) if name.startswith("family:")}
    for lang in sorted(names - set(families)):
        families.setdefault("family:" + FAMILY_OF.get(lang, lang), []).append(lang)
    lang, score = np.full(size, UNDETERMINED, dtype=object), np.zeros(size)
    if families:
        family, score = _choose(list(families), margins, size)
        for k, (name, members) in enumerate(families.items()):
            best, sure = _choose(members, margins, size)
            lang = np.where(family == k, np.array(members, dtype=object)[best], lang)
            score = np.where(family == k, score * sure, score)
    return np.where(has_letters, lang, UNDETERMINED), np.where(has_letters, score, 0.0)


def predict(docs: DataFrame, model: list[tuple[str, str, np.ndarray, float]]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for piece in pieces(batches, limit=PIECE):
            lang, score = classify(piece.column("text"), shared.value)
            yield pa.record_batch({"doc_id": piece.column("doc_id"), "lang_pred": pa.array(lang, pa.string()), "score": score})

    return map_arrow(docs, ["doc_id", "text"], run, "doc_id long, lang_pred string, score double")


def with_known_language(docs: DataFrame, model: list[tuple[str, str, np.ndarray, float]]) -> DataFrame:
    """The rows of ``docs``, all columns, whose text has a language."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(lambda batches: (piece.filter(pa.array(classify(piece.column("text"), shared.value)[0] != UNDETERMINED))
                                            for piece in pieces(batches, limit=PIECE)), docs.schema)


def learn_from_table(docs: DataFrame) -> list[tuple[str, str, np.ndarray, float]]:
    """Model learned from the ``lang`` of documents that are not set aside for tests."""
    return train(docs.where(fold(F.col("doc_id"), 4) != 2))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language: doc_id, held_out, lang_pred and score."""
    docs = read_table(spark, folder, "documents")
    found = predict(docs, learn_from_table(docs))
    return found.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")
