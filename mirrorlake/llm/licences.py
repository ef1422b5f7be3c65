"""Licence scans: exact phrases, and an exact set-similarity join of text blocks with notice templates.

A block is a run of consecutive words, half as long again as the template, wherever lines end.  A
template is found in it when the block holds at least ``CONTAINMENT`` of the template's distinct words, and
none of the words that tell a more specific licence from it.  Words are ordered by how often the whole
corpus has them, rarest first.
A block can only reach the threshold if it holds one of the template's first words in that order
(prefix filter), has enough words of templates at all (length filter), and enough of them from the
first shared word on (positional filter).  What passes is counted exactly, so no block is missed.

Phrases may run over line ends.  Null and empty texts have no words, no labels and score 0.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlake.llm.text import Words, map_arrow, pieces, words_of
from mirrorlake.tables import read_table

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases whose places are counted, with the label each gives.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Sentences by which common licences are granted, or names of them, with their labels.
TEMPLATES = [
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("gpl", "this work is licensed under the gnu general public license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "licensed under the gnu lesser general public license"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-nd", "licensed under cc by nd 4 0"),
    ("cc-by-nc-sa", "licensed under cc by nc sa 4 0"),
    ("cc-by-nc-nd", "licensed under cc by nc nd 4 0"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc-by-sa", "creative commons attribution sharealike"),
    ("cc-by-nd", "creative commons attribution noderivatives"),
    ("cc-by-nc-sa", "creative commons attribution noncommercial sharealike"),
    ("cc-by-nc-nd", "creative commons attribution noncommercial noderivatives"),
    ("cc0", "dedicated to the public domain under cc0 1 0 universal"),
]
#: Words that make one licence of a family out of another: a template without them is not found where they stand.
SPECIFIC = "nc nd sa noncommercial noderivatives sharealike lesser affero".split()
CONTAINMENT = 0.9
#: Words of a block for each word of the template, so that a few others may stand between.
BLOCK_WORDS = 1.5
#: Blocks that are compared at once.
BLOCKS_AT_ONCE = 100_000


def _words(texts: pa.Array) -> Words:
    return words_of(pc.ascii_lower(pc.fill_null(texts, "")), SEPARATORS)


def word_order(docs: DataFrame, templates: list[tuple[str, str]]) -> list[str]:
    """The templates' words, those rarest in all texts first."""
    wanted = sorted({word for _, text in templates for word in text.split()} | set(SPECIFIC))

    def run(batches):
        for piece in pieces(batches):
            words = _words(piece.column("text"))
            counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            at = pc.index_in(pa.array(wanted), words.vocabulary)
            there = at.is_valid()
            yield pa.record_batch({"word": pa.array(wanted).filter(there), "n": pa.array(counts[at.drop_null().to_numpy()], pa.int64())})

    found = map_arrow(docs, ["text"], run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = {r["word"]: r["n"] for r in found}
    return sorted(wanted, key=lambda word: (counts.get(word, 0), word))


def containing_blocks(block: np.ndarray, rank: np.ndarray, template: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Blocks that hold ``threshold`` of a template's words, and the share each holds.

    (``block``, ``rank``) are the distinct template words of all blocks, sorted; ranks as in ``word_order``.
    """
    needed = math.ceil(threshold * len(template) - 1e-9)
    starts = np.searchsorted(block, block)
    size = np.searchsorted(block, block, side="right") - starts
    rest = size - (np.arange(len(block)) - starts)
    candidates = [block[(rank == word) & (size >= needed) & (np.minimum(len(template) - i, rest) >= needed)]
                  for i, word in enumerate(template[:len(template) - needed + 1])]
    blocks = np.unique(np.concatenate(candidates))
    mine = np.isin(block, blocks) & np.isin(rank, template)
    shared = np.bincount(np.searchsorted(blocks, block[mine]), minlength=len(blocks))
    return blocks[shared >= needed], shared[shared >= needed] / len(template)


def containing_texts(words: Words, at: np.ndarray, rank: np.ndarray, template: np.ndarray, length: int,
                     threshold: float, against: np.ndarray = np.zeros(0, "int64")) -> tuple[np.ndarray, np.ndarray]:
    """Texts with a run of ``length`` words that holds ``threshold`` of a template's words, and the share each run holds.

    ``at`` are the places of all templates' words, ``rank`` which words these are.  Runs begin at a word of
    the template; those without any of its first words, with too few of its words, or with one of those
    that speak ``against`` it, are left out at once.
    """
    speaking = at[np.isin(rank, against)]
    needed = math.ceil(threshold * len(template) - 1e-9)
    mine = np.isin(rank, template)
    at, rank = at[mine], rank[mine]
    text = np.searchsorted(words.starts, at, side="right") - 1
    begin, end = np.arange(len(at)), np.searchsorted(at, np.minimum(at + length, words.starts[text + 1]))
    rare = np.concatenate([[0], np.cumsum(np.isin(rank, template[:len(template) - needed + 1]))])
    clear = np.searchsorted(speaking, at) == np.searchsorted(speaking, np.minimum(at + length, words.starts[text + 1]))
    runs = np.flatnonzero((end - begin >= needed) & (rare[end] > rare[begin]) & clear)
    texts, shares = [np.zeros(0, "int64")], [np.zeros(0)]
    for k in range(0, len(runs), BLOCKS_AT_ONCE):
        some = runs[k:k + BLOCKS_AT_ONCE]
        size = end[some] - some
        block = np.repeat(np.arange(len(some)), size)
        inside = np.arange(len(block)) - np.repeat(np.cumsum(size) - size, size) + some[block]
        cells = np.unique(block << 16 | rank[inside])
        blocks, share = containing_blocks(cells >> 16, cells & 0xFFFF, template, threshold)
        texts.append(text[some[blocks]])
        shares.append(share)
    return np.concatenate(texts), np.concatenate(shares)


def scan(docs: DataFrame, templates: list[tuple[str, str]] | None = None, threshold: float = CONTAINMENT) -> DataFrame:
    """Phrase places and licence labels of every text; ``score`` is the largest share of a template found."""
    templates = templates or TEMPLATES
    order = word_order(docs, templates)
    place = {word: k for k, word in enumerate(order)}
    ranked = [(label, np.array(sorted({place[word] for word in text.split()})), math.ceil(BLOCK_WORDS * len(text.split())),
               np.array([place[word] for word in SPECIFIC if word not in text.split()])) for label, text in templates]

    def run(batches):
        for piece in pieces(batches):
            words = _words(piece.column("text"))
            size, owner = piece.num_rows, words.owners
            base, labels = [set() for _ in range(size)], [set() for _ in range(size)]
            score, places, at = np.zeros(size), [], np.arange(len(words.codes))
            for phrase, label in PHRASES.items():
                codes = pc.index_in(pa.array(phrase.split()), words.vocabulary)
                if codes.null_count:
                    continue
                hit = at[:max(0, len(at) - len(codes) + 1)]
                for k, code in enumerate(codes.to_numpy()):
                    hit = hit[words.codes[hit + k] == code]
                hit = hit[owner[hit] == owner[hit + len(codes) - 1]]
                places.append(hit)
                for i in np.unique(owner[hit]):
                    base[i].add(label)
                    score[i] = 1.0
            hits = np.sort(np.concatenate([*places, np.zeros(0, "int64")])).astype("int64")
            n_base = np.bincount(owner[hits], minlength=size)
            ends = np.cumsum(n_base)
            found, none = hits - words.starts[:-1][owner[hits]], n_base == 0
            first = np.append(found, 0)[np.where(none, 0, ends - n_base)]
            last = np.append(found, 0)[np.where(none, 0, ends - 1)]
            ranks = pc.fill_null(pc.index_in(words.vocabulary, pa.array(order)), -1).to_numpy()[words.codes]
            placed = np.flatnonzero(ranks >= 0)
            for label, template, length, against in ranked:
                texts, shares = containing_texts(words, placed, ranks[placed].astype("int64"), template, length, threshold, against)
                np.maximum.at(score, texts, shares)
                for i in np.unique(texts):
                    labels[i].add(label)
            yield pa.record_batch({
                "doc_id": piece.column("doc_id"), "n_words": words.counts, "n_base": pa.array(n_base, pa.int64()),
                "first_word": pa.array(first, pa.int64(), mask=none), "last_word": pa.array(last, pa.int64(), mask=none),
                "base_labels": [",".join(sorted(b)) for b in base],
                "labels": [",".join(sorted(b | m)) for b, m in zip(base, labels)], "score": score})

    return map_arrow(docs, ["doc_id", "text"], run, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                     "base_labels string, labels string, score double")


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan(read_table(spark, folder, "documents"))
