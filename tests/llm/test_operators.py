import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from mirrorlake.llm import (decontamination, encoding, extraction, fingerprints, language, language_model, lengths, licences,
                            near_duplicates, toxicity)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_toxicity_learns_a_marked_word_and_handles_odd_rows(spark, odd_docs, no_docs):
    # made-up training texts: the label follows one word
    docs = spark.createDataFrame([(i, f"text number {i} is {'nasty' if i % 4 == 0 else 'fine'} indeed") for i in range(400)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("label"))
    weights = toxicity.train(docs, labels)
    fresh = spark.createDataFrame([(1, "such a NASTY thing"), (2, "such a fine thing")], "doc_id long, text string")
    scores = {i: r["score"] for i, r in by_id(toxicity.score(fresh, weights)).items()}
    assert scores[1] > 0.5 > 0.3 > scores[2]
    found = by_id(toxicity.score(odd_docs, weights))
    assert len(found) == odd_docs.count() and found[0]["score"] == found[1]["score"] and found[4]["score"] == found[5]["score"]
    assert toxicity.without_toxic(odd_docs, weights).columns == odd_docs.columns
    untaught = toxicity.train(docs, labels.limit(0))
    assert {r["score"] for r in toxicity.score(odd_docs, untaught).collect()} == {0.0}
    assert toxicity.score(no_docs, weights).count() == 0


def test_language_within_and_between_families(spark, odd_docs, no_docs):
    samples = {"en": "the house that they have is on the hill with those trees", "de": "das Haus auf dem Hügel und die schönen Bäume dort",
               "fr": "la maison sur la colline avec les beaux arbres français", "es": "la casa en la colina con los árboles españoles y niños"}
    rows = [(i, " ".join(np.random.default_rng(i).permutation(text.split())), lang) for i, (lang, text) in enumerate(list(samples.items()) * 30)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = by_id(language.predict(spark.createDataFrame([(i, t) for i, t in enumerate(samples.values())], "doc_id long, text string"), model))
    assert [found[i]["lang_pred"] for i in range(4)] == list(samples)
    odd = by_id(language.predict(odd_docs, model))
    assert [odd[i]["lang_pred"] for i in (0, 1, 2, 11)] == ["und"] * 4 and odd[0]["score"] == 0
    assert odd[10]["lang_pred"] == "de" and all(0 <= r["score"] <= 1 for r in odd.values())
    assert language.with_known_language(odd_docs, model).count() == odd_docs.count() - 4
    assert by_id(language.predict(odd_docs, language.train(no_docs)))[4]["lang_pred"] == "und"
    one = language.train(odd_docs.where("lang = 'en'"))
    assert by_id(language.predict(odd_docs, one))[4]["lang_pred"] == "en"


def test_encoding_equals_the_public_tokenizer_and_decodes_exactly(odd_docs, no_docs):
    ranks = encoding.read_ranks(encoding.default_ranks())
    expected = tiktoken.Encoding("expected", pat_str=encoding.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    for i, r in by_id(encoding.encode(odd_docs, encoding.default_ranks())).items():
        assert r["ids"] == expected.encode_ordinary(texts[i]) and bytes(r["decoded"]) == texts[i].encode()
    assert encoding.encode(no_docs, encoding.default_ranks()).count() == 0


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<html><body></body></html>", ""), ("just text", "just text"),
    ("<body><nav><a href=x>Home</a></nav><article><h1>A  &amp; B</h1><p>First,\n one.<p>Second <b>one</b>.</article>"
     "<div class='comments'><p>I disagree, strongly, with all of this.</p></div><footer>&copy; us</footer>", "A & B\nFirst, one.\nSecond one."),
    ("<main><h2>T</h2><script>var p='<p>';</script><form>Sign up</form><p>Text, here.</p><aside>Aside.</aside></main>", "T\nText, here."),
])
def test_main_text(html, text):
    assert extraction.main_text(html) == text


@pytest.mark.parametrize("page", [
    "<div class='content has-sidebar'>{}</div><p>Left over.</p>", "<div class='post comments-open'>{}</div><p>Left over.</p>",
    "<div class='sidebar'>{}</div><footer>Left over.</footer>", "<form id='search'><main>{}</main></form>",
    "<div id=header><div class='comments'><p>So wrong.</p></div><article>{}</article></div>",
    "<div>{}</div><div id='site-header'>Menu.</div><div class='sidebar-left x'>More.</div><ol class='comment-list'><li>" + "So wrong. " * 30 + "</ol>",
])
def test_layout_names_do_not_hide_the_content(page):
    # made-up pages
    text = "The ship left the harbour at dawn, and nobody saw it again. The harbour master, asked twice, said nothing."
    assert text in extraction.main_text(page.format(f"<p>{text}</p>"))
    assert not re.search("wrong|Menu|More", extraction.main_text(page.format(f"<p>{text}</p>")))


def test_leaks_tolerate_a_replaced_word(spark, odd_docs, no_docs):
    item = "alpha bravo charlie delta echo foxtrot golf hotel india juliet kilo lima mike november oscar papa"
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    texts = [f"before {item} after", item.replace("golf", "tennis").upper(), "alpha bravo charlie delta and nothing else of it at all here", item[40:]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["overlap"] for r in decontamination.leaks(docs, items).collect()}
    assert found == {(0, 1): 16, (1, 1): 14}
    assert decontamination.leaks(odd_docs, items).count() == decontamination.leaks(no_docs, items).count() == 0
    assert decontamination.leaks(docs, items.limit(0)).count() == 0


def test_licence_phrases_and_templates(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(1, "Text.\nLicensed under the Apache License, Version 2.0."), (2, "all rights\nreserved; CC BY, cc by"),
                                  (3, "This licence of the version is under discussion")], "doc_id long, text string")
    found = by_id(licences.scan(docs))
    assert (found[1]["labels"], found[1]["n_base"], found[1]["first_word"]) == ("apache-2.0", 0, None)
    assert (found[2]["labels"], found[2]["n_base"], found[2]["first_word"], found[2]["last_word"]) == ("cc-by,reserved", 3, 0, 5)
    assert (found[3]["labels"], found[3]["score"]) == ("", 0.0)
    assert licences.scan(odd_docs).where("labels <> ''").count() == 0 and licences.scan(no_docs).count() == 0


def test_licence_notices_run_over_lines_but_are_not_scattered(spark):
    texts = ["Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files",
             "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that",
             "This file is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy", "Licensed under the terms of the\nApache License, Version 2.0",
             " and so on we went ".join("licensed under the apache license version 2 0".split())]
    found = by_id(licences.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i]["labels"] for i in range(5)] == ["mit", "bsd", "mpl-2.0", "apache-2.0", ""]


def test_runs_of_words_equal_brute_force(monkeypatch):
    monkeypatch.setattr(licences, "BLOCKS_AT_ONCE", 7)
    rng = np.random.default_rng(5)
    texts = [rng.integers(-4, 8, rng.integers(0, 40)) for _ in range(200)]
    ranks, starts = np.concatenate(texts), np.concatenate([[0], np.cumsum(list(map(len, texts)))])
    at = np.flatnonzero(ranks >= 0)
    for template, length in ((np.array([0, 3, 5, 6]), 6), (np.array([2]), 2), (np.arange(8), 12)):
        for threshold in (0.6, 0.8, 1.0):
            best = [max((len(np.intersect1d(t[k:k + length], template)) / len(template) for k in range(len(t))), default=0) for t in texts]
            owners, shares = licences.containing_texts(licences.Words(starts, ranks, None), at, ranks[at], template, length, threshold)
            found = np.zeros(len(texts))
            np.maximum.at(found, owners, shares)
            assert found.tolist() == [b if b >= threshold - 1e-9 else 0 for b in best]


def test_containing_blocks_equal_brute_force():
    rng = np.random.default_rng(3)
    blocks = [np.unique(rng.integers(0, 12, rng.integers(0, 12))) for _ in range(300)]
    block, rank = np.repeat(np.arange(300), list(map(len, blocks))), np.concatenate(blocks)
    for template in (np.array([0, 3, 5, 6, 11]), np.array([2]), np.arange(12)):
        for threshold in (0.5, 0.8, 1.0):
            expected = [i for i, b in enumerate(blocks) if len(np.intersect1d(b, template)) >= threshold * len(template)]
            assert licences.containing_blocks(block, rank, template, threshold)[0].tolist() == expected


def test_length_totals_equal_direct_sums(spark, odd_docs, no_docs):
    values = [0, 3, 3, 10, 1500, 5000, 5000]
    for r in lengths.length_totals(spark.createDataFrame([(v,) for v in values], "n_tokens long")).collect():
        limit = r["context_limit"]
        assert (r["n_docs"], r["n_longer"]) == (values.count(limit), sum(v > limit for v in values))
        assert r["tokens_kept"] == sum(min(v, limit) for v in values) and r["tokens_total"] == sum(values)
    assert lengths.encoded_lengths(odd_docs, encoding.default_ranks()).where("n_tokens = 0").count() == 2
    assert lengths.length_totals(lengths.encoded_lengths(no_docs, encoding.default_ranks())).count() == 0


def test_fingerprints_merge_and_estimate(spark, odd_docs, no_docs):
    rng = np.random.default_rng(1)
    a, b = ("".join(rng.choice(list("abcdefgh "), 4000)) for _ in range(2))
    shingle = lambda t: {t[i:i + fingerprints.SHINGLE] for i in range(len(t) - fingerprints.SHINGLE + 1)}
    one, both = fingerprints.sketch(a), fingerprints.sketch(a + b)
    expected = len(shingle(a) & shingle(a + b)) / len(shingle(a) | shingle(a + b))
    assert abs(fingerprints.resemblance(one, both) - expected) < 0.15 and fingerprints.containment(one, both) > 0.8
    assert abs(fingerprints.distinct_shingles(both) / len(shingle(a + b)) - 1) < 0.3
    merged = fingerprints.fingerprints_by(odd_docs.withColumn("key", F.lit("all")).drop("word"), "lang").collect()
    assert {r["lang"] for r in merged} == {None, "en", "de"}
    texts = [r["text"] or "" for r in odd_docs.orderBy("doc_id").collect()]
    found = fingerprints.edited_by_next(odd_docs).orderBy("doc_id").collect()
    for i, r in enumerate(found):
        half = len(texts[i]) // 2
        assert r["edited"] == texts[i][:len(texts[i]) - half] + texts[(i + 1) % len(texts)][:half]
    assert found[4]["fingerprint"] == found[5]["fingerprint"] and found[4]["near_next"] == 1.0
    assert fingerprints.edited_by_next(odd_docs.where("doc_id = 4")).first()["near_next"] == 1.0
    assert fingerprints.edited_by_next(no_docs).count() == 0


def test_text_probabilities_count_exactly_and_learn_order(spark, odd_docs, no_docs):
    counts, model = language_model.train(odd_docs)
    words = [w for r in odd_docs.collect() for w in [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or "")), None]]
    table = Counter(words)
    assert (counts.tokens, counts.distinct) == (len(words), len(table))
    found = by_id(language_model.score(odd_docs, counts, model))
    end = np.log10((table[None] + 0.5) / (len(words) + 0.5 * (len(table) + 1)))
    assert [found[i]["n_tokens"] for i in (0, 1, 2, 3)] == [1, 1, 1, 2] and abs(found[0]["base_score"] - end) < 1e-9
    assert all(r["score"] < 0 and r["n_known"] == r["n_tokens"] for r in found.values())
    start = language_model.Markov(np.array([1.0] + [0.0] * 7), np.eye(8), np.full((3, 8), 1 / 3))
    assert np.allclose(language_model.forward(start, np.array([0, 1, 2, 2]), np.array([0, 3, 4])), [3 * np.log(1 / 3), np.log(1 / 3)])
    empty = language_model.train(no_docs)
    assert by_id(language_model.score(odd_docs, *empty))[4]["n_known"] == 0


def test_near_duplicate_components(spark, odd_docs, no_docs):
    found = by_id(near_duplicates.near_duplicates(odd_docs))
    assert [found[i]["component_id"] for i in (0, 1, 2, 3)] == [0, 1, 2, 3] and found[0]["n_shingles"] == 0
    assert {found[i]["component_id"] for i in (4, 5, 6, 7)} == {4} and found[3]["n_shingles"] == 1
    repeated = odd_docs.unionByName(odd_docs)
    assert near_duplicates.one_of_each(repeated).count() == odd_docs.count() - 3
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_near_duplicate_chain_links_to_one_component(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[k:k + 200]) for k in (0, 12, 24, 36, 200)]  # neighbours share over 85 in 100 shingles, ends do not
    found = by_id(near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i]["component_id"] for i in range(5)] == [0, 0, 0, 0, 4]


def test_corpus_keeps_one_of_texts_that_share_80_in_100_shingles(spark):
    words = [f"w{i}" for i in range(440)]
    texts = [" ".join(words[k:k + 200]) for k in (0, 20, 230)]  # the first two share 176 of 216 shingles
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(by_id(corpus_pipeline.drop_near_duplicates(spark, docs, ""))) == [0, 2]
    assert near_duplicates.one_of_each(docs).count() == 3


def test_pipeline_over_the_smallest_tables(spark, smallest_dir):
    result = corpus_pipeline.run(spark, smallest_dir)
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(os.path.join(smallest_dir, "documents.parquet")).collect()}
    rows = result.collect()
    assert 0 < len(rows) < len(docs) and all(r["text"] == docs[r["doc_id"]] and r["n_tokens"] == len(r["ids"]) for r in rows)
    digest = by_id(encoding.token_digests(spark, smallest_dir))
    assert all(digest[r["doc_id"]]["decoded_sha256"] == hashlib.sha256(r["text"].encode()).hexdigest() for r in rows)


def test_licences_of_a_family_are_told_apart(spark):
    texts = ["This work is licensed under a Creative Commons Attribution 4.0 International License.",
             "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
             "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0", "Licensed under the GNU Lesser General Public License",
             "Creative Commons Attribution-NonCommercial 3.0, and many more words of another kind follow here"]
    found = by_id(licences.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i]["labels"] for i in range(5)] == ["cc-by", "cc-by-sa", "cc-by-nc-nd", "gpl,lgpl", "cc-by-nc"]


def test_texts_with_every_reserved_character_are_encoded(spark):
    text = "".join(map(chr, range(0xFDD0, 0xFDF0))) + " two words"
    found = encoding.encode(spark.createDataFrame([(1, text), (2, "two words")], "doc_id long, text string").coalesce(1), encoding.default_ranks())
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in found.collect()} == {1: text, 2: "two words"}
