"""The whole corpus pipeline on small odd tables.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from tallyline.llm import language_id, packing

PARTS = {
    "en": ["the", "ing", "and", "er", "tion", "with", "ough", "st", "ly", "wh"],
    "fr": ["le", "eau", "que", "ment", "ois", "des", "aux", "ère", "pour", "tion"],
}
GREEK, HINDI = "Η γρήγορη αλεπού πηδά πάνω από το τεμπέλικο σκυλί. ", "तेज़ भूरी लोमड़ी आलसी कुत्ते के ऊपर कूदती है। "


def text(draw, lang, n):
    word = lambda: "".join(draw.choice(PARTS[lang]) for _ in range(draw.randint(1, 3)))
    return " ".join(word() for _ in range(n)) + "."


def labelled(n=160):
    draw = random.Random(1)
    return [(k, text(draw, lang, draw.randint(8, 120)), lang) for k in range(n) for lang in [draw.choice(["en", "fr"])]]


def test_unlearned_languages_go_and_clean_texts_stay(spark):
    rows = labelled() + [(1001, GREEK * 5, None), (1002, HINDI * 5, None), (1003, GREEK, "en"), (1004, text(random.Random(3), "fr", 30), None), (1005, "12 345", "en")]
    kept = language_id.keep_known_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3))
    found = {r.doc_id: r.lang for r in kept.collect()}
    assert set(found) == {k for k, *_ in labelled()} | {1004} and found[1004] == "fr"


def test_neighbours_match_scoring_every_document():
    draw = np.random.default_rng(3)
    docs = [draw.zipf(1.3, draw.integers(1, 300)).clip(0, 4000).astype("<u4") for _ in range(300)]
    idf, mean = draw.random(5000) + 0.1, 150.0
    shard = packing.Shard(docs, idf, mean)
    unused = draw.random(len(docs)) < 0.8
    for seed in range(0, 300, 7):
        score = np.zeros(len(docs))
        for k, doc in enumerate(docs):
            ids, n = np.unique(doc, return_counts=True)
            shared = np.isin(ids, docs[seed])
            damped = packing.K1 * (1 - packing.B + packing.B * len(doc) / mean)
            score[k] = unused[k] * (idf[ids] * n * (packing.K1 + 1) / (n + damped))[shared].sum()
        got = shard.neighbours(seed, unused)
        assert np.allclose(score[got], np.sort(score)[::-1][:len(got)], rtol=1e-4) and len(got) == np.count_nonzero(score)
