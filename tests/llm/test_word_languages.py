"""The languages here are made up: each has its own syllables and shares some words with the others."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from acadstar.llm import word_languages

SYLLABLES = {"aa": "ka lo mi tu ne".split(), "bb": "sch ver ung ein ö".split(), "cc": "eau ré oi que ç".split()}


def word(rng, lang):
    return "on" if rng.random() < 0.1 else "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))


def test_probabilities_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(5)
    scores, moves, starts = rng.normal(size=(9, 3)), rng.normal(size=(3, 3)), np.array([0, 4, 5])
    likely = word_languages.forward_backward(scores, starts, moves)[2]
    for a, b in zip(starts, [4, 5, 9]):
        want = np.zeros((b - a, 3))
        for path in itertools.product(range(3), repeat=b - a):
            weight = np.exp(sum(scores[a + i, k] for i, k in enumerate(path)) + sum(moves[p] for p in itertools.pairwise(path)))
            want[np.arange(b - a), path] += weight
        assert np.allclose(likely[a:b], want / want.sum(axis=1, keepdims=True), atol=1e-6)


def test_documents_held_out_and_switched_words(spark):
    rng = random.Random(8)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(600)]
    docs = [(i, " ".join(word(rng, lang) for _ in range(rng.randint(5, 80))), lang if i < 400 else "wrong")
            for i, lang in enumerate(langs)]
    parts = [("aa", 30), ("cc", 25), ("bb", 90)]
    mixed = " ".join(word(rng, lang) for lang, n in parts for _ in range(n))
    docs += [(1000, mixed, None), (1001, None, "aa"), (1002, " 12 — $ \n", "aa"), (1003, "", None), (None, "KALOMI tune!", None),
             (1004, "ver" * 100_000, None), (1004, "eauré\n\nquerééau", None)]
    table = spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, lang string, score int")
    held = F.col("doc_id") >= 400
    rows = word_languages.identify(table, held).collect()
    assert len(rows) == len(docs)
    tested = [r for r in rows if r.doc_id is not None and 400 <= r.doc_id < 600]
    assert all(r.held_out for r in tested) and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in tested]) >= 0.98
    by_id = {r.doc_id: r for r in rows}
    assert [(by_id[i].lang_pred, by_id[i].score, by_id[i].spans) for i in (1001, 1002, 1003)] == [("und", 0.0, [])] * 3
    assert by_id[None].lang_pred == "aa"
    assert sorted(r.lang_pred for r in rows if r.doc_id == 1004) == ["bb", "cc"]
    found = [s.lang for s in by_id[1000].spans for _ in range(s.start, s.end)]
    truth = [lang for lang, n in parts for _ in range(n)]
    assert len(found) == len(truth) and np.mean([a == b for a, b in zip(found, truth)]) >= 0.95
    assert word_languages.identify(table.limit(0), held).count() == 0
    assert {r.lang_pred for r in word_languages.identify(table, F.lit(True)).collect()} == {"und"}
