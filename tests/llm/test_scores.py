import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from acadstar.llm import cotraining, host_rules, lattice_lm

PIECES = {"a": 0.2, "b": 0.2, "ab": 0.2, "▁": 0.1, "▁a": 0.1}


def all_ways(word, odd=0.2):
    """Probability of a word, summed over its segmentations."""
    total = [1.0] + [0.0] * len(word)
    for end in range(1, len(word) + 1):
        total[end] = sum(total[i] * PIECES.get(word[i:end], 0) for i in range(end))
        if word[end - 1] not in PIECES:
            total[end] += total[end - 1] * odd ** len(word[end - 1].encode())
    return total[-1]


def test_forward_sums_all_segmentations():
    lattice = lattice_lm.Lattice(list(PIECES), np.log([*PIECES.values(), 0.2]))
    words = ["▁ab", "▁abab", "▁b", "▁axb", "▁é", "▁", "▁" + "ab" * 400]
    assert np.allclose(lattice.forward(words[:-1])[0], [math.log(all_ways(w)) for w in words[:-1]])
    assert np.isfinite(lattice.forward(words)[0]).all()
    uses = lattice.forward(["▁ab"], True)[1]
    # Two ways: ▁ + ab (0.02), ▁a + b (0.02), ▁ + a + b (0.004).
    assert np.allclose(uses, np.array([0.004, 0.024, 0.02, 0.024, 0.02, 0]) / 0.044)


def test_base_scores_follow_word_counts(spark):
    rng = random.Random(2)
    texts = [None, "", "New WORD", *(" ".join(rng.choices("the a of and rare cat dog".split(), k=30)) for _ in range(30)), "q" * 3000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    vocabulary = lattice_lm.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = lattice_lm.score(docs, vocabulary, F.col("doc_id") % 5 == 1).collect()
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    seen = Counter(w for i, t in enumerate(tokens) if i % 5 != 1 for w in t)
    total = sum(seen.values())
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(seen[w] > 0 for w in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0 and math.isfinite(r.score)
    assert lattice_lm.score(docs.limit(0), vocabulary, F.lit(False)).count() == 0


def test_classifier_on_documents_held_out(spark):
    """Made-up documents: bad ones hold one of a few marked words among many plain ones."""
    rng = random.Random(4)
    plain, marked = [f"word{i}" for i in range(400)], ["badone", "badtwo", "badthree"]
    good = [i % 3 != 0 for i in range(900)]
    docs = [(i, " ".join(rng.choices(plain, k=60) + ([] if g else rng.choices(marked, k=2))), f"s{i % 7}", "en", 300, "x")
            for i, g in enumerate(good)]
    docs += [(900, None, None, None, None, None), (None, "text", "s1", "en", 4, "x")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, source string, lang string, n_chars long, fit string")
    labels = spark.createDataFrame([(i, int(g or i % 2), int(not g and i % 2)) for i, g in enumerate(good[:600])] + [(None, 1, None)],
                                   "doc_id long, quality int, toxic int")
    rows = cotraining.classify(docs, labels).collect()
    assert len(rows) == 902
    held = [r for r in rows if r.doc_id is not None and 600 <= r.doc_id < 900]
    assert sum(r.kept == good[r.doc_id] for r in held) >= 0.97 * len(held)
    assert all(r.kept for r in cotraining.classify(docs, labels.limit(0)).collect())


def test_host_measures_and_verdicts(spark):
    clean = " ".join(f"word{i}" for i in range(40))
    loop = " ".join(["one two three four five six seven eight"] * 5)
    table = "\n".join([clean, "# | $", "# | $", "x * y"])
    symbols = clean + " #" * 30
    docs = [(i, clean, "good", 1) for i in range(50)] + [(i, symbols, "bad", 1) for i in range(100, 140)]
    docs += [(60, loop, "good", 1), (61, None, "good", 1), (62, "too short", None, 1), (63, table, "good", 1), (64, clean, "bad", 1)]
    rows = {r.doc_id: r for r in host_rules.host_quality(
        spark.createDataFrame(docs, "doc_id long, text string, source string, kept int")).collect()}
    assert (rows[60].n_repeat_words, rows[60].base_failed, rows[60].kept) == (40, True, False)
    assert (rows[63].n_symbols, rows[63].n_dup_lines, rows[63].n_words) == (7, 1, 49)
    assert (rows[61].n_words, rows[61].word_chars, rows[61].kept) == (0, 0, False) and not rows[62].kept
    assert rows[0].kept and rows[64].kept and not rows[100].kept


def test_a_soft_failure_counts_by_the_record_of_its_host(spark):
    clean = " ".join(f"word{i}" for i in range(40))
    symbols = " ".join(f"word{i}#" for i in range(40))

    def stay(*failing):
        """Hosts on which a page of symbols stays, given how many of 60 pages fail on each; short pages go anyhow."""
        docs = [(1000 * h + i, symbols if i < n else clean if i < 60 else "too short", f"host{h}")
                for h, n in enumerate(failing) for i in range(80)]
        rows = host_rules.host_quality(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
        return {r.doc_id // 1000 for r in rows if r.kept and r.soft_failures}

    assert stay(2, 30, 30) == {0}
    assert stay(5, 6, 7) == set()


def test_texts_are_hashed_in_small_runs():
    """Each byte takes several 8-byte temporaries while its word is hashed."""
    runs = list(cotraining.text_features(pa.array(["word " * 50_000] * 8)))
    assert [at for at, _, _ in runs] == [0, 2, 4, 6] and len({tuple(numbers) for _, numbers, _ in runs}) == 1
