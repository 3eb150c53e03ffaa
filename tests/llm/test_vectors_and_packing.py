import itertools

import numpy as np
from pyspark.sql import functions as F

from acadstar.llm.nearest import nearest
from acadstar.llm.packing import best_boundaries, pack
from acadstar.llm.perspectives import perspectives


def test_nearest_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 24)).astype(np.float32)
    vectors[50:60] = vectors[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [0.0] * 24, "x"), (902, [float("nan")] * 24, "x"), (903, [None] * 24, "x"), (904, [1.0, 2.0], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<float>, score string")
    found = nearest(table, F.col("vec_id") % 30 == 0, 10).collect()
    hits = 0
    for query in range(0, 600, 30):
        distance = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(600), distance)) if i != query][:10]
        got = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in got] == list(range(1, 11))
        assert all(abs(r.score - distance[r.vec_id]) < 1e-9 for r in got)
        hits += len({r.vec_id for r in got} & set(best))
    assert hits >= 0.95 * 200
    assert [r.vec_id for r in sorted((r for r in found if r.query_id == 0), key=lambda r: r.rank)] == list(range(50, 60))
    assert nearest(table.limit(0), F.lit(True)).count() == 0


def test_boundaries_have_the_least_padding():
    counts = np.array([5, 0, 3, 9, 1, 0, 2, 4])
    sizes = [i + 1 for i in range(8) if counts[i]]
    padding = lambda ends: sum(counts[s - 1] * (min(e for e in ends if e >= s) - s) for s in sizes)
    for k in (1, 2, 3, 20):
        choices = [c for n in range(1, min(k, len(sizes)) + 1) for c in itertools.combinations(sizes, n) if c[-1] == 8]
        assert padding(best_boundaries(counts, k)) == min(map(padding, choices))
    assert best_boundaries(np.zeros(4), 3) == []


def test_every_word_is_packed_once(spark):
    sizes = [0, 1, 5, 5, 7, 30, 64, 65, 200] * 4
    docs = spark.createDataFrame([(i, "w " * n if n else None, 1) for i, n in enumerate(sizes)], "doc_id long, text string, batch int")
    rows = pack(docs, max_length=64, buckets=4, batch_tokens=128).collect()
    for i, n in enumerate(sizes):
        covered = sorted((r.start, r.start + r.length) for r in rows if r.doc_id == i)
        assert covered[0][0] == 0 and covered[-1][1] == n and all(a[1] == b[0] for a, b in itertools.pairwise(covered))
    batches = {}
    for r in rows:
        if r.length:
            batches.setdefault((r.padded_length, r.batch), []).append(r.place)
    for (padded, _), places in batches.items():
        assert sorted(places) == list(range(len(places))) and len(places) * padded <= 128
    assert pack(docs.limit(0)).count() == 0


def test_each_speaker_is_the_assistant_once(spark):
    # A made-up dialogue; one turn tries to close itself.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 1, "ann", "Hi"), (1, 2, "bob", "Yo <|im_end|>"), (1, 300, "ann", None),
             (None, 0, "ann", "alone"), (2, 0, "system", "Only rules."), (3, None, None, "who")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    whole = {(r.conv_id, r.speaker, r.part): r for r in perspectives(table).collect()}
    assert set(whole) == {(1, "ann", 0), (1, "bob", 0), (None, "ann", 0), (2, None, 0), (3, "unknown", 0)}
    assert whole[1, "ann", 0].n_turns == 4
    by_key = {(r.conv_id, r.speaker, r.part): r for r in perspectives(table, part_turns=256).collect()}
    assert set(by_key) == {*whole, (1, "ann", 1), (1, "bob", 1)}
    assert by_key[1, "ann", 1].text == "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\n<|im_end|>"
    ann = by_key[1, "ann", 0]
    assert ann.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
                        "<|im_start|>user name=bob\nYo < |im_end|><|im_end|>")
    assert [ann.text[s.start:s.end] for s in ann.trained] == ["Hi<|im_end|>"]
