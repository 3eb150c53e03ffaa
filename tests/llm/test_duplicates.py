import random

import pytest

from acadstar.llm import near_lines
from acadstar.llm.components import smallest_reachable
from acadstar.llm.near_copies import drop_near_copies, near_copies
from acadstar.llm.near_lines import drop_repeated_lines

SCHEMA = "doc_id long, text string, component_id string"


def shingles(text, n=5):
    # Case is folded for documents and lines alike here: the made-up words are lower case.
    w = (text or "").split()
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set())


def alike(a, b, percent):
    return bool(a & b) and 100 * len(a & b) >= percent * len(a | b)


def varied(rng, base, edits):
    words = list(base)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def made_up(rng):
    """Groups of edited copies, from nearly equal to just too different."""
    docs = []
    for _ in range(12):
        base = [f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(40, 120))]
        docs += [varied(rng, base, e) for e in (0, 0, 1, 1, 2, 3, 6, 20)]
    return docs + [None, "", " \n ", "one two", "one two", "three words only", docs[0]]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    got = {r.node: r.component for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}


def crowd(rng):
    """Very many copies of one text, some of them so far from it that few others are near enough."""
    base = [f"w{rng.randrange(10**6)}" for _ in range(80)]
    return [varied(rng, base, rng.choice((1, 1, 1, 2, 2, 3, 4))) for _ in range(400)]


@pytest.mark.parametrize("made", [made_up, crowd])
def test_near_copies_match_brute_force(spark, made):
    texts = made(random.Random(3))
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if alike(a, sets[j], 75) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = near_copies(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(group))
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (group[r.doc_id] == r.doc_id) for r in rows)


def test_rows_without_id_and_repeated_rows(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(None, text, "x"), (5, text, "x"), (5, text, "x"), (9, text, None)], SCHEMA)
    several = spark.createDataFrame([(5, text, "x"), (5, "something else", "x"), (5, text, "y")], SCHEMA)
    assert sorted(r.text for r in drop_near_copies(several).collect()) == [text, "something else"]
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_copies(docs).collect()) == [
        (0, 0, True), (5, 5, True), (5, 5, True), (9, 5, False)]
    assert sorted(r.doc_id or 0 for r in drop_near_copies(docs).collect()) == [0, 5]
    assert near_copies(docs.limit(0)).count() == 0


def test_lines_with_an_earlier_match_go_and_no_others(spark):
    rng = random.Random(5)
    lines = [t for t in made_up(rng) if t and len(t.split()) >= 10]
    # Chains in which each line is like the one before it, but not like the one before that.
    for _ in range(30):
        chain = [f"w{rng.randrange(10**6)}" for _ in range(60)]
        for step in range(3):
            lines.append(" ".join(chain[4 * step:4 * step + 44]))
    docs = [(i, "\n".join(["short line", *lines[i * 6:i * 6 + 6]]), "x") for i in range(len(lines) // 6)]
    rows = {r.doc.doc_id: r for r in drop_repeated_lines(spark.createDataFrame(docs, SCHEMA)).collect()}
    judged = []
    for i, text, _ in docs:
        parts = text.split("\n")
        assert rows[i].text == "\n".join(x for n, x in enumerate(parts) if n not in rows[i].removed_lines)
        judged += [((i, n), shingles(line), n in rows[i].removed_lines) for n, line in enumerate(parts[1:], 1)]
    for x, a, gone in judged:
        assert gone == any(alike(a, b, 75) for y, b, _ in judged if y < x)
    assert 20 < sum(gone for _, _, gone in judged) < len(judged)


def test_lines_of_odd_rows(spark):
    line = "a b c d e f g h i j k"
    docs = spark.createDataFrame([(1, line, "x"), (2, f"{line}\n{line}", "x"), (3, None, "x"), (4, "", None), (None, "z", "x")], SCHEMA)
    got = {r.doc.doc_id: (r.text, r.removed_lines) for r in drop_repeated_lines(docs).collect()}
    assert got == {1: (line, []), 2: ("", [0, 1]), 3: (None, []), 4: ("", []), None: ("z", [])}
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_lines_of_five_words_repeat_and_shorter_ones_go_only_with_their_text(spark):
    five, nine, new = "a b c d e", "k l m n o p q r s", "t u v w x y"
    docs = [(1, f"yes sir\n{five}\n\n{nine}"), (2, f"yes sir\n{five}\n\n{nine}"), (3, f"yes sir\n{nine}\n{new}"),
            (4, f"{five}\nno sir"), (5, "yes sir\nno sir")]
    rows = drop_repeated_lines(spark.createDataFrame([(*d, "x") for d in docs], SCHEMA)).collect()
    assert {r.doc.doc_id: r.removed_lines for r in rows} == {1: [], 2: [0, 1, 3], 3: [1], 4: [0], 5: []}


def test_lines_that_share_only_common_words_are_not_compared(spark, monkeypatch):
    rng = random.Random(8)
    lines = []
    for i in range(1500):
        common = [rng.choice(("the", "of", "and", "in", "to", "is", "it", "was")) for _ in range(40)]
        lines.append(" ".join(common + [f"w{i}x{k}" for k in range(84)]))
    lines.append(lines[0] + " more")
    compared = []
    full = near_lines.similar

    def similar(pairs, *tables):
        compared.append(pairs.select("e.type", "p.type").distinct().count())
        return full(pairs, *tables)

    monkeypatch.setattr(near_lines, "similar", similar)
    rows = drop_repeated_lines(spark.createDataFrame([(i, t, "x") for i, t in enumerate(lines)], SCHEMA)).collect()
    assert [r.doc.doc_id for r in rows if r.removed_lines] == [1500]
    assert sum(compared) < 10
