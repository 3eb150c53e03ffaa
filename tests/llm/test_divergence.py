import random
import re
from collections import Counter, defaultdict

from acadstar.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
KINDS = "doc_id long, text string, lang string, source string, value long, rank string"


def by_hand(docs, min_docs):
    """The same result from plain dictionaries and whole numbers."""
    counts, holders, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in docs:
        terms = [re.sub("[A-Z]+", lambda m: m.group().lower(), t) for t in TERM.findall(text or "")]
        groups.add((lang or "", source or ""))
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    rows = []
    for lang, source in groups:
        kept = [t for t, n in holders[lang].items() if n >= min_docs]
        whole = sum((counts[g] for g in groups if g[0] == lang), Counter())

        def share(group, term):
            return 1 + 10**9 * (group[term] + 2) // (sum(group[t] for t in kept) + 2 * len(kept))

        def gap(p, q):
            return (p - q) ** 2 // (p + q)
        own = counts[lang, source]
        pairs = [(sum(gap(share(own, t), share(counts[lang, other], t)) for t in kept), other)
                 for of, other in groups if of == lang and other != source]
        terms = [(gap(share(own, t), share(whole, t)), t) for t in kept if own[t] and share(own, t) > share(whole, t)]
        for part, found in ("pair", pairs), ("term", terms):
            found.sort(key=lambda f: (-f[0], f[1].encode()))
            rows += [(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(found)
                     if part == "pair" or i < 10]
    return sorted(rows)


def test_equal_to_whole_numbers_by_hand(spark, monkeypatch):
    rng = random.Random(3)
    words = [w for w in "The a OF été naïve ÉTÉ x9y can't über Größe 你好 data_set lake sea sun dog".split()]
    docs = [(" ".join(rng.choices(words, range(1, len(words) + 1), k=rng.randrange(30))), rng.choice(["en", "fr"]),
             f"s{rng.randrange(40) % 23}") for _ in range(400)]
    docs += [(None, "en", "mute"), ("", None, None), ("rare words only", "xx", "a"), ("none at all", "xx", "b")]
    table = spark.createDataFrame([(i, *d, 1, "r") for i, d in enumerate(docs)], KINDS)
    want = by_hand(docs, 10)
    assert sorted(map(tuple, divergence.diverge(table).collect())) == want
    # Many small blocks of terms must add up to the same.
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 4)
    assert sorted(map(tuple, divergence.diverge(table).collect())) == want
    assert divergence.diverge(table.limit(0)).count() == 0


def test_shares_of_huge_counts_are_exact():
    import numpy as np
    counts = [0, 1, 7 * 10**12, 10**13]
    got = divergence.shares(np.array(counts), 3 * 10**13, 10**8)
    assert got.tolist() == [1 + 10**9 * (c + 2) // (3 * 10**13 + 2 * 10**8) for c in counts]
