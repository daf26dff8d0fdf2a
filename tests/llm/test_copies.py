"""Exact copies, near duplicates and repeated passages against brute force on small rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from spreadledger.llm.exact_copies import exact_copies
from spreadledger.llm.fm_index import FMIndex
from spreadledger.llm.repeated_passages import anchored_runs, most_runs, remove_repeats
from spreadledger.llm.similarity_join import near_duplicates
from spreadledger.llm.words import find_words

SCHEMA = "doc_id long, text string, branch string, lang string"


def frame(spark, rows):
    """Documents with further columns, one of them named like a column that the operators use."""
    return spark.createDataFrame([(i, text, "x", None) for i, text in rows], SCHEMA)


def test_exact_copies(spark):
    long = "a" * 5000
    rows = [(1, "x"), (2, "x"), (3, "X"), (4, None), (5, ""), (6, long), (7, long), (8, long[:-1] + "b"), (None, "x"), (9, "q"), (9, "q")]
    found = exact_copies(frame(spark, rows)).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found} == {
        (1, 2, 3), (2, 2, 3), (None, 2, 3), (3, 3, 1), (4, 5, 2), (5, 5, 2), (6, 7, 2), (7, 7, 2), (8, 8, 1), (9, 9, 2),
    }
    assert sorted(r.doc_id for r in found if r.kept) == [2, 3, 5, 7, 8, 9]


def near_by_hand(rows, k, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[j : j + k]) for j in range(max(1, len(words) - k + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize(("k", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates(spark, k, percent):
    rng = random.Random(5)
    base = [[f"w{rng.randrange(400)}" for _ in range(rng.randint(3, 120))] for _ in range(12)]
    rows = [(0, None), (1, ""), (2, "One two"), (3, "one  TWO"), (4, "one")]
    for i in range(5, 160):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = f"w{rng.randrange(400)}"
        rows.append((i, " ".join(words)))
    found = near_duplicates(frame(spark, rows), shingle_words=k, similarity_percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == near_by_hand(rows, k, percent)


def passages_by_hand(rows, window):
    texts = [(i, (text or "").split()) for i, text in rows]
    first = {}
    for i, words in texts:
        for k in range(len(words) - window + 1) if i is not None else ():
            key = tuple(words[k : k + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, words in texts:
        gone = set()
        for k in range(len(words) - window + 1) if i is not None else ():
            if first[tuple(words[k : k + window])] < i:
                gone.update(range(k, k + window))
        out.append((str(i), len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out)


@pytest.mark.parametrize("crowded", [1_000_000, 3])
def test_repeated_passages(spark, crowded):
    rng = random.Random(1)
    rows = [(i if i % 17 else None, " ".join(rng.choices("abc", k=rng.randint(0, 40)))) for i in range(120)]
    rows += [(500, None), (3, "a b c a b c a b c"), (3, "c b a c b a")]
    found = remove_repeats(frame(spark, rows), window=5, crowded=crowded).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_text) for r in found) == passages_by_hand(rows, 5)


def test_text_around_one_anchor_fits_a_shard():
    phrase = " ".join(f"p{i}" for i in range(12))
    for window in (5, 50, 500):
        sides = [" ".join(f"{side}{i}" for i in range(window)) for side in "ab"]
        words = find_words(pa.array([f"{sides[0]} {phrase} {sides[1]}"]))
        longest = anchored_runs(words, window)[2].max() + window - 1
        assert 1000 < most_runs(window) * longest <= 2_000_000


def test_full_text_index():
    rng = np.random.default_rng(0)
    for window in (1, 2, 3, 5):
        sequences = [rng.integers(0, 3, rng.integers(window, 15)).astype(np.uint64) for _ in range(7)]
        bounds, owners = np.cumsum([0, *map(len, sequences)]), rng.permutation(7)
        found = FMIndex(np.concatenate(sequences), bounds, window).earliest(owners)
        for i, words in enumerate(sequences):
            for k in range(len(words) - window + 1):
                holders = [
                    owner
                    for owner, other in zip(owners, sequences, strict=True)
                    if any((other[j : j + window] == words[k : k + window]).all() for j in range(len(other) - window + 1))
                ]
                assert found[bounds[i] + k] == min(holders)


@pytest.mark.parametrize("operator", [exact_copies, near_duplicates, remove_repeats])
def test_empty_tables(spark, operator):
    assert operator(frame(spark, [])).collect() == []
