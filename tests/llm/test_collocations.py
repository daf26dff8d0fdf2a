"""Phrase mining against plain counting, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from spreadledger.llm import collocations as module
from spreadledger.llm.collocations import collocations

SCHEMA = "text string, lang string, phrase string, times long, score double"
WORDS = ["The", "of", "a", "b", "new", "york", "CITY", "é", "x-y", "'", "　", "in"]


def by_hand(rows, max_words, least, percent, most):
    counts, totals = Counter(), Counter()
    for text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, max_words + 1):
                counts.update((lang, tuple(words[i : i + n])) for i in range(len(words) - n + 1))
    longer = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    covered = set()
    for (lang, phrase), a in longer.items():
        for n in range(2, len(phrase)):
            for i in range(len(phrase) - n + 1):
                if 100 * a >= percent * counts[lang, phrase[i : i + n]]:
                    covered.add((lang, phrase[i : i + n]))
    found = {}
    for (lang, phrase), a in longer.items():
        if (lang, phrase) not in covered:
            cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((10**6 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            found.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), left, right))
    return {
        (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, phrases in found.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(phrases)[:most], 1)
    }


def mined(spark, rows, **options):
    found = collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), **options)
    return [tuple(r) for r in found.collect()]


def made_up(seed, n):
    rng = random.Random(seed)
    rows = [(None, "en"), ("", None), (" . ,\n", "de"), ("new york city", None), ("new york city", "und")]
    for _ in range(n):
        words = rng.choices(WORDS, weights=[9, 5, 3, 3, 2, 2, 2, 1, 1, 1, 1, 4], k=rng.randint(1, 60))
        text = "".join(w + rng.choice([" "] * 9 + ["  ", "\t", ". ", ",", "\r\n", "; "]) for w in words)
        rows.append((text, rng.choice(["en", "en", "de", "", None])))
    return [(*row, "clash", 1, 0.5) for row in rows]


@pytest.mark.parametrize(("max_words", "most", "share"), [(2, 2000, 1.0), (3, 7, 0.25), (4, 2000, 0.0)])
def test_equals_plain_counting(spark, max_words, most, share):
    rows = made_up(max_words, 120)
    found = mined(spark, rows, max_words=max_words, most=most, sample_share=share)
    assert len(found) == len(set(found))
    assert set(found) == by_hand(rows, max_words, 10, 50, most)


def test_long_texts_are_cut_between_pieces(spark, monkeypatch):
    monkeypatch.setattr(module, "COUNTED_BYTES", 64)
    text = "new york city. of the\n" * 40 + "a b " * 400
    part = module.pa.RecordBatch.from_pydict({"lang": ["en"], "text": [text]})
    cut = [b.column("text")[0].as_py() for b in module._bounded([part])]
    assert "".join(cut) == text and len(cut) > 5
    assert all(module.BREAK.match(x[-1]) for x in cut[:-1])


def test_empty_table(spark):
    assert mined(spark, []) == []
