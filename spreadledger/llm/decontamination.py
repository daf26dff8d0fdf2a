"""Benchmark passages in training documents, found by spaced seeds and by short runs of words.

A seed is a window of words in which a fixed mask ignores some positions, so that a hit survives
substituted words there. Besides, each passage is cut into one run more than words may differ, so that
one run is left whole wherever the substitutions are. Each hit lines a passage up with a document; the
overlap around it is then compared word by word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadledger.llm.tables import saved, texts
from spreadledger.llm.words import find_words, mix, slices

#: Positions marked 1 must agree. Each mask compares eight of twelve words.
MASKS = ("110110101101", "111010010111", "101110011101", "111100001111")
#: Benchmark words that are looked up in one pass over the documents.
BLOCK_WORDS = 250_000
FILTER_BITS = 22
#: Words, at least, in the stretches of a passage that are cut into runs and compared on their own.
STRETCH_WORDS = 20
#: Hits that are looked at together, which bounds the memory of a task.
MOST_HITS = 1_000_000

FOUND = "doc_id long, item_id long, n_item_words long, n_matched long, first_word long"


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    share: float = 0.8,
) -> DataFrame:
    """Benchmark passages inside documents:
    ``doc_id, item_id, n_item_words, n_matched, first_word, share``, one row for each pair.

    A pair is reported when at least ``share`` of the passage's words stand in the document in line
    with a hit. Passages with substituted words are all found, whatever their length and wherever the
    substitutions are. A-Z are lower-cased. Empty and NULL texts match nothing. The benchmark is read in blocks of ``BLOCK_WORDS`` words, each of
    which is looked up in all documents, so it may have any size.
    """
    rows = texts(docs, id_column, text_column)
    items = saved(
        texts(benchmark, item_column, item_text_column)
        .filter("doc_id is not null and text is not null")
        .distinct()
        .withColumn("size", F.octet_length("text") / 2 + 1),
        "decontamination",
    )
    n_blocks = int((items.agg(F.sum("size")).first()[0] or 0) // BLOCK_WORDS) + 1
    passes = []
    for block in range(n_blocks):
        own = items.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)) == block).select("doc_id", "text")
        seeds = docs.sparkSession.sparkContext.broadcast(Seeds(own.toArrow(), share))
        passes.append(rows.mapInArrow(lambda batches, seeds=seeds: _overlaps(batches, seeds.value, share), FOUND))
    found = reduce(DataFrame.unionByName, passes)
    best = F.max_by(F.struct("n_item_words", "n_matched", "first_word"), F.struct("n_matched", -F.col("first_word")))
    return (
        found.groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", "best.*", (F.col("best.n_matched") / F.col("best.n_item_words")).alias("share"))
    )


def seed_hashes(hashes: np.ndarray, mask: str) -> np.ndarray:
    """A hash of the marked words for every window as long as the mask."""
    n = len(hashes) - len(mask) + 1
    total = np.full(max(n, 0), len(mask), dtype=np.uint64)
    for i, mark in enumerate(mask if n > 0 else ""):
        if mark == "1":
            total += hashes[i : i + n] * np.uint64(2 * i + 3)
            total ^= total >> np.uint64(29)
            total *= np.uint64(0x9E3779B97F4A7C15)
    return mix(total + np.uint64(int(mask, 2)))


class Lookup:
    """Rows by key, sorted; a key may have many rows."""

    def __init__(self, found: list[tuple[np.ndarray, np.ndarray]]) -> None:
        keys = np.concatenate([np.zeros(0, np.uint64), *(k for k, _ in found)])
        order = np.argsort(keys)
        self.keys = keys[order]
        self.rows = np.concatenate([r for _, r in found])[order] if found else np.zeros((0, 5), int)
        self.filter = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.filter[self.keys >> np.uint64(64 - FILTER_BITS)] = True

    def find(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions in ``keys`` with the rows found there, some at a time."""
        at = np.flatnonzero(self.filter[keys >> np.uint64(64 - FILTER_BITS)])
        low, high = np.searchsorted(self.keys, keys[at]), np.searchsorted(self.keys, keys[at], "right")
        at, low, n = (x[high > low] for x in (at, low, high - low))
        part = np.cumsum(n) // MOST_HITS
        for own in np.split(np.arange(len(at)), np.flatnonzero(np.diff(part)) + 1):
            times = n[own]
            rows = np.repeat(low[own] - np.cumsum(times) + times, times) + np.arange(times.sum())
            yield np.repeat(at[own], times), self.rows[rows]


class Seeds:
    """The seeds and runs of a block of benchmark items, sorted for lookup."""

    def __init__(self, items: pa.Table, share: float) -> None:
        column = items.column("text").combine_chunks()
        words = find_words(column if isinstance(column, pa.Array) else pa.array([], pa.string()), lower=True)
        self.ids = items.column("doc_id").to_numpy()
        self.words, self.bounds = words.hashes, words.bounds
        self.items = [words.hashes[a:b] for a, b in zip(words.bounds, words.bounds[1:], strict=False)]
        seeds, runs = [], {}
        for i, hashes in enumerate(self.items):
            for mask in MASKS:
                keys = seed_hashes(hashes, mask)
                seeds.append((keys, np.stack([np.full(len(keys), i), np.arange(len(keys))], axis=1)))
            for length, row in _runs(len(hashes), share):
                runs.setdefault(length, []).append((i, *row))
        self.seeds = Lookup(seeds)
        self.runs = {}
        for length, rows in runs.items():
            rows = np.array(rows)
            keys = seed_hashes(self.words, "1" * length)
            self.runs[length] = Lookup([(keys[self.bounds[rows[:, 0]] + rows[:, 1]], rows)])

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Distinct (item, position of the item's first word) of all passages that may be in ``hashes``."""
        found = [np.zeros((0, 2), int)]
        for mask in MASKS:
            for at, rows in self.seeds.find(seed_hashes(hashes, mask)):
                found.append(np.stack([rows[:, 0], at - rows[:, 1]], axis=1))
        for length, runs in self.runs.items():
            for at, rows in runs.find(seed_hashes(hashes, "1" * length)):
                found.append(self._alike(hashes, at, rows))
        return np.unique(np.concatenate(found), axis=0)

    def _alike(self, hashes: np.ndarray, at: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The hits of runs in whose stretch no more words differ than may."""
        item, place, first, size, spare = rows.T
        start = at - place
        theirs, ours, spare = start + first, self.bounds[item] + first, spare.copy()
        left = np.arange(len(at))
        for k in range(size.max(initial=0)):
            there = theirs[left] + k
            same = (there >= 0) & (there < len(hashes))
            same &= hashes[np.clip(there, 0, len(hashes) - 1)] == self.words[np.minimum(ours[left] + k, len(self.words) - 1)]
            spare[left] -= ~same & (k < size[left])
            left = left[spare[left] >= 0]
        return np.stack([item[left], start[left]], axis=1)


def _runs(n_words: int, share: float) -> Iterator[tuple[int, tuple[int, int, int, int]]]:
    """Runs of which a passage of ``n_words`` keeps one whole while ``share`` of its words agree:
    the run's length, its place, and the first word, size and spare words of the stretch around it.

    When ``share`` of all words agree, they do so in one of the stretches too. Its differing words
    can't touch all of its runs, since there is one run more than words may differ.
    """
    n_stretches = max(1, n_words // STRETCH_WORDS)
    cuts = [n_words * i // n_stretches for i in range(n_stretches + 1)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        spare = b - a - max(math.ceil(share * (b - a) - 1e-9), 1)
        for i in range(spare + 1 if b > a else 0):
            length = (b - a) // (spare + 1)
            yield length, (a + i * length, a, b - a, spare)


def _overlaps(batches: Iterator[pa.RecordBatch], seeds: Seeds, share: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words = find_words(part.column("text"), lower=True)
            ids, found = part.column("doc_id"), {}
            for item, start in seeds.hits(words.hashes).tolist():
                passage = seeds.items[item]
                # The document is the one that most of the lined-up words are in.
                middle = min(max(start + len(passage) // 2, 0), len(words.hashes) - 1)
                for doc in {int(np.searchsorted(words.bounds, x, "right")) - 1 for x in _ends(start, passage, middle)}:
                    first, last = words.bounds[doc], words.bounds[doc + 1]
                    a, b = max(start, first), min(start + len(passage), last)
                    if b > a:
                        agree = found.setdefault((doc, item), [np.zeros(len(passage), dtype=bool), a - first])
                        agree[0][a - start : b - start] |= words.hashes[a:b] == passage[a - start : b - start]
            rows = [
                (ids[doc].as_py(), int(seeds.ids[item]), len(agree), int(agree.sum()), int(first))
                for (doc, item), (agree, first) in found.items()
                if agree.sum() >= share * len(agree)
            ]
            names = [x.split()[0] for x in FOUND.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(5)], names)


def _ends(start: int, passage: np.ndarray, middle: int) -> tuple[int, int, int]:
    """Words of the lined-up passage that show which documents it touches."""
    return max(start, 0), middle, min(start + len(passage) - 1, max(middle, 0))
