"""Passages that repeat across documents, found by full-text indexes over shards of the corpus.

Each window of words has an anchor: the smallest hash of the short word runs inside it. Equal windows
have equal anchors, so a shard that gets all text around an anchor sees every repeat of it, and text
whose anchors occur in one document needs no index. A shard indexes its text once and streams it
through the index to learn for every window which document had it first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadledger.llm.fm_index import FMIndex
from spreadledger.llm.tables import texts
from spreadledger.llm.words import Words, find_words, mix, run_hashes, slices

#: Words in the runs that anchors are chosen from.
ANCHOR_WORDS = 12
#: Bytes of corpus text for each shard; about a quarter of it is repeated and gets indexed.
SHARD_BYTES = 8 << 20
#: Words around one anchor that a shard can index in memory. Anchors with more have their windows
#: dealt out one by one.
ANCHOR_TEXT_WORDS = 1_760_000


def remove_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 50, crowded: int | None = None
) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, kept_text``.

    A word is removed when it lies in a window of ``window`` words that also starts in a document
    with a smaller id. ``kept_text`` has the other words, joined by one space. NULL and empty texts
    have no words. Rows with a NULL id neither lose words nor make others lose any. Anchors with more
    than ``crowded`` runs are spread over all shards; by default, those whose text is too much for one.
    """
    crowded = most_runs(window) if crowded is None else crowded
    rows = texts(docs, id_column, text_column)
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = int(total // SHARD_BYTES) + 1

    anchors = rows.filter("doc_id is not null").mapInArrow(lambda b: _anchors(b, window), "anchor long, doc_id long")
    shared = (
        anchors.groupBy("anchor")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("n"))
        .filter("first < last")
        .select("anchor", (F.col("n") > crowded).alias("crowded"))
    )
    wanted = (
        anchors.join(shared, "anchor")
        .groupBy("doc_id")
        .agg(F.collect_set("anchor").alias("anchors"), F.collect_set(F.when(F.col("crowded"), F.col("anchor"))).alias("crowded"))
    )
    # Both joins with the texts are left joins on the same columns, so the texts are shuffled once.
    marked = rows.join(wanted, "doc_id", "left").filter("anchors is not null")
    passages = marked.mapInArrow(
        lambda b: _passages(b, window, n_shards), "shard int, doc_id long, passage string"
    )
    places = marked.mapInArrow(lambda b: _places(b, window), "passage_id long, doc_id long, text_id long, start int")
    repeats = passages.groupBy("shard").applyInArrow(
        lambda shard: _earlier(shard, window), "passage_id long, offset int, n_windows int, first_doc long"
    )
    spans = (
        places.join(repeats, "passage_id")
        .filter("first_doc < doc_id")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("text_id", (F.col("start") + F.col("offset")).alias("start"), "n_windows")).alias("spans"))
    )
    return rows.join(spans, "doc_id", "left").mapInArrow(
        lambda b: _keep(b, window), "doc_id long, n_words long, n_removed long, kept_text string"
    )


def most_runs(window: int) -> int:
    """How many runs of windows around one anchor a shard can index."""
    return ANCHOR_TEXT_WORDS // (2 * window - min(ANCHOR_WORDS, window))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    done = 1
    while 2 * done <= width:
        values, done = np.minimum(values[:-done], values[done:]), 2 * done
    return np.minimum(values[: len(values) - (width - done)], values[width - done :]) if width > done else values


def anchored_runs(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: text, first word, number of windows, anchor."""
    none = np.zeros(0, dtype=np.int64)
    if len(words.hashes) < window:
        return none, none, none, none.view(np.uint64)
    short = min(ANCHOR_WORDS, window)
    anchors = _smallest(run_hashes(words.hashes, short), window - short + 1)
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))[: len(anchors)]
    inside = np.flatnonzero(np.arange(len(anchors)) + window <= words.bounds[text + 1])
    anchors, text = anchors[inside], text[inside]
    new = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])])[: len(inside)])
    return text[new], inside[new], np.diff(np.append(new, len(inside))), anchors[new]


def _anchors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            text, _, _, anchors = anchored_runs(find_words(part.column("text")), window)
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(ids[text])], ["anchor", "doc_id"])


def _hash_spans(hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One hash for each span of words."""
    found = np.zeros(len(starts), dtype=np.uint64)
    for n in np.unique(lengths):
        own = np.flatnonzero(lengths == n)
        at = starts[own]
        # Spans of one length are hashed together, each on its own words.
        spans = hashes[at[:, None] + np.arange(n)]
        found[own] = mix((mix(spans + np.arange(n, dtype=np.uint64)[None, :])).sum(axis=1, dtype=np.uint64) + np.uint64(n))
    return found


def _shared_runs(
    part: pa.RecordBatch, window: int
) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs whose anchor other documents have: text, first word, words, anchor and id of each."""
    words = find_words(part.column("text"))
    text, start, n_windows, anchor = anchored_runs(words, window)
    wanted, crowded = (
        [np.array(x, dtype=np.int64).view(np.uint64) for x in part.column(name).to_pylist()] for name in ("anchors", "crowded")
    )
    keep = np.zeros(len(text), dtype=bool)
    single = np.zeros(len(text), dtype=bool)
    cuts = np.searchsorted(text, np.arange(part.num_rows + 1))
    for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
        keep[a:b] = np.isin(anchor[a:b], wanted[i])
        if len(crowded[i]):
            single[a:b] = np.isin(anchor[a:b], crowded[i])
    text, start, n_windows, anchor, single = (x[keep] for x in (text, start, n_windows, anchor, single))
    if single.any():
        times = np.where(single, n_windows, 1)
        step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        text, start, anchor = np.repeat(text, times), np.repeat(start, times) + step, np.repeat(anchor, times)
        n_windows, single = np.repeat(np.where(single, 1, n_windows), times), np.repeat(single, times)
    lengths = n_windows + window - 1
    keys = _hash_spans(words.hashes, start, lengths)
    return words, text, start, lengths, np.where(single, keys, anchor), keys


def _passages(batches: Iterator[pa.RecordBatch], window: int, n_shards: int) -> Iterator[pa.RecordBatch]:
    """The text of shared runs; a task sends equal runs once, unless a new one widens their ids."""
    sent: dict[int, tuple[int, int]] = {}
    for batch in batches:
        for part in slices(batch):
            words, text, start, lengths, anchor, keys = _shared_runs(part, window)
            ids, raw, rows = part.column("doc_id").to_pylist(), words.data.tobytes(), []
            for t, a, n, where, key in zip(*(x.tolist() for x in (text, start, lengths, anchor, keys)), strict=True):
                low, high = sent.get(key, (ids[t], ids[t] - 1))
                if ids[t] < low or ids[t] > high:
                    first = key not in sent
                    sent[key] = min(low, ids[t]), max(high, ids[t])
                    # One more row tells the shard that there are several documents.
                    if first or ids[t] < low or low == high:
                        rows.append((where % n_shards, ids[t], raw[words.starts[a] : words.ends[a + n - 1]]))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([r[0] for r in rows], pa.int32()),
                    pa.array([r[1] for r in rows], pa.int64()),
                    pa.array([r[2] for r in rows], pa.binary()).cast(pa.string()),
                ],
                ["shard", "doc_id", "passage"],
            )


def _places(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Where each shared run stands, without its text."""
    for batch in batches:
        for part in slices(batch):
            words, text, start, _, _, keys = _shared_runs(part, window)
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys.view(np.int64)),
                    pa.array(ids[text], pa.int64()),
                    pa.array(text_ids(words)[text]),
                    pa.array((start - words.bounds[text]).astype(np.int32)),
                ],
                ["passage_id", "doc_id", "text_id", "start"],
            )


def text_ids(words: Words) -> np.ndarray:
    """A hash of each text's words, which tells texts apart that share an id."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words.hashes) * np.arange(1, len(words.hashes) + 1, dtype=np.uint64))])
    flat = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words.hashes))])
    a, b = words.bounds[:-1], words.bounds[1:]
    return mix(sums[b] - sums[a] - (flat[b] - flat[a]) * a.astype(np.uint64)).view(np.int64)


def _earlier(shard: pa.Table, window: int) -> pa.Table:
    """Runs of windows that an earlier document has than some document with the passage."""
    words = find_words(shard.column("passage").combine_chunks())
    lengths = np.diff(words.bounds)
    keys, at, codes = np.unique(_hash_spans(words.hashes, words.bounds[:-1], lengths), return_index=True, return_inverse=True)
    first = np.full(len(keys), np.iinfo(np.int64).max)
    last = np.full(len(keys), np.iinfo(np.int64).min)
    ids = shard.column("doc_id").to_numpy()
    np.minimum.at(first, codes, ids)
    np.maximum.at(last, codes, ids)
    # Each distinct passage is indexed once.
    lengths = lengths[at]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    where = np.repeat(words.bounds[at] - bounds[:-1], lengths) + np.arange(bounds[-1])
    found = FMIndex(words.hashes[where], bounds, window).earliest(first)
    owner = np.repeat(np.arange(len(keys)), lengths)
    hit = np.flatnonzero(found < last[owner])
    new = np.concatenate([[True], (np.diff(hit) > 1) | (np.diff(found[hit]) != 0) | (np.diff(owner[hit]) != 0)])[: len(hit)]
    starts = np.flatnonzero(new)
    runs = hit[starts]
    return pa.table(
        {
            "passage_id": pa.array(keys[owner[runs]].view(np.int64)),
            "offset": pa.array((runs - bounds[owner[runs]]).astype(np.int32)),
            "n_windows": pa.array(np.diff(np.append(starts, len(hit))).astype(np.int32)),
            "first_doc": pa.array(found[runs]),
        }
    )


def _keep(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            rows, ids = [], None
            for i, (text, spans) in enumerate(zip(part.column("text").to_pylist(), part.column("spans").to_pylist(), strict=True)):
                words = (text or "").encode().split()
                n_words = len(words)
                if spans:
                    ids = text_ids(find_words(part.column("text"))) if ids is None else ids
                    removed = np.zeros(n_words + 1, dtype=np.int64)
                    for span in spans:
                        if span["text_id"] == ids[i]:
                            removed[span["start"]] += 1
                            removed[span["start"] + span["n_windows"] + window - 1] -= 1
                    words = [words[k] for k in np.flatnonzero(np.cumsum(removed[:-1]) == 0)]
                rows.append((n_words, n_words - len(words), b" ".join(words)))
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate([pa.int64(), pa.int64(), pa.binary()])]
            columns[2] = columns[2].cast(pa.string())
            names = ["doc_id", "n_words", "n_removed", "kept_text"]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names)
