"""Near-duplicate documents: an exact Jaccard join on word shingles with several token orders.

Order ``b`` ranks the shingles of hash class ``b`` before all others, and a document's prefix under
it is that whole class. Two sets within the threshold differ in a known number of shingles at most,
so with ``AGREEING`` (or more) classes beyond that number they have the same prefix under at least
``AGREEING`` orders. Documents that share a prefix are brought together, pairs that don't agree
under enough orders are dropped, and the rest are verified on their whole sets.

Shingles that many documents have are last in every order: a class without any other shingle says
little and is left out, unless a document consists mostly of such classes.

Equal sets are joined once, as one class of documents. A group of near copies is never expanded
into pairs of rows: its sets are compared inside tasks, block against block, and each task returns
only links that join parts not yet joined. Sets are compared by 64-bit hashes of their shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadledger.llm.graph import components
from spreadledger.llm.tables import saved, texts
from spreadledger.llm.words import find_words, mix, run_hashes, slices

#: Orders under which two documents must agree before they are verified.
AGREEING = 2
#: Documents are compared within size levels, each this many times as wide as the one below.
LEVEL_WIDTH = 1.25
#: Frequent shingles that the orders know, at most; their number changes the work, not the result.
FREQUENT = 200_000
#: They are counted in blocks of so many bytes of text, where those seen less often are left out.
COUNTED_BYTES, COUNTED_TIMES = 16 << 20, 3
#: Shingles in one side of a comparison task; larger groups are cut into blocks.
BLOCK_SHINGLES = 2_000_000


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    similarity_percent: int = 80,
) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    A-Z are lower-cased. A text with fewer words than a shingle is one shingle; one without words
    has none and links with nothing. Two documents link when their sets' Jaccard similarity is at
    least ``similarity_percent``; ``component_id`` is the smallest id that links lead to. Rows with
    a NULL id take no part in links and have a NULL component.
    """
    threshold = Fraction(similarity_percent, 100)
    rows = texts(docs, id_column, text_column)
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(rows, shingle_words))
    sets = saved(
        rows.mapInArrow(lambda batches: _sizes(batches, shingle_words), "doc_id long, n_shingles long, set_id long"),
        "similarity-join",
    )
    linked = sets.filter("doc_id is not null and n_shingles > 0")
    firsts = linked.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))

    prefixes = rows.filter("doc_id is not null").mapInArrow(
        lambda batches: _prefixes(batches, shingle_words, threshold, frequent.value), "prefix long, set_id long"
    )
    gathered = components(_sharing(prefixes))

    compared = firsts.join(
        gathered.select(F.col("node").alias("set_id"), F.col("component").alias("gathering")), "set_id"
    )
    sizes = compared.groupBy("gathering").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("n_blocks")
    )
    members = rows.join(compared.join(sizes, "gathering").drop("n_shingles"), "doc_id").mapInArrow(
        lambda batches: _shingle_sets(batches, shingle_words),
        "gathering long, n_blocks int, set_id long, shingles binary",
    )
    links = components(_blocks(members).groupBy("gathering", "left", "right").applyInArrow(
        lambda block: _links(block, similarity_percent, threshold, frequent.value), "a long, b long"
    ))
    smallest = (
        links.withColumnRenamed("node", "set_id")
        .join(firsts, "set_id")
        .groupBy("component")
        .agg(F.min("doc_id").alias("component_id"))
    )
    by_set = (
        firsts.join(links.withColumnRenamed("node", "set_id"), "set_id", "left")
        .join(smallest, "component", "left")
        .select("set_id", F.coalesce("component_id", "doc_id").alias("component_id"))
    )
    return (
        sets.join(by_set, "set_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("component_id"))
            .otherwise(F.col("doc_id"))
            .alias("component_id"),
        )
    )


def _frequent(rows: DataFrame, shingle_words: int) -> np.ndarray:
    """The hashes of the most frequent shingles, sorted; at most ``FREQUENT`` of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in slices(batch, limit=COUNTED_BYTES):
                found = [x for part in slices(block) for x in shingle_sets(part.column("text"), shingle_words)]
                values, times = np.unique(np.concatenate(found), return_counts=True)
                often = times >= COUNTED_TIMES
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values[often].view(np.int64)), pa.array(times[often])], ["shingle", "n"]
                )

    counted = rows.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "shingle").limit(FREQUENT).select("shingle").toArrow()
    return np.sort(top.column("shingle").to_numpy().view(np.uint64))


def _sharing(prefixes: DataFrame) -> DataFrame:
    """Edges ``a, b`` that join all sets with a common prefix.

    The rows are dealt out by ranges of prefix and set, so a prefix of very many sets is spread over
    several tasks. Each task links the sets of a prefix to the first of them; the prefixes at its
    two ends may go on in other tasks and are returned as well, to be linked across them.
    """
    edges = saved(
        prefixes.repartitionByRange("prefix", "set_id")
        .sortWithinPartitions("prefix", "set_id")
        .mapInArrow(_linked_runs, "a long, b long, open_prefix long"),
        "similarity-join",
    )
    ends = edges.filter("open_prefix is not null").select("open_prefix", "a")
    least = ends.groupBy("open_prefix").agg(F.min("a").alias("b"))
    return edges.filter("open_prefix is null").select("a", "b").unionByName(ends.join(least, "open_prefix").select("a", "b"))


def _linked_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges from each set to the first one with its prefix, and the first and last prefix with their first sets."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        prefixes, sets = (batch.column(name).to_numpy() for name in ("prefix", "set_id"))
        starts = np.flatnonzero(np.concatenate([[True], prefixes[1:] != prefixes[:-1]]))
        heads = sets[starts]
        if last is None:
            yield _edges(heads[:1], heads[:1], prefixes[:1])
        elif last[0] == prefixes[0]:
            heads[0] = last[1]
        last = prefixes[-1], heads[-1]
        firsts = np.repeat(heads, np.diff(np.append(starts, len(sets))))
        several = sets != firsts
        yield _edges(sets[several], firsts[several])
    if last is not None:
        yield _edges([last[1]], [last[1]], [last[0]])


def _edges(a: np.ndarray, b: np.ndarray, prefix: np.ndarray | None = None) -> pa.RecordBatch:
    columns = [pa.array(a, pa.int64()), pa.array(b, pa.int64())]
    columns.append(pa.nulls(len(a), pa.int64()) if prefix is None else pa.array(prefix, pa.int64()))
    return pa.RecordBatch.from_arrays(columns, ["a", "b", "open_prefix"])


def _blocks(members: DataFrame) -> DataFrame:
    """Each set once for every pair of blocks that its own block is in."""
    placed = members.withColumn("block", F.expr("pmod(xxhash64(set_id), n_blocks)"))
    return placed.withColumn("other", F.explode(F.expr("sequence(0, n_blocks - 1)"))).select(
        "gathering",
        F.least("block", "other").alias("left"),
        F.greatest("block", "other").alias("right"),
        "set_id",
        "shingles",
    )


def shingle_sets(column: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = find_words(column, lower=True)
    for a, b in zip(words.bounds, words.bounds[1:], strict=False):
        yield np.unique(run_hashes(words.hashes[a:b], min(shingle_words, b - a))) if b > a else words.hashes[:0]


def class_prefixes(shingles: np.ndarray, threshold: Fraction, frequent: np.ndarray) -> np.ndarray:
    """The document's prefix under every order, each as one hash.

    A pair is compared at the level of its smaller set, so a set also has prefixes for lower levels
    that hold sets within the threshold of it. There, ``most`` is the largest number of shingles in
    which such a pair can differ. Classes that are empty or have frequent shingles only give no
    prefix, unless there are so many that a pair could agree on those alone.
    """
    size, found = len(shingles), []
    level = int(math.log(size, LEVEL_WIDTH) + 1e-9) if size else -1
    codes = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(shingles + np.uint64(1)))])
    place = np.minimum(np.searchsorted(frequent, shingles), max(len(frequent) - 1, 0))
    rare = np.cumsum(np.concatenate([[False], frequent[place] != shingles if len(frequent) else np.ones(size, dtype=bool)]))
    while level >= 0 and (top := math.ceil(LEVEL_WIDTH ** (level + 1))) > threshold * size:
        most = int(top * (1 - threshold) / threshold)
        spare = AGREEING + 1 + most // 7
        orders = most + spare
        # Sorted hashes fall into the classes one after the other.
        edges = (np.arange(orders + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(orders)
        at = np.searchsorted(shingles >> np.uint64(32), edges)
        at[-1] = size
        hashes = mix((codes[at[1:]] - codes[at[:-1]]) ^ mix(np.arange(orders, dtype=np.uint64) + np.uint64(level << 32)))
        telling = rare[at[1:]] > rare[at[:-1]]
        found.append(hashes if orders - telling.sum() > spare - AGREEING else hashes[telling])
        level -= 1
    return np.concatenate(found) if found else shingles[:0]


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles)))[0].view(np.int64))


def _sizes(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            found = [(len(x), _set_id(x)) for x in shingle_sets(part.column("text"), shingle_words)]
            counts, ids = (pa.array(values, pa.int64()) for values in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), counts, ids], ["doc_id", "n_shingles", "set_id"])


def _prefixes(
    batches: Iterator[pa.RecordBatch], shingle_words: int, threshold: Fraction, frequent: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """The prefixes of all sets; of equal sets in one slice, only the first gives its own."""
    for batch in batches:
        for part in slices(batch):
            found = {_set_id(x): x for x in shingle_sets(part.column("text"), shingle_words) if len(x)}
            prefixes = [class_prefixes(x, threshold, frequent).view(np.int64) for x in found.values()]
            if prefixes:
                ids = np.repeat(np.array(list(found), dtype=np.int64), [len(x) for x in prefixes])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(prefixes)), pa.array(ids)], ["prefix", "set_id"]
                )


def _shingle_sets(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    """The sets to compare. Where an id repeats with different texts, only the wanted set is taken."""
    for batch in batches:
        for part in slices(batch):
            found = list(shingle_sets(part.column("text"), shingle_words))
            wanted = pa.array([_set_id(x) for x in found], pa.int64())
            sets = pa.RecordBatch.from_arrays(
                [*(part.column(name) for name in ("gathering", "n_blocks", "set_id")), pa.array([x.tobytes() for x in found])],
                ["gathering", "n_blocks", "set_id", "shingles"],
            )
            yield sets.filter(pc.equal(wanted, part.column("set_id")))


class Overlaps:
    """Counts how many values sets have in common, from a list of the sets that have each value."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.n = len(sets)
        owners = np.repeat(np.arange(self.n), [len(x) for x in sets])
        _, codes, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        several = times[codes] > 1
        self.codes, owners = codes[several], owners[several]
        self.at = np.searchsorted(owners, np.arange(self.n + 1))
        self.owners = owners[np.argsort(self.codes, kind="stable")]
        self.times = np.where(times > 1, times, 0)
        self.first = np.cumsum(self.times) - self.times

    def of(self, i: int) -> np.ndarray:
        """The number of values that set ``i`` has in common with every set."""
        own = self.codes[self.at[i] : self.at[i + 1]]
        times = self.times[own]
        places = np.repeat(self.first[own] - np.cumsum(times) + times, times) + np.arange(times.sum())
        return np.bincount(self.owners[places], minlength=self.n)


def _links(block: pa.Table, similarity_percent: int, threshold: Fraction, frequent: np.ndarray) -> pa.Table:
    """Links that join the sets of a block pair as far as similar pairs join them."""
    ids = block.column("set_id").to_numpy()
    order = np.unique(ids, return_index=True)[1]
    ids = ids[order]
    values = block.column("shingles").to_pylist()
    shingles = [np.frombuffer(values[i], dtype=np.uint64) for i in order]
    sizes = np.array([len(x) for x in shingles])
    part, found = np.arange(len(ids)), []
    if len(ids) > 1:
        agreeing = Overlaps([class_prefixes(x, threshold, frequent) for x in shingles])
        values, codes = np.unique(np.concatenate(shingles), return_inverse=True)
        codes, marks = np.split(codes, np.cumsum(sizes)[:-1]), np.zeros(len(values), dtype=bool)
        for i in range(len(ids) - 1):
            others = np.flatnonzero((agreeing.of(i) >= AGREEING) & (part != part[i]) & (np.arange(len(ids)) > i))
            small, large = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
            others = others[100 * small >= similarity_percent * large]
            marks[codes[i]] = True
            for j in others:
                # Sets that are joined by now need no further link.
                if part[j] != part[i]:
                    both = int(np.count_nonzero(marks[codes[j]]))
                    if 100 * both >= similarity_percent * (sizes[j] + sizes[i] - both):
                        part[part == part[j]] = part[i]
                        found.append((ids[i], ids[j]))
            marks[codes[i]] = False
    return pa.table({k: pa.array([x[n] for x in found], pa.int64()) for n, k in enumerate("ab")})
