"""Collocations: phrases whose words occur together far more often than apart.

Phrases are mined by sampling, after Toivonen. A sample proposes the phrases that are probably
frequent. One pass over all texts then counts those phrases and their negative border: every phrase
whose shorter parts were all proposed. Single words are the border of the empty phrase, so all of
them are counted. A border phrase that turns out to be frequent was missed by the sample; it joins
the proposed ones, and another pass counts what became countable through it. When no border phrase
is left that fails, every frequent phrase has been counted, whatever the sample held.

These passes know phrases by 64-bit codes. A last one spells the frequent phrases and counts them as
text, so that no two phrases share a count. Sets of codes are kept as sieves of fixed size. A sieve
may let through a phrase that nobody put in, which is then counted like the others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadledger.llm.tables import column, saved
from spreadledger.llm.words import SOLID, Words, find_words, mix, slices

#: Bytes that end a piece of text; phrases do not reach over them.
BREAKS = np.zeros(256, dtype=bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
BREAK = re.compile("[.,;:!?\n-\r]")
IN_WORDS = SOLID & ~BREAKS
#: Phrases are counted in blocks of about so many bytes of text before they are shuffled.
COUNTED_BYTES = 2 << 20
#: The sieve has 2 ** SIEVE_BITS bits (16 MB) in 2 ** SHARD_BITS shards.
SIEVE_BITS, SHARD_BITS = 27, 6
#: Parts of a language whose phrases are ranked apart at first.
RANKED_PARTS = 32


def collocations(
    docs: DataFrame,
    text_column: str = "text",
    group_column: str = "lang",
    max_words: int = 3,
    least_count: int = 10,
    covered_percent: int = 50,
    most: int = 2000,
    sample_share: float = 0.25,
) -> DataFrame:
    """The best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A-Z are lower-cased and texts are cut into pieces at ``.,;:!?`` and line ends; words are what
    spaces and tabs separate. A phrase has 2 to ``max_words`` words of one piece and occurs at least
    ``least_count`` times (``a``). It is scored by its weakest cut into a first part with ``l``
    occurrences and a rest with ``r``: ``floor(1000000 * a * a / (l * r))``; of equal cuts the first
    counts. Phrases inside a longer one that has ``covered_percent`` of their occurrences are left
    out. ``n`` is the number of words of the language. A NULL language counts as ``und``; NULL and
    empty texts have no words. Rows that repeat count each time.
    """
    rows = docs.select(
        F.coalesce(column(group_column).cast("string"), F.lit("und")).alias("lang"),
        column(text_column).cast("string").alias("text"),
    ).filter("text is not null")
    phrases = saved(frequent_phrases(rows, max_words, least_count, sample_share), "collocations")

    order = F.desc("score"), F.desc("a"), "phrase"
    # A language may have most phrases: the best of each part are found first, then the best of those.
    in_part, best = (Window.partitionBy("lang", *part).orderBy(*order) for part in (["part"], []))
    totals = phrases.filter("words = 0").select("lang", F.col("times").alias("n"))
    return (
        _uncovered(_scored(phrases, max_words), phrases, max_words, covered_percent)
        .withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS)))
        .withColumn("rank", F.row_number().over(in_part))
        .filter(F.col("rank") <= most)
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= most)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )


def frequent_phrases(rows: DataFrame, max_words: int, least_count: int, sample_share: float = 0.25) -> DataFrame:
    """All phrases of up to ``max_words`` words with at least ``least_count`` occurrences:
    ``lang, words, phrase, times``. The empty phrase (``words`` 0) occurs once with every word.
    """
    spark = rows.sparkSession
    lowered = max(1, int(0.8 * sample_share * least_count))
    sample = rows.sample(sample_share, seed=1).mapInArrow(
        lambda batches: _sampled(batches, max_words - 1), "code long, times long"
    )
    proposed = sample.groupBy("code").agg(F.sum("times").alias("times")).filter(F.col("times") >= lowered)
    before, sieve, frequent = None, Sieve.empty().joined(proposed), Sieve.empty()
    while sieve != before:
        shared = spark.sparkContext.broadcast((sieve, before))
        counted = rows.mapInArrow(
            lambda batches, shared=shared: _counted(batches, max_words, *shared.value), "code long, words int, times long"
        )
        found = saved(
            counted.groupBy("code", "words").agg(F.sum("times").alias("times")).filter(F.col("times") >= least_count),
            "collocations",
        )
        frequent = frequent.joined(found)
        # The longest phrases are no part of others: those that the sample missed need no further pass.
        before, sieve = sieve, sieve.joined(found.filter(F.col("words") < max_words))

    shared = spark.sparkContext.broadcast(frequent)
    spelled = rows.mapInArrow(
        lambda batches: _spelled(batches, max_words, shared.value), "lang string, words int, phrase string, times long"
    )
    return (
        spelled.groupBy("lang", "words", "phrase")
        .agg(F.sum("times").alias("times"))
        .filter((F.col("times") >= least_count) | (F.col("words") == 0))
    )


@dataclass(eq=False)
class Sieve:
    """A set of phrase codes of bounded size that may hold others too, but never lacks one."""

    bits: np.ndarray

    @staticmethod
    def empty() -> Sieve:
        return Sieve(np.zeros(1 << (SIEVE_BITS - 3), dtype=np.uint8))

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Sieve) and np.array_equal(self.bits, other.bits)

    def has(self, codes: np.ndarray) -> np.ndarray:
        found = np.ones(len(codes), dtype=bool)
        for place in _places(codes):
            found &= (self.bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
        return found

    def joined(self, codes: DataFrame) -> Sieve:
        """This sieve with the codes of a table; the bits of a shard are set in one task."""
        shards = codes.repartition(F.shiftrightunsigned("code", 64 - SHARD_BITS)).sortWithinPartitions("code")
        size = len(self.bits) >> SHARD_BITS
        bits = self.bits.copy()
        for shard, block in shards.select("code").mapInArrow(_blocks, "shard int, bits binary").collect():
            bits[shard * size : (shard + 1) * size] |= np.frombuffer(block, dtype=np.uint8)
        return Sieve(bits)


def _places(codes: np.ndarray) -> Iterator[np.ndarray]:
    """Two bits for each code, both in the shard that its first bits name."""
    shard = (codes >> np.uint64(64 - SHARD_BITS)) << np.uint64(SIEVE_BITS - SHARD_BITS)
    inside = np.uint64((1 << (SIEVE_BITS - SHARD_BITS)) - 1)
    yield (shard | (codes & inside)).view(np.int64)
    yield (shard | ((codes >> np.uint64(SIEVE_BITS - SHARD_BITS)) & inside)).view(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bits of each shard; the codes come in order, so that one shard is open at a time."""
    size = 1 << (SIEVE_BITS - SHARD_BITS)
    open_shard, block = None, np.zeros(size, dtype=bool)

    def packed() -> pa.RecordBatch:
        bits = np.packbits(block, bitorder="little").tobytes()
        return pa.RecordBatch.from_arrays([pa.array([open_shard], pa.int32()), pa.array([bits])], ["shard", "bits"])

    for batch in batches:
        codes = batch.column(0).to_numpy().view(np.uint64)
        shards = (codes >> np.uint64(64 - SHARD_BITS)).astype(np.int64)
        for shard in np.unique(shards).tolist():
            if shard != open_shard:
                if open_shard is not None:
                    yield packed()
                open_shard, block[:] = shard, False
            for place in _places(codes[shards == shard]):
                block[place - shard * size] = True
    if open_shard is not None:
        yield packed()


def _bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of rows with a bounded size; longer texts are cut where pieces end."""
    for batch in batches:
        for part in slices(batch, limit=COUNTED_BYTES):
            if pc.sum(pc.binary_length(part.column("text"))).as_py() <= 2 * COUNTED_BYTES:
                yield part
                continue
            for lang, text in zip(*(part.column(x).to_pylist() for x in ("lang", "text")), strict=True):
                begin = 0
                while begin < len(text):
                    found = BREAK.search(text, begin + COUNTED_BYTES // 2)
                    end = found.end() if found else len(text)
                    yield pa.RecordBatch.from_pydict({"lang": [lang], "text": [text[begin:end]]})
                    begin = end


def _phrase_codes(words: Words, groups: np.ndarray, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1 to ``max_words`` words: a code of the phrase from each word on, and if it is in one piece."""
    if not len(words.starts):
        return
    passed = np.concatenate([[0], np.cumsum(BREAKS[words.data], dtype=np.int32)])
    follows = passed[words.ends[:-1]] == passed[words.starts[1:]]
    edges = words.bounds[(words.bounds > 0) & (words.bounds < len(words.starts))]
    follows[edges - 1] = False
    single = mix(words.hashes + np.repeat(groups, np.diff(words.bounds)))
    codes, inside = single, np.ones(len(single), dtype=bool)
    for length in range(1, max_words + 1):
        yield codes, inside
        codes = mix(codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[length:])
        inside = inside[:-1] & follows[length - 1 :]


def _tokenized(part: pa.RecordBatch) -> tuple[Words, pa.Array, np.ndarray]:
    """The words of a block, its languages, and the language of each row as a position in them."""
    langs = part.column("lang").dictionary_encode()
    return find_words(part.column("text"), lower=True, solid=IN_WORDS), langs.dictionary, langs.indices.to_numpy()


def _keys(langs: pa.Array) -> np.ndarray:
    return np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in langs.to_pylist()], np.uint64)


def _sampled(batches: Iterator[pa.RecordBatch], max_words: int) -> Iterator[pa.RecordBatch]:
    """How often each phrase of up to ``max_words`` words occurs, by its code alone."""
    for part in _bounded(batches):
        words, langs, rows = _tokenized(part)
        if len(words.starts):
            codes = np.concatenate([c[i] for c, i in _phrase_codes(words, _keys(langs)[rows], max_words)])
            codes, times = np.unique(codes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(times)], ["code", "times"])


def _counted(
    batches: Iterator[pa.RecordBatch], max_words: int, sieve: Sieve, before: Sieve | None
) -> Iterator[pa.RecordBatch]:
    """Occurrences of the phrases whose parts are in ``sieve``, without those counted with ``before``."""
    for part in _bounded(batches):
        words, langs, rows = _tokenized(part)
        shorter = None
        for length, (codes, inside) in enumerate(_phrase_codes(words, _keys(langs)[rows], max_words), 1):
            if length == 1:
                wanted = np.full(len(codes), before is None)
            else:
                known = sieve.has(shorter)
                wanted = inside & known[:-1] & known[1:]
                if before is not None:
                    known = before.has(shorter)
                    wanted &= ~(known[:-1] & known[1:])
            shorter = codes
            found, times = np.unique(codes[wanted], return_counts=True)
            lengths = np.full(len(found), length, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(lengths), pa.array(times)], ["code", "words", "times"]
            )


def _spelled(batches: Iterator[pa.RecordBatch], max_words: int, frequent: Sieve) -> Iterator[pa.RecordBatch]:
    """Occurrences of the phrases in ``frequent``, as text, and the number of words of each language."""
    for part in _bounded(batches):
        words, langs, rows = _tokenized(part)
        word_langs = np.repeat(rows, np.diff(words.bounds))
        yield _batch(langs, 0, pa.array([""] * len(langs)), np.bincount(word_langs, minlength=len(langs)))
        spelling = _Spelling(words)
        for length, (codes, inside) in enumerate(_phrase_codes(words, _keys(langs)[rows], max_words), 1):
            at = np.flatnonzero(inside & frequent.has(codes))
            _, first, times = np.unique(codes[at], return_index=True, return_counts=True)
            first = at[first]
            yield _batch(langs.take(pa.array(word_langs[first])), length, spelling.phrases(first, length), times)


def _batch(langs: pa.Array, length: int, phrases: pa.Array, times: np.ndarray) -> pa.RecordBatch:
    lengths = pa.array(np.full(len(times), length, dtype=np.int32))
    return pa.RecordBatch.from_arrays(
        [langs, lengths, phrases, pa.array(times.astype(np.int64))], ["lang", "words", "phrase", "times"]
    )


class _Spelling:
    """The words of a block with one space after each, so that a phrase is a stretch of bytes."""

    def __init__(self, words: Words) -> None:
        kept, data = IN_WORDS[words.data], words.data.copy()
        after = words.ends[words.ends < len(data)]
        after = after[~kept[after]]
        kept[after], data[after] = True, 0x20
        place = np.concatenate([[0], np.cumsum(kept)])
        self.data, self.starts, self.ends = data[kept], place[words.starts], place[words.ends]

    def phrases(self, first: np.ndarray, length: int) -> pa.Array:
        """The phrases of ``length`` words from the given words on."""
        begins = self.starts[first]
        sizes = self.ends[first + length - 1] - begins
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        data = self.data[np.repeat(begins - offsets[:-1], sizes) + np.arange(offsets[-1])]
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
        return pa.StringArray.from_buffers(len(first), buffers[1], buffers[2])


def _scored(phrases: DataFrame, max_words: int) -> DataFrame:
    """Phrases of two and more words with their weakest cut: ``lang, words, phrase, a, l, r, score``.

    A frequent word begins many phrases. Its joins may be skewed; both sides are read from written
    tables, so that adaptive execution can split them.
    """
    longer = phrases.filter("words > 1").select("lang", "words", "phrase", F.col("times").alias("a"))
    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).selectExpr(
        "*", "substring_index(phrase, ' ', k) as first", "substring_index(phrase, ' ', k - words) as rest"
    )
    parts = phrases.filter(F.col("words").between(1, max_words - 1))
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("times").alias("l")), ["lang", "first"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("times").alias("r")), ["lang", "rest"])
    exact = {x: f"cast({x} as decimal(19, 0))" for x in "alr"}
    scored = cuts.withColumn("score", F.expr(f"(1000000 * {exact['a']} * {exact['a']}) div ({exact['l']} * {exact['r']})"))
    weakest = F.min_by(F.struct("l", "r", "score"), F.struct("score", "k")).alias("weakest")
    return scored.groupBy("lang", "words", "phrase", "a").agg(weakest).select("lang", "words", "phrase", "a", "weakest.*")


def _uncovered(scored: DataFrame, phrases: DataFrame, max_words: int, percent: int) -> DataFrame:
    """Leave out phrases that mostly occur inside one longer phrase."""
    spelled = F.split("phrase", " ")
    inner = [
        F.when(F.col("words") >= start + length, F.array_join(F.slice(spelled, start + 1, length), " "))
        for length in range(2, max_words)
        for start in range(max_words - length + 1)
    ]
    # Phrases of the full length have parts of every length; shorter ones have no part as long as themselves.
    inner = [F.when(F.size(F.split(x, " ")) < F.col("words"), x) for x in inner]
    if not inner:
        return scored
    covering = (
        phrases.filter("words > 2")
        .select("lang", "times", F.explode(F.array(*inner)).alias("phrase"))
        .filter("phrase is not null")
        .groupBy("lang", "phrase")
        .agg(F.max("times").alias("longer"))
    )
    kept = F.coalesce(100 * F.col("longer") < percent * F.col("a"), F.lit(True))
    return scored.join(covering, ["lang", "phrase"], "left").filter(kept)
