"""Batches of sequences with little padding, from optimal length buckets.

The histogram of sequence lengths is the only thing the whole corpus is reduced to; it has at most
``max_tokens`` rows. Dynamic programming over it chooses the bucket boundaries with the fewest
padding tokens. Inside each bucket, sequences are dealt into batches within the token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadledger.llm.tables import column, saved

#: Sequences that are numbered together; larger buckets are split evenly.
NUMBERED = 50_000


def pack(
    lengths: DataFrame,
    id_column: str = "doc_id",
    tokens_column: str = "n_tokens",
    max_tokens: int = 2048,
    n_buckets: int = 16,
    batch_tokens: int = 65_536,
) -> DataFrame:
    """One row per sequence: ``doc_id, part, first_token, n_tokens, padded_to, batch_id``.

    A document of more than ``max_tokens`` tokens is cut into several sequences, all full but the
    last, so that no token is lost. All sequences of a batch are padded to the same length, and
    their number times that length is at most ``batch_tokens``. Documents with a NULL or zero
    count give one empty sequence in no batch (``padded_to`` 0, ``batch_id`` NULL).
    """
    if batch_tokens < max_tokens:
        raise ValueError("A batch must hold at least one full sequence.")
    counts = lengths.select(
        column(id_column).cast("long").alias("doc_id"),
        F.coalesce(column(tokens_column).cast("long"), F.lit(0)).alias("total"),
    )
    sequences = saved(
        counts.withColumn("part", F.explode(F.expr(f"sequence(0, greatest(0, (total - 1) div {max_tokens}))")))
        .withColumn("first_token", F.col("part") * max_tokens)
        .select(
            "doc_id",
            "part",
            "first_token",
            F.least(F.lit(max_tokens), F.col("total") - F.col("first_token")).alias("n_tokens"),
        ),
        "packing",
    )
    histogram = np.zeros(max_tokens + 1, dtype=np.int64)
    for n_tokens, n in sequences.filter("n_tokens > 0").groupBy("n_tokens").count().toLocalIterator():
        histogram[n_tokens] = n
    bounds = bucket_bounds(histogram, n_buckets)
    if not bounds:
        return sequences.selectExpr("*", "0L as padded_to", "cast(null as string) as batch_id")

    filled = [int(histogram[a + 1 : b + 1].sum()) for a, b in zip([0, *bounds], bounds, strict=False)]
    padded = F.lit(0)
    shards = F.lit(1)
    for bound, n in reversed(list(zip(bounds, filled, strict=True))):
        padded = F.when(F.col("n_tokens") <= bound, bound).otherwise(padded)
        shards = F.when(F.col("n_tokens") <= bound, n // NUMBERED + 1).otherwise(shards)
    dealt = (
        sequences.withColumn("padded_to", F.when(F.col("n_tokens") > 0, padded).otherwise(0).cast("long"))
        .withColumn("shards", shards)
        .withColumn("shard", F.expr("pmod(xxhash64(doc_id, part), shards)"))
    )
    place = F.row_number().over(Window.partitionBy("padded_to", "shard").orderBy("doc_id", "part")) - 1
    number = F.floor(place / F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("padded_to"))))
    return dealt.withColumn(
        "batch_id",
        F.when(F.col("n_tokens") > 0, F.concat_ws("-", "padded_to", "shard", number.cast("string"))),
    ).drop("shards", "shard")


def bucket_bounds(histogram: np.ndarray, n_buckets: int) -> list[int]:
    """Upper lengths of at most ``n_buckets`` buckets that pad the sequences with the fewest tokens.

    ``histogram[n]`` is the number of sequences of ``n`` tokens. ``cost[j]`` is the least total
    padded length of all sequences of up to ``lengths[j]`` tokens with the buckets used so far.
    """
    lengths = np.flatnonzero(histogram)
    if not len(lengths):
        return []
    below = np.concatenate([[0], np.cumsum(histogram[lengths])])
    cost = below[1:] * lengths
    choices = []
    for _ in range(min(n_buckets, len(lengths)) - 1):
        # From the end of the bucket before (rows) to the end of this one (columns).
        totals = np.concatenate([[0], cost])[:, None] + (below[None, 1:] - below[:, None]) * lengths[None, :]
        totals[np.arange(len(below))[:, None] > np.arange(len(lengths))[None, :]] = np.iinfo(np.int64).max
        choices.append(totals.argmin(axis=0))
        cost = totals.min(axis=0)
    bounds, j = [], len(lengths) - 1
    for choice in reversed(choices):
        bounds.append(int(lengths[j]))
        j = int(choice[j]) - 1
        if j < 0:
            return bounds[::-1]
    return [*([int(lengths[j])]), *bounds[::-1]]
