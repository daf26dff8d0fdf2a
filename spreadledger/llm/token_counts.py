"""Exact token counts of whole texts, in pieces that a tokenizer handles at a bounded cost.

A huge document is encoded in overlapping chunks. Two neighbours are joined at a token start that
both found in their overlap and that no context can move: white space after another character, where
a byte-level pre-tokenizer always starts anew. Where the overlap has no such place, it is widened.

By the same rule any other text is a sequence of pieces (the white space before a word, and the word)
whose counts add up. Pieces that a Python worker has met before are not encoded again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from spreadledger.llm.tables import texts
from spreadledger.llm.words import find_words, slices, stretch_hashes

CHUNK_CHARS = 100_000
OVERLAP_CHARS = 200
#: Counts of pieces that a Python worker remembers at a time, and pieces that are encoded together.
MEMORY, ENCODED = 2_000_000, 10_000

STABLE = re.compile(r"(?<=\S)[ \t\n\r\v\f]")
#: White space that ends no word here but joins the white space around it.
OTHER_SPACE = "[" + "".join(map(chr, [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])) + "]"


def token_counts(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    limit: int = 1024,
) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``tokenizer_file`` is a byte-level BPE file of the ``tokenizers`` library that every executor
    can read; by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names. Special
    strings inside a text count as the library counts them. NULL and empty texts have no tokens.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (
        texts(docs, id_column, text_column)
        .mapInArrow(lambda batches: _counts(batches, path), "doc_id long, n_bytes long, n_tokens long")
        .selectExpr("doc_id", "n_bytes", "n_tokens", f"n_tokens > {limit} as over_limit")
    )


def token_starts(tokenizer: Tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> np.ndarray:
    """Where each token of ``text`` starts, in characters; equal to encoding it at once."""

    def encode(begin: int, end: int) -> np.ndarray:
        found = tokenizer.encode(text[begin:end], add_special_tokens=False).offsets
        return np.fromiter((a for a, _ in found), np.int64, len(found)) + begin

    parts, begin, trusted = [], 0, 0
    end = min(chunk, len(text))
    here = encode(begin, end)
    while end < len(text):
        width = overlap
        while True:
            then = max(begin + 1, end - width)
            following = encode(then, after := min(then + max(chunk, 2 * width), len(text)))
            common = np.intersect1d(here[here > max(then, trusted)], following)
            cut = next((int(x) for x in common if STABLE.match(text, int(x))), None)
            if cut is not None or after == len(text) == end:
                break
            width *= 2
            end = min(end + width, len(text))
            here = encode(begin, end)
            if end == len(text):
                break
        if cut is None:
            break
        parts.append(here[(here >= trusted) & (here < cut)])
        begin, end, here, trusted = then, after, following, cut
    return np.concatenate([*parts, here[here >= trusted]])


class PieceCounter:
    """Counts the tokens of documents from their pieces, remembering those it has met."""

    def __init__(self, path: str) -> None:
        # A task has one core, and Spark runs many of them.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.known = Tokenizer.from_file(path), {}

    def count(self, column: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        huge = pc.greater(pc.utf8_length(column), CHUNK_CHARS)
        whole = pc.fill_null(pc.or_(huge, pc.match_substring_regex(column, OTHER_SPACE)), False)
        counts = np.zeros(len(column), dtype=np.int64)
        counts[~whole.to_numpy(zero_copy_only=False)] = self._from_pieces(column.filter(pc.invert(whole)))
        for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            counts[i] = len(token_starts(self.tokenizer, column[int(i)].as_py()))
        return counts

    def _from_pieces(self, column: pa.Array) -> np.ndarray:
        words = find_words(column)
        n_docs, n = len(words.bounds) - 1, len(words.starts)
        sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        # A piece starts where the word before it ends, or with its text.
        docs = np.repeat(np.arange(n_docs), np.diff(words.bounds))
        begins = np.maximum(np.concatenate([[0], words.ends[:-1]]) if n else words.starts, (ends - sizes)[docs])
        last = np.where(np.diff(words.bounds) > 0, words.ends[np.maximum(words.bounds[1:] - 1, 0)] if n else 0, ends - sizes)
        tails = np.flatnonzero(last < ends)  # white space after the last word
        begins, stops = np.concatenate([begins, last[tails]]), np.concatenate([words.ends, ends[tails]])
        docs = np.concatenate([docs, tails])
        if not len(docs):
            return np.zeros(n_docs, dtype=np.int64)
        keys, at, codes = np.unique(stretch_hashes(words.data, begins, stops), return_index=True, return_inverse=True)
        counts = np.fromiter(map(self.known.get, keys.tolist(), [-1] * len(keys)), np.int64, len(keys))
        new = np.flatnonzero(counts < 0)
        raw = words.data.tobytes()
        for some in np.array_split(new, len(new) // ENCODED + 1):
            pieces = [raw[a:b].decode() for a, b in zip(begins[at[some]].tolist(), stops[at[some]].tolist(), strict=True)]
            counts[some] = list(map(len, self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)))
        if len(self.known) + len(new) > MEMORY:
            self.known.clear()
        self.known.update(zip(keys[new].tolist(), counts[new].tolist(), strict=True))
        return np.bincount(docs, counts[codes], n_docs).astype(np.int64)


#: One counter for all tasks of a Python worker, so that they share the pieces it knows.
counter = lru_cache(maxsize=1)(PieceCounter)


def _counts(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            text = part.column("text")
            n_bytes = pc.fill_null(pc.binary_length(text), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), n_bytes, pa.array(counter(path).count(text))], ["doc_id", "n_bytes", "n_tokens"]
            )
