"""SentencePiece encoding of whole texts that keeps track of where each piece comes from.

Texts are normalised here, by the model's own compiled character map: at each place the longest
entry is replaced. Every normalised byte remembers the source byte that it stands for, so each piece
can be projected back onto the original text. The normalised text is then split into pieces word by
word. No piece of the model spans two words, so words that a worker has met before are not split
again, and the result equals that of splitting the text at once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from spreadledger.llm.tables import texts
from spreadledger.llm.words import SLICE_BYTES, slices, stretch_hashes, text_bytes

#: Words that a Python worker remembers at a time.
MEMORY = 500_000
#: The mark of a space inside pieces.
MARK = "▁".encode()
#: Between these letters, a space stands for itself alone under any normalisation.
PLAIN_SPACE = re.compile("(?<=[a-z]) (?=[a-z])")


def encode_pieces(
    docs: DataFrame,
    model_file: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    decoded: bool = False,
) -> DataFrame:
    """One row per document: ``doc_id, ids, edges``, and with ``decoded`` the ``text`` that the
    library decodes from the ids again.

    ``ids`` are those that the sentencepiece library gives, without begin or end ids. Piece ``i``
    stands for the bytes from ``edges[i]`` to ``edges[i + 1]`` of the original text in UTF-8 (none,
    if a piece before it stands for the same character). NULL and empty texts have no pieces.

    ``model_file`` is a BPE model with byte fallback that every executor can read; by default
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names. Models whose pieces span words
    or that have user-defined symbols are refused.
    """
    path = _path(model_file)
    schema = "doc_id long, ids array<int>, edges array<int>"
    if decoded:
        return texts(docs, id_column, text_column).mapInArrow(
            lambda batches: _decoded(_encoded(batches, path), path), f"{schema}, text string"
        )
    return texts(docs, id_column, text_column).mapInArrow(lambda batches: _encoded(batches, path), schema)


def decode_pieces(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """The rows of ``encode_pieces`` with the ``text`` that the model decodes from ``ids``."""
    path = _path(model_file)
    return encoded.select("doc_id", "ids", "edges").mapInArrow(
        lambda batches: _decoded(batches, path), "doc_id long, ids array<int>, edges array<int>, text string"
    )


def _path(model_file: str | None) -> str:
    return model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class CharacterMap:
    """The compiled character map of a model: a double-array trie of byte strings and their replacements."""

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64)
        self.replacements = np.frombuffer(compiled, np.uint8, offset=4 + size)
        self.stops = np.flatnonzero(self.replacements == 0)

    def longest(self, data: np.ndarray, at: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The length of the longest entry from each place on (0: none) and where its replacement starts."""
        lengths, values = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        alive, depth = np.arange(len(at)), 0
        nodes = np.full(len(at), self._children(self.units[:1])[0])
        while len(alive):
            inside = at[alive] + depth < limits[alive]
            alive, nodes = alive[inside], nodes[inside]
            byte = data[at[alive] + depth]
            nodes = nodes ^ byte
            units = self.units[nodes]
            match = (units & 0x800000FF) == byte
            alive, units, depth = alive[match], units[match], depth + 1
            nodes = nodes[match] ^ self._children(units)
            entry = (units >> 8) & 1 == 1
            lengths[alive[entry]] = depth
            values[alive[entry]] = self.units[nodes[entry]] & 0x7FFFFFFF
        return lengths, values

    @staticmethod
    def _children(units: np.ndarray) -> np.ndarray:
        return (units >> 10) << ((units & 0x200) >> 6)


class PieceEncoder:
    """Splits blocks of texts into pieces; remembers the pieces of words."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        kind, trained, rules = model.SentencePiece, model.trainer_spec, model.normalizer_spec
        if trained.model_type != trained.BPE or not trained.byte_fallback or trained.treat_whitespace_as_suffix:
            raise ValueError("The model must be a BPE model with byte fallback and spaces before words.")
        if any(x.type == kind.USER_DEFINED or "▁" in x.piece.lstrip("▁") for x in model.pieces):
            raise ValueError("The model has user-defined symbols or pieces that span words.")
        #: Bytes of normalised text that each piece stands for.
        self.sizes = np.array([1 if x.type == kind.BYTE else len(x.piece.encode()) for x in model.pieces])
        self.map = CharacterMap(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        self.prefix, self.single, self.escape = rules.add_dummy_prefix, rules.remove_extra_whitespaces, rules.escape_whitespaces
        # The library splits text that is normalised already.
        rules.precompiled_charsmap = b""
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
        self.splitter = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.known: dict[int, bytes] = {}

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Pieces of all texts end to end: their ids, where each begins in its text, the number of
        pieces before each text, and where the last piece of each text ends."""
        data, offsets = text_bytes(column)
        normal, origin, bounds, stops = self.normalise(data, offsets)
        # A word starts with a text, or with a mark that follows anything but a mark.
        marks = np.zeros(len(normal) + 3, dtype=bool)
        marks[: max(len(normal) - 2, 0)] = (normal[:-2] == MARK[0]) & (normal[1:-1] == MARK[1]) & (normal[2:] == MARK[2])
        starting = marks[: len(normal)].copy()
        starting[3:] &= ~marks[: max(len(normal) - 3, 0)]
        filled = np.diff(bounds) > 0
        starting[bounds[:-1][filled]] = True
        starts = np.flatnonzero(starting)
        ends = np.append(starts[1:], len(normal))[: len(starts)]

        keys, first, words = np.unique(stretch_hashes(normal, starts, ends), return_index=True, return_inverse=True)
        found = list(map(self.known.get, keys.tolist()))
        new = [i for i, ids in enumerate(found) if ids is None]
        raw = normal.tobytes()
        spelled = [raw[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)]
        if len(self.known) + len(new) > MEMORY:
            self.known.clear()
        for i, ids in zip(new, self.splitter.encode(spelled, num_threads=1), strict=True):
            found[i] = array("i", ids).tobytes()
        self.known.update(zip(keys[new].tolist(), (found[i] for i in new), strict=True))

        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids = np.frombuffer(b"".join(found), dtype=np.int32)
        counts = sizes[words]
        before = np.concatenate([[0], np.cumsum(counts)])
        ids = ids[np.repeat((np.cumsum(sizes) - sizes)[words] - before[:-1], counts) + np.arange(before[-1])]
        places = np.cumsum(self.sizes[ids]) - self.sizes[ids]
        numbers = before[np.searchsorted(starts, bounds)]
        return ids, origin[places] - np.repeat(offsets[:-1], np.diff(numbers)), numbers, stops - offsets[:-1]

    def normalise(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Normalised texts end to end, the source byte of each of their bytes, where each text
        starts, and where the source of each text ends."""
        leads = np.flatnonzero((data & 0xC0) != 0x80)
        sizes = np.diff(np.append(leads, len(data)))
        normal = data
        if self.map:
            matched, values = self.map.longest(data, leads, np.repeat(offsets[1:], np.diff(np.searchsorted(leads, offsets))))
            kept = np.ones(len(leads), dtype=bool)
            for i in np.flatnonzero(matched > sizes).tolist():
                if kept[i]:
                    kept[i + 1 : np.searchsorted(leads, leads[i] + matched[i])] = False
            source = np.concatenate([data, self.map.replacements])
            lengths = self.map.stops[np.searchsorted(self.map.stops, values)] - values
            froms = np.where(matched > 0, values + len(data), leads)[kept]
            sizes = np.where(matched > 0, lengths, sizes)[kept]
            leads = leads[kept]
            normal = source[np.repeat(froms - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
        origin = np.repeat(leads, sizes)
        bounds = np.searchsorted(origin, offsets)
        stops = offsets[1:].copy()

        if self.single:
            space = normal == 0x20
            after = np.concatenate([[True], space[:-1]])[: len(space)]
            after[bounds[:-1][bounds[:-1] < len(space)]] = True
            kept = ~(space & after)
            normal, origin, bounds = self._without(~kept, normal, origin, bounds)
            dropped = np.zeros(len(normal), dtype=bool)
            for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                text = normal[max(a, b - 3) : b].tobytes()
                while text and (text[-1:] == b" " or text[-3:] == MARK):
                    b -= 1 if text[-1:] == b" " else 3
                    text = normal[max(a, b - 3) : b].tobytes()
                if b < bounds[i + 1]:
                    dropped[b : bounds[i + 1]] = True
                    stops[i] = origin[b]
            normal, origin, bounds = self._without(dropped, normal, origin, bounds)
        if self.prefix:
            filled = np.diff(bounds) > 0
            heads = bounds[:-1][filled]
            normal, origin = np.insert(normal, heads, 0x20), np.insert(origin, heads, origin[heads])
            bounds = bounds + np.concatenate([[0], np.cumsum(filled)])
        if self.escape:
            space = normal == 0x20
            widths = np.where(space, len(MARK), 1)
            ends = np.concatenate([[0], np.cumsum(widths)])
            normal, origin, bounds = np.repeat(normal, widths), np.repeat(origin, widths), ends[bounds]
            for i, byte in enumerate(MARK):
                normal[ends[:-1][space] + i] = byte
        return normal, origin, bounds, stops

    @staticmethod
    def _without(dropped: np.ndarray, normal: np.ndarray, origin: np.ndarray, bounds: np.ndarray) -> tuple:
        before = np.concatenate([[0], np.cumsum(~dropped)])
        return normal[~dropped], origin[~dropped], before[bounds]


#: One encoder for all tasks of a Python worker, so that they share the words it knows.
encoder = lru_cache(maxsize=1)(PieceEncoder)


@lru_cache(maxsize=1)
def _library(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def _encoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            column = part.column("text")
            longest = pc.max(pc.binary_length(column)).as_py() or 0
            if longest <= 2 * SLICE_BYTES or not encoder(path).prefix:
                ids, begins, numbers, stops = encoder(path).encode(column)
            else:
                rows = [_in_parts(encoder(path), text or "") for text in column.to_pylist()]
                ids, begins = (np.concatenate([row[i] for row in rows]) for i in (0, 1))
                numbers = np.cumsum([0, *(len(row[0]) for row in rows)])
                stops = np.array([row[2] for row in rows])
            # Each text has one edge more than pieces: the end of the last one.
            edges = np.insert(begins, numbers[1:], stops).astype(np.int32)
            numbers = numbers.astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.ListArray.from_arrays(pa.array(numbers), pa.array(ids)),
                    pa.ListArray.from_arrays(pa.array(numbers + np.arange(len(numbers), dtype=np.int32)), pa.array(edges)),
                ],
                ["doc_id", "ids", "edges"],
            )


def _in_parts(pieces: PieceEncoder, text: str) -> tuple[np.ndarray, np.ndarray, int]:
    """The ids, begins and end of a very long text, encoded in parts that bound the memory.

    It is cut at single spaces between letters. The part after one starts with the mark of a space
    in any case, which then stands for the space that was cut out.
    """
    ids, begins, begin, at, stop = [], [], 0, 0, 0
    while True:
        space = PLAIN_SPACE.search(text, begin + SLICE_BYTES)
        part = text[begin : space.start() if space else len(text)]
        own, places, _, (end,) = pieces.encode(pa.array([part]))
        places[1:] += at
        if len(places):
            places[0] += at - (begin > 0)
        ids.append(own)
        begins.append(places)
        stop = at + int(end)
        if not space:
            return np.concatenate(ids), np.concatenate(begins), stop
        begin, at = space.end(), at + len(part.encode()) + 1


def _decoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column("ids")
        ids, edges = column.flatten().to_numpy(), np.cumsum([0, *pc.fill_null(pc.list_value_length(column), 0).to_pylist()])
        decoded = [_library(path).decode(ids[a:b]) if b > a else "" for a, b in zip(edges, edges[1:], strict=False)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.string())], [*batch.schema.names, "text"])
