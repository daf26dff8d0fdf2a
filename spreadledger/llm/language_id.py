"""Language identification with a small bidirectional recurrent network over bytes.

The network reads each word's bytes in both directions, gives every letter position a probability
for each language, and a document the mean over its positions. It is trained here, in numpy, by
backpropagation through time. As a position depends on its word alone, a task evaluates each
distinct word once, however often its documents repeat it.

The network only knows the languages that it was trained on, and is often sure about texts in
others. A second measure tells them apart: the share of a text's three-byte sequences that the
training texts of the predicted language have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadledger.llm.tables import column
from spreadledger.llm.words import LOWER, find_words, slices, text_bytes

UNKNOWN = "und"
FOUND = ["lang_pred", "score", "familiar"]
#: Longer words are read in parts of this many bytes.
WORD_BYTES = 16
#: Distinct words whose probabilities a task remembers at a time.
MEMORY = 1_000_000

LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class Direction:
    """One gated recurrent layer. The gates' weights (update, reset, candidate) lie side by side."""

    from_bytes: np.ndarray
    from_state: np.ndarray

    @property
    def size(self) -> int:
        return len(self.from_state)

    def forward(self, words: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each byte, ``[length, words, size]``; ``keep`` collects what training needs."""
        h, size = np.zeros((len(words), self.size), dtype=np.float32), self.size
        states = np.empty((words.shape[1], len(words), size), dtype=np.float32)
        for t in range(words.shape[1]):
            x, u = self.from_bytes[words[:, t]], h @ self.from_state
            gates = sigmoid(x[:, : 2 * size] + u[:, : 2 * size])
            z, r = gates[:, :size], gates[:, size:]
            n = np.tanh(x[:, 2 * size :] + r * u[:, 2 * size :])
            if keep is not None:
                keep.append((h, z, r, n, u[:, 2 * size :]))
            h = n + z * (h - n)
            states[t] = h
        return states

    def backward(self, words: np.ndarray, keep: list, given: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of both weights from those of the states, backwards through time."""
        by_byte, by_state = np.zeros_like(self.from_bytes), np.zeros_like(self.from_state)
        carried = np.zeros_like(given[0])
        for t in reversed(range(len(keep))):
            h, z, r, n, u = keep[t]
            d = given[t] + carried
            dn = d * (1 - z) * (1 - n * n)
            dx = np.concatenate([d * (h - n) * z * (1 - z), dn * u * r * (1 - r), dn], axis=1)
            du = dx.copy()
            du[:, 2 * self.size :] *= r
            by_state += h.T @ du
            np.add.at(by_byte, words[:, t], dx)
            carried = d * z + du @ self.from_state.T
        return by_byte, by_state


@dataclass
class LanguageModel:
    """Both directions, the output layer over their states, and each language's byte sequences (one bit each)."""

    languages: list[str]
    ahead: Direction
    back: Direction
    output: np.ndarray
    seen: np.ndarray

    def probabilities(self, words: np.ndarray) -> np.ndarray:
        """``[length, words, languages]`` for words of one length."""
        states = np.concatenate([self.ahead.forward(words), self.back.forward(words[:, ::-1])[::-1]], axis=2)
        return softmax(states @ self.output)

    def familiar(self, column: pa.Array, languages: np.ndarray) -> np.ndarray:
        """The share of each text's sequences that its language has; 1 for texts without any."""
        codes, rows = sequences(column)
        known = (self.seen[languages[rows], codes >> 3] >> (codes & 7).astype(np.uint8)) & 1
        counts = np.bincount(rows, minlength=len(column))
        return np.where(counts > 0, np.bincount(rows, known, len(column)) / np.maximum(counts, 1), 1.0)


def sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All runs of three letter bytes, as numbers below 2 ** 24, and the row of each; case is ignored for A-Z."""
    data, offsets = text_bytes(column)
    rows = np.repeat(np.arange(len(column)), np.diff(offsets))
    data, letters = LOWER[data].astype(np.int64), LETTERS[data]
    inside = letters[:-2] & letters[1:-1] & letters[2:] & (rows[:-2] == rows[2:])
    return (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[inside], rows[:-2][inside]


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(
    texts_by_language: dict[str, list[str]], size: int = 12, steps: int = 600, batch: int = 512, seed: int = 7
) -> LanguageModel:
    """Fit a model to whole texts of known language, by Adam on batches of words of one length."""
    languages, rng = sorted(texts_by_language), np.random.default_rng(seed)
    by_length: dict[int, list[tuple[int, bytes]]] = {}
    for i, language in enumerate(languages):
        words = [w for text in texts_by_language[language] for w in text.encode().split()]
        parts = [w[a : a + WORD_BYTES] for w in words for a in range(0, len(w), WORD_BYTES)]
        # Every language gets the same number of words, whatever its share of the corpus.
        for k in rng.integers(0, len(parts), 40_000) if parts else ():
            by_length.setdefault(len(parts[k]), []).append((i, parts[k]))

    def weights(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) * 0.2).astype(np.float32)

    model = LanguageModel(
        languages,
        Direction(weights(256, 3 * size), weights(size, 3 * size)),
        Direction(weights(256, 3 * size), weights(size, 3 * size)),
        weights(2 * size, len(languages)),
        np.zeros((len(languages), 1 << 21), dtype=np.uint8),
    )
    for i, language in enumerate(languages):
        codes = np.unique(sequences(pa.array(texts_by_language[language]))[0])
        np.bitwise_or.at(model.seen[i], codes >> 3, (1 << (codes & 7)).astype(np.uint8))
    fitted = [model.ahead.from_bytes, model.ahead.from_state, model.back.from_bytes, model.back.from_state, model.output]
    means, squares = [np.zeros_like(w) for w in fitted], [np.zeros_like(w) for w in fitted]
    groups = [
        (np.array([i for i, _ in g]), np.frombuffer(b"".join(w for _, w in g), np.uint8).reshape(len(g), n))
        for n, g in sorted(by_length.items())
    ]
    share = np.array([x.size for _, x in groups], dtype=float)
    for step in range(1, steps + 1):
        labels, words = groups[rng.choice(len(groups), p=share / share.sum())]
        chosen = rng.integers(0, len(words), batch)
        gradients = _gradients(model, labels[chosen], words[chosen])
        rate = 0.02 * (1 - step / (steps + 1))
        for w, g, m, s in zip(fitted, gradients, means, squares, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return model


def _gradients(model: LanguageModel, labels: np.ndarray, words: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross entropy over all letter positions."""
    kept_ahead, kept_back, size = [], [], model.ahead.size
    turned = words[:, ::-1]
    states = np.concatenate([model.ahead.forward(words, kept_ahead), model.back.forward(turned, kept_back)[::-1]], axis=2)
    error = softmax(states @ model.output)
    error[:, np.arange(len(words)), labels] -= 1
    letters = LETTERS[words].T[:, :, None]
    error *= letters / max(1, letters.sum())
    output = np.einsum("tbs,tbl->sl", states, error)
    given = error @ model.output.T
    return [
        *model.ahead.backward(words, kept_ahead, given[:, :, :size]),
        *model.back.backward(turned, kept_back, given[::-1, :, size:]),
        output,
    ]


def fit_language_model(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    documents_per_language: int = 200,
) -> LanguageModel | None:
    """Train on labelled rows, at most ``documents_per_language`` of each language.

    The sample is fixed by a hash of the ids. Rows with a NULL text or language are left out; without
    any other rows there is no model.
    """
    rows = docs.select(column(id_column).alias("doc_id"), column(text_column).alias("text"), column(language_column).alias("lang"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    usable = rows.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    chosen = usable.select("doc_id", "lang").withColumn("place", place).filter(F.col("place") <= documents_per_language)
    sample: dict[str, list[str]] = {}
    for row in usable.join(chosen.select("doc_id", "lang").distinct(), ["doc_id", "lang"]).orderBy("doc_id").toLocalIterator():
        sample.setdefault(row["lang"], []).append(row["text"])
    return train(sample) if sample else None


def identify(docs: DataFrame, model: LanguageModel | None, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``familiar`` (columns of these names are replaced).

    The score is the predicted language's mean probability over all letter positions of the whole
    text, ``familiar`` the share of its byte sequences that the training texts of this language have.
    Texts that are NULL or have no letter are ``und`` with 0 for both, as is everything without a model.
    """
    kept = [column(c) for c in docs.columns if c not in FOUND]
    if model is None:
        return docs.select(*kept, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("familiar"))
    readable = F.coalesce(column(text_column).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(*kept, readable.alias("lang_pred"))
    schema = docs.select(*kept, *(F.lit(x).alias(name) for name, x in zip(FOUND, ("", 0.0, 0.0), strict=True))).schema
    return rows.mapInArrow(lambda batches: _identify(batches, model, text_column), schema)


def _identify(batches: Iterator[pa.RecordBatch], model: LanguageModel, text_column: str) -> Iterator[pa.RecordBatch]:
    reader = WordReader(model)
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    for batch in batches:
        for part in slices(batch, text_column):
            shares = reader.shares(part.column(text_column))
            readable = part.column("lang_pred").to_numpy(zero_copy_only=False)
            best = np.where(readable, shares.argmax(axis=1), len(names) - 1)
            score = np.where(readable, np.clip(shares.max(axis=1), 0, 1), 0.0)
            familiar = np.where(readable, model.familiar(part.column(text_column), shares.argmax(axis=1)), 0.0)
            columns = [part.column(name) for name in part.schema.names if name != "lang_pred"]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(names[best], pa.string()), pa.array(score), pa.array(familiar)],
                [*(name for name in part.schema.names if name != "lang_pred"), *FOUND],
            )


class WordReader:
    """Document probabilities from the words' position probabilities, remembering known words."""

    def __init__(self, model: LanguageModel) -> None:
        self.model, self.rows = model, {}
        self.sums = np.zeros((1024, len(model.languages) + 1), dtype=np.float32)

    def shares(self, column: pa.Array) -> np.ndarray:
        words = find_words(column)
        keys, at, codes = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.rows) + len(keys) > MEMORY:
            self.rows.clear()
        rows = np.fromiter(map(self.rows.get, keys.tolist(), [-1] * len(keys)), np.int64, len(keys))
        new = np.flatnonzero(rows < 0)
        rows[new] = len(self.rows) + np.arange(len(new))
        self.rows.update(zip(keys[new].tolist(), rows[new].tolist(), strict=True))
        while len(self.sums) < len(self.rows):
            self.sums = np.concatenate([self.sums, np.zeros_like(self.sums)])
        self.sums[rows[new]] = self._read(words.data, words.starts[at[new]], words.ends[at[new]])
        n_docs = len(words.bounds) - 1
        docs = np.repeat(np.arange(n_docs), np.diff(words.bounds))
        of_words = self.sums[rows[codes]]
        totals = np.stack([np.bincount(docs, of_words[:, i], n_docs) for i in range(of_words.shape[1])], axis=1)
        return totals[:, :-1] / np.maximum(totals[:, -1:], 1)

    def _read(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each word the sum of its letter positions' probabilities, and their number."""
        n_parts = -(-(ends - starts) // WORD_BYTES)
        word = np.repeat(np.arange(len(starts)), n_parts)
        begins = starts[word] + WORD_BYTES * (np.arange(len(word)) - np.repeat(np.cumsum(n_parts) - n_parts, n_parts))
        lengths = np.minimum(ends[word] - begins, WORD_BYTES)
        sums = np.zeros((len(starts), self.sums.shape[1]), dtype=np.float32)
        for n in np.unique(lengths):
            for chosen in np.array_split(own := np.flatnonzero(lengths == n), len(own) // 8192 + 1):
                parts = data[begins[chosen][:, None] + np.arange(n)]
                letters = LETTERS[parts].T[:, :, None]
                found = (self.model.probabilities(parts) * letters).sum(axis=0)
                np.add.at(sums, word[chosen], np.concatenate([found, letters.sum(axis=0)], axis=1))
        return sums
