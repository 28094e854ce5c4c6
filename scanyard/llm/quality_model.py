"""A learned quality score: random-indexing word vectors, pooled per text, and a small network.

Random indexing gives every word a sparse random vector and describes a word by the sum of its
neighbours' vectors.  A text is the mean over its words.  Words not seen in learning are
still described by their shape (case, digits, attached symbols), whose vectors are learned
the same way.  A network with one hidden layer turns the mean into a probability, and a
temperature fitted on rows held back from training calibrates it.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanyard.llm.texts import map_texts, share

SAMPLE_ROWS = 4000  # labelled rows to learn from, at most
SAMPLE_LENGTH = 50_000  # characters; longer rows aren't learned from
SIZE, SHAPE_SIZE, HIDDEN = 48, 32, 32
LEAST_COUNT = 3  # a word seen less often is described by its shape alone
REMEMBERED = 500_000
_RUNS = [(re.compile(rb"[a-z\x80-\xff]+"), b"a"), (re.compile(rb"[A-Z]+"), b"A"), (re.compile(rb"[0-9]+"), b"0"),
         (re.compile(rb"([^aA0])\1+"), rb"\1")]
AGAIN = b"=="  # the shape of a word that repeats the one before it


def shape(word: bytes) -> bytes:
    for runs, letter in _RUNS:
        word = runs.sub(letter, word)
    return word[:8]


def _random_vectors(count: int, size: int, seed: int) -> np.ndarray:
    """Sparse vectors with four entries of 1 or -1."""
    random = np.random.default_rng(seed)
    vectors = np.zeros((count, size), np.float32)
    for _ in range(4):
        vectors[np.arange(count), random.integers(0, size, count)] += random.choice([-1, 1], count)
    return vectors


def _context_vectors(texts: list[np.ndarray], count: int, size: int, seed: int) -> np.ndarray:
    index = _random_vectors(count, size, seed)
    index[0] = 0  # unknown
    context = index.copy()
    for ids in texts:
        for gap in (1, 2):
            np.add.at(context, ids[gap:], index[ids[:-gap]])
            np.add.at(context, ids[:-gap], index[ids[gap:]])
    context[0] = 0
    return context / np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1)


@dataclass
class QualityModel:
    words: dict[bytes, int]
    shapes: dict[bytes, int]
    word_vectors: np.ndarray
    shape_vectors: np.ndarray
    centre: np.ndarray | None = None
    spread: np.ndarray | None = None
    layers: list[np.ndarray] | None = None
    temperature: float = 1.0


class _Places(dict):
    """Where a word as written and its shape stand in the model's vectors; remembers words."""

    def __init__(self, model: QualityModel):
        self.model = model

    def __missing__(self, word: bytes) -> tuple[int, int]:
        place = self.model.words.get(word.lower(), 0), self.model.shapes.get(shape(word), 0)
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = place
        return place


def pooled(model: QualityModel, places: _Places, text: str | None) -> np.ndarray:
    """The mean vector of a whole text; zeros for one without words."""
    found = (text or "").encode("utf-8", "replace").split()
    if not found:
        return np.zeros(SIZE + SHAPE_SIZE, np.float32)
    words, shapes = np.array(list(map(places.__getitem__, found))).T
    means = np.bincount(shapes, minlength=len(model.shape_vectors)).astype(np.float32)
    means[model.shapes[AGAIN]] += sum(map(eq, found, found[1:]))
    total = np.zeros(SIZE, np.float64)
    for i in range(0, len(words), 1 << 16):
        total += model.word_vectors[words[i:i + (1 << 16)]].sum(axis=0)
    return np.concatenate([total, means @ model.shape_vectors]).astype(np.float32) / len(found)


def _forward(layers, x):
    hidden = np.tanh(x @ layers[0] + layers[1])
    return hidden, hidden @ layers[2] + layers[3]


def _train(x: np.ndarray, y: np.ndarray, seed: int = 7, rounds: int = 600) -> list[np.ndarray]:
    """Full-batch Adam on the log loss, with a little weight decay."""
    random = np.random.default_rng(seed)
    layers = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              random.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    moment, square = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for t in range(1, rounds + 1):
        hidden, logit = _forward(layers, x)
        error = (1 / (1 + np.exp(-logit)) - y) / len(y)
        back = np.outer(error, layers[2]) * (1 - hidden ** 2)
        slopes = [x.T @ back + 1e-4 * layers[0], back.sum(axis=0), hidden.T @ error + 1e-4 * layers[2],
                  error.sum(keepdims=True)]
        for i, slope in enumerate(slopes):
            moment[i] = 0.9 * moment[i] + 0.1 * slope
            square[i] = 0.999 * square[i] + 0.001 * slope ** 2
            layers[i] -= 0.01 * (moment[i] / (1 - 0.9 ** t)) / (np.sqrt(square[i] / (1 - 0.999 ** t)) + 1e-8)
    return layers


def fit(texts: list[str], labels: list[int]) -> QualityModel:
    """Vectors from all rows, the network from four fifths, the temperature from the rest."""
    split = [t.encode("utf-8", "replace").split() for t in texts]
    counts, shapes = Counter(), Counter()
    for found in split:
        counts.update(w.lower() for w in found)
        shapes.update(map(shape, found))
    known = {w: i for i, w in enumerate(sorted(w for w, n in counts.items() if n >= LEAST_COUNT), 1)}
    forms = {w: i for i, w in enumerate([AGAIN, *sorted(w for w, n in shapes.items() if n >= LEAST_COUNT and w != AGAIN)], 1)}
    model = QualityModel(known, forms, np.zeros((1, SIZE)), np.zeros((1, SHAPE_SIZE)))
    places = _Places(model)
    ids = [np.array([places[w] for w in found], np.int64).reshape(-1, 2) for found in split]
    model.word_vectors = _context_vectors([i[:, 0] for i in ids], len(known) + 1, SIZE, 1)
    model.shape_vectors = _context_vectors([i[:, 1] for i in ids], len(forms) + 1, SHAPE_SIZE, 2)
    x = np.stack([pooled(model, places, t) for t in texts])
    y = np.array(labels, float)
    model.centre, model.spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - model.centre) / model.spread
    back = np.arange(len(y)) % 5 == 4
    model.layers = _train(x[~back], y[~back])
    if back.any():
        logit = _forward(model.layers, x[back])[1]
        wrong, steps = np.where(y[back] > 0, -logit, logit), np.geomspace(0.25, 8, 60)
        loss = [np.logaddexp(0, wrong / t).mean() for t in steps]
        model.temperature = float(steps[int(np.argmin(loss))])
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, row_id: str = "doc_id", label: str = "quality") -> QualityModel | None:
    """Fit on a hash-drawn sample of at most ``SAMPLE_ROWS`` labelled rows; None if there are none.

    Where an id has several labels, the lowest counts.
    """
    drawn = labels.where(F.col(label).isNotNull() & F.col(row_id).isNotNull()).groupBy(row_id) \
        .agg(F.min(label).alias("_label")).orderBy(F.xxhash64(row_id), row_id).limit(SAMPLE_ROWS)
    rows = docs.where(F.length("text") <= SAMPLE_LENGTH).select(row_id, "text").join(F.broadcast(drawn), row_id) \
        .select("text", "_label", F.xxhash64(row_id).alias("_draw")).toArrow().to_pylist()
    rows.sort(key=lambda r: (r["_draw"], r["text"]))
    return fit([r["text"] for r in rows], [r["_label"] for r in rows]) if rows else None


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Replace ``text`` by ``score``, the probability of the good label for the whole text.

    A null text scores as an empty one.  Without a model every score is 0.5.
    """
    shared = share(docs.sparkSession, model)

    def start():
        known = shared()
        if known is None:
            return lambda texts: [[0.5] * len(texts)]
        places = _Places(known)

        def score(texts):
            x = (np.stack([pooled(known, places, t) for t in texts]) - known.centre) / known.spread
            return [1 / (1 + np.exp(-_forward(known.layers, x)[1] / known.temperature))]

        return score

    return map_texts(docs, "score double", start)
