"""A toxicity score: a linear classifier over character n-grams, scaled by naive Bayes ratios.

How often a character n-gram occurs in a text, for its length, is multiplied by the logarithm of the ratio of
that rate in toxic and in other texts (Wang and Manning, 2012).  The ratios come from all labelled texts.
They are drawn towards even, as if ``PRIOR`` average texts more had been seen, so that rare n-grams
say nothing; n-grams that say little are left out.  A logistic regression weighs the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanyard.llm.texts import blocks, map_texts, share

LENGTHS = range(3, 7)  # of the n-grams, in bytes
BITS = 20  # n-grams are counted by this many bits of their hash
PRIOR = 30
LEAST_RATIO = 0.7
SENT_LABELS = 1_000_000  # up to so many labels (about 30 MB) go to the texts; beyond, both are shuffled by id
SAMPLE_ROWS = 8_000  # labelled rows that the regression is fitted on, at most
UNIT = 1000  # rates are added up as whole thousandths


@dataclass
class ToxicityModel:
    weights: np.ndarray  # by hash; n-grams that aren't used have zero
    bias: float


def rates(texts: list[str | None], used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' n-grams: text, hash and the root of the rate in 5,000.  Only those ``used``, if given."""
    raw = [b" " + (t or "").lower().encode("utf-8", "replace") + b" " for t in texts]
    letters = np.frombuffer(b"".join(raw), np.uint8).astype(np.uint64)
    sizes = np.array([len(r) for r in raw])
    text = np.repeat(np.arange(len(raw), dtype=np.uint64), sizes)
    found, sums = [], letters
    for length in range(2, max(LENGTHS) + 1):
        sums = sums[:-1] * np.uint64(0x9E3779B97F4A7C15) + letters[length - 1:]
        if length in LENGTHS:
            gram = ((sums ^ (sums >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - BITS)
            inside = text[:len(gram)] == text[length - 1:]
            if used is not None:
                inside &= used[gram]
            found.append((text[:len(gram)][inside] << np.uint64(BITS)) | gram[inside])
    place, count = np.unique(np.concatenate(found), return_counts=True)
    text, gram = (place >> np.uint64(BITS)).astype(np.int64), (place & np.uint64((1 << BITS) - 1)).astype(np.int64)
    return text, gram, np.sqrt(5000 * count / (len(LENGTHS) * sizes[text]))


def log_ratios(rows: DataFrame, share_toxic: float) -> np.ndarray:
    """By hash, how much more often toxic texts have an n-gram, from all ``rows`` (``text``, ``_label``)."""
    def run(batches):
        total = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            texts, labels = batch.column(0), np.array(batch.column(1).to_pylist())
            for part in blocks([range(n or 0) for n in pc.binary_length(texts).to_pylist()]):
                text, gram, rate = rates(texts[part].to_pylist())
                for label in (0, 1):
                    own = labels[part][text] == label
                    total[label] += np.bincount(gram[own], UNIT * rate[own], 1 << BITS).astype(np.int64)
        seen = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, total[:, seen])], ["gram", "clean", "toxic"])

    counted = rows.select("text", "_label").mapInArrow(run, "gram bigint, clean bigint, toxic bigint") \
        .groupBy("gram").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()  # at most 2**BITS rows
    ratios = np.zeros(1 << BITS)
    toxic, clean = (counted[name].to_numpy() / UNIT for name in ("toxic", "clean"))
    ratios[counted["gram"].to_numpy()] = np.log((toxic / share_toxic + PRIOR) / (clean / (1 - share_toxic) + PRIOR))
    return ratios


def fit(text: np.ndarray, gram: np.ndarray, value: np.ndarray, labels: np.ndarray, rounds: int = 150) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse rows, by Adam on the log loss with a little weight decay."""
    grams, place = np.unique(gram, return_inverse=True)
    weights = np.zeros(len(grams) + 1)  # the last is the bias
    weights[-1] = np.log(labels.mean() / (1 - labels.mean()))
    moment, square = np.zeros_like(weights), np.zeros_like(weights)
    for t in range(1, rounds + 1):
        logit = np.bincount(text, weights[place] * value, len(labels)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(logit, -50, 50))) - labels) / len(labels)
        slope = np.append(np.bincount(place, error[text] * value, len(grams)) + 1e-4 * weights[:-1], error.sum())
        moment = 0.9 * moment + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        weights -= 0.05 * (moment / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-6)
    by_hash = np.zeros(1 << BITS)
    by_hash[grams] = weights[:-1]
    return by_hash, float(weights[-1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, row_id: str = "doc_id", label: str = "toxic") -> ToxicityModel | None:
    """Ratios from all labelled texts, weights from a hash-drawn sample of at most ``SAMPLE_ROWS`` of them.

    Where an id has several labels, the highest counts.  None if there aren't both toxic and other texts.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(row_id).isNotNull()).groupBy(row_id) \
        .agg((F.max(label) > 0).cast("int").alias("_label"))
    texts = docs.select(row_id, F.coalesce("text", F.lit("")).alias("text"))
    share_toxic, count = known.agg(F.avg("_label"), F.count("*")).first()
    if share_toxic in (None, 0, 1):
        return None
    ratios = log_ratios(texts.join(F.broadcast(known) if count <= SENT_LABELS else known, row_id), share_toxic)
    ratios[np.abs(ratios) < LEAST_RATIO] = 0
    shared = share(docs.sparkSession, ratios != 0)

    def start():
        used = shared()

        def features(texts):
            text, gram, rate = rates(texts, used)
            ends = np.searchsorted(text, np.arange(1, len(texts)))
            return [np.split(gram, ends), np.split(rate, ends)]

        return features

    drawn = known.orderBy(F.xxhash64(row_id), row_id).limit(SAMPLE_ROWS)
    rows = map_texts(texts.join(F.broadcast(drawn), row_id), "grams array<int>, rates array<float>", start) \
        .select("_label", "grams", "rates").toArrow().combine_chunks()
    if not rows.num_rows:
        return None
    truth = rows["_label"].to_numpy().astype(float)
    if truth.min() == truth.max():
        return None
    grams = rows["grams"].combine_chunks()
    text = np.repeat(np.arange(len(truth)), pc.list_value_length(grams).to_numpy())
    gram = grams.flatten().to_numpy()
    value = rows["rates"].combine_chunks().flatten().to_numpy() * ratios[gram]
    weights, bias = fit(text, gram, value, truth)
    return ToxicityModel((weights * ratios).astype(np.float32), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Replace ``text`` by ``score``, the probability that the whole text is toxic.

    A null text scores as an empty one.  Without a model, which takes toxic examples, every score is 0.
    """
    shared = share(docs.sparkSession, model)

    def start():
        known = shared()
        if known is None:
            return lambda texts: [[0.0] * len(texts)]
        used = known.weights != 0

        def score(texts):
            text, gram, rate = rates(texts, used)
            logit = np.bincount(text, known.weights[gram] * rate, len(texts)) + known.bias
            return [1 / (1 + np.exp(-np.clip(logit, -50, 50)))]

        return score

    return map_texts(docs, "score double", start)
