"""The toxicity score on rows it never saw.  The texts and the insults are made up."""

from __future__ import annotations

import random

import numpy as np

from scanyard.llm import toxicity

DOCS, LABELS = "doc_id bigint, text string, score string", "doc_id bigint, toxic int"


def made_up_texts(count: int) -> list[tuple[str, int]]:
    rng = random.Random(9)
    words = ["".join(rng.choices("ta re mi on el shu va".split(), k=rng.randint(1, 4))) for _ in range(400)]
    texts = []
    for i in range(count):
        text = rng.choices(words, k=rng.randint(8, 200))
        if i % 5 == 0:
            for _ in range(1 + len(text) // 30):
                text.insert(rng.randrange(len(text)), rng.choice(["zqorg", "Bluffwick", "zqorgish"]))
        texts.append((" ".join(text), int(i % 5 == 0)))
    return texts


def test_new_toxic_texts_are_found_and_clean_ones_left_alone(spark):
    texts = made_up_texts(1500)
    rows = [(i, t, "own column") for i, (t, _) in enumerate(texts)] + [(2000, None, None), (2001, "", None), (None, "x", None)]
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    labels = spark.createDataFrame([(i, toxic) for i, (_, toxic) in enumerate(texts[:1000])] + [(3, None), (None, 1), (9999, 1)], LABELS)
    model = toxicity.learn_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    found = np.array([scores[i] >= 0.3 for i in range(1000, 1500)])
    toxic = np.array([t for _, t in texts[1000:]], bool)
    assert found[toxic].mean() > 0.95 and found[~toxic].mean() < 0.02
    assert scores[2000] == scores[2001] < 0.3


def test_rates_equal_counting_substrings():
    texts = ["abcabcabc", "", None, "äb"]
    text, gram, rate = toxicity.rates(texts)
    for i, t in enumerate(texts):
        raw = f" {t or ''} ".encode()
        counts = {}
        for n in toxicity.LENGTHS:
            for at in range(len(raw) - n + 1):
                counts[raw[at:at + n]] = counts.get(raw[at:at + n], 0) + 1
        want = sorted(np.sqrt(5000 * c / (4 * len(raw))) for c in counts.values())
        assert np.allclose(sorted(rate[text == i]), want)


def test_without_toxic_examples_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some text", None)], DOCS)
    for labels in ([], [(1, 0)], [(1, None)]):
        model = toxicity.learn_toxicity(docs, spark.createDataFrame(labels, LABELS))
        assert [r.score for r in toxicity.score_toxicity(docs, model).collect()] == [0.0]
