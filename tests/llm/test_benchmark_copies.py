"""Copies of benchmark items, against aligning every item with every text.  All texts are made up."""

from __future__ import annotations

import random

import numpy as np

from scanyard.llm import decontamination as d


def found(items: list[str], texts: list[str | None]) -> list[set[int]]:
    known = d.prepare_items([{"item_id": i, "text": t} for i, t in enumerate(items)])
    frequency = np.zeros(len(known.grams), np.int64)
    frequency += np.bincount(d._lookup(known, texts)[3], minlength=len(frequency))
    d.choose_seeds(known, frequency)
    return [{c["item_id"] for c in copies} for copies in d.copied_items(known, texts)]


def words(rng: random.Random, n: int, vocabulary: int) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def edited(rng: random.Random, item: list[str], edits: int) -> list[str]:
    out = list(item)
    for _ in range(edits):
        at = rng.randrange(len(out))
        kind = rng.randrange(3)
        out[at:at + (kind != 2)] = [] if kind == 1 else ["changed"]
    return out


def test_an_item_that_repeats_its_own_beginning_is_found():
    item = [f"w{i}" for i in range(40)]
    item[25:28] = item[:3]
    copy = list(item)
    for at in (2, 6, 10, 14, 19, 23):
        copy[at] = "changed"
    assert found([" ".join(item)], [" ".join(["before"] * 9 + copy + ["after"] * 9)]) == [{0}]


def test_every_copy_within_the_edit_limit_is_found_and_nothing_below_the_score():
    rng = random.Random(5)
    items, texts, planted = [], [], []
    for case in range(150):
        # Few different words make many triples repeat inside an item and between items.
        item = words(rng, rng.randint(8, 60), rng.choice((6, 30, 500)))
        copy = edited(rng, item, rng.randint(0, int(d.EDITS * len(item))))
        items.append(" ".join(item))
        texts.append(" ".join(words(rng, rng.randint(0, 50), 500) + copy + words(rng, rng.randint(0, 50), 500)))
        planted.append(case)
    got = found(items, texts)
    hashed_items = [d.hashes(d.plain_words(t)) for t in items]
    hashed_texts = [d.hashes(d.plain_words(t)) for t in texts]
    for t, text in enumerate(hashed_texts):
        assert planted[t] in got[t], (items[t], texts[t])
        for i in got[t]:
            item = hashed_items[i]
            assert d.alignment_score(item, text) >= (1 - 2 * d.EDITS) * len(item)


def test_short_items_match_whole_lines_and_unspaced_scripts_match_by_character():
    chinese = "我们在这里讨论一个较长的问题"
    items = ["Name three rivers.", "the", chinese, "", "..."]
    texts = ["First line\nname three RIVERS\nlast", "please name three rivers of the land", "the",
             "前" + chinese + "后", None, ""]
    assert found(items, texts) == [{0}, set(), {1}, {2}, set(), set()]
