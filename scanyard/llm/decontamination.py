"""Benchmark items copied into training text, also in edited form.

Word triples of the items are looked up in every document.  The rarest ones serve as seeds:
each item is cut into one stretch more than the word edits it may have, and each stretch gives
its rarest triple, so some seed of every copy within the limit is left whole.  Where a seed
hits, and enough of the item's other triples lie around it, a Smith-Waterman alignment of the
words scores the copy.

Items too short to hold seeds match lines that say exactly the same.  Scripts that put no spaces
between words are compared by character.

The benchmark is searched for in blocks of bounded size; each block is sent to all tasks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanyard.llm.texts import blocks, hashes, map_texts, share

EDITS = 0.2  # share of an item's words that may have been replaced, left out or added
SEED = 3
LEAST_WORDS = 5  # shorter items match whole lines only: within a text they are everyday phrases
BLOCK_OF_ITEMS = 20_000_000  # characters of benchmark text that are searched for at once
COPIES = "array<struct<item_id:bigint,score:double>>"
_PLAIN = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in range(256))
# Thai to Burmese, Khmer, Japanese kana, Chinese characters.
_UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words without punctuation, so that its changes don't hide a copy.

    In scripts written without spaces, every character counts as a word.
    """
    text = (text or "").lower()
    if not text.isascii():
        text = _UNSPACED.sub(r" \1 ", text)
    return text.encode("utf-8", "replace").translate(_PLAIN).split()


def triples(words: np.ndarray) -> np.ndarray:
    one, two = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
    return ((words[:-2] * one ^ (words[1:-1] >> np.uint64(7))) * two + words[1:-1]) * one + words[2:]


def alignment_score(item: np.ndarray, text: np.ndarray) -> float:
    """Smith-Waterman score of two word sequences: 1 for a match, -1 for a replaced, added or missing word."""
    step = np.arange(len(text) + 1)
    row, best = np.zeros(len(text) + 1, np.int64), 0
    for word in item:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(text == word, 1, -1))
        row = np.maximum.accumulate(new + step) - step
        best = max(best, int(row.max()))
    return float(best)


@dataclass
class Items:
    """A block of benchmark items: their words, and where each triple occurs."""

    ids: list[int | None]
    words: list[np.ndarray]
    grams: np.ndarray  # all triples, sorted
    own: list[np.ndarray]  # places in ``grams`` of each item's triples, in order
    short: dict[bytes, list[int | None]]  # ids of the items under LEAST_WORDS words, by their words
    seeds: dict[int, list[tuple[int, int]]] = field(default_factory=dict)  # place: items and offsets

    def edits(self, item: int) -> int:
        return int(EDITS * len(self.words[item]))


def prepare_items(rows: list[dict]) -> Items:
    found, short = [], {}
    for row in rows:
        words = plain_words(row["text"])
        if len(words) >= LEAST_WORDS:
            found.append((row["item_id"], hashes(words)))
        elif words:
            short.setdefault(b" ".join(words), []).append(row["item_id"])
    grams = [triples(w) for _, w in found]
    every = np.unique(np.concatenate(grams)) if grams else np.zeros(0, np.uint64)
    return Items([i for i, _ in found], [w for _, w in found], every, [np.searchsorted(every, g) for g in grams],
                 short)


def choose_seeds(items: Items, frequency: np.ndarray) -> None:
    """Take the rarest triple of every stretch; of equally rare ones, the first."""
    for item, own in enumerate(items.own):
        length = len(items.words[item])
        edges = np.linspace(0, length, items.edits(item) + 2).astype(int)
        if np.diff(edges).min() < SEED:  # stretches too short to hold a triple: take all
            chosen = range(len(own))
        else:
            chosen = [lo + int(frequency[own[lo:hi - SEED + 1]].argmin()) for lo, hi in zip(edges, edges[1:])]
        for offset in chosen:
            items.seeds.setdefault(int(own[offset]), []).append((item, offset))


def _lookup(items: Items, texts: list[str | None]):
    """Hashes of all words of the texts, each text's end, and where and which known triples occur."""
    found = [plain_words(t) for t in texts]
    ends = np.cumsum([len(w) for w in found])
    words = hashes([w for text in found for w in text])
    if len(words) < SEED or not len(items.grams):
        return words, ends, np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = triples(words)
    # Most triples are unknown; a small table of their low bits tells without a search.
    table = np.zeros(1 << 20, bool)
    table[(items.grams & np.uint64(0xFFFFF)).astype(np.int64)] = True
    at = np.flatnonzero(table[(grams & np.uint64(0xFFFFF)).astype(np.int64)])
    place = np.minimum(np.searchsorted(items.grams, grams[at]), len(items.grams) - 1)
    known = items.grams[place] == grams[at]
    at, place = at[known], place[known]
    whole = np.searchsorted(ends, at, "right") == np.searchsorted(ends, at + SEED - 1, "right")
    return words, ends, at[whole], place[whole]


def triple_frequency(docs: DataFrame, items: Items) -> np.ndarray:
    """How often each of the items' triples occurs in all documents."""
    shared = share(docs.sparkSession, items)

    def count(batches):
        known = shared()
        total = np.zeros(len(known.grams), np.int64)
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for part in blocks(texts):
                total += np.bincount(_lookup(known, texts[part])[3], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["place", "n"])

    counted = docs.select("text").mapInArrow(count, "place bigint, n bigint") \
        .groupBy("place").agg(F.sum("n").alias("n")).toArrow()  # at most one row per triple of the block
    frequency = np.zeros(len(items.grams), np.int64)
    frequency[counted["place"].to_numpy()] = counted["n"].to_numpy()
    return frequency


def _short_items(items: Items, text: str | None) -> list[dict]:
    """The short items that are a line of the text, or the whole of it."""
    if not items.short or not text:
        return []
    lines = {b" ".join(plain_words(line)) for line in [*text.split("\n"), text]}
    return [{"item_id": i, "score": 1.0} for line in sorted(lines & items.short.keys()) for i in items.short[line]]


def copied_items(items: Items, texts: list[str | None]) -> list[list[dict]]:
    """For each text the items it holds a copy of, with the best score, 1 being word for word."""
    words, ends, at, place = _lookup(items, texts)
    starts = np.append(0, ends[:-1])
    found: list[dict] = [{} for _ in texts]
    is_seed = np.zeros(len(items.grams) + 1, bool)
    is_seed[list(items.seeds)] = True
    tried: set[tuple[int, int, int]] = set()
    for hit in np.flatnonzero(is_seed[place]).tolist():
        text = int(np.searchsorted(ends, at[hit], "right"))
        for item, offset in items.seeds[int(place[hit])]:
            edits, length = items.edits(item), len(items.words[item])
            begin = int(at[hit]) - offset
            # Seeds that point to the same beginning share one alignment.
            if (text, item, begin) in tried or found[text].get(item) == 1:
                continue
            tried.add((text, item, begin))
            # Words added or left out before the seed shift the beginning, by as many words at most.
            lo = max(begin - edits, int(starts[text]))
            hi = min(begin + length + 2 * edits, int(ends[text]))
            near = slice(*np.searchsorted(at, [lo, hi]))
            shared = np.isin(items.own[item], place[near]).sum()
            if shared < len(items.own[item]) - SEED * edits:
                continue
            score = alignment_score(items.words[item], words[lo:hi]) / length
            if score >= 1 - 2 * EDITS:
                found[text][item] = max(score, found[text].get(item, 0))
    return [[{"item_id": items.ids[i], "score": s} for i, s in sorted(f.items())] + _short_items(items, text)
            for f, text in zip(found, texts)]


def find_benchmark_copies(docs: DataFrame, benchmark: DataFrame, keep: bool = False) -> DataFrame:
    """Replace ``text`` by ``benchmark_copies``: the items copied in it, with scores.

    The score is the alignment's over the item's length: 1 for a copy word for word, 0.6 for
    one with a fifth of the words replaced, which is the limit.  Case and punctuation don't
    count.  Items of fewer than ``LEAST_WORDS`` words are found where a line says the same and
    nothing else.  Null or empty texts match nothing; repeated items are each reported.
    """
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = size // BLOCK_OF_ITEMS + 1
    result = docs
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part) \
            .select("item_id", "text").orderBy("item_id", "text").toArrow().to_pylist()
        items = prepare_items(rows)
        choose_seeds(items, triple_frequency(docs, items))
        shared = share(docs.sparkSession, items)

        def start(shared=shared):
            known = shared()
            return lambda texts: [copied_items(known, texts)]

        name = f"_copies{part}"
        result = map_texts(result, f"{name} {COPIES}", start, keep=keep or part < parts - 1)
    names = [f"_copies{part}" for part in range(parts)]
    return result.withColumn("benchmark_copies", F.concat(*names)).drop(*names)
