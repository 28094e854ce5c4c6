"""Language identification by cross-parsing: the language that explains a text in the fewest phrases.

For each language a suffix automaton of some labelled text knows every string occurring in
it.  A text is cut greedily into the longest phrases found there; text in the same language
needs few, long phrases.  Each phrase costs as many bits as it takes to name a place in the
labelled text, which makes languages with different amounts of text comparable.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanyard.llm.texts import map_texts, share

SAMPLE_ROWS = 64  # labelled rows that each language's automaton is built from, at most
SAMPLE_BYTES = 800  # of each of them
SPAN = 256  # bytes; a text is parsed in spans of this length side by side
_LETTER = regex.compile(r"\p{L}")
# ASCII bytes other than letters separate words; letters of all scripts stay as UTF-8.
_PLAIN = bytes(b if chr(b).isalpha() or b >= 128 else 32 for b in range(256))


def letters(text: str | None) -> bytes:
    """Lower-case letters in UTF-8, everything else in ASCII as single spaces."""
    return b" ".join((text or "").lower().encode("utf-8", "replace").translate(_PLAIN).split())


def suffix_automaton(data: bytes) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts exactly the substrings of ``data``."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for byte in data:
        state = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and byte not in step[at]:
            step[at][byte] = state
            at = link[at]
        if at >= 0:
            after = step[at][byte]
            if length[after] == length[at] + 1:
                link[state] = after
            else:
                copy = len(step)
                step.append(dict(step[after]))
                length.append(length[at] + 1)
                link.append(link[after])
                link[after] = link[state] = copy
                while at >= 0 and step[at].get(byte) == after:
                    step[at][byte] = copy
                    at = link[at]
        last = state
    return step


@dataclass(frozen=True)
class LanguageModel:
    """The automata as one table: ``table[state + symbol]`` is the next state, doubled, plus one
    if a new phrase began.  States are numbered by the place of their row in the table."""

    languages: list[str]
    symbol: np.ndarray  # by byte; 0 stands for "no text"
    table: np.ndarray
    roots: np.ndarray
    bits: np.ndarray  # cost of a phrase


def build_model(samples: dict[str, bytes]) -> LanguageModel:
    used = sorted(set(b"".join(samples.values())))
    symbol = np.ones(256, np.int64)  # 1: a byte in no sample
    symbol[used] = np.arange(2, len(used) + 2)
    width, tables, roots, base = len(used) + 2, [], [], 0
    languages = sorted(samples)
    for language in languages:
        step = suffix_automaton(samples[language])
        fresh = np.full(width, base, np.int64)  # where a phrase leads that begins with this symbol
        for byte, to in step[0].items():
            fresh[symbol[byte]] = base + to * width
        table = np.tile(2 * fresh + 1, (len(step), 1))
        for state, row in enumerate(step):
            for byte, to in row.items():
                table[state, symbol[byte]] = 2 * (base + to * width)
        table[:, 0] = 2 * (base + np.arange(len(step)) * width)
        tables.append(table.ravel())
        roots.append(base)
        base += table.size
    bits = np.log2([max(2, len(samples[name])) for name in languages])
    return LanguageModel(languages, symbol, np.concatenate(tables).astype(np.int32), np.array(roots), bits)


def phrase_counts(model: LanguageModel, texts: list[bytes]) -> np.ndarray:
    """Phrases that each text (row) needs in each language (column)."""
    size = np.array([len(t) for t in texts])
    spans = -(-size // SPAN)
    cells = np.zeros(int(spans.sum()) * SPAN, np.uint8 if len(set(model.symbol)) < 256 else np.int16)
    begin = np.cumsum(spans * SPAN) - spans * SPAN
    for at, text in zip(begin, texts):
        cells[at:at + len(text)] = model.symbol[np.frombuffer(text, np.uint8)]
    cells = np.ascontiguousarray(cells.reshape(-1, SPAN).T)
    state = np.repeat(model.roots.astype(np.int32)[:, None], cells.shape[1], axis=1)
    phrases = np.ones(state.shape, np.int32)
    for column in cells:
        state += column
        found = model.table[state]
        phrases += found & 1
        state = found >> 1
    total = np.concatenate([np.zeros((len(state), 1), np.int64), np.cumsum(phrases, axis=1)], axis=1)
    end = np.cumsum(spans)
    return (total[:, end] - total[:, end - spans]).T


def learn_languages(labelled: DataFrame, row_id: str = "doc_id", label: str = "lang") -> LanguageModel | None:
    """Fit on at most ``SAMPLE_ROWS`` rows of each language, drawn by a hash of their ids.

    Rows without text, label or any letter teach nothing.  None if no rows are left.
    """
    rows = labelled.where(F.col(label).isNotNull() & F.col("text").rlike(r"\p{L}")) \
        .withColumn("_draw", F.xxhash64(row_id))
    drawn = rows.groupBy(label, F.pmod("_draw", F.lit(SAMPLE_ROWS))).agg(F.min("_draw").alias("_draw")) \
        .select(label, "_draw")
    # The stretch lies anywhere in the text: texts of one source may all begin with the same
    # notice in another language.  Runs of ASCII other than letters go first, as in ``letters``.
    text = F.regexp_replace("text", r"[\x00-@\[-`{-\x7f]+", " ")
    start = F.pmod(F.xxhash64("_draw"), F.greatest(F.length(text) - SAMPLE_BYTES, F.lit(0)) + 1) + 1
    # The draw has SAMPLE_ROWS rows a language at most, so it can go to every task.
    taken = rows.join(F.broadcast(drawn), [label, "_draw"]).select(
        label, "_draw", F.substring(text, start.cast("int"), F.lit(SAMPLE_BYTES)).alias("text")).distinct().toArrow()
    samples: dict[str, list[bytes]] = {}
    for row in sorted(taken.to_pylist(), key=lambda r: (r[label], r["_draw"], r["text"])):
        samples.setdefault(row[label], []).append(letters(row["text"]))
    return build_model({k: b"  ".join(v) for k, v in samples.items()}) if samples else None


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Replace ``text`` by ``lang_pred`` and ``score``, the language's share of probability.

    Whole texts are parsed.  A text that is null or has no letter is ``und`` with score 0, and
    so is every text if there is no model.  Of languages with equal cost the first in
    alphabetical order wins.
    """
    shared = share(docs.sparkSession, model)

    def start():
        known = shared()

        def identify(texts):
            names, scores = ["und"] * len(texts), [0.0] * len(texts)
            some = [i for i, t in enumerate(texts) if t and _LETTER.search(t)] if known else []
            if some:
                cost = phrase_counts(known, [letters(texts[i]) for i in some]) * known.bits
                best = cost.argmin(axis=1)
                share = 1 / np.exp2(cost.min(axis=1, keepdims=True) - cost).sum(axis=1)
                for i, b, s in zip(some, best.tolist(), share.tolist()):
                    names[i], scores[i] = known.languages[b], s
            return names, scores

        return identify

    return map_texts(docs, "lang_pred string, score double", start)

