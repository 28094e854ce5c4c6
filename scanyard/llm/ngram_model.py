"""Scoring text with n-gram counts kept in a log-frequency Bloom filter.

The filter stores a word or word pair once for each level of its count, where levels grow by
powers of two.  Looking one up means asking for level 1, 2, 3 and so on until the filter says
no; the last yes gives the count within a factor of two.  Every n-gram seen twice or more is
stored, so the filter grows with the corpus.  It is therefore a table of segments of bounded
size: n-grams to look up are sent to their segment, and a task holds one segment at a time.
The exact word counts behind the baseline score are looked up there too.

Nearly all data that moves are hashes.  They travel sorted, as packed differences, and once for a
long stretch of texts, which takes about half the room of a row for each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from scanyard.llm.texts import blocks, hashes, words
from scanyard.session import materialize

LEAST = 2  # lowest stored count
BITS_PER_ENTRY = 12
PROBES = 6
FEWEST_SEGMENTS = 64
TOKENS_A_SEGMENT = 1 << 23  # of the learned corpus, at most
TRUST = 0.8  # share of a stored pair's frequency that is expected to hold in new text
STRETCH = 1 << 21  # tokens of neighbouring texts that are handled together; a longer text is handled alone
COUNTED_APART = 10  # bits of an n-gram's mixed hash that choose the part in which it is counted
ROWS_PACKED = 1 << 20
ASKED_TOGETHER = 1 << 20  # n-grams of several stretches that a segment looks up at once
_UPPER = np.uint64(0xFFFFFFFF00000000)
_FACTOR = 0x9E3779B97F4A7C15
END = b"\n"  # closes every text; it can't be a word


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(_FACTOR)
    return x ^ (x >> np.uint64(29))


def _unmix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29)) ^ (x >> np.uint64(58))) * np.uint64(pow(_FACTOR, -1, 2 ** 64))
    return x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))


def _pack(values: np.ndarray) -> bytes:
    """Compress numbers byte by byte: all lowest bytes, then all next ones, as higher bytes vary less."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return np.uint32(len(values)).tobytes() + pa.compress(planes, "zstd", asbytes=True)


def _unpack(data: pa.Scalar, kind: type) -> np.ndarray:
    buffer, width = data.as_buffer(), np.dtype(kind).itemsize
    count = int(np.frombuffer(buffer, np.uint32, 1)[0])
    planes = np.frombuffer(pa.decompress(buffer.slice(4), count * width, "zstd"), np.uint8).reshape(width, count)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def _pack_sorted(values: np.ndarray) -> bytes:
    return _pack(np.diff(values, prepend=values.dtype.type(0)))


def _unpack_sorted(data: pa.Scalar, kind: type) -> np.ndarray:
    return np.cumsum(_unpack(data, kind), dtype=kind)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.columns)


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of the texts, one text after the other, and each text's length."""
    found, size = [], []
    for text in texts:
        own = words(text)
        own.append(END)
        found.append(hashes(own))
        size.append(len(own))
    return np.concatenate(found), np.array(size)


def _stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[pa.RecordBatch], np.ndarray, np.ndarray]]:
    """Long stretches of the texts in the last column: their rows, all tokens, and each text's length."""
    rows, tokens, sizes = [], [], []
    for batch in batches:
        texts = batch.column(batch.num_columns - 1)
        for part in blocks([range(n or 0) for n in pc.binary_length(texts).to_pylist()]):
            found, size = _tokens(texts[part].to_pylist())
            if rows and sum(map(len, tokens)) + len(found) > STRETCH:
                yield rows, np.concatenate(tokens), np.concatenate(sizes)
                rows, tokens, sizes = [], [], []
            rows.append(batch.slice(part.start, part.stop - part.start))
            tokens.append(found)
            sizes.append(size)
    if rows:
        yield rows, np.concatenate(tokens), np.concatenate(sizes)


def _pairs(tokens: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the token before each token is, and the pair's id.

    Before a text's first token stands an end mark, for which its own last token serves.  A pair's
    id is the upper half of the first hash, then that of the second.  With zeros for its lower
    half it stands for all pairs that begin with the first word.
    """
    last = np.arange(-1, len(tokens) - 1)
    end = np.cumsum(size)
    last[end - size] = end - 1
    return last, tokens[last] & _UPPER | tokens >> np.uint64(32)


def count_ngrams(docs: DataFrame) -> DataFrame:
    """Exact counts of all words (``pair`` false) and of the word pairs seen twice or more, by hash.

    Every text counts whole; a null text is one end mark.
    """
    def deal(batches):
        for _, tokens, size in _stretches(batches):
            for pair, found in ((False, tokens), (True, _pairs(tokens, size)[1])):
                mixed, n = np.unique(_mix(found), return_counts=True)
                part, first = np.unique(mixed >> np.uint64(64 - COUNTED_APART), return_index=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part.astype(np.int32)), pa.array(np.full(len(part), pair)),
                     pa.array(map(_pack_sorted, np.split(mixed, first[1:])), pa.binary()),
                     pa.array(map(_pack, np.split(n.astype(np.uint32), first[1:])), pa.binary())],
                    ["part", "pair", "ngrams", "n"])

    def add(batches):
        for (_, pair), rows in groupby(_rows(batches), lambda row: (row[0].as_py(), row[1].as_py())):
            mixed, n = zip(*((_unpack_sorted(ngrams, np.uint64), _unpack(n, np.uint32)) for _, _, ngrams, n in rows))
            mixed = np.concatenate(mixed)
            order = np.argsort(mixed)
            mixed, first = np.unique(mixed[order], return_index=True)
            n = np.add.reduceat(np.concatenate(n)[order].astype(np.int64), first)
            kept = n > (1 if pair else 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(kept.sum(), pair)), pa.array(_unmix(mixed[kept]).view(np.int64)), pa.array(n[kept])],
                ["pair", "ngram", "n"])

    return docs.select("text").mapInArrow(deal, "part int, pair boolean, ngrams binary, n binary") \
        .repartition("part").sortWithinPartitions("part", "pair").mapInArrow(add, "pair boolean, ngram bigint, n bigint")


@dataclass(frozen=True)
class NgramModel:
    total: int  # tokens
    distinct: int
    rare: float  # mean count of the words that aren't stored
    segments: int  # a power of two
    filter: DataFrame  # segment, bits


def _segment(ngrams: np.ndarray, segments: int) -> np.ndarray:
    """The segment of each n-gram.  Both words of a pair count, so no common word fills one."""
    return (ngrams ^ ngrams >> np.uint64(37)) & np.uint64(segments - 1)


def _keys(ngrams: np.ndarray) -> np.ndarray:
    """What a segment knows n-grams by.

    Half an id saves half the traffic.  At most one new n-gram in 2,000 shares the key of a
    stored one, which is well below the one in 270 that the filter itself mistakes.
    """
    return (_mix(ngrams) >> np.uint64(32)).astype(np.uint32)


def _addresses(ngrams: np.ndarray, segments: int) -> np.ndarray:
    """Segment and key of each n-gram in one number."""
    return _segment(ngrams, segments) << np.uint64(32) | _keys(ngrams)


def _start(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the probes for each n-gram at a level start, and how far apart they are, before ``_wrap``."""
    one = _mix(keys.astype(np.uint64) + np.uint64(level * 0xD1B54A32D192ED03 % 2 ** 64))
    return one, _mix(one) | np.uint64(1)


def _wrap(places: np.ndarray, size: int) -> np.ndarray:
    """The remainders by ``size``; NumPy divides by one number much faster than it takes remainders."""
    return (places - places // np.uint64(size) * np.uint64(size)).view(np.int64)


def _by_segment(counts: DataFrame, segments: int) -> DataFrame:
    """Pack rows of ``ngram`` and ``n`` into few rows for each segment."""
    def pack(held):
        table = pa.Table.from_batches(held)
        ngrams, n = table["ngram"].to_numpy().view(np.uint64), table["n"].to_numpy().astype(np.uint64)
        order = np.lexsort((ngrams, _segment(ngrams, segments)))
        ngrams, n = ngrams[order], n[order]
        segment, first = np.unique(_segment(ngrams, segments), return_index=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(segment.astype(np.int32)), pa.array(map(_pack_sorted, np.split(ngrams, first[1:])), pa.binary()),
             pa.array(map(_pack, np.split(n, first[1:])), pa.binary())], ["segment", "ngrams", "n"])

    def run(batches):
        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= ROWS_PACKED:
                yield pack(held)
                held = []
        if held:
            yield pack(held)

    return counts.select("ngram", "n").mapInArrow(run, "segment int, ngrams binary, n binary")


def fit_model(counts: DataFrame) -> NgramModel:
    """Build the filter from a stored table of ``count_ngrams``.  Each task fills one segment at a time."""
    total, distinct, rare = counts.where("not pair").agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"),
        F.coalesce(F.avg(F.when(F.col("n") < LEAST, F.col("n"))), F.lit(0.0))).first()
    segments = FEWEST_SEGMENTS
    while total > segments * TOKENS_A_SEGMENT:
        segments *= 2
    stored = counts.where(F.col("n") >= LEAST)
    contexts = stored.where("pair").groupBy(F.col("ngram").bitwiseAND(-1 << 32).alias("ngram")).agg(F.sum("n").alias("n"))
    levels = (F.floor(F.log2(F.col("n") / LEAST)) + 1).cast("int").alias("n")
    kept = _by_segment(stored.select("ngram", "n").unionByName(contexts).select("ngram", levels), segments)

    def fill(batches):
        for segment, rows in groupby(_rows(batches), lambda row: row[0].as_py()):
            keys, levels = zip(*((_keys(_unpack_sorted(ngrams, np.uint64)), _unpack(n, np.uint64)) for _, ngrams, n in rows))
            keys, levels = np.concatenate(keys), np.concatenate(levels)
            bits = np.zeros(8 * (int(levels.sum()) * BITS_PER_ENTRY // 8 + 64), bool)
            for level in range(1, int(levels.max()) + 1):
                place, step = _start(keys[levels >= level], level)
                for _ in range(PROBES):
                    bits[_wrap(place, len(bits))] = True
                    place += step
            yield pa.RecordBatch.from_arrays(
                [pa.array([segment], pa.int32()), pa.array([np.packbits(bits).tobytes()])], ["segment", "bits"])

    filled = kept.repartition("segment").sortWithinPartitions("segment").mapInArrow(fill, "segment int, bits binary")
    return NgramModel(total, distinct, rare, segments, materialize(filled, "ngram-filter"))


def stored_levels(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """How many levels of each n-gram a segment holds, by probing level after level."""
    levels = np.zeros(len(keys), np.uint8)
    left, level = np.arange(len(keys) if len(bits) else 0), 0
    while len(left):
        level += 1
        place, step = _start(keys[left], level)
        # Leave at the first bit that isn't set; few n-grams get past it.
        for _ in range(PROBES):
            there = np.flatnonzero(bits[_wrap(place, len(bits))])
            if len(there) < len(left):
                left, place, step = left[there], place[there], step[there]
            place += step
        levels[left] = level
    return levels


def _look_up(asked: DataFrame, counts: DataFrame, model: NgramModel) -> DataFrame:
    """Answer the ``keys`` of n-grams with their levels, and ``ngrams``, which are words, with levels and exact counts.

    Each segment's bits and word counts come before the n-grams asked of it, so these can stream past.
    A large corpus asks few n-grams of each segment for each stretch, so those of many stretches are looked up together.
    """
    def answer(segment, bits, known, counted, asked):
        stretches, keys, words_ = zip(*asked)
        of_keys, of_words = (np.cumsum([len(part) for part in parts])[:-1] for parts in (keys, words_))
        keys, words_ = np.concatenate(keys), np.concatenate(words_)
        levels, word_levels = np.split(stored_levels(bits, np.concatenate([keys, _keys(words_)])), [len(keys)])
        at = np.searchsorted(known, words_)
        n = np.where(known[at] == words_, counted[at], np.uint64(0))
        return pa.RecordBatch.from_arrays(
            [pa.array(stretches, pa.int64()), pa.array(np.full(len(stretches), segment, np.int32))] +
            [pa.array(map(_pack, np.split(found, ends)), pa.binary())
             for found, ends in ((levels, of_keys), (word_levels, of_words), (n, of_words))],
            ["_block", "segment", "levels", "word_levels", "n"])

    def run(batches):
        for segment, rows in groupby(_rows(batches), lambda row: row[0].as_py()):
            bits, known, n = np.zeros(0, bool), [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
            counted, held, size = None, [], 0
            for _, block, keys, ngrams, counts_ in rows:
                if not block.is_valid:
                    if keys.is_valid:
                        bits = np.unpackbits(np.frombuffer(keys.as_buffer(), np.uint8)).view(bool)
                    else:
                        known.append(_unpack_sorted(ngrams, np.uint64))
                        n.append(_unpack(counts_, np.uint64))
                    continue
                if counted is None:
                    known, n = np.concatenate(known), np.concatenate(n)
                    order = np.argsort(known)
                    # The highest number closes the list, so that every search ends at an entry.
                    known, counted = np.append(known[order], ~np.uint64(0)), np.append(n[order], np.uint64(0))
                held.append((block.as_py(), _unpack_sorted(keys, np.uint32), _unpack_sorted(ngrams, np.uint64)))
                size += len(held[-1][1]) + len(held[-1][2])
                if size >= ASKED_TOGETHER:
                    yield answer(segment, bits, known, counted, held)
                    held, size = [], 0
            if held:
                yield answer(segment, bits, known, counted, held)

    nothing = F.lit(None)
    bits = model.filter.select("segment", nothing.cast("bigint").alias("_block"), F.col("bits").alias("keys"),
                               nothing.cast("binary").alias("ngrams"), nothing.cast("binary").alias("n"))
    exact = _by_segment(counts.where("not pair"), model.segments).select(
        "segment", nothing.cast("bigint").alias("_block"), nothing.cast("binary").alias("keys"), "ngrams", "n")
    return bits.unionByName(exact).unionByName(asked.withColumn("n", nothing.cast("binary"))) \
        .repartition("segment").sortWithinPartitions("segment", F.asc_nulls_first("_block")) \
        .mapInArrow(run, "_block bigint, segment int, levels binary, word_levels binary, n binary")


def score_texts(docs: DataFrame, counts: DataFrame, model: NgramModel) -> DataFrame:
    """Replace ``text`` by its scores, for whole texts with an end mark counted as a token.

    ``score`` is the model's log10 probability of the text, ``base_score`` that of independent
    words with exact counts and one added to each, ``n_known`` the tokens that occur in the
    learned corpus.  A null text is scored as an empty one.  Columns that already have one of these names
    are replaced.
    """
    total, rare, segments = model.total, model.rare, model.segments
    cells = np.float64(total + model.distinct + 1)
    new = {"n_tokens", "n_known", "train_tokens", "base_score", "score"}
    own = [f for f in docs.schema if f.name != "text" and f.name.lower() not in new]
    names = [f"_own{i}" for i in range(len(own))]  # so that no column of the table meets one of this function's
    kept = StructType([StructField(name, f.dataType) for name, f in zip(names, own)])
    kept.add("n_tokens", LongType())
    # A stretch of texts is one row: its distinct words, and for each token which of them it is.
    stretch = StructType().add("_docs", ArrayType(kept)).add("_words", BinaryType()).add("_tokens", BinaryType())

    def split(batches):
        for rows, tokens, size in _stretches(batches):
            distinct, at = np.unique(tokens, return_inverse=True)
            found = pa.StructArray.from_arrays(
                [pa.concat_arrays([part.column(i) for part in rows]) for i in range(len(names))] + [pa.array(size)], kept.names)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), found),
                 pa.array([_pack_sorted(distinct)]), pa.array([_pack(at.astype(np.uint32))])], stretch.names)

    def read(rows, words_, tokens):
        """The words of a stretch, which of them each token is, the token before each, and the addresses to ask for."""
        distinct, at = _unpack_sorted(words_, np.uint64), _unpack(tokens, np.uint32)
        last, pairs = _pairs(distinct[at], rows.values.field("n_tokens").to_numpy())
        return distinct, at, last, _addresses(np.concatenate([distinct & _UPPER, pairs]), segments)

    def ask(batches):
        for rows, words_, tokens, block in _rows(batches):
            distinct, _, _, addresses = read(rows, words_, tokens)
            addresses.sort()  # np.unique would hash first, which takes 20 times as long
            addresses = addresses[np.append(True, addresses[1:] != addresses[:-1])]
            distinct = distinct[np.argsort(_segment(distinct, segments), kind="stable")]
            edges = np.arange(segments + 1, dtype=np.uint64)
            of_keys = np.searchsorted(addresses, edges << np.uint64(32))
            of_words = np.searchsorted(_segment(distinct, segments), edges)
            keys = addresses.astype(np.uint32)
            used = np.flatnonzero(np.diff(of_keys) + np.diff(of_words))
            yield pa.RecordBatch.from_arrays(
                [pa.array(used.astype(np.int32)), pa.array(np.full(len(used), block.as_py())),
                 pa.array([_pack_sorted(keys[of_keys[i]:of_keys[i + 1]]) for i in used], pa.binary()),
                 pa.array([_pack_sorted(distinct[of_words[i]:of_words[i + 1]]) for i in used], pa.binary())],
                ["segment", "_block", "keys", "ngrams"])

    schema = StructType(list(kept)).add("n_known", LongType()).add("base_score", "double").add("score", "double")

    def score(batches):
        def frequency(level):
            middle = 1.4 * LEAST * 2.0 ** (level.astype(np.int64) - 1)  # of the level's range
            return np.where(level > 0, np.minimum(middle, max(total, 1)), 0.0)

        for rows, words_, tokens, answers in _rows(batches):
            distinct, at, last, addresses = read(rows, words_, tokens)
            levels, word_levels, exact = (
                np.concatenate([_unpack(answer[name], kind) for answer in answers])
                for name, kind in (("levels", np.uint8), ("word_levels", np.uint8), ("n", np.uint64)))
            begun, together = np.split(frequency(levels)[np.unique(addresses, return_inverse=True)[1]], [len(distinct)])
            order = np.argsort(_segment(distinct, segments), kind="stable")
            alone, n = np.zeros(len(distinct)), np.zeros(len(distinct))
            alone[order], n[order] = frequency(word_levels), exact
            # What the stored pairs of the word before leave over goes to all words by frequency.
            context = np.maximum(np.maximum(alone, begun), 1)[at][last]
            begun = begun[at][last]
            alone = ((np.where(alone > 0, alone, rare) + 1) / (cells + rare))[at]
            together = np.minimum(together, begun)
            chance = TRUST * together / context + (1 - TRUST * begun / context) * alone
            fields = rows.values.flatten()
            first = np.cumsum(fields[-1].to_numpy()) - fields[-1].to_numpy()
            yield pa.RecordBatch.from_arrays(
                fields + [pa.array(np.add.reduceat(found, first)) for found in (
                    (n > 0).astype(np.int64)[at], np.log10((n + 1) / cells)[at], np.log10(chance))], schema.names)

    # Both uses below read the same shuffled stretches.
    texts = docs.select(*[F.col(f"`{f.name}`").alias(n) for n, f in zip(names, own)], "text").mapInArrow(split, stretch) \
        .withColumn("_block", F.monotonically_increasing_id()).repartition("_block")
    asked = texts.mapInArrow(ask, "segment int, _block bigint, keys binary, ngrams binary")
    found = _look_up(asked, counts, model).groupBy("_block").agg(
        F.array_sort(F.collect_list(F.struct("segment", "levels", "word_levels", "n"))).alias("_found"))
    return texts.join(found, "_block").select("_docs", "_words", "_tokens", "_found").mapInArrow(score, schema).select(
        *[F.col(n).alias(f.name) for n, f in zip(names, own)], "n_tokens", "n_known",
        F.lit(total).cast("bigint").alias("train_tokens"), "base_score", "score")
