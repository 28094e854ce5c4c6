"""Byte-level BPE encoding and decoding, exact to the merge list.

Texts are cut into pieces, and each different piece is encoded once.  Short pieces, which are
nearly all, are merged together as arrays: in every step each piece makes the merge that has
priority in it, until none has any left.

That takes too many steps for a long piece, so it is encoded by dynamic programming over its
prefixes.  The encoding of every prefix ends in exactly one token: the one that ends there and
may stand after the last token of the prefix before it.  An automaton of the whole vocabulary
lists the tokens ending at each position, a test on the merge list tells whether two tokens may
stand side by side, and following the stored tokens back from the end gives the ids.  The time
is linear in the length of the piece, however long it is.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from dataclasses import dataclass

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from scanyard.llm.texts import blocks, map_texts, share

# How byte-level BPE cuts text into pieces that are encoded on their own.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
          r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Remembered pieces and token pairs of a task; each kind is dropped once there are more of it.
REMEMBERED = 100_000
SHORT = 48  # bytes of the longest pieces that are merged together
TOGETHER = 1 << 13  # pieces
CUT_CHARS = 500_000  # of neighbouring texts whose pieces are in memory at once; a longer text is cut alone
_NEVER = 1 << 60


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, the merges in order of priority, and strings with an id of their own."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]  # left, right, merged
    special: dict[str, int]


def _byte_letters() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def load_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE file in the JSON format of the tokenizers library."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    letters, ids = _byte_letters(), spec["model"]["vocab"]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = [b""] * (max([*ids.values(), *special.values()]) + 1)
    for written, i in ids.items():
        tokens[i] = bytes(letters[c] for c in written)
    for written, i in special.items():
        tokens[i] = written.encode()
    pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    return Vocabulary(tokens, [(ids[a], ids[b], ids[a + b]) for a, b in pairs], special)


class _Neighbours(dict):
    """Whether token ``a`` may be followed by token ``b``, by ``a << 32 | b``.

    Merging runs by priority, leftmost first.  Going back through the merges that made the
    two tokens gives every pair of tokens that met at their border; the two stay apart if
    each such pair would have merged only after one of its sides had already been merged
    into something else.
    """

    def __init__(self, merges):
        self.rank = {a << 32 | b: r for r, (a, b, _) in enumerate(merges)}
        self.made = {m: (r, a, b) for r, (a, b, m) in reversed(list(enumerate(merges)))}

    def __missing__(self, key: int) -> bool:
        a, b = key >> 32, key & 0xFFFFFFFF
        rank, made = self.rank, self.made
        left_gone = right_gone = _NEVER
        apart = True
        while True:
            r = rank.get(a << 32 | b, _NEVER)
            if r < left_gone and r <= right_gone and r != _NEVER:
                apart = False
                break
            ra, rb = made.get(a), made.get(b)
            if ra is None and rb is None:
                break
            if rb is None or (ra is not None and ra[0] > rb[0]):
                left_gone, a = ra[0], ra[2]
            else:
                right_gone, b = rb[0], rb[1]
        if len(self) > REMEMBERED:
            self.clear()
        self[key] = apart
        return apart


class _Merges:
    """Merges many short pieces at once."""

    def __init__(self, vocabulary: Vocabulary):
        self.none = len(vocabulary.tokens)  # stands where no token is
        rank = {a * (self.none + 1) + b: r for r, (a, b, _) in enumerate(vocabulary.merges)}
        # The last pair can't occur and closes the list, so that every search ends at an entry.
        self.pairs = np.array([*sorted(rank), _NEVER])
        self.last = len(vocabulary.merges)  # the rank of pairs that don't merge
        self.rank = np.array([*(rank[pair] for pair in sorted(rank)), self.last], np.int32)
        self.merged = np.array([m for _, _, m in vocabulary.merges], np.int64)
        self.byte = np.full(256, self.none)
        for i, token in enumerate(vocabulary.tokens):
            if len(token) == 1 and i not in vocabulary.special.values():
                self.byte[token[0]] = i

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * (self.none + 1) + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.rank[at], np.int32(self.last))

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        width = int(size.max()) + 1  # at least one place without a token parts each piece from the next
        ids = self.byte[np.array(pieces, f"S{width}").view(np.uint8)]
        ids[(np.arange(width) >= size[:, None]).reshape(-1)] = self.none
        rank = self.ranks(ids, np.roll(ids, -1))
        before, after = np.arange(-1, len(ids) - 1), np.arange(1, len(ids) + 1)
        left = np.arange(len(pieces))
        while len(left):
            at = left * width + rank.reshape(-1, width)[left].argmin(1)  # the leftmost of equal ones
            merging = rank[at] < self.last
            left, at = left[merging], at[merging]
            merged, gone, previous = self.merged[rank[at]], after[at], before[at]
            following = after[gone]
            ids[at], ids[gone], rank[gone] = merged, self.none, self.last
            after[at], before[following] = following, at
            rank[at], rank[previous] = self.ranks(merged, ids[following]), self.ranks(ids[previous], merged)
        there = ids != self.none
        packed = ids[there].astype("<u4").tobytes()
        ends = (4 * np.cumsum(there.reshape(-1, width).sum(1))).tolist()
        return [packed[begin:end] for begin, end in zip([0, *ends], ends)]


class Encoder:
    """Maps texts to their ids, as little-endian 32-bit integers; remembers pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self.fits = _Neighbours(vocabulary.merges)
        self.merges = _Merges(vocabulary)
        self.size = [len(t) for t in vocabulary.tokens]
        self.special = {text: np.array([i], "<u4").tobytes() for text, i in vocabulary.special.items()}
        self.known = dict(self.special)
        self.split_special = regex.compile(
            "(" + "|".join(map(regex.escape, vocabulary.special)) + ")" if vocabulary.special else r"(?!)")
        self.pieces = regex.compile(PIECES)
        self.ending = ahocorasick.Automaton()
        for i, token in enumerate(vocabulary.tokens):
            if token and i not in vocabulary.special.values():
                self.ending.add_word(token.decode("latin-1"), i)
        self.ending.make_automaton()

    def _encode_long(self, piece: bytes) -> bytes:
        last, size, fits = [-1] * (len(piece) + 1), self.size, self.fits
        for end, token in self.ending.iter(piece.decode("latin-1")):
            end += 1
            if last[end] < 0:
                begin = end - size[token]
                if not begin or fits[last[begin] << 32 | token]:
                    last[end] = token
        ids, end = [], len(piece)
        while end:
            ids.append(last[end])
            end -= size[last[end]]
        return np.array(ids[::-1], "<u4").tobytes()

    def _learn(self, pieces: list[str]) -> None:
        coded = sorted(((piece.encode("utf-8", "replace"), piece) for piece in pieces), key=lambda pair: len(pair[0]))
        short = bisect_right(coded, SHORT, key=lambda pair: len(pair[0]))
        for start in range(0, short, TOGETHER):
            data, texts = zip(*coded[start:min(start + TOGETHER, short)])
            self.known.update(zip(texts, self.merges.encode(data)))
        for data, text in coded[short:]:
            self.known[text] = self._encode_long(data)

    def _cut(self, text: str | None) -> list[str]:
        pieces = []
        for part in self.split_special.split(text or ""):
            pieces += [part] if part in self.special else self.pieces.findall(part)
        return pieces

    def encode(self, texts: list[str | None]) -> list[bytes]:
        return [ids for part in blocks(texts, CUT_CHARS) for ids in self._encode_block(texts[part])]

    def _encode_block(self, texts: list[str | None]) -> list[bytes]:
        cut = [self._cut(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = dict(self.special)
        self._learn([piece for piece in set().union(*cut) if piece not in self.known])
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]


def _decoder(tokens: list[bytes]):
    token = tokens.__getitem__

    def decode(ids: bytes | None) -> str:
        return b"".join(map(token, np.frombuffer(ids or b"", "<u4").tolist())).decode("utf-8", "replace")

    return decode


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, keep: bool = False) -> DataFrame:
    """Replace ``text`` by ``token_ids`` (binary): the ids as little-endian 32-bit integers.

    Whole texts are encoded; a null or empty text has no ids.  All other columns stay.
    """
    shared = share(docs.sparkSession, vocabulary)

    def start():
        encoder = Encoder(shared())
        return lambda texts: [encoder.encode(texts)]

    return map_texts(docs, "token_ids binary", start, keep=keep)


def decode_ids(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``token_ids`` by the ``decoded`` text.  Bytes that are not UTF-8 become U+FFFD."""
    shared = share(rows.sparkSession, vocabulary.tokens)

    def start():
        decode = _decoder(shared())
        return lambda packed: [[decode(ids) for ids in packed]]

    return map_texts(rows, "decoded string", start, column="token_ids", keep=True)


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary, keep: bool = False) -> DataFrame:
    """``token_ids`` as ``encode_texts`` gives them and what ``decode_ids`` makes of them.

    Both run in the same task's worker, so only one vocabulary per core is in memory.
    """
    shared = share(docs.sparkSession, vocabulary)

    def start():
        known = shared()
        encoder, decode = Encoder(known), _decoder(known.tokens)

        def work(texts):
            packed = encoder.encode(texts)
            return packed, [decode(ids) for ids in packed]

        return work

    return map_texts(docs, "token_ids binary, decoded string", start, keep=keep)
