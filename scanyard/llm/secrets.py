"""Secrets in text: keyword search, exact patterns at the hits, and built-in checksums.

One pass with an Aho-Corasick automaton finds every keyword that a secret begins with.  Regular
expressions then run only where a keyword was found, anchored there.  Tokens that carry a
checksum are reported only if it is right.  Long hexadecimal strings have no keyword; one
linear pattern finds them.
"""

from __future__ import annotations

import re
from zlib import crc32

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanyard.llm.texts import map_texts

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def _checksum_holds(token: str) -> bool:
    """The last six characters are the CRC-32 of the 30 before them, in base 62."""
    rest, digits = crc32(token[-36:-6].encode()), ""
    for _ in range(6):
        rest, digit = divmod(rest, 62)
        digits = BASE62[digit] + digits
    return token[-6:] == digits


_ASSIGNMENT = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                         r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]{24,}")
_CODE_HOST = re.compile("gh[oprsu]_[A-Za-z0-9]{36}(?![A-Za-z0-9])")
_REGISTRY = re.compile("npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])")
_PRIVATE_KEY = re.compile(r"-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END "
                          r"(?:[A-Z0-9]+ )*PRIVATE KEY-----")

# Kind, keywords in lower case, pattern, and what a match must fulfil to be a secret.  The order
# of kinds decides between spans that begin at the same place.
KINDS = [
    ("assign", ["password", "passwd", "secret", "token", "apikey", "api_key"], _ASSIGNMENT,
     lambda m: len(m[1]) >= 6),
    ("access", ["akia"], _ACCESS_KEY, lambda m: len(m[0]) >= 20),
    ("hex", [], _HEX, lambda m: True),
    ("code_host", ["gho_", "ghp_", "ghr_", "ghs_", "ghu_"], _CODE_HOST, lambda m: _checksum_holds(m[0])),
    ("registry", ["npm_"], _REGISTRY, lambda m: _checksum_holds(m[0])),
    ("private_key", ["-----begin "], _PRIVATE_KEY, lambda m: True),
]
SPANS = "array<struct<kind:string,start:int,end:int>>"


def _keywords() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, (_, keywords, _, _) in enumerate(KINDS):
        for word in keywords:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def find_secrets(text: str | None, keywords: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """Kind, start and end (in characters, end exclusive) of each secret, by start, then kind.

    Within a kind matches are leftmost and don't overlap; one that fails its check still
    takes up its place.
    """
    if not text:
        return []
    hits = [(end + 1 - size, kind) for end, (kind, size) in keywords.iter(
        text.encode("utf-8", "replace").lower().decode())]
    found = [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    free = [0] * len(KINDS)
    for start, kind in sorted(hits):
        if start >= free[kind] and (match := KINDS[kind][2].match(text, start)):
            free[kind] = match.end()
            if KINDS[kind][3](match):
                found.append((start, kind, match.end()))
    return [(KINDS[kind][0], start, end) for start, kind, end in sorted(found)]


def scan_secrets(docs: DataFrame, keep: bool = False) -> DataFrame:
    """Replace ``text`` by ``secrets``: all spans found in the whole text, none for a null text."""
    def start():
        keywords = _keywords()
        return lambda texts: [[[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t, keywords)]
                               for t in texts]]

    return map_texts(docs, f"secrets {SPANS}", start, keep=keep)


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``.  Other texts stay as they are."""
    def start():
        keywords = _keywords()

        def clean(text):
            parts, at = [], 0
            for _, begin, end in find_secrets(text, keywords):
                if begin >= at:
                    parts += [text[at:begin], mark]
                at = max(at, end)
            return "".join([*parts, text[at:]]) if parts else text

        return lambda texts: [[clean(t) for t in texts]]

    cleaned = map_texts(docs.withColumn("_source", F.col("text")), "text string", start, column="_source")
    return cleaned.select(*[f"`{name}`" for name in docs.columns])
