"""Column expressions over document text: classification, HTML escaping, term search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanyard.config import TYPE_RULES, UNKNOWN_TYPE

# Characters HTML-escaped for display, ampersand first so existing entities are escaped again.
HTML_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;"))

HIGHLIGHT_OPEN = '<span class="highlight">'
HIGHLIGHT_CLOSE = "</span>"


def document_type(text: Column) -> Column:
    """Keyword rule: the first of invoice / receipt / report contained in the text, else Unknown.

    Lower-casing follows Unicode default rules (``lower``), so 'İ' becomes 'i' plus a
    combining dot and full-width letters stay full-width: neither matches an ASCII keyword.
    A null text is treated as empty.
    """
    low = F.lower(F.coalesce(text, F.lit("")))
    result = F.lit(UNKNOWN_TYPE)
    for keyword, label in reversed(TYPE_RULES):
        result = F.when(low.contains(keyword), F.lit(label)).otherwise(result)
    return result


def escape_html(text: Column) -> Column:
    out = text
    for raw, entity in HTML_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


# Java regex metacharacters need a backslash; every other character is matched as itself.
_REGEX_META = set("\\^$.|?*+()[]{}-&~#! ,:=<>/'\"@%`;")

# Under Java's case-insensitive Unicode matching the dotted capital I and the dotless small i
# match plain i; Unicode simple case folding keeps them apart, so they are matched exactly.
_EXACT_ONLY = {"i": "[iI]", "I": "[iI]", "İ": "İ", "ı": "ı"}


def literal_pattern(term: str) -> str:
    """A Java regex matching ``term`` literally, letters compared by simple case folding."""
    parts = ["(?iu)"]
    for ch in term:
        if ch in _EXACT_ONLY:
            parts.append(f"(?-i:{_EXACT_ONLY[ch]})")
        elif ch in _REGEX_META or ch == "\t" or ch == "\n" or ch == "\r":
            parts.append("\\x{%x}" % ord(ch))
        else:
            parts.append(ch)
    return "".join(parts)


def count_term(text: Column, term: str) -> Column:
    """Non-overlapping, case-insensitive literal occurrences of ``term`` in ``text``.

    Null when the term is empty or the text is null or empty.
    """
    if term == "":
        return F.lit(None).cast("int")
    return F.when(text.isNull() | (text == ""), F.lit(None).cast("int")).otherwise(
        F.regexp_count(text, F.lit(literal_pattern(term))).cast("int"))


def match_label(matches: Column) -> Column:
    return F.when(matches.isNull(), F.lit(None).cast("string")).when(
        matches == 1, F.lit("1 match")).otherwise(F.concat(matches.cast("string"), F.lit(" matches")))


def highlight(escaped: Column, term: str) -> Column:
    """Wrap each occurrence of ``term`` in ``escaped`` in a highlight span, keeping its case."""
    if term == "":
        return escaped
    return F.regexp_replace(escaped, literal_pattern(term), f"{HIGHLIGHT_OPEN}$0{HIGHLIGHT_CLOSE}")


def collapse_whitespace(text: Column) -> Column:
    """Runs of space, tab, CR, LF, form feed and vertical tab become one space; ends trimmed."""
    return F.trim(F.regexp_replace(text, "[ \\t\\r\\n\\f\\x0B]+", " "))
