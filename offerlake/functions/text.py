"""Text helpers: accent folding, Unicode trimming and keyword matching.

Keyword search compares text after lower-casing and removing accents, so
``Données`` matches ``donnees``. Folding is a ``translate`` over a fixed table
of Latin letters, which stays inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented lower-case Latin letters, grouped by the letter they fold to.
ACCENTS = {
    "a": "àáâãäåāăą",
    "c": "çćĉċč",
    "d": "ďđ",
    "e": "èéêëēĕėęě",
    "g": "ĝğġģ",
    "h": "ĥħ",
    "i": "ìíîïĩīĭįı",
    "j": "ĵ",
    "k": "ķ",
    "l": "ĺļľŀł",
    "n": "ñńņň",
    "o": "òóôõöøōŏő",
    "r": "ŕŗř",
    "s": "śŝşš",
    "t": "ţťŧ",
    "u": "ùúûüũūŭůűų",
    "w": "ŵ",
    "y": "ýÿŷ",
    "z": "źżž",
}
ACCENTED = "".join(ACCENTS.values())
UNACCENTED = "".join(base * len(letters) for base, letters in ACCENTS.items())
# Ligatures that fold to two letters.
LIGATURES = {"œ": "oe", "æ": "ae", "ß": "ss"}

# Unicode white space, as trimmed by the full offer contract (Java regex syntax).
_WS = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}]"
_STRIP_RE = rf"(?U)^{_WS}+|{_WS}+$"

_PY_TABLE = str.maketrans(ACCENTED, UNACCENTED)


def fold(c: Column) -> Column:
    """Lower-case and remove accents (``é`` becomes ``e``)."""
    out = F.translate(F.lower(c), ACCENTED, UNACCENTED)
    for lig, rep in LIGATURES.items():
        out = F.replace(out, F.lit(lig), F.lit(rep))
    return out


def fold_py(s: str) -> str:
    """The same folding for a search parameter, applied once on the driver."""
    out = s.lower().translate(_PY_TABLE)
    for lig, rep in LIGATURES.items():
        out = out.replace(lig, rep)
    return out


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces...)."""
    return F.regexp_replace(c, _STRIP_RE, "")


def text_words(text: Column) -> Column:
    """The words of a text in order: unbroken letters and digits, without case and accents. NULL has none."""
    return F.regexp_extract_all(fold(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def split_terms(words: str) -> list[str]:
    """Comma-separated search terms, each trimmed; empty terms are ignored."""
    return [t.strip() for t in words.split(",") if t.strip()]


def contains_all_terms(words: str, *texts: Column) -> Column:
    """True when every term occurs in at least one of the texts, folded.

    A NULL text never contains a term; a row whose texts are all NULL fails.
    """
    terms = [fold_py(t) for t in split_terms(words)]
    folded = [fold(t) for t in texts]
    cond = F.lit(True)
    for term in terms:
        hit = F.lit(False)
        for ft in folded:
            hit = hit | F.coalesce(ft.contains(F.lit(term)), F.lit(False))
        cond = cond & hit
    return cond


def term_occurrences(words: str, *texts: Column) -> Column:
    """Total count of non-overlapping occurrences of every term in every text, folded."""
    terms = [fold_py(t) for t in split_terms(words)]
    total = F.lit(0).cast("bigint")
    for term in terms:
        pattern = F.lit(re.escape(term).replace("\\ ", " "))
        for t in texts:
            total = total + F.coalesce(F.regexp_count(fold(t), pattern), F.lit(0)).cast("bigint")
    return total
