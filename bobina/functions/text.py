"""Text folding for matching keys and header names.

Matching keys are built as: NULL -> '', strip surrounding white space, lower-case, Unicode NFKD
decomposition, deletion of every non-ASCII character, and collapse of white-space runs to one space.
There is no second strip, so a deleted trailing symbol can leave a trailing space ('a €' -> 'a ').

Spark has no NFKD function, so the decomposition is expressed with built-ins: a per-character table
is generated from :mod:`unicodedata` (one rule, applied to every code point), characters whose ASCII
residue is a single character go through one ``translate``, the few that expand to several ASCII
characters are rewritten through a literal map, and everything non-ASCII left is deleted.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() and str.split() treat as white space.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000]"
)
# ASCII white space left after non-ASCII characters are deleted.
ASCII_WHITESPACE_CLASS = "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f ]"


# The same characters as a plain set, for btrim (no regular expression needed).
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware, like str.strip())."""
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def collapse_ws(col: Column) -> Column:
    """Replace every run of white space with one space."""
    return F.regexp_replace(col, f"{WHITESPACE_CLASS}+", " ")


@lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str, dict[str, str]]:
    """Build the NFKD-to-ASCII tables from unicodedata, one entry per code point that changes.

    Returns (from_chars, to_chars, expansions): ``translate(from_chars, to_chars)`` maps characters
    with a one-character ASCII residue; ``expansions`` maps characters whose residue has several
    characters. Characters with no ASCII residue need no entry: all non-ASCII left is deleted.
    """
    singles_from: list[str] = []
    singles_to: list[str] = []
    expansions: dict[str, str] = {}
    for cp in range(0x80, sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFKD", ch)
        residue = decomposed.encode("ascii", "ignore").decode("ascii")
        if len(residue) == 1:
            singles_from.append(ch)
            singles_to.append(residue)
        elif len(residue) > 1:
            expansions[ch] = residue
    return "".join(singles_from), "".join(singles_to), expansions


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def fold_tables() -> tuple[str, str, dict[str, str]]:
    """The generated NFKD-to-ASCII tables (see :func:`_fold_tables`), for other engines' SQL."""
    return _fold_tables()


def _ranges_class(code_points: list[int]) -> str:
    """Regex class of sorted code points, consecutive ones merged into ranges."""
    parts, start, prev = [], None, None
    for cp in code_points + [None]:
        if start is not None and (cp is None or cp != prev + 1):
            parts.append(f"\\x{{{start:x}}}" if start == prev else f"\\x{{{start:x}}}-\\x{{{prev:x}}}")
            start = None
        if cp is not None and start is None:
            start = cp
        prev = cp
    return "[" + "".join(parts) + "]"


# Characters from here on are rare in the data; one range covers them in the expansion guard.
_RARE_FROM = 0x250


@lru_cache(maxsize=1)
def _expansion_sql() -> tuple[str, str]:
    """SQL text of the expansion map, and a cheap regex class that matches every character that
    may expand (the expanding characters below U+0250, merged into ranges, and all above)."""
    _, _, expansions = _fold_tables()
    keys = sorted(expansions)
    map_sql = "map_from_arrays(array({}), array({}))".format(
        ", ".join(_sql_string(k) for k in keys), ", ".join(_sql_string(expansions[k]) for k in keys))
    low = [ord(k) for k in keys if ord(k) < _RARE_FROM]
    guard = _ranges_class(low)[:-1] + f"\\x{{{_RARE_FROM:x}}}-\\x{{10ffff}}]"
    return map_sql, guard


def fold_to_ascii(col: Column) -> Column:
    """NFKD-decompose and keep only ASCII characters."""
    from_chars, to_chars, _ = _fold_tables()
    map_sql, key_class = _expansion_sql()
    expand_map = F.expr(map_sql)
    expanded = F.when(
        col.rlike(key_class),
        F.array_join(
            F.transform(
                F.regexp_extract_all(col, F.lit("(?s)(.)"), 1),
                lambda c: F.coalesce(F.try_element_at(expand_map, c), c),
            ),
            "",
        ),
    ).otherwise(col)
    return F.regexp_replace(F.translate(expanded, from_chars, to_chars), "[^\\x00-\\x7f]", "")


def normalize_key(col: Column) -> Column:
    """Matching key of a text value: case, accent and blank folding; NULL becomes ''."""
    folded = fold_to_ascii(F.lower(strip_ws(F.coalesce(col.cast("string"), F.lit("")))))
    return F.regexp_replace(folded, f"{ASCII_WHITESPACE_CLASS}+", " ")


def clean_header(col: Column) -> Column:
    """Column-name cleaning: strip, newlines to spaces, white-space runs collapsed to one space."""
    return collapse_ws(strip_ws(F.regexp_replace(col, "[\\r\\n]", " ")))
