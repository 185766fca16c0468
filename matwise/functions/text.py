"""Column expressions for composition texts.

Everything here is a built-in Spark expression, evaluated inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

import functools
import json
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators between the fragments of a composition text.
FRAGMENT_SEPARATORS = "[,/]"

# A percent is a run of ASCII digits directly followed by '%'.
PERCENT_PATTERN = "([0-9]+)%"


@functools.cache
def unicode_whitespace_class() -> str:
    """A Java regex character class of every code point Python counts as white space.

    Java's ``\\s`` misses several of them (the information separators
    U+001C-U+001F among others), so the class is spelled out, generated from
    ``str.isspace``.
    """
    spaces = [chr(cp) for cp in range(sys.maxunicode + 1) if chr(cp).isspace()]
    return "[" + "".join(f"\\x{{{ord(c):X}}}" for c in spaces) + "]"


def name_noise_pattern() -> str:
    """Each maximal run of digits and '%' signs, or of white space, is one match."""
    ws = unicode_whitespace_class()
    return f"[0-9%]+|{ws}+"


@functools.cache
def ascii_fold_table() -> dict[str, str]:
    """For every non-ASCII code point, the ASCII part of its compatibility decomposition.

    Generated from ``unicodedata``: 'è' -> 'e', 'ﬁ' -> 'fi', '™' -> 'TM'. Code
    points whose decomposition has no ASCII character are absent and fold to ''.
    Because decomposition works one code point at a time and ASCII characters
    never reorder, folding a string equals folding each of its code points.
    """
    table = {}
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if 0xD800 <= cp <= 0xDFFF:
            continue
        folded = unicodedata.normalize("NFKD", ch).encode("ascii", "ignore").decode("ascii")
        if folded:
            table[ch] = folded
    return table


def _fold_map() -> Column:
    # One constant map, parsed once by constant folding.
    return F.from_json(F.lit(json.dumps(ascii_fold_table(), ensure_ascii=False)), "map<string,string>")


def ascii_fold(col: Column) -> Column:
    """Compatibility-decompose ``col`` and drop every non-ASCII code point."""
    chars = F.regexp_extract_all(col, F.lit("(?s)."), 0)
    fold_map = _fold_map()
    folded = F.array_join(
        F.transform(
            chars,
            lambda c: F.when(F.ascii(c) < 128, c).otherwise(
                F.coalesce(F.try_element_at(fold_map, c), F.lit(""))
            ),
        ),
        "",
    )
    return F.when(col.rlike("[^\\x00-\\x7F]"), folded).otherwise(col)


def normalize_material_name(fragment: Column) -> Column:
    """Bare material name of a composition fragment.

    In this order: each run of digits/'%' and each run of white space becomes
    one space, the ends are trimmed, the name is lower-cased, then folded to ASCII.
    """
    spaced = F.regexp_replace(fragment, name_noise_pattern(), " ")
    return ascii_fold(F.lower(F.trim(spaced)))


def fragment_percent(fragment: Column) -> Column:
    """The first run of ASCII digits directly followed by '%', as a number; else null."""
    return F.regexp_extract(fragment, PERCENT_PATTERN, 1).try_cast("bigint")
