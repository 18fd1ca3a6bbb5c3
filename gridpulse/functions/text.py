"""Text cleaning of place names and addresses, as column expressions.

All functions take and return ``Column`` objects so that they run inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Noise words officers append to a place ("in front", "near", "across",
# "around", "beside", "crossroads", "entrance", "opposite"), in removal order.
NOISE_WORDS = ("앞", "인근", "건너편", "부근", "옆", "사거리", "입구", "맞은편")

# Region display names used as the prefix of lookup queries.
REGION_DISPLAY_NAMES = {
    "pangyo": "성남시 분당구",
    "bucheon": "부천시",
    "pyeongchon": "안양시 동안구",
}

_BLANKS = r"\s+"


def strip_blanks(c: Column) -> Column:
    """Trim leading and trailing white space of any kind."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def collapse_blanks(c: Column) -> Column:
    """Runs of white space become one blank; the ends are trimmed."""
    return strip_blanks(F.regexp_replace(c, _BLANKS, " "))


def empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def remove_brackets(c: Column) -> Column:
    """Drop every '(...)' part, shortest match, no nesting."""
    return F.regexp_replace(c, r"\([^)]*\)", "")


def remove_words_anywhere(c: Column, words: Sequence[str] = NOISE_WORDS) -> Column:
    """Remove each word wherever it occurs, one word after another in list order."""
    out = c
    for w in words:
        out = F.replace(out, F.lit(w), F.lit(""))
    return out


def _alternation(words: Sequence[str]) -> str:
    import re

    return "|".join(re.escape(w) for w in words)


def remove_trailing_words(c: Column, words: Sequence[str] = NOISE_WORDS) -> Column:
    """Remove noise words standing as whole last words, repeatedly."""
    pattern = r"(?:(?:^|\s+)(?:" + _alternation(words) + r"))+\s*$"
    return F.regexp_replace(c, pattern, "")


def clean_place(c: Column, words: Sequence[str] = NOISE_WORDS) -> Column:
    """Brackets out, noise words out anywhere, blanks collapsed; empty -> null."""
    return empty_to_null(collapse_blanks(remove_words_anywhere(remove_brackets(c), words)))


def first_word(c: Column) -> Column:
    """First blank-separated word of the trimmed text ('' for blank text)."""
    return F.element_at(F.split(strip_blanks(c), _BLANKS), 1)


ROAD_PATTERN = r"^([가-힣0-9]+(?:로|길|번길))"
LOT_PATTERN = r"([0-9]+-[0-9]+)"


def road_name(c: Column) -> Column:
    """Leading road name (Hangul and digits ending in 로, 길 or 번길), else null."""
    return empty_to_null(F.regexp_extract(c, ROAD_PATTERN, 1))


def core_address(c: Column) -> Column:
    """Road plus its number; else the first lot number; else the first word."""
    road = road_name(c)
    # The number is looked for behind the road name, which may itself hold one.
    behind = F.substring(c, F.length(road) + 1, F.length(c))
    number = empty_to_null(F.regexp_extract(behind, r"^\s*([0-9]+(?:-[0-9]+)?)", 1))
    lot = empty_to_null(F.regexp_extract(c, LOT_PATTERN, 1))
    first = empty_to_null(first_word(c))
    road_core = F.when(number.isNotNull(), F.concat_ws(" ", road, number)).otherwise(road)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(road_core, lot, first)
    )


def is_bare_number(c: Column) -> Column:
    """Text that, without blanks and '-', is non-empty and only digits."""
    return F.regexp_replace(c, r"[\s-]", "").rlike("^[0-9]+$")


def has_short_first_word(c: Column, min_chars: int = 2) -> Column:
    return F.coalesce(F.length(first_word(c)) < min_chars, F.lit(True))


def first_comma_part(c: Column) -> Column:
    return strip_blanks(F.substring_index(c, ",", 1))


def lot_address(c: Column) -> Column:
    """Lot address for lookup: first comma part, cut after the first lot number
    that follows a word, trailing '-' removed, blanks collapsed; empty -> null."""
    base = collapse_blanks(first_comma_part(c))
    cut = F.regexp_extract(base, r"^(.+?\s[0-9]+(?:-[0-9]+)?)", 1)
    picked = F.when(cut != "", cut).otherwise(base)
    return empty_to_null(strip_blanks(F.regexp_replace(picked, r"-+$", "")))


def contains_any(c: Column, words: Sequence[str]) -> Column:
    """Null-safe 'contains any of the words'."""
    text = F.coalesce(c, F.lit(""))
    out = F.lit(False)
    for w in words:
        out = out | F.contains(text, F.lit(w))
    return out


def region_query(region: Column, key: Column) -> Column:
    """Lookup query text: region display name + blank + key."""
    mapping = F.create_map(*[x for kv in REGION_DISPLAY_NAMES.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return F.concat(F.element_at(mapping, region), F.lit(" "), key)
