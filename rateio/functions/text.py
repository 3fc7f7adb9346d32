"""Trimming, key normalization and pattern matching for cell text."""

import functools
import re
import unicodedata
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

from rateio.conventions import UNNAMED

# Unicode whitespace and the separators U+001C to U+001F. Spark's built-in `trim` removes only U+0020.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"

# No character beyond the first two Unicode planes decomposes to ASCII.
_MAX_DECOMPOSABLE_CODE_POINT = 0x1FFFF


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.ifnull(text, F.lit(""))


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Null becomes ''."""
    return F.btrim(null_to_empty(text), F.lit(WHITE_SPACE))


def ascii_fold(text: Column | str) -> Column:
    """Apply Unicode NFKD to non-null text and drop non-ASCII characters, so '1º Pátio' becomes '1o Patio'.

    Spark has no normalization function, but folding works per character, so a lookup table suffices. The few characters
    that expand to several, such as 'ﬁ', need a per-character map lookup, skipped for text of Latin-1 letters.
    """
    text = F.col(text) if isinstance(text, str) else text
    single_char_map, multi_char_map = _build_ascii_fold_maps()
    lookup = F.str_to_map(
        F.lit("\n".join(map("\t".join, multi_char_map.items()))),
        F.lit("\n"),
        F.lit("\t"),
    )
    expanded_chars = F.transform(
        F.split(text, ""), lambda char: F.ifnull(F.try_element_at(lookup, char), char)
    )
    expanded = F.when(
        text.rlike(r"[^\x00-\xbb\xbf-\xff]"), F.array_join(expanded_chars, "")
    ).otherwise(text)
    folded = F.regexp_replace(
        F.translate(
            expanded, "".join(single_char_map), "".join(single_char_map.values())
        ),
        r"[^\x00-\x7f]+",
        "",
    )
    return F.when(F.octet_length(text) > F.length(text), folded).otherwise(text)


@functools.cache
def _build_ascii_fold_maps() -> tuple[dict[str, str], dict[str, str]]:
    """Build the lookup maps for single-character and multi-character ASCII decompositions."""
    chars = filter(
        unicodedata.decomposition, map(chr, range(_MAX_DECOMPOSABLE_CODE_POINT + 1))
    )
    fold_map = {
        char: unicodedata.normalize("NFKD", char).encode("ascii", "ignore").decode()
        for char in chars
    }
    single_char_map = {
        char: folded for char, folded in fold_map.items() if len(folded) == 1
    }
    return single_char_map, {
        char: folded for char, folded in fold_map.items() if len(folded) > 1
    }


def text_key(text: Column | str) -> Column:
    """Build a match key for posts, names and headers by normalizing case, accents and repeated whitespace.

    This is not idempotent, because trimming happens only before ASCII folding. Apply it exactly once to each side.
    """
    return F.upper(F.regexp_replace(ascii_fold(trimmed(text)), r"[\s\x1c-\x1f]+", " "))


def label_value(text: Column | str) -> Column:
    """Extract and trim the value after the first colon, or the whole text if there is no colon."""
    return trimmed(F.regexp_replace(text, r"\A[^:]*:", ""))


def safe_name(text: Column | str) -> Column:
    """Sanitize text for use in Windows and Linux file names, preserving accents and case."""
    sanitized = F.regexp_replace(text, r'[\\/:*?"<>|]+', "_")
    normalized = trimmed(F.regexp_replace(sanitized, f"{_WHITESPACE_PATTERN}+", " "))
    return F.ifnull(F.nullif(normalized, F.lit("")), F.lit(UNNAMED))


def starts_with_any(
    text: Column | str, *prefixes: str, indented: bool = False
) -> Column:
    """Return whether the text starts with any of the lowercase `prefixes`, ignoring case; false for null.

    Set `indented` to allow leading whitespace.
    """
    indent_pattern = f"{_WHITESPACE_PATTERN}*+" if indented else ""
    return F.rlike(
        null_to_empty(text),
        F.lit(rf"\A{indent_pattern}{_case_insensitive_pattern(prefixes)}"),
    )


def contains_any(text: Column | str, *substrings: str) -> Column:
    """Return whether the text contains any of the lowercase `substrings`, ignoring case; false for null."""
    return F.rlike(null_to_empty(text), F.lit(_case_insensitive_pattern(substrings)))


def _case_insensitive_pattern(terms: tuple[str, ...]) -> str:
    """Build a case-insensitive regex matching any of `terms`, which is cheaper than lowercasing every cell.

    Java's `(?i)` is ASCII-only, and its Unicode variant also treats a dotless i as i, so both cases of accented letters
    are listed explicitly. Factoring out the common prefix makes matching several times faster.
    """

    def to_pattern(literal: str) -> str:
        return "".join(
            re.escape(char) if char.isascii() else f"[{char}{char.upper()}]"
            for char in literal
        )

    prefix = commonprefix(terms)
    return f"(?i){to_pattern(prefix)}(?:{'|'.join(to_pattern(term.removeprefix(prefix)) for term in terms)})"
