"""Column expressions that split text into tokens, word n-grams and character n-grams.

All functions run in time linear in the text length and treat null as an empty string.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

# Character class body matching Unicode whitespace and the four separator control characters. Using the Unicode
# property is several times faster than listing its code points.
WHITE_SPACE = r"\p{IsWhite_Space}\x1C-\x1F"
# A word: two or more letters, numbers or underscores.
WORD = r"[\p{L}\p{N}_]{2,}"


def _extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), group)


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    space = f"[{WHITE_SPACE}]"
    return regexp_replace(
        coalesce(text, lit("")), rf"\A{space}++|(?<!{space}){space}++\z", ""
    )


def tokens(text: Column) -> Column:
    """Split text on whitespace, preserving case and punctuation."""
    return _extract_matches(text, f"[^{WHITE_SPACE}]+")


def word_ngrams(text: Column, shortest: int = 1, longest: int = 2) -> Column:
    """Return lowercase word n-grams, with words joined by a single space."""
    words = _extract_matches(lower(text), WORD)

    def extract_ngrams(size: int) -> Column:
        if size == 1:
            return words
        return _extract_matches(
            array_join(words, " "),
            rf"(?<![^ ])(?=([^ ]++(?: [^ ]++){{{size - 1}}}))[^ ]++",
            1,
        )

    return concat(*map(extract_ngrams, range(shortest, longest + 1)))


def char_ngrams(text: Column, shortest: int = 3, longest: int = 5) -> Column:
    """Return lowercase character n-grams, after collapsing runs of two or more whitespace characters to one space."""
    normalised = regexp_replace(lower(text), f"[{WHITE_SPACE}]{{2,}}", " ")
    # A lookahead yields overlapping matches in one scan; `substring` would rescan the text per position.
    return concat(
        *(
            _extract_matches(normalised, f"(?s)(?=(.{{{size}}})).", 1)
            for size in range(shortest, longest + 1)
        )
    )
