"""Text cleaning and tokenization. The classes \\w, \\d and \\s are ASCII only, so accented letters do not match \\w."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    instr,
    lit,
    lower,
    regexp_replace,
    split,
    substr,
    substring,
    substring_index,
    trim,
    when,
)

# Cleaning patterns for each type of text. They are applied in order, and each match is replaced with a space.
SPEECH_WORDS = (r"""</?p>|[-.,!()"'?;\t\n\x0B\f\r]""",)
SPEECH_SENTENCES = (r"""(?:</?p>|[-,!()"'?;:\s])++""",)
PLAIN_WORDS = (r"\W+",)
TWEET = (
    r"\[.*?\]",  # text in square brackets
    r"https?://\S+|www\.\S+",  # URLs
    r"<.*?>+",  # HTML tags
    r"(?<!\w)[A-Za-z_]*+\d\w*+",  # words containing a digit
    r"@[A-Za-z0-9]+",  # mentions
    r"[^\w ]",  # remaining non-word characters
)


def replace_with_space(text: Column | str, patterns: Sequence[str]) -> Column:
    """Replace every match of each pattern with a single space."""
    return reduce(
        lambda acc, pattern: regexp_replace(acc, pattern, " "), patterns, text
    )


def normalize(text: Column | str, patterns: Sequence[str]) -> Column:
    """Apply the cleaning patterns, then trim and lowercase the text."""
    return lower(trim(replace_with_space(text, patterns)))


def pieces(text: Column | str, separator: str = " ") -> Column:
    """Split on a literal separator and drop empty tokens, preserving order. Null text yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), _escape_regex(separator)), "")


def _escape_regex(text: str) -> str:
    return "".join(char if char.isalnum() else "\\" + char for char in text)


def tokenize(text: Column | str, patterns: Sequence[str]) -> Column:
    return pieces(normalize(text, patterns))


def after(text: Column, delimiter: str) -> Column:
    """Return the substring after the first ``delimiter``, or null if it is not found."""
    position = instr(text, delimiter)
    return when(position > 0, substr(text, position + len(delimiter)))


def before(text: Column, delimiter: str) -> Column:
    """Return the substring before the first ``delimiter``, or null if it is not found."""
    return when(text.contains(delimiter), substring_index(text, delimiter, 1))


def parse_year(text: Column) -> Column:
    return when(text.rlike(r"\A[0-9]{4}\z"), text.try_cast("int"))


def extract_year_from_path(path: Column | str) -> Column:
    """The year in a name like ``texts/2009.txt``: the four characters before the last four, if they are digits."""
    return parse_year(substring(path, -8, 4))
