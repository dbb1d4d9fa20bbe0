"""Text expressions: the word rule, comma stripping and the ASCII test."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are separated by one space character (U+0020) and nothing else.
WORD_SEPARATOR = " "


def split_words(text: Column) -> Column:
    """Array of the words of ``text``, split at every single space.

    ``n`` spaces give ``n + 1`` words, so leading, trailing and doubled spaces
    give empty words; tabs, newlines, case and punctuation are kept.  Null
    text gives null, which ``explode`` turns into no rows.
    """
    return F.split(text, WORD_SEPARATOR, -1)


def strip_commas(text: Column) -> Column:
    """``text`` with every comma deleted and nothing else changed."""
    return F.replace(text, F.lit(","), F.lit(""))


def is_ascii(text: Column) -> Column:
    """True when ``text`` holds only ASCII characters (null stays null).

    UTF-8 spends more than one byte on every other character, so comparing
    byte and character lengths avoids a regular expression.
    """
    return F.octet_length(text) == F.length(text)
