"""Text expressions whose built-in look-alikes give different answers."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

ZIP_LENGTH = 5


def strip_white_space(text: Column | str) -> Column:
    """Remove all Unicode white space from both ends; `trim` removes plain spaces only."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_white_space_fast(name: str) -> Column:
    """`strip_white_space` for a column that seldom has any, which a look at its two ends shows sooner."""
    first, last = (F.substring(name, end, 1).between("!", "~") for end in (1, -1))
    return F.when(first & last, F.col(name)).otherwise(strip_white_space(name))


def lower_ascii(text: Column | str) -> Column:
    """Lower A to Z and leave every other character alone."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def upper_ascii(text: Column | str) -> Column:
    """Raise a to z and leave every other character alone."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def pad_zip(zip_code: Column) -> Column:
    """Restore leading zeros. Unlike `lpad`, this pads after a sign and never truncates."""
    first = F.substring(zip_code, 1, 1)
    rest = F.substring(zip_code, 2, ZIP_LENGTH)
    return (
        F.when(F.length(zip_code) >= ZIP_LENGTH, zip_code)
        .when(first.isin("+", "-"), F.concat(first, F.lpad(rest, ZIP_LENGTH - 1, "0")))
        .otherwise(F.lpad(zip_code, ZIP_LENGTH, "0"))
    )


def zip_prefix(zip_code: Column | str) -> Column:
    """The three-character area that a ZIP belongs to."""
    return F.substring(zip_code, 1, 3)


def split_words(text: Column | str) -> Column:
    """The pieces between single spaces, empty ones included, so that spacing can be restored."""
    return F.split(text, " ", -1)


def distinct_terms(text: Column | str, alphabet: str) -> Column:
    """The distinct runs of `alphabet` (a regex character range) in the ASCII-lowered text."""
    return F.array_distinct(
        F.regexp_extract_all(lower_ascii(text), F.lit(f"[{alphabet}]+"), 0)
    )


def word_count(text: Column | str) -> Column:
    """The number of runs of characters other than space, tab and line ends."""
    return F.regexp_count(text, F.lit(r"[^ \t\r\n]+"))
