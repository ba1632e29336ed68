"""Text rules shared by the corpus operators, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The six ASCII white-space characters, as a Java character class and as text.
BLANK_CLASS = r"\x20\x09-\x0D"
BLANKS = " \t\n\x0b\x0c\r"


def caseless(text: Column) -> Column:
    """A key that is equal exactly for texts that differ only in the case of A-Z.

    For ASCII text it is the lower-cased text. Otherwise the UTF-8 bytes are
    read as Latin-1 first, so that ``lower`` sees no accented letter as such: it
    still folds A-Z, and moves the bytes that begin a character without making
    two characters alike.
    """
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.lower(F.decode(text.cast("binary"), "ISO-8859-1")))


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{BLANK_CLASS}]+")), F.lit(0)).cast("long")
