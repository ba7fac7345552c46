"""Text normalization and tokenization for matching."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Map each lowercase Latin letter that has a Unicode decomposition to its base letter.
_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xE0, 0x250))
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
}


def tidy(text: Column) -> Column:
    """Lowercase the text, collapse whitespace to single spaces and trim it."""
    return F.trim(F.regexp_replace(F.lower(text), r"[\s\p{Z}]+", " "))


def normalize_alphanumeric(text: Column) -> Column:
    """Lowercase the text, strip precomposed and combining accents, and keep only letters and digits."""
    unaccented = F.translate(
        F.lower(text),
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )
    return F.regexp_replace(unaccented, r"[^\p{L}\p{N}]", "")


def single_deletion_variants(text: Column) -> Column:
    """Return the text and all its single-character deletions. Strings one edit apart share a variant."""
    positions = F.sequence(F.lit(1), F.length(text) + 1)
    return F.array_distinct(
        F.transform(positions, lambda position: F.overlay(text, F.lit(""), position, 1))
    )


def words(text: Column) -> Column:
    """Tokenize the text into case-folded words and emoji."""
    return F.regexp_extract_all(
        F.lower(F.upper(text)), F.lit(r"[\p{L}\p{M}\p{N}]+|\p{So}"), 0
    )
