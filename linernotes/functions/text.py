"""Text normalization and tokenization for name matching."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    substring,
    transform,
    translate,
    trim,
)

# Maps each accented Latin letter to the base letter of its NFD decomposition.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]) != letter
}


def search_form(text: Column | str) -> Column:
    """Normalize text for catalogue search: lowercase, trim, collapse whitespace; null if blank."""
    single_spaced = regexp_replace(lower(text), r"[ \t\n\r]{2,}|[\t\n\r]", " ")
    return nullif(trim(single_spaced), lit(""))


def fold_accents(text: Column | str) -> Column:
    """Strip accents from the Latin letters in lowercase text."""
    folded = translate(text, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values()))
    return regexp_replace(folded, r"\p{InCombiningDiacriticalMarks}", "")


def distinct_words(text: Column | str) -> Column:
    """Return the distinct alphanumeric tokens, in any script."""
    return array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+"), 0))


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams; empty for text shorter than three code points."""
    # Fewer than three code points must give an empty array, but `sequence` would count down.
    placeholders = array_repeat(lit(0), length(text) - 2)
    return array_distinct(
        transform(placeholders, lambda _, i: substring(text, i + 1, 3))
    )
