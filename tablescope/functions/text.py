"""Column functions for normalizing, concatenating, splitting and labeling text."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablescope.functions.names import ColumnOrName, column

# All characters with the Unicode White_Space property, and the equivalent Java regex character class.
WHITE_SPACE = "".join(
    filter(str.isspace, map(chr, [*range(0x1C), *range(0x20, 0x3001)]))
)
SPACE = r"\p{IsWhite_Space}"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's `trim` leaves tabs and non-breaking spaces."""
    return F.btrim(column(text), F.lit(WHITE_SPACE))


def or_empty(text: ColumnOrName) -> Column:
    """Cast the value to a string, replacing null with an empty string."""
    return F.coalesce(column(text).cast("string"), F.lit(""))


def normalize(text: ColumnOrName) -> Column:
    """Lowercase and strip the text, replacing null with an empty string."""
    return strip(F.lower(or_empty(text)))


def join_texts(texts: Iterable[ColumnOrName]) -> Column:
    """Concatenate strings with single spaces. Nulls are treated as empty strings rather than skipped."""
    return F.concat_ws(" ", *map(or_empty, texts))


def sort_words(text: ColumnOrName) -> Column:
    """Sort the words of an already stripped string by code point and join them with single spaces."""
    return F.array_join(F.sort_array(F.split(column(text), f"{SPACE}+")), " ")


def tokenize_letters(text: ColumnOrName) -> Column:
    """Split the text into lowercase tokens, one per maximal run of Unicode letters."""
    return F.transform(
        F.regexp_extract_all(column(text), F.lit(r"\p{L}++"), 0),
        lambda word: F.lower(word),
    )


def split_list(text: ColumnOrName) -> Column:
    """Split a list on commas and semicolons, strip and uppercase each entry, and drop blank entries."""
    entries = F.transform(
        F.split(column(text), "[,;]"), lambda entry: F.upper(strip(entry))
    )
    return F.array_remove(entries, "")


def map_labels(value: ColumnOrName, labels: Mapping) -> Column:
    """Look up the value in `labels`, returning null if it is not mapped."""
    lookup = F.create_map(*(F.lit(item) for pair in labels.items() for item in pair))
    return F.try_element_at(lookup, column(value))


def equals_ignoring_case(text: ColumnOrName, expected: str) -> Column:
    """Test for case-insensitive equality with `expected`. Whitespace and accents are significant."""
    return F.upper(column(text)) == expected.upper()


def like_ignoring_case(text: ColumnOrName, pattern: str) -> Column:
    """Apply a case-insensitive SQL `LIKE`, with `%` and `_` as wildcards."""
    return F.upper(column(text)).like(pattern.upper())
