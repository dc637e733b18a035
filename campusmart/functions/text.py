"""Column expressions for text cleaning, label mapping and padding."""

from collections.abc import Collection, Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# The lookbehind keeps matching linear on strings with long runs of internal whitespace.
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, including tabs and non-breaking spaces that ``trim`` leaves."""
    return F.regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def normalize_text(text: Column | str) -> Column:
    """Strip and lowercase text so that manually entered values can be compared."""
    return F.lower(strip(text))


def map_labels(code: Column | str, labels: Mapping) -> Column:
    """Look up the label for a code, returning null for unmapped codes."""
    return F.try_element_at(
        F.create_map(*map(F.lit, chain.from_iterable(labels.items()))), code
    )


def to_flag(value: Column, truthy: Collection[str] = ("true", "1")) -> Column:
    """Return 1 if the value, cast to a lowercase string, is in ``truthy``, otherwise 0. Null gives 0."""
    return F.when(F.lower(value.cast("string")).isin(*truthy), 1).otherwise(0)


def zero_pad(number: Column, width: int) -> Column:
    """Left-pad an integer with zeros to ``width`` without truncating. A minus sign precedes the padding."""
    text = number.cast("string")
    zeros = F.repeat(F.lit("0"), width - F.length(text))
    padded_negative = F.concat(F.lit("-"), zeros, F.substr(text, F.lit(2)))
    return F.when(number < 0, padded_negative).otherwise(F.concat(zeros, text))
