"""Column expressions for cleaning and normalizing user-entered text."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_replace,
    translate,
    trim,
    when,
)

# No-break space, tab, CR and LF, which are replaced with a space in pasted identifiers.
WHITESPACE_CHARS = "\u00a0\t\r\n"
# Zero-width space, non-joiner and joiner, and the byte-order mark, which are removed.
ZERO_WIDTH_CHARS = "\u200b\u200c\u200d\ufeff"

_IDENTIFIER_FIELDS = ("serial_number", "dcn")


def as_column(value: Column | str) -> Column:
    """Accept a column or its name, as Spark's own functions do."""
    return col(value) if isinstance(value, str) else value


def blank_to_null(text: Column | str) -> Column:
    """Replace '' with null. An empty string means "not supplied" throughout the registry."""
    return nullif(text, lit(""))


def null_to_blank(text: Column | str) -> Column:
    """Replace null with '', which is how result sheets show a missing value."""
    return coalesce(text, lit(""))


def trimmed(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return blank_to_null(trim(text))


def cleaned(text: Column | str) -> Column:
    """Normalize an identifier's whitespace, drop zero-width characters and trim; null if empty.

    Case, hyphens, leading zeros and inner spaces are preserved, as they can be part of a serial.
    """
    return trimmed(
        translate(
            text, WHITESPACE_CHARS + ZERO_WIDTH_CHARS, " " * len(WHITESPACE_CHARS)
        )
    )


def clean_field(name: str, text: Column | None = None) -> Column:
    """Normalize an input field for storage: clean identifiers and trim all other fields."""
    normalize = cleaned if name in _IDENTIFIER_FIELDS else trimmed
    return normalize(name if text is None else text)


def normalize_company_name(name: Column | str) -> Column:
    """Lowercase a company name and keep only letters and digits; null if the result is empty."""
    return blank_to_null(regexp_replace(lower(name), r"[^\p{L}\p{Nd}]", ""))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the first label whose condition is true, or null if none match."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose conditions are true, in order, as a comma-separated string."""
    return concat_ws(
        ",", *(when(condition, label) for label, condition in conditions.items())
    )
