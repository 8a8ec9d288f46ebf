"""Text expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name() -> Column:
    """Join first and last name with a space. Null if either is null, since a partial name would be misleading."""
    return F.concat("first_name", F.lit(" "), "last_name")


def normalize_text(text: Column | str) -> Column:
    """Lowercase text and trim all leading and trailing whitespace, including non-breaking spaces."""
    return F.lower(F.regexp_replace(text, r"^[\s\p{Z}]+|[\s\p{Z}]+\z", ""))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in input order, or null if none is true."""
    names = F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
    return F.nullif(names, F.lit(""))


def distinct_words(text: Column | str) -> Column:
    """Tokenize text in any Unicode script into distinct lowercase words. Null input gives an empty array."""
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return F.array_distinct(tokens)
