"""Document table conventions shared by all operators: text handling, word splitting and document keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.validation import require_columns

# Java regexes test explicitly listed characters in one lookup, but ranges and named classes sequentially.
WHITESPACE_CHARS = r" \t\n\x0B\f\r"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

# Composite key that identifies and orders documents even with null or duplicate ids: by id with nulls last, then by
# text hash. Rows that match on both are duplicates of the same document.
KEY = ["id_key", "text_key"]
KEY_SCHEMA = "id_key long, text_key long"
_MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def key_columns() -> list[Column]:
    """Derive the `KEY` columns from `doc_id` and `text`."""
    id_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    return [id_key.alias("id_key"), F.xxhash64(text_or_empty()).alias("text_key")]


def select_keyed_docs(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `KEY`, `doc_id`, a non-null `text` and `extra_cols`. Drop other columns to avoid name collisions."""
    require_columns(docs, ["doc_id", "text"], "the documents")
    return docs.select(
        *key_columns(),
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string modulo `num_folds` equals `fold`. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def matches(text: Column, pattern: str) -> Column:
    """Extract all matches of a regex pattern, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise recompute it at each use in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]
