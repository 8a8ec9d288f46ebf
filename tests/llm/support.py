"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": ["ka", "ki", "ku", "ta", "to", "na", "mi", "ra", "sho", "yu"],
    "bb": ["sch", "ung", "ei", "ber", "ö", "keit", "pf", "ach", "zw", "lich"],
    "cc": ["eau", "é", "oi", "qu", "ç", "eux", "vre", "lle", "gn", "è"],
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id_key text_key row node label kept score size shard slot spans left ids start length count queue lot rank "
    "is_trusted is_training prediction counts host path rule blocked features _term _whole _range _salt"
).split()


def prose(seed: int, words: int, lang: str = "aa") -> str:
    """Generate text in a synthetic language with a skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 2, 2, 3, 3, 4])))
        for _ in range(words)
    )


def replace_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace `num_replacements` randomly chosen words in `text` with random tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "aa",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_dataframe(spark, DOCUMENT_SCHEMA, rows)


def make_numbered_documents(texts: Iterable[str | None]) -> list[tuple]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


EDGE_CASE_DOCUMENTS = [
    make_document(-5, prose(1, 60)),
    make_document(1000, None),
    make_document(1001, ""),
    make_document(1002, " \t\n\x0b\x0c\r "),
    make_document(1003, "12 34 !!"),
    make_document(1004, "Word"),
    make_document(
        1005,
        "Éé ÀB\u00a0no\u2003break\x1f\x00 😀😀  two  spaces \u00a0\n\n it's <|endoftext|> 日本語 \n",
    ),
    make_document(1006, prose(2, 30_000, "bb"), "bb", "books"),
    make_document(1007, "a" * 40_000),
    make_document(1008, prose(3, 80), None, None),
    make_document(1009, prose(4, 70)),
    make_document(1009, prose(4, 70)),
    make_document(1010, prose(5, 50, "cc"), "cc"),
    make_document(1010, prose(6, 50, "cc"), "cc"),
    make_document(1011, prose(4, 70)),
    make_document(2**62, prose(1, 60)),
    make_document(None, prose(7, 40)),
    make_document(None, prose(1, 60)),
    make_document(None, None, None, None),
]
