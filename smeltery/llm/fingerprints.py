"""I-Match fingerprints using only built-in Spark functions.

A text is reduced to its distinct terms with mid-range inverse document frequency (IDF), which are sorted and
hashed (Chowdhury et al., 2002). Stop words, typos, case and word order therefore have no effect. Additional
signatures use random subsets of the lexicon (Kołcz et al., 2004). The subsets get progressively smaller, and
smaller ones tolerate larger edits, so the fraction of matching signatures measures how similar two texts are.

Subset k (1-based) includes each term with probability 1 / k^2. This provides suitable subsets for texts of any
length, while each term belongs to fewer than two subsets on average.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.corpus import let, matches, text_or_empty
from smeltery.llm.steps import MaterializedTable, materialize_table
from smeltery.validation import require_columns

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_SEPARATOR = ":"
# An entry packs a subset id followed by this many bits of the term hash, so entries sort by subset and then by term.
_TERM_BITS = 56
_MAX_SUBSETS = 2 ** (63 - _TERM_BITS)


@dataclass(frozen=True)
class Lexicon:
    """The term hashes used for fingerprinting, each with an entry for every subset that contains it."""

    terms: MaterializedTable

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        min_idf: float = math.log(5),
        max_idf: float = math.log(10_000),
        min_doc_freq: int = 2,
        num_subsets: int = 64,
    ) -> "Lexicon":
        """Keep terms that occur in at least `min_doc_freq` documents and whose IDF, ln(N / doc_freq), is in range.

        Regardless of corpus size, the lexicon has at most exp(max_idf) times as many terms as the average text.
        """
        require_columns(docs, ["text"], "the documents")
        if not 1 <= num_subsets <= _MAX_SUBSETS:
            raise ValueError(f"a lexicon has 1 to {_MAX_SUBSETS} subsets")
        doc_freqs = (
            docs.select(F.explode(_term_hashes()).alias("_term"))
            .groupBy("_term")
            .count()
        )
        idf = F.log(F.lit(docs.count()) / F.col("count"))
        terms = doc_freqs.filter(
            idf.between(min_idf, max_idf) & (F.col("count") >= min_doc_freq)
        )
        return cls(
            materialize_table(
                terms.select(
                    "_term",
                    _subset_entries(F.col("_term"), num_subsets).alias("_entries"),
                ),
                "lexicon",
            )
        )


def fingerprints(
    docs: DataFrame,
    lexicon: Lexicon,
    keys: Sequence[str] = ("doc_id",),
    carry: Sequence[str] = (),
    min_terms: int = 5,
) -> DataFrame:
    """Return the `keys`, the pass-through columns in `carry` and a `fingerprint` of each document's `text`.

    A fingerprint has one signature, `subset_id=hash`, for each subset in which the text has terms. The first subset is
    the whole lexicon. Fewer than `min_terms` lexicon terms give too little signal, so the full text is hashed instead.

    Identical texts have identical fingerprints, and null is treated as empty. Long texts are not truncated. Keys may be
    null or duplicated; rows are deduplicated on keys and text. Empty input gives empty output, and other columns are
    ignored. No shuffle occurs if the input is partitioned by a subset of the keys and the lexicon can be broadcast.
    """
    require_columns(docs, [*keys, *carry, "text"], "the documents")
    # A null sentinel term preserves texts with no terms. Only its row carries the pass-through columns into groupBy.
    hashed = docs.select(
        *keys, *carry, "text", F.xxhash64(text_or_empty()).alias("_whole")
    )
    terms = hashed.withColumn(
        "_term", F.explode(F.array_prepend(_term_hashes(), F.lit(None)))
    ).drop("text")
    sorted_entries = F.sort_array(F.array_distinct(F.collect_list("_entry")))
    is_sentinel = F.col("_term").isNull()
    grouped = (
        lexicon.terms.looked_up_by(terms, ["_term"], "left")
        .filter(is_sentinel | F.col("_entries").isNotNull())
        .withColumn("_entry", F.explode_outer("_entries"))
        .select(
            *keys,
            "_whole",
            "_entry",
            *[F.when(is_sentinel, F.col(name)).alias(name) for name in carry],
        )
        .groupBy(*keys, "_whole")
        .agg(
            sorted_entries.alias("_entries"),
            *[F.max(name).alias(name) for name in carry],
        )
    )
    entries = F.col("_entries")
    has_min_terms = _subset_at(entries, F.lit(max(min_terms, 1) - 1)) == 0
    fingerprint = F.when(
        has_min_terms, F.concat_ws(_SEPARATOR, _signatures(entries))
    ).otherwise(F.hex("_whole"))
    return grouped.select(*keys, *carry, fingerprint.alias("fingerprint"))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction (0 to 1) of matching signatures among the subsets present in either fingerprint."""
    matching = F.array_intersect(F.split(left, _SEPARATOR), F.split(right, _SEPARATOR))
    subset_ids = F.regexp_replace(
        F.concat_ws(_SEPARATOR, left, right), f"=[^{_SEPARATOR}]*", ""
    )
    return F.size(matching) / F.size(F.array_distinct(F.split(subset_ids, _SEPARATOR)))


def _term_hashes() -> Column:
    return F.array_distinct(
        F.transform(
            matches(F.lower(text_or_empty()), _TERM_PATTERN),
            lambda term: F.xxhash64(term),
        )
    )


def _subset_entries(term: Column, num_subsets: int) -> Column:
    """Return a term's entry for each subset that contains it. Each subset samples terms with an independent hash."""

    def is_in_subset(subset_id: Column) -> Column:
        return F.hash(term, subset_id).cast("long") + 2**31 < 2**32 / (
            (subset_id + 1) * (subset_id + 1)
        )

    subset_ids = F.filter(
        F.sequence(F.lit(0).cast("long"), F.lit(num_subsets - 1)), is_in_subset
    )
    term_bits = F.shiftrightunsigned(term, 64 - _TERM_BITS)
    return F.transform(
        subset_ids, lambda subset_id: F.shiftleft(subset_id, _TERM_BITS) + term_bits
    )


def _subset_at(entries: Column, index: Column) -> Column:
    return F.shiftright(F.get(entries, index), _TERM_BITS)


def _signatures(sorted_entries: Column) -> Column:
    """Return a `subset_id=hash` signature for each subset that has entries."""

    def is_boundary(index: Column) -> Column:
        return ~_subset_at(sorted_entries, index).eqNullSafe(
            _subset_at(sorted_entries, index - 1)
        )

    def build_signature(start: Column, end: Column) -> Column:
        hashed = F.xxhash64(F.slice(sorted_entries, start + 1, end - start))
        return F.concat_ws(
            "=", _subset_at(sorted_entries, start).cast("string"), F.hex(hashed)
        )

    def build_signatures(bounds: Column) -> Column:
        return F.transform(
            F.slice(bounds, 2, F.size(bounds)),
            lambda end, i: build_signature(bounds[i], end),
        )

    return let(
        F.filter(F.sequence(F.lit(0), F.size(sorted_entries)), is_boundary),
        build_signatures,
    )
