"""Encode documents into their n-best SentencePiece segmentations, and decode token IDs.

No piece spans two words, so a text's lattice is a chain of word lattices, and its best path concatenates
their best paths. The next n - 1 paths can differ only in the n - 1 words with the smallest score margin between
their top two paths. A* therefore searches only the lattice of those words, and the result is exact for the text.
"""

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm.arrays import lengths_to_bounds, joined, pack, row_sums, unpack
from smeltery.llm.corpus import select_keyed_docs
from smeltery.llm.lattice import SCORE_SCALE, WORD_BOUNDARY_MARKER, Lattice, Vocabulary
from smeltery.llm.tasks import Columns, map_slices, prepare_workers
from smeltery.llm.words import WordCache
from smeltery.sources.storage import Location

_SEGMENTATION_SCHEMA = "doc_id long, rank int, score double, n_pieces long, ids array<int>, round_trip boolean"


class Segmenter:
    """Encodes and decodes batches of texts with a SentencePiece model."""

    def __init__(self, model_file: bytes) -> None:
        self._vocabulary = Vocabulary(model_file)
        self._best_of = WordCache(self._best_paths)
        self._adds_space = self._vocabulary.model.normalize("a").startswith(
            WORD_BOUNDARY_MARKER
        )

    def encode(
        self, texts: pa.Array, n_best: int
    ) -> tuple[list[int], list[int], np.ndarray, pa.Array]:
        """Return the text index, one-based rank, log probability and token IDs of each segmentation."""
        words, word_bounds = self._words(texts)
        best_paths = self._best_of(words)
        (ids, id_bounds), margins = (
            unpack(best_paths.field("ids"), np.int32),
            best_paths.field("lead").to_numpy(),
        )
        ambiguous_indices = [
            first + _least(margins[first:end], n_best - 1)
            for first, end in pairwise(word_bounds)
        ]
        ambiguous_words = words.take(np.concatenate(ambiguous_indices))
        lattice = Lattice(
            self._vocabulary,
            joined(
                ambiguous_words,
                lengths_to_bounds([len(indices) for indices in ambiguous_indices]),
            ),
        )
        word_lengths = pc.binary_length(words).to_numpy()

        text_indices, ranks, paths = [], [], []
        for text_index, word_indices in enumerate(ambiguous_indices):
            fixed_ranges = zip(
                [word_bounds[text_index], *(word_indices + 1)],
                [*word_indices, word_bounds[text_index + 1]],
            )
            prefix_ids, *fixed_segments = [
                ids[id_bounds[first] : id_bounds[end]] for first, end in fixed_ranges
            ]
            spans = list(pairwise([0, *np.cumsum(word_lengths[word_indices]).tolist()]))
            for rank, path in enumerate(lattice.paths(text_index, n_best), 1):
                parts = [prefix_ids]
                for (start, end), fixed_ids in zip(spans, fixed_segments):
                    parts += [
                        [piece for offset, piece in path if start <= offset < end],
                        fixed_ids,
                    ]
                text_indices.append(text_index)
                ranks.append(rank)
                paths.append(np.concatenate(parts, dtype=np.int32))
        all_ids = np.concatenate(paths)
        bounds = lengths_to_bounds([len(path) for path in paths])
        scores = row_sums(self._vocabulary.scores.take(all_ids), bounds) / SCORE_SCALE
        return (
            text_indices,
            ranks,
            scores,
            pa.LargeListArray.from_arrays(bounds, all_ids),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs. Control IDs and nulls produce no text, and invalid UTF-8 becomes U+FFFD."""
        bounds = lengths_to_bounds(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        raw_texts = joined(
            self._vocabulary.spellings.take(id_lists.flatten()), bounds
        ).to_pylist()
        prefix = " " if self._adds_space else ""
        return pa.array(
            [text.decode(errors="replace").removeprefix(prefix) for text in raw_texts],
            pa.string(),
        )

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Apply the model's normalizer and split the texts before each run of spaces."""
        normalize = self._vocabulary.model.normalize
        normalized = [
            normalize(text).replace(WORD_BOUNDARY_MARKER, " ")
            for text in texts.to_pylist()
        ]
        data, bounds = unpack(pa.array(normalized, pa.large_string()))
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[bounds] = True
        word_offsets = np.flatnonzero(is_boundary)
        return pack(data, word_offsets), np.searchsorted(word_offsets, bounds)

    def _best_paths(self, words: pa.Array) -> pa.Array:
        ids, bounds, margins = Lattice(self._vocabulary, words).best()
        return pa.StructArray.from_arrays(
            [pack(ids.astype(np.int32), bounds), margins], ["ids", "lead"]
        )


def encode_n_best(docs: DataFrame, model_path: str, n_best: int = 3) -> DataFrame:
    """Return the top `n_best` segmentations of each row in `docs` (doc_id, text), or all if it has fewer.

    Returns doc_id, one-based `rank`, `score` (the natural log probability), `n_pieces`, `ids` and `round_trip`:
    whether the IDs decode to exactly the original text. They do unless the model's normalizer changes the text or
    it contains the word boundary marker U+2581, which decodes to a space. Ties are broken deterministically.

    Null or empty text has one segmentation with no pieces. Long texts are not truncated. Every row is encoded
    independently, regardless of its ID or any duplicates. Empty input gives empty output, and other columns
    are ignored.
    """
    if n_best < 1:
        raise ValueError("n_best must be positive")
    spark = docs.sparkSession
    model_broadcast = spark.sparkContext.broadcast(
        Location(spark, model_path).read_bytes()
    )

    def encode(batch: pa.RecordBatch) -> Columns:
        segmenter = _load_segmenter(model_broadcast.value)
        text_indices, ranks, scores, ids = segmenter.encode(batch["text"], n_best)
        return {
            "doc_id": batch["doc_id"].take(text_indices),
            "rank": ranks,
            "score": scores,
            "n_pieces": pc.list_value_length(ids),
            "ids": ids,
            "round_trip": pc.equal(
                segmenter.decode(ids), batch["text"].take(text_indices)
            ),
        }

    return map_slices(
        select_keyed_docs(docs).select("doc_id", "text"),
        encode,
        _SEGMENTATION_SCHEMA,
        slice_bytes=2**23 // (n_best + 1),
    )


def decode_ids(spark: SparkSession, ids: Column, model_path: str) -> Column:
    """Decode a column of token ID arrays to text. A null array decodes to an empty string."""
    prepare_workers(spark)
    model_broadcast = spark.sparkContext.broadcast(
        Location(spark, model_path).read_bytes()
    )

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _load_segmenter(model_broadcast.value).decode(id_lists)

    return decode(ids)


@lru_cache(maxsize=1)
def _load_segmenter(model_file: bytes) -> Segmenter:
    return Segmenter(model_file)


def _least(values: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the `k` smallest values. Ties go to the lower index."""
    if len(values) <= k:
        return np.arange(len(values))
    candidates = np.flatnonzero(values <= np.partition(values, k)[k])
    return np.sort(candidates[np.argsort(values[candidates], kind="stable")[:k]])
