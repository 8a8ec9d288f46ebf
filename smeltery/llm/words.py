"""Word tokenization within a task, and caching of expensive per-word computations."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from smeltery.llm.arrays import lengths_to_bounds, byte_slices

_COMPUTE_BATCH_BYTES = 2**17


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace. Return the flattened words and each text's bounds within them."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), lengths_to_bounds(
        pc.list_value_length(words).fill_null(0).to_numpy()
    )


class WordCache:
    """Cache `compute` results per word, evicting the least frequently used half when over `capacity` bytes."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 2**25
    ) -> None:
        self._compute = compute
        self._capacity = capacity
        self._words = pa.array([], pa.large_binary())
        self._values = compute(pa.array([b" "], pa.large_binary()))[:0]
        self._uses = np.zeros(0, np.int32)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing it on a cache miss."""
        encoded = words.cast(pa.large_binary()).dictionary_encode()
        indices = _find_word_indices(self._words, encoded.dictionary)
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self._words) + np.arange(len(misses))
        if len(misses):
            self._add(encoded.dictionary.take(misses))
        self._uses[indices] += 1
        values = self._values.take(indices).take(encoded.indices)
        while (
            len(self._words)
            and self._words.nbytes + self._values.nbytes > self._capacity
        ):
            retained = np.sort(
                np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            )
            self._words, self._values, self._uses = (
                self._words.take(retained),
                self._values.take(retained),
                self._uses[retained],
            )
        return values

    def _add(self, words: pa.Array) -> None:
        new_values = [
            self._compute(words[word_slice])
            for word_slice in byte_slices(words, _COMPUTE_BATCH_BYTES)
        ]
        self._words = pa.concat_arrays([self._words, words])
        self._values = pa.concat_arrays([self._values, *new_values])
        self._uses = np.concatenate([self._uses, np.zeros(len(words), np.int32)])


def _find_word_indices(vocab: pa.Array, distinct_words: pa.Array) -> np.ndarray:
    """Return each distinct word's index in `vocab`, or -1. Only the smaller `distinct_words` array is indexed."""
    matches = pc.index_in(vocab, value_set=distinct_words).fill_null(-1).to_numpy()
    hits = np.flatnonzero(matches >= 0)
    indices = np.full(len(distinct_words), -1)
    indices[matches[hits]] = hits
    return indices
