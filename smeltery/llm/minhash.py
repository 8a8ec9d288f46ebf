"""b-bit MinHash (Li and König, 2010) of word shingles, with estimated and exact Jaccard similarity matchers."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from smeltery.llm.arrays import lengths_to_bounds, pack, mix64, unpack
from smeltery.llm.words import split_lowercase_words

_HASH_BATCH_SIZE = 2**16
_SHINGLE_CACHE_SIZE = 2**19


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for matching texts whose `shingle_words`-word shingles reach `min_percent` Jaccard similarity.

    A signature keeps the low `bits` of each of `permutations` MinHash values. A pair exactly at the threshold
    shares no LSH band with probability at most `max_miss`. A pair is rejected on its estimate only if that is
    more than `margin` standard deviations below the threshold.
    """

    shingle_words: int = 5
    min_percent: int = 80
    permutations: int = 256
    bits: int = 4
    max_miss: float = 1e-5
    margin: float = 5.0
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8)
            or self.permutations < 1
            or self.permutations * self.bits % 64
        ):
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and a signature must fill whole 64-bit words"
            )
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "a shingle needs a word, and min_percent must be from 1 to 100"
            )

    @property
    def band_rows(self) -> int:
        """The maximum rows per LSH band that satisfy `max_miss`. Longer bands give fewer false positives."""
        threshold = self.min_percent / 100
        sizes = range(1, self.permutations + 1)
        valid_sizes = (
            rows
            for rows in sizes
            if (1 - threshold**rows) ** (self.permutations // rows) <= self.max_miss
        )
        return max(valid_sizes, default=1)

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity at which a pair's full shingle sets are compared."""
        threshold = self.min_percent / 100
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * threshold
        return threshold - self.margin * math.sqrt(
            match_prob * (1 - match_prob) / self.permutations
        ) / (1 - collision_prob)


def compute_sketches(texts: pa.Array, settings: MinHashSettings) -> dict:
    """Return each text's `n_shingles`, 128-bit shingle set `digest`, packed `signature` and LSH keys (`bands`)."""
    shingle_sets = list(_shingle_hashes(texts, settings.shingle_words))
    # Rehash so that a value's low bits are not biased by its selection as the minimum.
    minhashes = mix64(_compute_minhashes(shingle_sets, settings))

    fields_per_word = 64 // settings.bits
    fields = (minhashes & np.uint64(2**settings.bits - 1)).reshape(-1, fields_per_word)
    signatures = np.bitwise_or.reduce(
        fields << np.arange(0, 64, settings.bits, dtype=np.uint64), axis=1
    )

    band_rows = settings.band_rows
    num_bands = settings.permutations // band_rows
    weighted = minhashes[:, : num_bands * band_rows] * (
        mix64(np.arange(num_bands * band_rows) + 1) | np.uint64(1)
    )
    band_keys = weighted.reshape(-1, band_rows).sum(axis=1).view(np.int64)
    indices = np.arange(len(shingle_sets) + 1)
    return {
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        "signature": pack(
            signatures, indices * (settings.permutations // fields_per_word)
        ),
        "bands": pa.LargeListArray.from_arrays(indices * num_bands, band_keys),
    }


def compute_full_minhashes(texts: pa.Array, settings: MinHashSettings) -> pa.Array:
    """Return each text's untruncated MinHash values, with the permutation index in the upper 32 bits."""
    minhashes = _compute_minhashes(
        list(_shingle_hashes(texts, settings.shingle_words)), settings
    )
    keys = np.arange(settings.permutations, dtype=np.int64) << 32 | minhashes
    return pa.LargeListArray.from_arrays(
        np.arange(len(texts) + 1) * settings.permutations, keys.ravel()
    )


def estimated_similarity(
    query: np.ndarray, candidates: np.ndarray, bits: int
) -> np.ndarray:
    """Estimate Jaccard similarities from packed signatures, correcting for random collisions in the low bits."""
    differences = candidates ^ query
    for step in range(bits.bit_length() - 1):
        differences |= differences >> np.uint64(1 << step)
    low_bit_mask = np.uint64((2**64 - 1) // (2**bits - 1))
    mismatch_rate = np.bitwise_count(differences & low_bit_mask).sum(axis=-1) / (
        query.shape[-1] * 64 // bits
    )
    return 1 - mismatch_rate / (1 - 2.0**-bits)


class SignatureMatcher:
    """Matches pairs by the Jaccard similarity estimated from their signatures."""

    def __init__(self, settings: MinHashSettings, signatures: pa.Array) -> None:
        self._signatures = (
            unpack(signatures)[0].copy().view(np.uint64).reshape(len(signatures), -1)
        )
        self._bits = settings.bits
        self._least = settings.least_estimate

    def __call__(
        self, query: int, candidates: np.ndarray, components: np.ndarray
    ) -> np.ndarray:
        return components[self.passing(query, candidates)]

    def passing(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the indices of the matches in `candidates`, by descending estimated similarity."""
        estimates = estimated_similarity(
            self._signatures[query], self._signatures[candidates], self._bits
        )
        indices = np.flatnonzero(estimates >= self._least)
        return indices[np.argsort(-estimates[indices])]


class ExactJaccardMatcher:
    """Matches pairs by the exact Jaccard similarity of their shingles. A payload is a signature followed by its text."""

    def __init__(self, settings: MinHashSettings, payloads: pa.Array) -> None:
        self._settings = settings
        self._payloads = payloads
        self._signature_bytes = settings.permutations * settings.bits // 8
        self._likely = SignatureMatcher(
            settings, pc.binary_slice(payloads, 0, self._signature_bytes)
        )
        self._sets: dict[int, set[bytes]] = {}
        self._remembered = 0

    def __call__(
        self, query: int, candidates: np.ndarray, components: np.ndarray
    ) -> np.ndarray:
        matched = set()
        indices = self._likely.passing(query, candidates)
        query_set = self._shingles(query) if len(indices) else set()
        for candidate, component in zip(
            candidates[indices].tolist(), components[indices].tolist()
        ):
            if component not in matched:
                candidate_set = self._shingles(candidate)
                overlap = len(query_set & candidate_set)
                if 100 * overlap >= self._settings.min_percent * (
                    len(query_set) + len(candidate_set) - overlap
                ):
                    matched.add(component)
        return np.array(list(matched), np.int64)

    def _shingles(self, index: int) -> set[bytes]:
        if index not in self._sets:
            if self._remembered > _SHINGLE_CACHE_SIZE:
                self._sets, self._remembered = {}, 0
            words = (
                self._payloads[index].as_py()[self._signature_bytes :].lower().split()
            )
            length = min(self._settings.shingle_words, len(words))
            self._sets[index] = set(
                map(b" ".join, zip(*[words[offset:] for offset in range(length)]))
            )
            self._remembered += len(self._sets[index])
        return self._sets[index]


def _shingle_hashes(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct 64-bit shingle hashes. Text shorter than a shingle is zero-padded to one."""
    words, bounds = split_lowercase_words(texts)
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    padding = shingle_words - 1
    padded = np.insert(
        word_hashes[encoded.indices.to_numpy()], np.repeat(bounds[1:], padding), 0
    )
    factors = mix64(np.arange(shingle_words) + 1) | np.uint64(1)
    hashes = mix64(
        sum(
            padded[offset : len(padded) - padding + offset] * factor
            for offset, factor in enumerate(factors)
        )
    )
    for text_index, (start, end) in enumerate(pairwise(bounds.tolist())):
        text_hashes = np.sort(
            hashes[start + text_index * padding :][
                : max(end - start - padding, end > start)
            ]
        )
        yield np.concatenate(
            [text_hashes[:1], text_hashes[1:][text_hashes[1:] != text_hashes[:-1]]]
        )


def _compute_minhashes(sets: list[np.ndarray], settings: MinHashSettings) -> np.ndarray:
    """Return each set's minimum hash under each permutation (multiplication by an odd number modulo 2^32)."""
    hashes = np.concatenate(sets).astype(np.uint32)
    bounds = lengths_to_bounds([len(shingles) for shingles in sets])
    factors = (
        np.random.default_rng(settings.seed).integers(
            2**32, size=settings.permutations, dtype=np.uint32
        )
        | 1
    )
    minhashes = np.full((settings.permutations, len(bounds) - 1), 2**32 - 1, np.uint32)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        batch = hashes[start : start + _HASH_BATCH_SIZE]
        batch_bounds = np.clip(bounds - start, 0, len(batch))
        sets = np.flatnonzero(np.diff(batch_bounds))
        batch_minhashes = np.stack(
            [
                np.minimum.reduceat(batch * factor, batch_bounds[sets])
                for factor in factors
            ]
        )
        minhashes[:, sets] = np.minimum(minhashes[:, sets], batch_minhashes)
    return np.ascontiguousarray(minhashes.T)
