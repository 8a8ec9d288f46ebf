"""Subword ids from public byte-level BPE vocabularies. Each worker process encodes a distinct word once."""

import base64
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from smeltery.llm.arrays import lengths_to_bounds, joined, pack, unpack
from smeltery.llm.words import WordCache, split_lowercase_words

_SPACE = 0x20
# Whether a UTF-8 character that starts with a byte is sure not to be white space.
_STARTS_VISIBLE = (np.arange(256) > _SPACE) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)


class TextEncoder:
    """Gives exactly the ids that `tokenizers` gives for a whole text, without added special tokens.

    The byte-level split pattern always starts a token at a space that stands before a visible character,
    so the parts between such spaces can be encoded on their own.
    """

    def __init__(self, definition: bytes) -> None:
        # A task has one core, and the tokenizer would start threads for all of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        split = self._tokenizer.pre_tokenizer
        byte_level = (
            isinstance(split, pre_tokenizers.ByteLevel)
            and split.use_regex
            and not split.add_prefix_space
        )
        if not byte_level or self._tokenizer.normalizer is not None:
            raise ValueError(
                "the tokenizer must be byte-level, without a normaliser or a prefix space"
            )
        ids = range(self._tokenizer.get_vocab_size())
        self.dtype = get_token_dtype(ids[-1])
        self._lengths = np.array(
            [len(self._tokenizer.id_to_token(number)) for number in ids]
        )
        for number, added in self._tokenizer.get_added_tokens_decoder().items():
            self._lengths[number] = len(added.content.encode())
        self._ids_of = WordCache(self._encode_parts)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by `end_id`, and the texts' bounds."""
        data, bounds = unpack(texts)
        is_cut = _safe_split_mask(data)
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)
        return _append_end_token(
            joined(self._ids_of(pack(data, cuts)), np.searchsorted(cuts, bounds)),
            self.dtype,
            end_id,
        )

    def _encode_parts(self, parts: pa.Array) -> pa.Array:
        """Parts are encoded together wherever a token is sure to start between them, which saves calls."""
        data, bounds = unpack(parts)
        is_joint = (
            _safe_split_mask(data)[bounds]
            & (np.diff(bounds, append=len(data)) > 1)
            & (bounds > 0)
        )
        strings = pack(data, bounds[~is_joint]).cast(pa.large_string()).to_pylist()
        encoded = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(each.ids for each in encoded), self.dtype)
        return pack(ids, np.searchsorted(lengths_to_bounds(self._lengths[ids]), bounds))


class WordEncoder:
    """Gives subword ids for a text's lower-cased words, from a `.tiktoken` file of ranks.

    Each word is encoded after one space, so the kind and amount of white space doesn't matter.
    The first free id ends a text.
    """

    def __init__(self, rank_file: bytes) -> None:
        lines = (line.rpartition(b" ") for line in rank_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
        # Merging takes quadratic time, so an endless word is encoded in parts.
        self._encoding = tiktoken.Encoding(
            "words", pat_str=" ?[^ ]{1,64}| ", mergeable_ranks=ranks, special_tokens={}
        )
        self.end_id = get_end_token_id(rank_file)
        self.dtype = get_token_dtype(self.end_id)
        self._lengths = np.zeros(self.end_id, np.int64)
        self._lengths[list(ranks.values())] = [len(token) for token in ranks]
        self._ids_of = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by `end_id`, and the texts' bounds."""
        words, bounds = split_lowercase_words(texts)
        return _append_end_token(
            joined(self._ids_of(words), bounds), self.dtype, self.end_id
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, bounds = unpack(words)
        ids = self._encoding.encode_to_numpy(
            np.insert(data, bounds[:-1], _SPACE).tobytes().decode()
        )
        id_bounds = np.searchsorted(
            lengths_to_bounds(self._lengths[ids]), bounds + np.arange(len(bounds))
        )
        return pack(ids.astype(self.dtype), id_bounds)


@lru_cache(maxsize=1)
def text_encoder(definition: bytes) -> TextEncoder:
    """This process's encoder for the content of a `tokenizers` JSON file."""
    return TextEncoder(definition)


@lru_cache(maxsize=1)
def word_encoder(rank_file: bytes) -> WordEncoder:
    """This process's encoder for the content of a `.tiktoken` file."""
    return WordEncoder(rank_file)


def get_end_token_id(rank_file: bytes) -> int:
    """The first id that a `.tiktoken` file leaves free."""
    return 1 + max(
        int(line.rpartition(b" ")[2]) for line in rank_file.splitlines() if line
    )


def get_token_dtype(greatest_id: int) -> np.dtype:
    """The type in which a vocabulary's ids are stored."""
    return np.dtype("<u2" if greatest_id < 2**16 else "<u4")


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """For every place in UTF-8 data, and its end: whether a space and then a visible character follow."""
    is_safe = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == _SPACE)
    is_safe[spaces] = _STARTS_VISIBLE[data[spaces + 1]]
    return is_safe


def _append_end_token(
    packed: pa.Array, dtype: np.dtype, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    ids, bounds = unpack(packed, dtype)
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
