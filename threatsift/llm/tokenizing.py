"""Tokenize text with a `tokenizers` vocabulary file, caching the ids of each distinct word."""

import os
from collections import deque
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from threatsift.llm.arrays import sizes_to_offsets
from threatsift.llm.tasks import (
    to_binary_array,
    flatten_bytes,
    release_memory,
    chunk_texts,
)

# A cache lookup costs the same regardless of word count, so amortize it over batches of this size.
BATCH_BYTES = 12 << 20

ID_TYPE = np.dtype("<u4")

_REMEMBERED_WORDS = 2_000_000
_WORDS_PER_PHRASE = 256

# Word-level encoding is used only if it yields the same ids for this text as whole-text encoding.
_PROBE = " It's  one of the\n\n 12 345 Cafés ,\t(ΟΔΟΣ)   'll.\nNew York 東京 !\r\n"


class TextEncoder:
    """Encodes each text to the same ids as the underlying tokenizer, followed by `end_id`.

    Most tokenizers never merge across the space before a word. For those, texts are split into
    words and only cache misses are tokenized. Other tokenizers fall back to whole-text encoding.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self.end_id = end_id
        # Cache of new words and their ids, one entry per batch. Concatenating would copy them.
        self._remembered: deque[tuple[pa.Array, pa.Array]] = deque()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text."""
        release_memory()
        ids, offsets = (
            self._by_word(texts) if self._keeps_words_apart else self._whole(texts)
        )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # With no special tokens to add, the post-processor would only trim offsets.
        tokenizer.post_processor = None
        return tokenizer

    @cached_property
    def _keeps_words_apart(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            token.rstrip or token.content.split() != [token.content]
            for token in added_tokens
        ):
            return False
        probe = pa.array([_PROBE])
        return np.array_equal(self._by_word(probe)[0], self._whole(probe)[0])

    @cached_property
    def _token_bytes(self) -> np.ndarray | None:
        """Byte length of each token, indexed by id, or None if the tokenizer may alter the text."""
        splitter = self._tokenizer.pre_tokenizer
        is_lossless = (
            isinstance(splitter, pre_tokenizers.ByteLevel)
            and not splitter.add_prefix_space
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        is_lossless &= all(
            token.content.isascii() and not token.lstrip for token in added_tokens
        )
        vocabulary = self._tokenizer.get_vocab()
        is_lossless &= vocabulary.keys() >= set(pre_tokenizers.ByteLevel.alphabet())
        if not is_lossless or self._tokenizer.normalizer is not None:
            return None
        return np.bincount([*vocabulary.values()], [*map(len, vocabulary)]).astype(
            np.int64
        )

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(
                self._tokenizer.encode(text or "", add_special_tokens=False).ids,
                ID_TYPE,
            )
            for text in texts.to_pylist()
        ]
        return np.concatenate([np.empty(0, ID_TYPE), *encoded]), sizes_to_offsets(
            [*map(len, encoded)]
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, text_offsets = _split_words(texts)
        release_memory()
        ids, byte_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return ids.view(ID_TYPE), byte_offsets[text_offsets] // ID_TYPE.itemsize

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, as one binary value per word."""
        words = words.cast(pa.binary())
        hits, cached_ids = self._recall(words)
        misses = np.delete(np.arange(len(words)), hits)
        indices = np.empty(len(words), np.int64)
        indices[np.concatenate([hits, misses])] = np.arange(len(words))
        ids = pa.concat_arrays([*cached_ids.chunks, self._learn(words.take(misses))])
        return ids.take(indices).cast(pa.large_binary())

    def _recall(self, words: pa.Array) -> tuple[np.ndarray, pa.ChunkedArray]:
        """Return the indices of the cache hits in `words`, and their token ids."""
        cached_words = pa.chunked_array(
            [chunk for chunk, _ in self._remembered], pa.binary()
        )
        ids = pa.chunked_array([chunk for _, chunk in self._remembered], pa.binary())
        # Build the hash table on the batch's words, since the batch is smaller than the cache.
        batch_indices = pc.index_in(cached_words, words)
        return batch_indices.drop_null().to_numpy(), ids.filter(
            batch_indices.is_valid()
        )

    def _learn(self, words: pa.Array) -> pa.Array:
        """Encode and cache new words, evicting the oldest entries when over capacity."""
        encoded = [
            self._encode_words(words[chunk]) for chunk in chunk_texts(words, 1 << 15)
        ]
        ids = (
            pa.chunked_array(encoded, pa.large_binary())
            .combine_chunks()
            .cast(pa.binary())
        )
        if len(words):
            self._remembered.append((words, ids))
        while sum(len(chunk) for chunk, _ in self._remembered) > _REMEMBERED_WORDS:
            self._remembered.popleft()
        return ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating them where safe to reduce per-input tokenizer overhead."""
        data, offsets = flatten_bytes(words)
        is_boundary = ~_safe_split_mask(data)[offsets]
        is_boundary[::_WORDS_PER_PHRASE] = True
        phrases = (
            to_binary_array(data, offsets[is_boundary])
            .cast(pa.large_string())
            .to_pylist()
        )
        if self._token_bytes is not None:
            # Token byte lengths determine the word boundaries, so offset tracking can be skipped.
            encoded = self._tokenizer.encode_batch_fast(
                phrases, add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(phrase.ids for phrase in encoded), ID_TYPE
            )
            return to_binary_array(
                ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
            )
        encoded = self._tokenizer.encode_batch(phrases, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(phrase.ids for phrase in encoded), ID_TYPE
        )
        starts = np.array(
            [start for phrase in encoded for start, _ in phrase.offsets], np.int64
        )
        word_starts = sizes_to_offsets(
            pc.utf8_length(words.cast(pa.large_string())).to_numpy()
        )
        starts += np.repeat(word_starts[is_boundary][:-1], [*map(len, encoded)])
        return to_binary_array(ids, np.searchsorted(starts, word_starts))


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words, with leading spaces, and each text's word offsets."""
    data, offsets = flatten_bytes(texts)
    is_split = _safe_split_mask(data)
    is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    return to_binary_array(data, splits).dictionary_encode(), np.searchsorted(
        splits, offsets
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Mark a split before each space or line feed that is guaranteed not to follow whitespace."""
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    # Non-ASCII whitespace is two UTF-8 bytes starting with C2, or three starting with E1, E2 or E3.
    is_split[2:] &= data[:-1] != 0xC2
    is_split[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    return is_split
