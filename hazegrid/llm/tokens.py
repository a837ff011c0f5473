"""Batch text encoding with a `tokenizers` vocabulary, where each distinct word is encoded only once."""

import json
import re
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from hazegrid.llm.batches import (
    from_flat_bytes,
    to_flat_bytes,
    lengths_to_offsets,
    batch_slices,
)

ID_TYPE = np.dtype("<u4")
_ENCODE_BATCH_BYTES = 1 << 16
_WORDS_PER_STRING = 100
_CACHE_BYTES = 1 << 25

# Byte-level BPE maps printable bytes to themselves and the rest to consecutive code points starting at U+0100.
BYTE_SYMBOLS = np.arange(256, dtype="<u2")
_UNPRINTABLE = np.setdiff1d(BYTE_SYMBOLS, list(map(ord, ByteLevel.alphabet())))
BYTE_SYMBOLS[_UNPRINTABLE] = 256 + np.arange(len(_UNPRINTABLE))
_SEPARATOR = 0xFF  # Never occurs in valid UTF-8
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-џ]+$"  # Latin, Greek and Cyrillic letters, which the pre-tokenizer does not split

# Byte class bit flags. A word boundary occurs where a byte's flags, shifted left by two, overlap the next byte's flags.
_VISIBLE, _LETTER, _BLANK, _STOP = 1, 2, 4, 8
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[0x21:0x7F] = _VISIBLE
_BYTE_CLASSES[[byte for byte in range(128) if chr(byte).isalpha()]] |= _LETTER
_BYTE_CLASSES[list(b" \n")] |= _BLANK
_BYTE_CLASSES[list(b".,;:!?")] |= _STOP


def _supports_per_word_encoding(definition: dict) -> bool:
    """Check that tokens reproduce the input bytes and never span a `word_offsets` boundary, as in plain byte-level BPE."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and [token for token in model["vocab"] if chr(_SEPARATOR) in token]
        == [chr(_SEPARATOR)]
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"[\s.,;:!?]", token["content"])
            for token in definition["added_tokens"]
        )
    )


def word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    Boundaries fall between texts, between a visible character and a space or newline, and between an ASCII letter and
    one of `.,;:!?`.
    """
    byte_classes = _BYTE_CLASSES[data]
    byte_classes[1:] |= (data[:-1] >= 0xC3) & (
        data[:-1] <= 0xDF
    )  # U+00C0 to U+07FF are all visible
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (byte_classes[:-1] << 2) & byte_classes[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def encode_to_ids(tokenizer: Tokenizer, parts: list[str]) -> np.ndarray:
    [encoding] = tokenizer.encode_batch_fast(
        [parts], is_pretokenized=True, add_special_tokens=False
    )
    return np.array(encoding.ids, ID_TYPE)


def merge_by_mask(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Recombine an array that was split by `mask`, restoring the original order."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


def encode_by_word(
    texts: pa.Array, lookup_fn: Callable[[pa.Array], pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and per-text offsets, using `lookup_fn` to encode the distinct words."""
    data, text_offsets = to_flat_bytes(texts)
    boundaries = word_offsets(data, text_offsets)
    words = (
        from_flat_bytes(data, boundaries).view(pa.large_string()).dictionary_encode()
    )
    ids, id_offsets = to_flat_bytes(lookup_fn(words.dictionary).take(words.indices))
    return (
        ids.view(ID_TYPE),
        id_offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize,
    )


class WordCache:
    """Cache of token ids by word, cleared once it exceeds a fixed size."""

    def __init__(self) -> None:
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_binary()
        )

    def look_up(
        self, distinct_words: pa.Array, encode_fn: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return each word's token ids as bytes. Cache misses are passed to `encode_fn` in small batches."""
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        slices = batch_slices(pc.binary_length(misses).to_numpy(), _ENCODE_BATCH_BYTES)
        self._ids = pa.concat_arrays(
            [self._ids, *(encode_fn(misses[batch_slice]) for batch_slice in slices)]
        )
        self._words = pa.concat_arrays([self._words, misses])
        return self._ids.take(cache_indices)


class BatchEncoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    If the vocabulary supports it, texts are split into words and each word's ids are stored in a size-bounded cache.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = Tokenizer(self._tokenizer.model)
        self._by_word = _supports_per_word_encoding(json.loads(definition))
        self._cache = WordCache()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())

    def _merge(self, words: pa.Array) -> pa.Array:
        """Encode plain words, skipping the pre-tokenizer (half the runtime). BPE merges never cross a separator."""
        data, offsets = to_flat_bytes(words)
        symbols = (
            BYTE_SYMBOLS[np.insert(data, offsets[1:], _SEPARATOR)]
            .tobytes()
            .decode("utf-16-le")
        )
        chunk_offsets = [
            *(offsets + np.arange(len(offsets)))[:-1:_WORDS_PER_STRING].tolist(),
            len(symbols),
        ]
        ids = encode_to_ids(
            self._merger, [symbols[start:end] for start, end in pairwise(chunk_offsets)]
        )
        return self._per_word(
            ids[ids != self._merger.token_to_id(chr(_SEPARATOR))], offsets
        )

    def _split_and_merge(self, words: pa.Array) -> pa.Array:
        """Encode arbitrary words, concatenating adjacent ones wherever the boundary between them is preserved."""
        data, offsets = to_flat_bytes(words)
        chunk_offsets = np.setdiff1d(
            offsets, word_offsets(data, offsets[:0]), assume_unique=True
        )
        chunks = (
            from_flat_bytes(data, chunk_offsets).cast(pa.large_string()).to_pylist()
        )
        return self._per_word(encode_to_ids(self._tokenizer, chunks), offsets)

    def _per_word(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Group flat token ids by word, given the byte `offsets` of the words they encode."""
        return from_flat_bytes(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
            * ID_TYPE.itemsize,
        )

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Encode uncached words and return each word's token ids as bytes."""
        is_plain = np.asarray(pc.match_substring_regex(words, _PLAIN_WORD_PATTERN))
        plain_words = words.filter(is_plain)
        other_words = words.filter(~is_plain)
        return merge_by_mask(
            is_plain, self._merge(plain_words), self._split_and_merge(other_words)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets."""
        if not self._by_word:
            encoded = [
                encode_to_ids(self._tokenizer, [text]) for text in texts.to_pylist()
            ]
            return np.concatenate(encoded), lengths_to_offsets(
                np.array([len(ids) for ids in encoded])
            )
        return encode_by_word(
            texts,
            lambda distinct_words: self._cache.look_up(
                distinct_words, self._encode_new
            ),
        )
