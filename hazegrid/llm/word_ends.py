"""Fast encoding for BPE tokenizers that lowercase text, drop whitespace and use an end-of-word suffix."""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from hazegrid.llm.batches import from_flat_bytes, to_flat_bytes, lengths_to_offsets
from hazegrid.llm.tokens import (
    BYTE_SYMBOLS,
    ID_TYPE,
    BatchEncoder,
    WordCache,
    encode_by_word,
    encode_to_ids,
    merge_by_mask,
)

# With these normalizers and pre-tokenizers, no token depends on text across a `tokens.word_offsets` boundary.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Precomposed Latin, Greek and Cyrillic letters that lowercase to a single letter.
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-įĲ-žΑ-ΡΣ-ώЀ-џ]+$"


def _uses_end_of_word_suffix(definition: dict) -> bool:
    model = definition["model"]
    suffix = definition["model"].get("end_of_word_suffix")
    return (
        (definition["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and suffix == "</w>"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and all(
            byte in model["vocab"] and byte + suffix in model["vocab"]
            for byte in ByteLevel.alphabet()
        )
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            for token in definition["added_tokens"]
        )
        and not any(token["single_word"] for token in definition["added_tokens"])
    )


class WordEndEncoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, encoding each distinct word once."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = Tokenizer(self._tokenizer.model)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith("</w>")
            ]
        ] = True
        self._plain_words = WordCache()
        self._other_words = WordCache()

    def _merge(self, words: pa.Array) -> pa.Array:
        """Encode lowercase plain words, which need neither normalization nor pre-tokenization."""
        data, offsets = to_flat_bytes(words)
        symbols = (
            np.insert(BYTE_SYMBOLS[data], offsets[1:-1], ord(" "))
            .tobytes()
            .decode("utf-16-le")
        )
        ids = encode_to_ids(self._merger, symbols.split(" "))
        return from_flat_bytes(
            ids,
            np.append(0, np.flatnonzero(self._ends_word[ids]) + 1) * ID_TYPE.itemsize,
        )

    def _split_and_merge(self, words: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            words.to_pylist(), add_special_tokens=False
        )
        ids_per_word = [encoding.ids for encoding in encodings]
        ids = np.array([token_id for ids in ids_per_word for token_id in ids], ID_TYPE)
        return from_flat_bytes(
            ids,
            lengths_to_offsets(np.array(list(map(len, ids_per_word))))
            * ID_TYPE.itemsize,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes. Plain words differing only in case or whitespace are encoded once."""
        trimmed = pc.ascii_trim(words, " \n")
        is_plain = np.asarray(pc.match_substring_regex(trimmed, _PLAIN_WORD_PATTERN))
        plain_words = pc.utf8_lower(trimmed.filter(is_plain)).dictionary_encode()
        plain_ids = self._plain_words.look_up(plain_words.dictionary, self._merge).take(
            plain_words.indices
        )
        return merge_by_mask(
            is_plain,
            plain_ids,
            self._other_words.look_up(words.filter(~is_plain), self._split_and_merge),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets."""
        return encode_by_word(texts, self._look_up)


def create_encoder(definition: str) -> BatchEncoder | WordEndEncoder:
    """Create the fastest encoder compatible with a `tokenizers` definition."""
    return (
        WordEndEncoder
        if _uses_end_of_word_suffix(json.loads(definition))
        else BatchEncoder
    )(definition)
