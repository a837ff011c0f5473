"""Blocking keys for fuzzy matching of 64-bit fingerprints, using the binary Golay code (23, 12, 7).

The code is perfect: every 23-bit word decodes to exactly one of 4,096 codewords. For two words within Hamming distance
2, some word is within distance 1 of both, so decoding each word and its 23 neighbours yields a shared codeword. Those
24 decodings produce either one or six distinct codewords. Based on Berkovich and El-Qawasmeh, "Reversing the
error-correction scheme for a fault-tolerant indexing" (2000).
"""

from itertools import combinations

import numpy as np

_GENERATOR_POLYNOMIAL = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
_SEGMENTS = (
    (0, 22),
    (22, 21),
    (43, 21),
)  # (bit offset, width); segments are zero-padded to a full word


def bit_patterns(width: int, max_weight: int) -> list[int]:
    """Return all `width`-bit integers with at most `max_weight` bits set."""
    bit_positions = (
        bits
        for weight in range(max_weight + 1)
        for bits in combinations(range(width), weight)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_positions]


def _syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ ((words >> (shift + _CHECK_BITS)) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_index_deltas() -> np.ndarray:
    """Build a lookup table, by syndrome, of XOR deltas from a word's top 12 bits to its six nearby codeword indices."""
    error_patterns = np.array(bit_patterns(_WORD_BITS, 3))
    corrections = np.empty_like(error_patterns)
    corrections[_syndromes(error_patterns)] = error_patterns
    flips = np.array(bit_patterns(_WORD_BITS, 1))
    deltas = (
        flips ^ corrections[np.arange(1 << _CHECK_BITS)[:, None] ^ _syndromes(flips)]
    ) >> _CHECK_BITS
    return np.array([np.resize(np.unique(row), 6) for row in deltas], np.int16)


_INDEX_DELTAS = _build_index_deltas()


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per word, possibly all equal. Words within Hamming distance 2 share at least one."""
    return (words >> _CHECK_BITS)[:, None] ^ _INDEX_DELTAS[_syndromes(words)]


def blocking_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel fingerprint and key arrays. Fingerprints within `max_distance` (up to 5) bits share a key.

    Each key combines one segment with a codeword near the next segment. Two bit errors leave at least one of the three
    segments intact, so that segment is used directly, giving up to 18 keys of 33 bits or more. Five bit errors leave
    two segments with at most two errors each, so both are decoded, giving up to 108 keys of 24 bits.
    """
    segments = [
        (fingerprints >> offset) & ((1 << width) - 1) for offset, width in _SEGMENTS
    ]
    decoded = [nearby_codewords(segment) for segment in segments]
    prefixes = (
        [segment[:, None] for segment in segments] if max_distance <= 2 else decoded
    )
    keys_by_segment = [
        (i << _WORD_BITS | prefix[:, :, None]) << _INDEX_BITS
        | decoded[(i + 1) % len(segments)][:, None, :]
        for i, prefix in enumerate(prefixes)
    ]
    keys = np.sort(
        np.concatenate(keys_by_segment, axis=1).reshape(len(fingerprints), -1), axis=1
    )
    is_distinct = np.diff(keys, axis=1, prepend=-1) != 0
    return np.repeat(fingerprints, is_distinct.sum(axis=1)), keys[is_distinct]
