"""Vectorised helpers for tasks that process text in Arrow batches."""

import ctypes
import gc
import unicodedata
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from functools import cache, wraps
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)  # odd multiplier for Fibonacci hashing
_ROW_OVERHEAD_BYTES = 64
_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SPACE = ord(" ")
_PADDING = "\ud800"  # a lone surrogate, which never occurs in valid text


def configure_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Set the session's Arrow batch size to 2 MB, unless it is already configured.

    At Spark's default of 64 MB, copies of a text batch use hundreds of megabytes outside the executor heap.
    """
    if _BATCH_SIZE_SETTING not in docs.sparkSession.conf.getAll:
        docs.sparkSession.conf.set(_BATCH_SIZE_SETTING, "2m")
    return docs


def releasing(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Wrap a task so that it releases unused memory to the OS when it finishes.

    Python workers are reused across stages, and their allocators would otherwise retain each stage's peak memory.
    """

    @wraps(task)
    def wrapper(batches):
        yield from task(batches)
        gc.collect()
        pa.default_memory_pool().release_unused()
        with suppress(
            AttributeError, OSError, TypeError
        ):  # malloc_trim is only available in glibc
            ctypes.CDLL(None).malloc_trim(0)

    return wrapper


@contextmanager
def one_allocator() -> Iterator[None]:
    """Temporarily switch Arrow to the system allocator, so it shares freed memory with NumPy and the tokenizer."""
    previous_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for every (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def batch_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items. Only the last item of a slice may take it over `target_size`."""
    batch_ids = lengths_to_offsets(sizes)[:-1] // target_size
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(), len(sizes)]
    ):
        yield slice(start, stop)


def text_batch_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts totalling about `max_bytes` each, to keep temporary arrays small."""
    return batch_slices(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, max_bytes
    )


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the zero-copy inverse of `to_flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_ascii_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace. Return the flattened words and the word count per text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    text_indices = pc.list_parent_indices(word_lists).to_numpy()[is_nonempty]
    return words.filter(pa.array(is_nonempty)), np.bincount(
        text_indices, minlength=len(texts)
    )


@cache
def folding_table(categories: str) -> np.ndarray:
    """Build a lookup table that lowercases code points in the major Unicode `categories` and maps others to a space."""
    characters = map(
        chr, range(0x32400)
    )  # there are no letters or digits above this range
    table = np.array(
        [
            (
                ord(char.lower()[0])
                if unicodedata.category(char)[0] in categories
                else _SPACE
            )
            for char in characters
        ],
        np.uint32,
    )
    table[ord(_PADDING)] = 0
    return table


class NormalizedTexts(NamedTuple):
    """Texts in one code point array. Each is stored as zero padding, a space, and its words with a space after each."""

    codes: np.ndarray
    offsets: (
        np.ndarray
    )  # start of each text's padding in `codes`; the last text is also followed by padding
    sources: (
        np.ndarray
    )  # index of each code point before consecutive spaces were collapsed
    origins: (
        np.ndarray
    )  # index of each text's first character before consecutive spaces were collapsed


def concat_with_padding(texts: list[str], padding: int) -> tuple[str, np.ndarray]:
    """Concatenate raw texts in the `NormalizedTexts` layout. Return the string and each text's padding offset."""
    separator = _PADDING * padding
    joined = (
        "".join(part for text in texts for part in (separator, " ", text, " "))
        + separator
    )
    return joined, lengths_to_offsets(
        np.array([len(text) + padding + 2 for text in texts])
    )


def map_code_points(text: str, table: np.ndarray) -> np.ndarray:
    return table.take(
        np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), mode="clip"
    )


def collapsed_space_indices(codes: np.ndarray) -> np.ndarray:
    """Return the indices of the code points that remain after collapsing consecutive spaces."""
    is_space = codes == _SPACE
    return np.flatnonzero(np.concatenate([[True], ~(is_space[1:] & is_space[:-1])]))


def fold(texts: list[str], table: np.ndarray, padding: int) -> NormalizedTexts:
    """Normalise texts with a `folding_table`, collapse consecutive spaces, and separate texts with `padding` zeros."""
    joined, starts = concat_with_padding(texts, padding)
    codes = map_code_points(joined, table)
    indices = collapsed_space_indices(codes)
    return NormalizedTexts(
        codes[indices],
        np.searchsorted(indices, starts),
        indices,
        starts[:-1] + padding + 1,
    )
