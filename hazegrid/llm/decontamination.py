"""Find and remove documents that contain benchmark items, tolerating typos and differences in case or punctuation."""

import logging
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, length, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazegrid.llm.batches import (
    fold,
    folding_table,
    configure_arrow_batch_size,
    releasing,
    text_batch_slices,
)
from hazegrid.llm.columns import sanitized_text
from hazegrid.llm.qgram_filter import MatchRule, PatternIndex
from hazegrid.llm.selection import text_hash, exclude_documents
from hazegrid.session import register_pickle_by_value
from hazegrid.storage import snapshot

log = logging.getLogger(__name__)

_BATCH_BYTES = 1 << 19
_HELD_BYTES = (
    16 << 20
)  # buffer enough text to amortise the cost of indexing each benchmark block
_READ_BATCH_SIZE = 256
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 4 << 20}
_MATCH_SCHEMA = "edits long, coverage double, start long, end long, kind string"
_MAX_LOGGED_SKIPPED_ITEMS = 20


def _batch_by_size(
    items: Iterable, size_of: Callable, target_size: int
) -> Iterator[list]:
    """Batch consecutive items, ending each batch once it reaches `target_size`. Empty input yields one empty batch."""
    batch, size = [], 0
    for item in items:
        if size >= target_size:
            yield batch
            batch, size = [], 0
        batch.append(item)
        size += size_of(item)
    yield batch


def _read_items(files: list[str]) -> Iterator[tuple]:
    for uri in files:
        filesystem, path = FileSystem.from_uri(uri)
        with pq.ParquetFile(path, filesystem=filesystem) as parquet_file:
            for batch in parquet_file.iter_batches(_READ_BATCH_SIZE, use_threads=False):
                yield from zip(batch["item_id"].to_pylist(), batch["text"].to_pylist())


def _distribute_items(
    benchmark: DataFrame, block_chars: int
) -> tuple[Callable[[], Iterator[tuple]], bool]:
    """Return a task-side reader for the distinct items, and whether they fit in a single block.

    Items are collected to the driver only if they fit.
    """
    distinct_items = benchmark.select(
        "item_id", sanitized_text().alias("text")
    ).distinct()
    items = snapshot(
        distinct_items, "benchmark-items", options=_SMALL_ROW_GROUP_OPTIONS
    )
    is_blank = ~col("text").rlike(r"[\p{L}\p{M}\p{N}]")
    total_chars, n_blank = items.agg(
        coalesce(F.sum(length("text") + 1), lit(0)), count_if(is_blank)
    ).first()
    if n_blank:
        skipped_ids = [
            item_id
            for (item_id,) in items.where(is_blank)
            .select("item_id")
            .take(_MAX_LOGGED_SKIPPED_ITEMS)
        ]
        log.warning(
            "%d benchmark items have no letter or digit and were skipped: %s",
            n_blank,
            skipped_ids,
        )
    if total_chars <= block_chars:
        return partial(iter, [tuple(item) for item in items.collect()]), True
    return partial(_read_items, items.inputFiles()), False


def _search_block(
    batches: Iterable[pa.RecordBatch],
    items: list[tuple],
    rule: MatchRule,
    char_map: np.ndarray,
    columns: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    items = [
        (item_id, text)
        for item_id, text in items
        if len(fold([text], char_map, 0).codes) > 1
    ]  # skip blank items
    item_ids = pa.array(
        [item_id for item_id, _ in items], columns.field("item_id").type
    )
    index = PatternIndex([text for _, text in items], rule, char_map)
    for batch in batches:
        matches = index.search(batch["text"].to_pylist())
        doc_keys = [
            batch[name].take(matches["text"]) for name in ("doc_id", "text_hash")
        ]
        match_details = [
            matches[name] for name in ("edits", "coverage", "start", "end", "kind")
        ]
        yield from pa.table(
            [*doc_keys, item_ids.take(matches["pattern"]), *match_details],
            schema=columns,
        ).to_batches()


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = 500_000,
) -> DataFrame:
    """Return one row for each pair of a `docs` row and a `benchmark` item (`item_id`, `text`) that match under `rule`.

    When `kind` is 'window', `edits` is the edit distance of the best window, `coverage` is the fraction of the item's
    windows that matched, and `start` and `end` span all of them, as code point offsets into the raw text. If no window
    aligns, these columns describe the 'whole' item, with a coverage of 1. The other kinds are exact matches: a verbatim
    'part', or a short item that equals a whole 'line'. Null texts match nothing, items are deduplicated, and null ids
    are preserved. Items with no letters or digits are skipped with a warning.

    The corpus is scanned once and never shuffled, regardless of benchmark size. A benchmark of up to `block_chars`
    characters is shipped in the task closure. A larger one is written to shared storage, which `pyarrow.fs` must be able
    to open. Each task then streams it in blocks of `block_chars` plus at most one item, matching every block against
    its buffered texts. Memory use is therefore that of a single block, while runtime grows with the number of blocks.
    The block size does not affect the result.
    """
    register_pickle_by_value()
    texts = configure_arrow_batch_size(docs).select(
        "doc_id", text_hash(), sanitized_text().alias("text")
    )
    key_fields = [
        texts.schema["doc_id"],
        texts.schema["text_hash"],
        *benchmark.select("item_id").schema,
    ]
    schema = StructType([*key_fields, *StructType.fromDDL(_MATCH_SCHEMA)]).toNullable()
    char_map = folding_table("LMN")
    arrow_schema = to_arrow_schema(schema)
    read_items, is_single_block = _distribute_items(benchmark, block_chars)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in text_batch_slices(batch["text"], _BATCH_BYTES)
        )
        for buffered in (
            [chunks]
            if is_single_block
            else filter(
                None, _batch_by_size(chunks, lambda chunk: chunk.nbytes, _HELD_BYTES)
            )
        ):
            for items in _batch_by_size(
                read_items(), lambda item: len(item[1]) + 1, block_chars
            ):
                yield from _search_block(buffered, items, rule, char_map, arrow_schema)

    return snapshot(
        texts.mapInArrow(releasing(search_partition), schema), "benchmark-matches"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    on_short_lines: bool = False,
) -> DataFrame:
    """Return the rows of `docs` that contain no benchmark item, preserving all columns and duplicate rows.

    A line that equals a short item, such as "42" or "True", is not evidence of contamination, so it is ignored unless
    `on_short_lines` is set.
    """
    matches = find_benchmark_items(docs, benchmark, rule).where(
        f"kind != 'line' OR {on_short_lines}"
    )
    return exclude_documents(
        docs, snapshot(matches.select("doc_id", "text_hash").distinct(), "contaminated")
    )
