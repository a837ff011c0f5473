"""Distributed listing and reading of raw input files.

Files are split into blocks and read by byte range, so a large file is spread over many tasks. Each block is decoded
once, into a staging table that also records its outcome. Only after staging is it known which files are fully readable,
and only rows from those files are used.
"""

import csv
import gzip
import math
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from urllib.parse import quote
from xml.etree.ElementTree import ParseError

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, regexp_replace, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from hazegrid.session import register_pickle_by_value
from hazegrid.storage import checkpoint, qualify_path, require_path, snapshot

FILE_KEY = ["package", "path"]
BLOCK_BYTES = 16 * 2**20

_FILE_COST_BYTES = 2**16  # estimated cost of opening a file, in bytes read
_ROWS_PER_CHUNK = 1024
_INSPECT_BATCH_SIZE = (
    128  # in rows; each becomes a separate Arrow array, with high memory overhead
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Raised by malformed content. OSError is deliberately excluded: a storage error must fail the task so Spark retries it.
CONTENT_ERRORS = (
    ValueError,
    LookupError,
    ArithmeticError,
    EOFError,
    RuntimeError,
    csv.Error,
    struct.error,
    zlib.error,
    gzip.BadGzipFile,
    zipfile.BadZipFile,
    ParseError,
)


@dataclass(frozen=True)
class ScanResult:
    """The result of a source scan: `files` has one row per file, with an `error` if unreadable; `rows` has the data."""

    files: DataFrame
    rows: DataFrame


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Hadoop-style URI to a PyArrow file system and path."""
    scheme, location = uri.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
    )


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = resolve_uri(uri)
    return filesystem.open_input_file(path)


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Read exactly `length` bytes at `offset`. An out-of-bounds range means a truncated file and raises EOFError."""
    if min(offset, length) < 0 or offset + length > file.size():
        raise EOFError("the file is cut off")
    return file.read_at(length, offset)


def _list_entries(row: dict, recursive: bool) -> Iterator[dict]:
    """Yield the file at a row's `uri` or, for a directory, its files and (unless `recursive`) its subdirectories."""
    filesystem, location = resolve_uri(row["uri"])
    file_info = filesystem.get_file_info(location)
    if file_info.is_file:
        yield {**row, "path": file_info.base_name, "size": file_info.size}
        return
    entries = filesystem.get_file_info(
        fs.FileSelector(location, allow_not_found=True, recursive=recursive)
    )
    entries = [
        entry
        for entry in entries
        if entry.is_file or (entry.type == fs.FileType.Directory and not recursive)
    ]
    parent = f"{row['path']}/" if row["path"] else ""
    for entry in entries:
        relative_path = entry.path[len(location) + 1 :]
        yield {
            **row,
            "path": parent + relative_path,
            "uri": f"{row['uri']}/{relative_path}",
            "size": entry.size,
        }
    if not entries:
        yield {**row, "path": None}


def _expand_listing(listing_df: DataFrame, recursive: bool) -> DataFrame:
    """Expand each row without a `size` into its entries. Rows with no entries are kept with a null `path`."""
    register_pickle_by_value()
    if "size" not in listing_df.columns:
        listing_df = listing_df.selectExpr(
            "*", "string(NULL) AS path", "bigint(NULL) AS size"
        )
    if recursive:
        listing_df = listing_df.repartition(
            listing_df.sparkSession.sparkContext.defaultParallelism, "uri"
        )
    schema = listing_df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        expanded = (
            entry
            for row in rows
            for entry in (
                _list_entries(row, recursive) if row["size"] is None else [row]
            )
        )
        for entries in batched(expanded, _ROWS_PER_CHUNK):
            yield pa.RecordBatch.from_pylist(list(entries), arrow_schema)

    return listing_df.mapInArrow(list_partition, schema)


def _list_top_level(spark: SparkSession, path: str, description: str) -> DataFrame:
    return _expand_listing(
        spark.range(0, 1, 1, 1).select(
            lit(require_path(spark, path, description)).alias("uri")
        ),
        recursive=False,
    )


def list_paths(spark: SparkSession, raw_dir: str) -> DataFrame:
    """List the `package`, `path`, `uri` and `size` of every file in each subdirectory; empty ones get a null `path`.

    Subdirectories are listed in parallel on the executors. Spark's built-in listing is not used because it skips empty
    files, which must be reported as corrupt rather than missing.
    """
    dirs_df = _list_top_level(spark, raw_dir, "the folder of delivered packages").where(
        "path IS NOT NULL AND size IS NULL"
    )
    return checkpoint(
        _expand_listing(dirs_df.selectExpr("path AS package", "uri"), recursive=True)
    )


def list_files(spark: SparkSession, path: str, description: str) -> DataFrame:
    """Like `list_paths`, but treat a single file or directory as one package."""
    listing_df = _expand_listing(
        _list_top_level(spark, path, description), recursive=True
    )
    return checkpoint(
        listing_df.where("path IS NOT NULL").withColumn("package", lit(""))
    )


def list_named(paths_df: DataFrame) -> DataFrame:
    """List the files at or under each row's `path`, preserving the row's other columns.

    The output `path` is the file name or the path relative to the input directory, or null if no files were found.
    """
    root_uri, cwd_uri = (
        qualify_path(paths_df.sparkSession, directory).removesuffix("/")
        for directory in ("/", ".")
    )
    path = regexp_replace("path", "/+$", "")
    prefix = (
        when(path.rlike("^[A-Za-z][A-Za-z0-9+.-]*:/"), "")
        .when(path.startswith("/"), root_uri)
        .otherwise(f"{cwd_uri}/")
    )
    uris_df = paths_df.where("path != ''").withColumn(
        "uri", regexp_replace(concat(prefix, path), "^file:/+", "file:/")
    )
    return checkpoint(_expand_listing(uris_df.drop("path"), recursive=True))


def estimate_read_tasks(files_df: DataFrame) -> int:
    """Estimate the number of tasks to use for reading these files."""
    total_bytes = files_df.selectExpr(
        f"coalesce(sum(size + {_FILE_COST_BYTES}), 0)"
    ).first()[0]
    return max(
        files_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / (4 * BLOCK_BYTES)),
    )


def _ensure_error_column(blocks_df: DataFrame) -> DataFrame:
    return (
        blocks_df
        if "error" in blocks_df.columns
        else blocks_df.withColumn("error", lit(None).cast("string"))
    )


def _extend_schema(blocks_df: DataFrame, columns_ddl: str) -> StructType:
    return StructType(
        [*blocks_df.schema, *(StructType.fromDDL(columns_ddl) if columns_ddl else [])]
    ).toNullable()


def _error_row(row: dict, error: Exception) -> dict:
    return {
        **row,
        "error": f"{type(error).__name__}: {error}".encode(errors="replace").decode(),
    }


def inspect_blocks(
    blocks_df: DataFrame,
    extract_metadata: Callable[[dict], dict],
    metadata_ddl: str = "",
) -> DataFrame:
    """Add the `metadata_ddl` columns from `extract_metadata` to each row, or an `error` for unreadable content."""
    register_pickle_by_value()
    blocks_df = _ensure_error_column(blocks_df)
    schema = _extend_schema(blocks_df, metadata_ddl)
    row_type = pa.struct(to_arrow_schema(schema))

    def inspect_row(row: dict) -> pa.Array:
        try:  # the Arrow conversion can also fail, e.g. on a name that is not valid Unicode
            return pa.array(
                [row if row["error"] else {**row, **extract_metadata(row)}], row_type
            )
        except CONTENT_ERRORS as error:
            return pa.array([_error_row(row, error)], row_type)

    def inspect_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _INSPECT_BATCH_SIZE):
                rows = batch.slice(offset, _INSPECT_BATCH_SIZE).to_pylist()
                yield pa.RecordBatch.from_struct_array(
                    pa.concat_arrays([inspect_row(row) for row in rows])
                )

    return blocks_df.mapInArrow(inspect_partition, schema)


def _to_chunked_batch(
    block: dict, arrays: Sequence, schema: pa.Schema
) -> pa.RecordBatch:
    """Nest rows in the last column, `chunk`, to avoid sending block-level values to the JVM once per row."""
    fields = list(schema.field("chunk").type.value_type)
    typed_arrays = [
        pa.array(values, field.type)
        for values, field in zip(arrays, fields, strict=True)
    ]
    rows = pa.StructArray.from_arrays(typed_arrays, fields=fields)
    chunks = pa.ListArray.from_arrays(
        np.append(np.arange(0, len(rows), _ROWS_PER_CHUNK), len(rows)), rows
    )
    return pa.record_batch(
        [*([block.get(name)] * len(chunks) for name in schema.names[:-1]), chunks],
        schema=schema,
    )


def read(
    blocks_df: DataFrame,
    decode: Callable[[dict], Sequence],
    columns_ddl: str,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Decode blocks that are known to be valid into rows.

    `decode` returns one array per column in `columns_ddl`. `passthrough_cols` are copied from the block to each row.
    """
    register_pickle_by_value()
    schema = (
        blocks_df.select(*passthrough_cols)
        .schema.toNullable()
        .add("chunk", ArrayType(StructType.fromDDL(columns_ddl)))
    )
    arrow_schema = to_arrow_schema(schema)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            yield _to_chunked_batch(block, decode(block), arrow_schema)

    return blocks_df.mapInArrow(decode_partition, schema).selectExpr(
        *passthrough_cols, "inline(chunk)"
    )


def stage_blocks(
    blocks_df: DataFrame,
    decode: Callable[[dict], Iterable[tuple[Sequence, dict]]],
    columns_ddl: str,
    passthrough_cols: Sequence[str],
    metadata_ddl: str = "",
) -> tuple[DataFrame, DataFrame]:
    """Like `read`, but for possibly corrupt blocks. Return the blocks, with their metadata or `error`, and the rows.

    `decode` yields each block in parts, as pairs of column arrays and the metadata accumulated so far. Rows emitted
    before a block fails remain in the output.
    """
    register_pickle_by_value()
    blocks_df = _ensure_error_column(blocks_df)
    schema = (
        blocks_df.select(*passthrough_cols)
        .schema.toNullable()
        .add("summary", _extend_schema(blocks_df, metadata_ddl))
    )
    arrow_schema = to_arrow_schema(
        schema.add("chunk", ArrayType(StructType.fromDDL(columns_ddl)))
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summaries = []
            for block in batch.to_pylist():
                summary = block
                try:
                    for arrays, metadata in () if block["error"] else decode(block):
                        summary = {**block, **metadata}
                        yield _to_chunked_batch(block, arrays, arrow_schema)
                    pa.scalar(summary, arrow_schema.field("summary").type)
                except CONTENT_ERRORS as error:
                    summary = _error_row(block, error)
                summaries.append({"summary": summary})
            yield pa.RecordBatch.from_pylist(summaries, arrow_schema)

    decoded_df = blocks_df.mapInArrow(decode_partition, schema).selectExpr(
        "*", "summary IS NULL AS is_row", "inline_outer(chunk)"
    )
    staged_df = snapshot(decoded_df.drop("chunk"), "decoded")
    return staged_df.where("NOT is_row").select("summary.*"), staged_df.where(
        "is_row"
    ).drop("summary", "is_row")
