"""Test the Merkle manifest against a list-based reference tree. All rows are synthetic."""

import zlib
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from hazegrid.llm import queries
from hazegrid.llm.merkle import (
    FIELDS,
    Manifest,
    build_manifest,
    compute_root_from_proof,
)
from hazegrid.llm.veb_layout import node_address
from tests.llm.corpus import EDGE_CASE_ROWS, random_text, collect_row_counts, table

COLUMNS = dict(
    zip(FIELDS, [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()])
)

# Sizes cover a single leaf, exactly one block or tier, and just over one. The names sort differently in UTF-16.
ROWS_PER_SOURCE = {
    None: 4,
    "": 1,
    "a": 9,
    "B": 10,
    "é": 82,
    "～": 2,
    "😀": 27,
    **{f"s{n}": 1 for n in range(5)},
}
ROWS = [
    *(
        (7 * n - 30, source, "en", n, f"{random_text(n, 4)}\n")
        for source, size in ROWS_PER_SOURCE.items()
        for n in range(size)
    ),
    *((doc_id, "odd", None, None, text) for doc_id, text in EDGE_CASE_ROWS),
]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_tree(nodes: list[str], arity: int) -> tuple[str, list[list[tuple]]]:
    paths, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, pos in zip(paths, positions):
            start = pos - pos % arity
            path.append(
                ("".join(nodes[start:pos]), "".join(nodes[pos + 1 : start + arity]))
            )
        nodes = [
            digest(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [pos // arity for pos in positions]
    return nodes[0], paths


def reference_manifest(rows: list[tuple], arity: int = 3) -> list[tuple]:
    """Return a (row, subroot, root, proof) tuple for each row."""
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0],
            plain_leaf(row),
        ),
    )
    source_groups = [
        list(group) for _, group in groupby(sorted_rows, lambda row: row[1])
    ]
    trees = [
        reference_tree(list(map(plain_leaf, group)), arity) for group in source_groups
    ]
    root, upper_paths = reference_tree([subroot for subroot, _ in trees], arity)
    return [
        (row, subroot, root, (*path, *upper_path))
        for group, (subroot, paths), upper_path in zip(
            source_groups, trees, upper_paths
        )
        for row, path in zip(group, paths)
    ]


def recursive_layout(
    arity: int, levels: int, depth: int = 0, index: int = 0
) -> list[tuple[int, int]]:
    if levels == 1:
        return [(depth, index)]
    top = levels // 2
    subtrees = (
        recursive_layout(arity, levels - top, depth + top, index * arity**top + n)
        for n in range(arity**top)
    )
    return sum(subtrees, recursive_layout(arity, top, depth, index))


@pytest.mark.parametrize(("arity", "levels"), [(2, 1), (2, 4), (2, 7), (3, 8), (5, 3)])
def test_node_addresses_match_recursive_layout(arity, levels):
    layout = recursive_layout(arity, levels)
    assert [
        node_address(arity, levels, depth, np.array(index)) for depth, index in layout
    ] == list(range(len(layout)))


def test_leaf_addresses_of_four_level_binary_tree():
    assert node_address(2, 4, 3, np.arange(8)).tolist() == [4, 5, 7, 8, 10, 11, 13, 14]


@pytest.mark.parametrize(("arity", "block_height"), [(3, 2), (2, 7)])
def test_proofs_match_reference_tree(spark, arity, block_height):
    manifest = build_manifest(
        table(spark, ROWS, **COLUMNS), arity=arity, block_height=block_height
    )
    proofs = (
        manifest.proofs()
        .withColumn("folded", compute_root_from_proof(col("leaf"), "proof"))
        .collect()
    )
    assert Counter(
        (
            row.doc_id,
            row.source,
            row.leaf,
            row.subroot,
            row.root,
            tuple(map(tuple, row.proof)),
        )
        for row in proofs
    ) == Counter(
        (*row[:2], plain_leaf(row), *rest)
        for row, *rest in reference_manifest(ROWS, arity)
    )
    assert {row.folded for row in proofs} == {manifest.root}


def test_stored_manifest_proves_selected_rows_and_is_fully_overwritten(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Manifest(spark, str(tmp_path))
    build_manifest(table(spark, ROWS, **COLUMNS), str(tmp_path), block_height=3)
    ids_df = table(spark, [(None,), (904,), (904,), (123_456,)], doc_id=pa.int64())
    assert collect_row_counts(
        Manifest(spark, str(tmp_path)).proofs(ids_df), "doc_id"
    ) == {(None,): 1, (904,): 2}

    [row] = (
        build_manifest(table(spark, ROWS[:1], **COLUMNS), str(tmp_path))
        .proofs()
        .collect()
    )
    assert (
        row.leaf == row.subroot == row.root == plain_leaf(ROWS[0]) and row.proof == []
    )


def test_empty_corpus_has_no_root(spark):
    manifest = build_manifest(table(spark, [], **COLUMNS))
    assert manifest.root is None and manifest.proofs().count() == 0


def test_verification_fails_only_for_tampered_documents(spark, small_dir):
    rows = [
        *zip(
            *pq.read_table(f"{small_dir}/documents.parquet", columns=[*FIELDS])
            .to_pydict()
            .values()
        )
    ]
    expected = Counter()
    for row, subroot, root, proof in reference_manifest(rows):
        text = (
            row[4]
            if zlib.crc32(str(row[0]).encode()) % 2
            else row[4] and row[4].replace("\n", "")
        )
        node = plain_leaf((*row[:4], text))
        for left, right in proof:
            node = digest(left, node, right)
        expected[
            row[0],
            plain_leaf(row),
            subroot,
            root,
            digest(*map("".join, proof)),
            node,
            text == row[4],
        ] += 1
    assert collect_row_counts(queries.merkle_proofs(spark, small_dir), "*") == expected
    assert {row[-1] for row in expected} == {True, False}
