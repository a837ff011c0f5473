"""A Merkle manifest of a corpus: one root hash that commits to every row, and a compact inclusion proof per row.

Each source has a tree over its rows, and a top-level tree (`crown`) covers the per-source subroots. Trees are stored as
*blocks*: aligned fixed-height subtrees, one per table row, in the layout defined by `veb_layout`. The block roots of
one tier are the leaves of the next, so no task holds more than one block of a source, regardless of the source's size.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)

from hazegrid.llm.batches import to_flat_bytes
from hazegrid.llm.veb_layout import DIGEST_TYPE, Subtree
from hazegrid.operators.ordering import with_group_position
from hazegrid.session import register_pickle_by_value
from hazegrid.storage import (
    Bookmark,
    new_scratch_path,
    save,
    snapshot,
    temporary_snapshots,
)

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PROOF_TYPE = "array<struct<left: string, right: string>>"
_EMPTY_PROOF_EXPRS = "'' AS subroot", f"CAST(array() AS {_PROOF_TYPE}) AS proof"
_MAX_BLOCK_LEAVES = 1 << 16


def leaf_digest(fields: Sequence[Column | str] = FIELDS) -> Column:
    """Return the hex SHA-256 of a row's fields, each encoded as `<byte length>:<string value>`, or `-` if null."""
    values = [
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    encoded = (
        coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
        for value in values
    )
    return sha2(concat(*encoded), 256)


def compute_root_from_proof(leaf: Column, proof: Column | str) -> Column:
    """Compute the root hash from a leaf and its proof. It matches the manifest's root only if the row is unchanged."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def _build_blocks(leaves: DataFrame, arity: int, block_height: int) -> DataFrame:
    """Build one tier from indexed leaves. A tree's only block is its root block, with the minimum height needed."""
    capacity = arity**block_height

    def build_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = [
                Subtree(arity, height, len(digests)).build(
                    to_flat_bytes(digests.values)[0].view(DIGEST_TYPE)
                )
                for height, digests in zip(
                    batch["height"].to_pylist(), batch["digests"]
                )
            ]
            yield batch.drop_columns("digests").append_column(
                "nodes", pa.array(nodes, pa.binary())
            )

    min_height = F.size(
        F.filter(
            lit([arity**n for n in range(block_height)]),
            lambda size: size < col("group_size"),
        )
    )
    grouped = leaves.groupBy(
        "tree",
        expr(f"position div {capacity} AS block"),
        expr(f"(group_size + {capacity - 1}) div {capacity} AS n_blocks"),
        min_height.alias("height"),
    ).agg(
        count("*").alias("n_leaves"),
        expr("sort_array(collect_list(struct(position, leaf))).leaf AS digests"),
    )
    return grouped.mapInArrow(
        build_subtrees,
        "tree string, block long, n_blocks long, height int, n_leaves long, nodes binary",
    )


def _write_trees(
    leaves: DataFrame, folder: str, arity: int, block_height: int
) -> tuple[DataFrame, int]:
    """Write tiers bottom-up until every tree has a root block. Return each root as a `leaf`, and the tier count."""
    roots = []
    root_expr = f"substring(nodes, 1, {DIGEST_TYPE.itemsize}) AS leaf"
    while True:
        observation = Observation()
        blocks = _build_blocks(leaves, arity, block_height).observe(
            observation, expr("count_if(n_blocks > 1) AS n_lower")
        )
        tier = save(blocks, f"{folder}/tier-{len(roots)}")
        roots.append(tier.filter("n_blocks = 1").selectExpr("tree", root_expr))
        if not observation.get["n_lower"]:
            return reduce(DataFrame.union, roots), len(roots)
        leaves = tier.filter("n_blocks > 1").selectExpr(
            "tree", "block AS position", "n_blocks AS group_size", root_expr
        )


class Manifest:
    """A manifest written to `folder` by `build_manifest`. `root` is None for an empty corpus."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self._shape = Bookmark(spark, folder).read("shape", None)
        if self._shape is None:
            raise FileNotFoundError(f"{folder} holds no complete manifest.")
        self.root: str | None = self._shape["root"]
        self._capacity = self._shape["arity"] ** self._shape["block_height"]

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}")

    def proofs(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Return `leaf`, `subroot`, `root`, `proof` and `note` for all rows, or those whose `doc_id` is in `doc_ids`.

        A proof has one step per level, from the leaf through the subroot to the root. Each step holds the hex digests
        of the `left` and `right` siblings. The path above a block is looked up once per block, and per-row proofs are
        not shuffled. Ids missing from the manifest return no row; a null id matches rows with a null `doc_id`.
        """
        register_pickle_by_value()
        entries = self._read("entries")
        if doc_ids is not None:
            entries = entries.join(
                doc_ids.selectExpr("doc_id AS wanted"),
                expr("doc_id <=> wanted"),
                "left_semi",
            )
        top_level_blocks = self._lowest_blocks(
            "crown", lambda df: df.selectExpr("*", *_EMPTY_PROOF_EXPRS)
        )
        subroots = self._prove(self._read("subroots"), top_level_blocks)
        subroot_proofs = subroots.selectExpr(
            "source_tree AS tree", "lower(hex(leaf)) AS subroot", "proof"
        )
        blocks = self._lowest_blocks(
            "sources", lambda df: df.join(subroot_proofs.hint("merge"), "tree")
        )
        return self._prove(entries, blocks).select(
            "doc_id",
            expr("if(tree = '', NULL, substring(tree, 2)) AS source"),
            "position",
            expr("lower(hex(leaf)) AS leaf"),
            "subroot",
            lit(self.root).cast("string").alias("root"),
            "proof",
            "note",
        )

    def _lowest_blocks(
        self, tree_group: str, add_root_proofs: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the tier-0 blocks, propagating each tree's `subroot` and each block root's `proof` top-down."""
        blocks = None
        for tier_index in reversed(range(self._shape[tree_group])):
            tier = self._read(f"{tree_group}/tier-{tier_index}")
            with_proofs = add_root_proofs(tier.filter("n_blocks = 1"))
            if blocks is not None:
                positions = f"sequence(block * {self._capacity}, block * {self._capacity} + n_leaves - 1)"
                children = f"transform({positions}, at -> struct(tree, at AS position)) AS leaves"
                block_proofs = self._climb(
                    blocks.selectExpr("*", children)
                ).withColumnRenamed("position", "block")
                with_proofs = with_proofs.unionByName(
                    tier.join(block_proofs.hint("merge"), ["tree", "block"])
                )
            blocks = with_proofs
        return blocks

    def _prove(self, leaves: DataFrame, blocks: DataFrame) -> DataFrame:
        block = expr(f"position div {self._capacity} AS block")
        leaves_by_block = leaves.groupBy("tree", block).agg(
            collect_list(struct(*leaves.columns)).alias("leaves")
        )
        return self._climb(
            blocks.join(leaves_by_block.hint("merge"), ["tree", "block"])
        )

    def _climb(self, blocks: DataFrame) -> DataFrame:
        """Explode each block's `leaves` into one row per leaf, with its `subroot` and full `proof`."""
        arity = self._shape["arity"]
        capacity = self._capacity

        def build_proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in (
                batch[row : row + 1] for batch in batches for row in range(len(batch))
            ):
                height, n_leaves, nodes, leaves, _ = (
                    column[0] for column in block.columns
                )
                leaf_indices = leaves.values.field("position").to_numpy() % capacity
                subtree = Subtree(arity, height.as_py(), n_leaves.as_py())
                steps = subtree.paths(
                    np.frombuffer(nodes.as_buffer(), DIGEST_TYPE), leaf_indices
                )
                block_proofs = block["above"].take(np.zeros_like(leaf_indices))
                yield pa.record_batch(
                    [leaves.values, steps, block_proofs], ["entry", "steps", "above"]
                )

        inputs = blocks.select(
            "height",
            "n_leaves",
            "nodes",
            "leaves",
            struct("subroot", "proof").alias("above"),
        )
        schema = inputs.selectExpr(
            "leaves[0] AS entry", f"CAST(NULL AS {_PROOF_TYPE}) AS steps", "above"
        ).schema
        leaf_proofs = inputs.mapInArrow(build_proofs, schema.toNullable())
        return leaf_proofs.selectExpr(
            "entry.*", "above.subroot", "concat(steps, above.proof) AS proof"
        )


def build_manifest(
    docs: DataFrame,
    folder: str | None = None,
    fields: Sequence[Column | str] = FIELDS,
    arity: int = 3,
    block_height: int = 7,
    note: Column | None = None,
) -> Manifest:
    """Hash the `fields` of every row and write the Merkle trees to `folder`, overwriting any existing manifest.

    Within a `source`, leaves are sorted by `doc_id` (nulls first), then by digest. Duplicate rows each get a leaf.
    Each level hashes groups of `arity` consecutive nodes (the last group may be smaller) until one node remains.
    Subroots are sorted bytewise by source (nulls first) and hashed the same way. Null and empty fields hash
    differently, texts are hashed in full, and other columns are ignored. `note` is stored with each row but not hashed.
    The root is independent of `block_height` and partitioning.
    """
    if arity < 2 or block_height < 1 or arity**block_height > _MAX_BLOCK_LEAVES:
        raise ValueError(f"A block needs between 2 and {_MAX_BLOCK_LEAVES} leaves.")
    spark = docs.sparkSession
    folder = folder or new_scratch_path(spark, "manifest")
    register_pickle_by_value()
    marker = Bookmark(spark, folder)
    marker.write(shape=None)
    with temporary_snapshots(spark):
        leaves = docs.select(
            expr(
                "coalesce('+' || string(source), '') AS tree"
            ),  # Non-null key that preserves the source sort order
            "doc_id",
            unhex(leaf_digest(fields)).alias("leaf"),
            (lit(None).cast("string") if note is None else note).alias("note"),
        )
        entries = save(
            with_group_position(
                snapshot(leaves, "leaves"), ["tree"], ["doc_id", "leaf"]
            ),
            f"{folder}/entries",
        )
        source_roots, n_source_tiers = _write_trees(
            entries, f"{folder}/sources", arity, block_height
        )
        top_level_leaves = source_roots.selectExpr(
            "'' AS tree", "tree AS source_tree", "leaf"
        )
        subroots = save(
            with_group_position(top_level_leaves, ["tree"], ["source_tree"]),
            f"{folder}/subroots",
        )
        root_df, n_top_level_tiers = _write_trees(
            subroots, f"{folder}/crown", arity, block_height
        )
    root = next((row.leaf.hex() for row in root_df.take(1)), None)
    marker.write(
        shape={
            "arity": arity,
            "block_height": block_height,
            "sources": n_source_tiers,
            "crown": n_top_level_tiers,
            "root": root,
        }
    )
    return Manifest(spark, folder)
