"""Incremental exact deduplication using a persistent index of SHA-256 digests."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    unhex,
)

from hazegrid.llm.columns import sanitized_text
from hazegrid.llm.selection import deduplicate_by_group, text_hash
from hazegrid.operators.salting import (
    join_salted_groups,
    explode_salts,
    collect_salt_mask,
)
from hazegrid.storage import (
    is_write_complete,
    new_scratch_path,
    save,
    snapshot,
    temporary_snapshots,
)

# Matches any run of ASCII whitespace except a single space, which is by far the most common and needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


class DigestIndex:
    """An index with one (`digest`, `keep_id`) row per distinct text, stored in `folder`, bucketed and sorted by digest.

    New data is repartitioned to match the index's buckets, so the index itself is never shuffled, regardless of size.
    `buckets` (default: the number of shuffle partitions) only applies when the index is created. Allow one bucket per
    10 million distinct texts, and use `compact_into` to add more. Any later session can open the folder, but
    concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, buckets: int | None = None
    ):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "digest-index")
        layout_path = f"{self.folder}/layout"
        if not is_write_complete(spark, layout_path):
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            spark.range(0, 1, 1, 1).select(lit(buckets).alias("buckets")).write.mode(
                "append"
            ).parquet(layout_path)
        self.buckets = max(
            row.buckets
            for row in spark.read.schema("buckets int").parquet(layout_path).collect()
        )

    @contextmanager
    def as_table(self) -> Iterator[str]:
        """Temporarily register the index as a table and yield its name. Spark only tracks bucketing in its catalog."""
        table_name = f"digest_index_{uuid.uuid4().hex}"
        location = f"{self.folder}/digests".replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table_name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(
                f"DROP TABLE {table_name}"
            )  # external table, so the data files are not deleted

    def _without(self, groups: DataFrame, entries: DataFrame) -> DataFrame:
        known_digests = entries.select("digest").hint("merge")
        return groups.repartition(self.buckets, "digest").join(
            known_digests, "digest", "left_anti"
        )

    def unseen(self, groups: DataFrame, table_name: str) -> DataFrame:
        """Return the `groups` whose digest is not in the index, using a bucketed sort-merge anti-join."""
        return self._without(groups, self.spark.table(table_name))

    def entries_of(self, groups: DataFrame, table_name: str) -> DataFrame:
        """Return the index entries matching the digests in `groups`, using a bucketed sort-merge semi-join."""
        lookup_digests = groups.select("digest").repartition(self.buckets, "digest")
        return (
            self.spark.table(table_name)
            .hint("merge")
            .join(lookup_digests, "digest", "left_semi")
        )

    def add(self, docs: DataFrame) -> DataFrame:
        """Append new digests to the index and return a deduplication decision for every row of `docs`.

        Texts are compared after collapsing each run of ASCII whitespace to one space. Each row gets its `digest`, the
        `group_size` of that digest within `docs`, and `keep_id`, the smallest id in the first batch that contained
        the digest. `kept` is true if that is the row's own id. Non-null ids take precedence over nulls, and duplicate
        rows get the same decision. The operation is idempotent: adding a batch again, e.g. after a failure, leaves
        the index unchanged and returns the same rows.

        The index is scanned once. The matching entries are reused for both the anti-join and the `keep_id` lookup.
        """
        digest = unhex(
            sha2(
                regexp_replace(sanitized_text(), _IRREGULAR_WHITESPACE_PATTERN, " "),
                256,
            )
        ).alias("digest")
        with temporary_snapshots(self.spark), self.as_table() as table_name:
            hashed_docs = docs.select(
                "doc_id",
                text_hash(),
                digest,
                monotonically_increasing_id().alias("row"),
            )
            doc_digests = snapshot(hashed_docs, "digests")
            first_id = F.min("doc_id").alias("first_id")
            group_size = count("*").alias("group_size")
            groups = snapshot(
                doc_digests.groupBy("digest").agg(
                    first_id, group_size, collect_salt_mask("row")
                ),
                "copies",
            )
            matched_entries = snapshot(
                self.entries_of(groups, table_name), "known-digests"
            )
            new_groups = self._without(groups, matched_entries).withColumn(
                "keep_id", col("first_id").cast("long")
            )
            new_groups.select("digest", "keep_id").write.insertInto(table_name)

            resolved_groups = new_groups.unionByName(
                groups.join(matched_entries, "digest")
            )
            decisions = join_salted_groups(
                doc_digests, explode_salts(resolved_groups), ["digest"], "row"
            ).selectExpr(
                "doc_id",
                "text_hash",
                "digest",
                "keep_id",
                "group_size",
                "doc_id <=> keep_id AS kept",
            )
            return save(decisions, new_scratch_path(self.spark, "exact-duplicates"))

    def compact_into(self, folder: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the index to a new `folder` with one sorted file per bucket. `buckets` defaults to the current count.

        Every batch adds a file to each bucket, and buckets grow with the corpus; compacting and rebucketing address
        both. The source index is unchanged. Retrying, e.g. after a failure, adds only the missing digests.
        """
        compacted = DigestIndex(self.spark, folder, buckets or self.buckets)
        with self.as_table() as source, compacted.as_table() as target:
            compacted.unseen(self.spark.table(source), target).write.insertInto(target)
        return compacted


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Return exactly one row of `docs`, with all columns, per text that matches no earlier document in `index`."""
    return deduplicate_by_group(docs, index.add(docs), "digest")
