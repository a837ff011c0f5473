"""Filter and deduplicate documents according to an operator's decisions.

Decisions are joined on `doc_id` and a hash of the text, so they match the right row even when ids are null or
duplicated. Input columns are nested in a struct, so their names never collide with helper columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, struct, xxhash64

from hazegrid.llm.columns import sanitized_text
from hazegrid.storage import snapshot


def text_hash() -> Column:
    return xxhash64(sanitized_text()).alias("text_hash")


def _with_join_key(docs: DataFrame) -> DataFrame:
    # Make the fields nullable to match a persisted key; a cast in the join itself would shuffle the texts again.
    join_key = struct("doc_id", text_hash()).cast(
        docs.select("doc_id", text_hash()).schema.toNullable()
    )
    return docs.select(join_key.alias("key"), struct("*").alias("document"))


def _select_join_keys(decisions: DataFrame) -> DataFrame:
    return decisions.select(struct("doc_id", "text_hash").alias("key"))


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose (`doc_id`, `text_hash`) key is not in `exclusions`."""
    return (
        _with_join_key(docs)
        .join(_select_join_keys(exclusions), "key", "left_anti")
        .select("document.*")
    )


def deduplicate_by_group(
    docs: DataFrame, members: DataFrame, group_col: str
) -> DataFrame:
    """Keep one row of `docs` for each `group_col` group in `members` (`doc_id`, `text_hash`) that has a `kept` row.

    Ties are broken by the smallest text hash, then arbitrarily among rows with the same id and text. Only keys with
    rows to drop are joined, so the texts aren't shuffled as long as Spark can broadcast those keys.
    """
    canonical = (
        members.filter("kept")
        .groupBy(group_col, "doc_id")
        .agg(F.min("text_hash").alias("text_hash"))
    )
    flagged_keys = (
        _select_join_keys(members)
        .withColumn("stays", lit(False))
        .union(_select_join_keys(canonical).withColumn("stays", lit(True)))
    )
    key_counts = flagged_keys.groupBy("key").agg(
        bool_or("stays").alias("stays"), count_if(~col("stays")).alias("n_rows")
    )
    affected_keys = snapshot(
        key_counts.filter("n_rows > 1 OR NOT stays").select("key.*", "stays"),
        "losing-keys",
    )
    duplicate_keys = affected_keys.filter("stays")
    if duplicate_keys.isEmpty():
        return exclude_documents(docs, affected_keys)
    deduplicated = (
        _with_join_key(docs)
        .join(_select_join_keys(duplicate_keys), "key", "left_semi")
        .dropDuplicates(["key"])
    )
    return exclude_documents(docs, affected_keys).union(
        deduplicated.select("document.*")
    )
