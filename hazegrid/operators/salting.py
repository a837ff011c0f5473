"""Handing a group's aggregate back to its rows when one group may hold a large share of them.

A window, or a plain join on the group's key, would send the whole group through one task. Instead each row gets one of
64 salts. The aggregate notes in a bit mask which salts occur in a group, and is repeated for just those: a small group
costs next to nothing, and a hot one is spread 64 ways before adaptive execution splits it further.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, struct

_N_SALTS = 64
_HOT_KEY_ROW_THRESHOLD = 10_000
_MAX_HOT_GROUPS = 10_000


def salt_bit(row_identity: str) -> str:
    """A row's salt as a one-bit mask. `row_identity` lists expressions that tell the rows of a group apart."""
    return f"shiftleft(1L, hash({row_identity}) & {_N_SALTS - 1})"


def collect_salt_mask(row_identity: str) -> Column:
    """Aggregate: the mask `salts` of a group."""
    return expr(f"bit_or({salt_bit(row_identity)}) AS salts")


def explode_salts(groups: DataFrame) -> DataFrame:
    """Repeat each group once for every `salt` in its `salts`."""
    every_salt = ", ".join(f"shiftleft(1L, {bit})" for bit in range(_N_SALTS))
    possible = f"if(bit_count(salts) = 1, array(salts), array({every_salt}))"
    return (
        groups.selectExpr("*", f"explode({possible}) AS salt")
        .filter("(salts & salt) != 0")
        .drop("salts")
    )


def join_salted_groups(
    rows: DataFrame, salted: DataFrame, keys: Sequence[str], row_identity: str
) -> DataFrame:
    """Left-join groups from `per_salt` to their rows. Null keys equal each other, as they do in grouping."""
    theirs = {key: f"_group_{key}" for key in keys}
    same_group = [col(key).eqNullSafe(col(other)) for key, other in theirs.items()]
    same_salt = expr(f"{salt_bit(row_identity)} = salt")
    return rows.join(
        salted.withColumnsRenamed(theirs), [*same_group, same_salt], "left"
    ).drop("salt", *theirs.values())


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], row_identity: str, *aggregates: Column
) -> DataFrame:
    """Add the `aggregates` of its group to each row."""
    groups = rows.groupBy(*keys).agg(*aggregates, collect_salt_mask(row_identity))
    return join_salted_groups(rows, explode_salts(groups), keys, row_identity)


def join_group_results(
    rows: DataFrame,
    sizes: DataFrame,
    answers: DataFrame,
    keys: Sequence[str],
    row_identity: str,
) -> DataFrame:
    """Left-join one answer per group, where groups are many and have dozens of rows. `sizes` has each one's `count`.

    Such groups have most salts, so `per_salt` would make about as many copies as there are rows. Here only the largest
    groups are salted, and only the bounded list of those is broadcast. A null key finds no answer.
    """
    largest = (
        sizes.filter(col("count") > _HOT_KEY_ROW_THRESHOLD)
        .orderBy(desc("count"), *keys)
        .limit(_MAX_HOT_GROUPS)
    )
    hot = broadcast(largest.select(struct(*keys).alias("_hot")))

    def salted(table: DataFrame, salt: str) -> DataFrame:
        marked = table.join(
            hot, [col(key).eqNullSafe(col("_hot")[key]) for key in keys], "left"
        )
        return marked.withColumn("_salt", expr(salt)).drop("_hot")

    copies = salted(
        answers, f"explode(sequence(0, if(_hot IS NULL, 0, {_N_SALTS - 1})))"
    )
    spread = salted(rows, f"if(_hot IS NULL, 0, hash({row_identity}) & {_N_SALTS - 1})")
    return spread.join(copies.hint("merge"), [*keys, "_salt"], "left").drop("_salt")


def join_replicated_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_identity: str,
    how: str = "inner",
) -> DataFrame:
    """Join a table with few rows per key by repeating it for every salt, which takes no extra pass over `rows`.

    Adaptive execution splits a hot key by its bytes alone, and can't see the work that each joined row will cause.
    """
    copies = lookup.selectExpr("*", f"explode(sequence(0, {_N_SALTS - 1})) AS _salt")
    salted = rows.selectExpr("*", f"hash({row_identity}) & {_N_SALTS - 1} AS _salt")
    # Size estimates ignore `explode`, so without the hint all those copies could be broadcast.
    return salted.join(copies.hint("merge"), [*keys, "_salt"], how).drop("_salt")
