"""Multi-step arithmetic as SQL expressions, and small numeric helpers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so that raw headers such as 's.no' are safe to use."""
    return "`" + name.replace("`", "``") + "`"


def with_formulas(
    table: DataFrame, steps: dict[str, str], outputs: dict[str, str]
) -> DataFrame:
    """Add or replace the `outputs` columns, computed through named `steps` that may refer to earlier steps.

    The outputs are emitted by a single-row generator, which blocks predicate pushdown. Without it, a downstream filter
    or join on an output would inline every step into the predicate, once per reference. The generator also puts each
    formula in its own codegen method, which keeps the methods small enough for the JVM to compile.
    """
    passthrough_cols = [quoted(name) for name in table.columns if name not in outputs]
    fields = ", ".join(f"{sql} AS {name}" for name, sql in outputs.items())
    steps_df = table.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in steps.items())
    )
    return steps_df.selectExpr(*passthrough_cols, f"inline(array(struct({fields})))")


def percentage(count: Column | str, total: Column | str, decimals: int) -> Column:
    """Return `100 * count / total`, rounded half up; null when the total is 0."""
    count = col(count) if isinstance(count, str) else count
    return F.round(try_divide(count * 100.0, total), decimals)


def sum_or_zero(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))


def weighted_mean(value: str, weight: str) -> Column:
    """Return the weighted mean over rows where `value` and `weight` are non-null; null when their weights sum to 0."""
    return expr(
        f"try_divide(sum({value} * {weight}), sum(if({value} IS NULL, NULL, {weight})))"
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to a range. Unlike `least` and `greatest`, this preserves nulls."""
    return (
        when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )
