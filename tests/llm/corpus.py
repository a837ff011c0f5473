"""Small synthetic corpora for testing the text operators."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key document row salt salts digest fingerprint root block shard wave role sender spans new whole language kept "
    "text_hash file folder passage draw rank dialogue speaker perspective start a.b"
).split()


def random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


LONG_TEXT = random_text(999, 120_000)

# Null and empty texts, null and duplicate IDs, a duplicate row, unusual characters and a very long text.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (None, random_text(903, 30)),
    (904, random_text(904, 30)),
    (904, random_text(904, 30)),
    (905, random_text(905, 30)),
    (905, random_text(906, 30)),
    (-907, "İstanbul ǅ \x00 😀😀 ÀB\u00a0cd\u2028e\x1cf 漢字 \ufeff"),
    (2**63 - 1, LONG_TEXT),
]


def table(spark: SparkSession, rows: list[tuple], **columns: pa.DataType) -> DataFrame:
    """Create a three-partition DataFrame from `rows`, with extra columns to expose name collisions."""
    data = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    extra_columns = [
        lit("theirs").alias(name) for name in CONFLICTING_COLUMNS if name not in columns
    ]
    return spark.createDataFrame(data).repartition(3).select("*", *extra_columns)


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(tuple(row) for row in df.select(*columns).collect())


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    ), plan
