"""The history of earlier batches that streams and monthly loads deduplicate new rows against.

A duplicate can arrive arbitrarily late, so no watermark could expire this state. It is therefore kept in Parquet rather
than the state store, sorted by day, location and key hash, with a Bloom filter per page. A batch reads the filters for
its own days, and then only the pages that may contain one of its keys, so lookup cost scales with the batch size.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    shiftleft,
    unix_date,
    xxhash64,
)

from hazegrid.functions import bloom
from hazegrid.functions.calendar import utc_day
from hazegrid.operators.readings import MEASUREMENT_KEY
from hazegrid.operators.sieve import BloomFilter
from hazegrid.sorted_store import KeyPrefixSet, PrunedScan, SortedTable, join_pages
from hazegrid.storage import Bookmark, empty_table, snapshot

_COMPACTION_THRESHOLD = 8
_SMALL_CANDIDATE_LIMIT = 50_000  # broadcast candidate hashes up to this count; above it, use a size-bounded Bloom filter
_OWNER_BITS, _KEY_BITS = (
    24,
    16,
)  # bit widths of the fields below the day in the `place` sort key
_NULL_DAY_SENTINEL = -(1 << 22)  # before the year 1


def newest(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the row with the highest `version` for each key."""
    value_columns = [name for name in versions.columns if name not in key]
    return versions.groupBy(*key).agg(
        *(max_by(name, "version").alias(name) for name in value_columns)
    )


class HistoryTable:
    """A table under `folder` that supports batch appends, automatic compaction and lookups by `key`.

    The key starts with an owner column, such as a location ID, and includes either the `date` timestamp or the `month`.
    Rows are clustered by day and owner, and a large cluster can span multiple pages and files.

    Every eighth part at a level is merged with the previous seven, applying `compact` if given, so the octal digits of
    the batch count determine which parts are active.

    A new part only overwrites an inactive one and becomes visible once `progress_marker` advances, so a failure before
    then leaves the table unchanged. Tables that share a progress marker therefore commit atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: str,
        key: Sequence[str] = MEASUREMENT_KEY,
        progress_marker: Bookmark | None = None,
        compact: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._key = key
        self._compact = compact
        self._empty = empty_table(spark, columns)
        self._bookmark = progress_marker or Bookmark(spark, folder)
        self._owner = key[0]
        self._digest = f"xxhash64({', '.join(key)})"

    @property
    def n_batches(self) -> int:
        return self._bookmark.read("n_batches", 0)

    def _first_place(self, day: Column) -> Column:
        """Return the lower bound of the sort key for the row's owner on `day`."""
        owner_hash = xxhash64(self._owner).bitwiseAND((1 << _OWNER_BITS) - 1)
        return shiftleft(
            shiftleft(day.cast("long"), _OWNER_BITS).bitwiseOR(owner_hash), _KEY_BITS
        )

    def _place(self) -> Column:
        day = coalesce(
            unix_date("month" if "month" in self._key else utc_day("date")),
            lit(_NULL_DAY_SENTINEL),
        )
        return self._first_place(day).bitwiseOR(
            expr(self._digest).bitwiseAND((1 << _KEY_BITS) - 1)
        )

    def _parts(self, n_batches: int, level: int) -> list[str]:
        return [
            f"{self.folder}/part-{level}-{n}"
            for n in range(
                n_batches // _COMPACTION_THRESHOLD**level % _COMPACTION_THRESHOLD
            )
        ]

    def _stored(self) -> SortedTable | None:
        n_batches = self.n_batches
        parts = [
            part
            for level in range(n_batches.bit_length())
            for part in self._parts(n_batches, level)
        ]
        return SortedTable.open(self.spark, *parts) if parts else None

    def read(self) -> DataFrame:
        table = self._stored()
        return table.rows.drop("place") if table else self._empty

    def matching(self, df: DataFrame) -> PrunedScan:
        """Return the stored rows whose 64-bit key hash matches a row in `df`, along with scan metrics."""
        if not (table := self._stored()):
            return PrunedScan(self._empty, n_files=0, n_rows=0, n_bytes=0)
        key_hash = expr(self._digest).alias("digest")
        keys = df.select(self._place().alias("place"), key_hash)
        probes = join_pages(
            keys,
            table.pages_near(
                KeyPrefixSet.of(keys, least_shift=_OWNER_BITS + _KEY_BITS)
            ),
        )
        bloom_hits = probes.filter(bloom.might_contain("filter", "digest"))
        candidates = bloom_hits.select("place", "digest", "file").distinct()
        observation = Observation()
        candidates = snapshot(
            candidates.observe(observation, count("*").alias("n_suspects")), "suspects"
        )
        pruned_table = replace(
            table, index=table.index.join(candidates.select("file").distinct(), "file")
        )
        scan = pruned_table.within(KeyPrefixSet.of(candidates))
        matches = scan.rows.select("*", key_hash)
        if observation.get["n_suspects"] <= _SMALL_CANDIDATE_LIMIT:
            matches = matches.join(broadcast(candidates), "digest", "left_semi")
        else:
            prefiltered, _ = BloomFilter.of(candidates).split(matches, col("digest"))
            matches = prefiltered.join(candidates.hint("merge"), "digest", "left_semi")
        return replace(scan, rows=matches.drop("place", "digest"))

    def of_months(self, months: DataFrame) -> PrunedScan:
        """Return all stored rows for the given owner-months, with scan metrics. Both tables need a `month` column."""
        if not (table := self._stored()):
            return PrunedScan(self._empty, n_files=0, n_rows=0, n_bytes=0)
        days = months.selectExpr(
            self._owner,
            "explode(sequence(unix_date(month), unix_date(last_day(month)))) AS day",
        )
        start_keys = days.select(self._first_place(col("day")).alias("place"))
        scan = table.within(KeyPrefixSet.of(start_keys, least_shift=_KEY_BITS))
        matches = scan.rows.join(months, [self._owner, "month"], "left_semi")
        return replace(scan, rows=matches.select(self._empty.columns))

    def prepare(self, df: DataFrame) -> None:
        """Write the part for the next batch. It becomes visible only after `commit`."""
        n_batches = self.n_batches
        level = 0
        parts_to_merge = []
        while len(parts := self._parts(n_batches, level)) == _COMPACTION_THRESHOLD - 1:
            parts_to_merge = parts_to_merge + parts
            level = level + 1
        df = df.select(self._empty.columns).to(self._empty.schema)
        if parts_to_merge:
            df = df.union(
                self.spark.read.schema(self._empty.schema).parquet(*parts_to_merge)
            )
            df = self._compact(df) if self._compact else df
        filters = [bloom.bloom_filter_agg(self._digest).alias("filter")]
        df = df.select(self._empty.columns)
        path = f"{self.folder}/part-{level}-{len(parts)}"
        SortedTable.write(df, path, bloom.CAPACITY, filters, place=self._place())

    def commit(self) -> None:
        self._bookmark.write(n_batches=self.n_batches + 1)

    def append(self, df: DataFrame) -> None:
        """Append the rows and commit the batch."""
        self.prepare(df)
        self.commit()
