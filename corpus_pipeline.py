"""Pipeline that turns raw documents into packed training sequences.

Every stage takes a SparkSession, the output of the previous stage, and the input table directory. All stages except the
last preserve the input columns, regardless of their names. Null text is treated as empty, texts are never truncated,
and empty input produces empty output. Duplicate rows are preserved, except in the two deduplication stages.
"""

from pyspark.sql import DataFrame, SparkSession

from hazegrid.llm.decontamination import drop_contaminated
from hazegrid.llm.digest_index import DigestIndex, drop_exact_duplicates
from hazegrid.llm.language import drop_unidentified, fit_languages
from hazegrid.llm.packing import pack_documents
from hazegrid.llm.queries import byte_bpe_file
from hazegrid.llm.simhash import drop_near_duplicates
from hazegrid.sources.tables import read_table
from hazegrid.storage import new_scratch_path, save, snapshot, temporary_snapshots

# The filter stages don't shuffle a small corpus, so small row groups are needed to parallelise it across all cores.
_SPLITTABLE_WRITE_OPTIONS = {"parquet.block.size": 2 << 20}


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on rows with a `lang`, then drop texts with no letters or an ambiguous language."""
    return drop_unidentified(docs, fit_languages(docs))


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs, DigestIndex(spark))


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts transitively by SimHash Hamming distance <= 2, keeping the row with the smallest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table, ignoring whole-line matches of short items."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every document and pack its chunks into sequences of at most 2,048 tokens."""
    return pack_documents(docs, byte_bpe_file())


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", deduplicate_exactly),
    ("simhash_near_dedup", deduplicate_nearly),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with temporary_snapshots(spark):
        for name, stage in filter_stages:
            docs = snapshot(
                stage(spark, docs, sf_dir), name, options=_SPLITTABLE_WRITE_OPTIONS
            )
        return save(last_stage(spark, docs, sf_dir), new_scratch_path(spark, last_name))
