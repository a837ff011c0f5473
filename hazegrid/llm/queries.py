"""Queries that run each text operator with its production parameters on a full `<name>.parquet` table in `data_dir`.

Some queries have a DuckDB SQL reference implementation, which the tests compare against the Spark results.
"""

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat,
    concat_ws,
    crc32,
    lit,
    lower,
    replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from hazegrid.llm.chat import rotate_perspectives
from hazegrid.llm.decontamination import find_benchmark_items
from hazegrid.llm.digest_index import DigestIndex
from hazegrid.llm.first_fit import pack_first_fit
from hazegrid.llm.interpolation import score_documents
from hazegrid.llm.language import fit_languages, identify_languages
from hazegrid.llm.lexical_search import rank_documents
from hazegrid.llm.merkle import (
    FIELDS,
    build_manifest,
    compute_root_from_proof,
    leaf_digest,
)
from hazegrid.llm.packing import pack_documents
from hazegrid.llm.pseudonyms import pseudonymise
from hazegrid.llm.secret_scan import BASE_RULES, scan_secrets
from hazegrid.llm.selection import text_hash
from hazegrid.llm.simhash import cluster_near_duplicates
from hazegrid.sources.tables import read_table

PSEUDONYM_KEY_SETTING = "spark.hazegrid.pseudonym.secret"
_PUBLIC_DEMO_KEY = "for trials only"


def _is_held_out(n_folds: int) -> Column:
    """Return whether a document is in fold 2, which is excluded from training. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training examples from each participant's perspective, splitting conversations over 16,384 turns."""
    return rotate_perspectives(
        read_table(spark, data_dir, "conversations"), turns_per_part=16_384
    )


def _resolve_vocabulary_file(filename: str, tokenizer_dir: str | None) -> str:
    if directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR"):
        return os.path.join(directory, filename)
    raise ValueError(
        f"Name the folder that holds {filename}, as an argument or in the variable TOKENIZER_DIR."
    )


def byte_bpe_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the byte-level BPE vocabulary in `tokenizer_dir`, falling back to $TOKENIZER_DIR."""
    return _resolve_vocabulary_file("byte_bpe_50k.json", tokenizer_dir)


def word_bpe_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the lowercase BPE vocabulary with end-of-word markers, resolved as in `byte_bpe_file`."""
    return _resolve_vocabulary_file("word_bpe_49k.json", tokenizer_dir)


def packed_chunks(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and return a manifest of each chunk's position and checksum."""
    return pack_documents(
        read_table(spark, data_dir, "documents"),
        byte_bpe_file(tokenizer_dir),
        with_ids=False,
    )


SECRET_COUNTS_SQL = r"""
SELECT doc_id,
       len(list_filter(regexp_extract_all(body, assignment, 2), lambda found: length(found) >= 6)) AS n_assign,
       len(list_filter(regexp_extract_all(body, 'AKIA[A-Z0-9]+'), lambda found: length(found) >= 20)) AS n_access,
       len(list_filter(regexp_extract_all(body, '[0-9a-f]+'), lambda found: length(found) >= 24)) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS body,
             '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)' AS assignment
      FROM documents)
"""


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per base rule, a digest of those spans, and all spans as `kind:start:end`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark `matches`. Any match other than a short line flags it as `contaminated`."""
    docs = read_table(spark, data_dir, "documents")
    item_matches = find_benchmark_items(docs, read_table(spark, data_dir, "benchmark"))
    match_struct = struct("item_id", "edits", "coverage", "start", "end", "kind")
    matches = sort_array(collect_set(match_struct)).alias("matches")
    matches_by_doc = item_matches.groupBy(
        struct("doc_id", "text_hash").alias("key")
    ).agg(matches)
    return (
        docs.select(struct("doc_id", text_hash()).alias("key"))
        .join(matches_by_doc, "key", "left")
        .selectExpr(
            "key.doc_id",
            "exists(matches, found -> found.kind != 'line') IS TRUE AS contaminated",
            "coalesce(array_size(matches), 0) AS n_items",
            "coalesce(matches, array()) AS matches",
        )
    )


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER copies AS kept, text_sha256
FROM (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
      FROM documents)
WINDOW copies AS (PARTITION BY text_sha256)
"""


def exact_duplicates(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Add documents to the index in `index_dir` (a new index by default) and return their deduplication decisions."""
    decisions = DigestIndex(spark, index_dir).add(
        read_table(spark, data_dir, "documents")
    )
    return decisions.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents `held_out` from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, fit_languages(docs.filter(~_is_held_out(4))))
    return predictions.select(
        "doc_id", _is_held_out(4).alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's trigram log10 probability and perplexity, with one seventh `held_out` from training."""
    return score_documents(
        read_table(spark, data_dir, "documents"), train=~_is_held_out(7)
    ).selectExpr(
        "doc_id",
        "NOT trained_on AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "power(10, -score / n_tokens) AS perplexity",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its connected component at Hamming distance <= 2."""
    clusters = cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return clusters.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def pseudonymised_documents(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Replace the personal data in each document with pseudonyms.

    `key` defaults to the session's `spark.hazegrid.pseudonym.secret`. If neither is set, warn and fall back to a public
    demo key, which lets anyone reverse the pseudonyms.
    """
    key = key or spark.conf.get(PSEUDONYM_KEY_SETTING, _PUBLIC_DEMO_KEY)
    if key == _PUBLIC_DEMO_KEY:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is not set, so anyone can undo these pseudonyms.",
            stacklevel=2,
        )
    return pseudonymise(read_table(spark, data_dir, "documents"), key).withColumn(
        "n_replaced", size("spans")
    )


def merkle_proofs(
    spark: SparkSession, data_dir: str, manifest_dir: str | None = None
) -> DataFrame:
    """Return each document's manifest entry and the result of a tamper-detection check using its Merkle proof.

    To simulate tampering, line feeds are removed before verification from documents whose id has an even checksum.
    """
    should_tamper = crc32(col("doc_id").cast("string")) % 2 == 0
    text_to_verify = when(should_tamper, replace("text", lit("\n"))).otherwise(
        col("text")
    )
    leaf_to_verify = unhex(
        leaf_digest([text_to_verify if field == "text" else field for field in FIELDS])
    )
    proofs = build_manifest(
        read_table(spark, data_dir, "documents"), manifest_dir, note=leaf_to_verify
    ).proofs()
    siblings = array_join(
        transform("proof", lambda step: concat(step["left"], step["right"])), ""
    )
    return proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        sha2(siblings, 256).alias("proof_sha256"),
        compute_root_from_proof(lower(F.hex("note")), "proof").alias("folded_root"),
    ).selectExpr("*", "folded_root = root AS verified")


BENCHMARK_NEIGHBOURS_SQL = r"""
WITH terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY id) AS n,
           count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE NOT is_item GROUP BY id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_terms FROM postings
), scores AS (
    SELECT id AS item_id, doc_id,
           sum(floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * n * n_docs // n_terms))))::BIGINT AS score
    FROM terms JOIN postings USING (term), corpus WHERE is_item GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item, as candidates for paraphrased leaks."""
    return rank_documents(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def first_fit_chunks(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus first-fit into 4,096-token sequences and return a manifest of chunk positions and checksums."""
    return pack_first_fit(
        read_table(spark, data_dir, "documents"),
        word_bpe_file(tokenizer_dir),
        with_ids=False,
    )
