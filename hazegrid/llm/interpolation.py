"""Text scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates of every order. The
weights are bucketed by the length of the longest context seen in training and the log2 of its frequency. They are
fitted by expectation-maximisation on a held-out split of the training documents, whose counts are excluded during
fitting. Scoring then uses the counts from all training documents.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, pmod, when, xxhash64

from hazegrid.llm.batches import lengths_to_offsets
from hazegrid.llm.ngram_counts import (
    RETAINED,
    TUNING,
    UNCOUNTED,
    count_ngrams,
    counts_per_token,
    build_token_blocks,
    unpack,
)
from hazegrid.session import clone_session
from hazegrid.storage import new_scratch_path, save, snapshot, temporary_snapshots

_LEVELS = 64  # number of log2 frequency buckets per context length
_BYTES_PER_TOKEN = 6

# Rows are megabytes each, so read them in small batches. Clean up finished shuffles to free disk space for later ones.
_LARGE_ROW_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "8",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def _mle_estimates(
    counts: np.ndarray, starts: np.ndarray, n_docs: int, n_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's maximum-likelihood estimate for every order (0 for an unseen context) and its bucket.

    A context's count is that of the (n-1)-gram ending at the previous token, or `n_docs` at the start of a document.
    """
    estimates = np.empty(counts.shape)
    buckets = np.full(counts.shape[1], _LEVELS * (n_tokens > 0), np.int32)
    estimates[0] = counts[0] / max(n_tokens, 1)
    for n in range(2, len(counts) + 1):
        context_counts = np.roll(counts[n - 2], 1)
        context_counts[starts] = n_docs
        estimates[n - 1] = np.minimum(counts[n - 1], context_counts) / np.maximum(
            context_counts, 1
        )
        buckets = np.where(
            context_counts > 0, n * _LEVELS + np.frexp(context_counts)[1] - 1, buckets
        )
    return estimates, buckets


def fit_weights(
    held_out: DataFrame,
    order: int,
    uniform_prob: float,
    tolerance: float = 1e-3,
    max_iterations: int = 50,
) -> np.ndarray:
    """Fit mixture weights from the `bucket`, `p1`... and `count` columns of `held_out`.

    The result has one row per bucket, with the uniform distribution's weight first. Each E-step is one aggregation.
    Iteration stops when the per-token log-likelihood improves by less than `tolerance`. A pseudocount of one, split
    across the orders whose context was seen, keeps their weights positive. Empty buckets fall back to the weights of
    the nearest fitted bucket with the same context length.
    """
    bucket_orders = np.arange((order + 1) * _LEVELS) // _LEVELS
    prior = (np.arange(order + 1) <= bucket_orders[:, None]) / (
        bucket_orders[:, None] + 1
    )
    estimates = [f"{uniform_prob!r}D", *(f"p{n}" for n in range(1, order + 1))]
    mixture = " + ".join(f"t{n}" for n in range(order + 1))
    expected_counts = array(
        *(expr(f"sum(count * t{n} / ({mixture}))") for n in range(order + 1))
    ).alias("shares")
    totals = expr("sum(count) AS n_tokens"), expr(
        f"sum(count * ln({mixture})) AS likelihood"
    )
    weights, prev_log_likelihood, bucket_stats = prior.copy(), -np.inf, []
    for _ in range(max_iterations):
        weight_literals = (
            ", ".join(f"{weight!r}D" for weight in column.tolist())
            for column in weights.T
        )
        terms = [
            f"array({literals})[bucket] * {p} AS t{n}"
            for n, (literals, p) in enumerate(zip(weight_literals, estimates))
        ]
        bucket_stats = (
            held_out.selectExpr("bucket", "count", *terms)
            .groupBy("bucket")
            .agg(*totals, expected_counts)
            .collect()
        )
        for row in bucket_stats:
            weights[row.bucket] = (row.shares + prior[row.bucket]) / (row.n_tokens + 1)
        log_likelihood = sum(row.likelihood for row in bucket_stats) / max(
            sum(row.n_tokens for row in bucket_stats), 1
        )
        if log_likelihood - prev_log_likelihood < tolerance:
            break
        prev_log_likelihood = log_likelihood
    for bucket in range(len(weights)):
        candidates = sorted(
            row.bucket
            for row in bucket_stats
            if bucket_orders[row.bucket] == bucket_orders[bucket]
        )
        weights[bucket] = weights[
            min(
                candidates,
                key=lambda candidate: abs(candidate - bucket),
                default=bucket,
            )
        ]
    return weights


class _CountedCorpus:
    """Materialised token blocks and their corpus-wide n-gram counts."""

    def __init__(
        self, blocks: DataFrame, order: int, fan_in: int, keys_per_partition: int
    ):
        self.blocks, self.order = blocks, order
        self.sizes = np.zeros(
            (3, 3), np.int64
        )  # one row per role: (documents, tokens, blocks)
        for role, *sizes in (
            blocks.groupBy("role")
            .agg(F.sum("n_docs"), F.sum("n_tokens"), count("*"))
            .collect()
        ):
            self.sizes[role] = sizes
        _, n_tokens, n_blocks = self.sizes.sum(axis=0).tolist()
        self.answers = snapshot(
            count_ngrams(blocks, order, n_blocks, n_tokens, fan_in, keys_per_partition),
            "counts",
        )
        self.n_words = (
            self.answers.filter("n = 1").agg(F.sum("n_distinct")).first()[0] or 0
        )

    def per_block(
        self,
        blocks: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with its n-gram counts and apply `func`."""
        ngram_counts = self.answers.join(blocks.select("sender"), "sender", "left_semi")
        return (
            blocks.groupBy("sender")
            .cogroup(ngram_counts.groupBy("sender"))
            .applyInArrow(func, schema)
        )

    def held_out_counts(self) -> DataFrame:
        """Count the tokens in each tuning block, grouped by bucket and by the estimates from the retained split."""
        order, (n_docs, n_tokens, _) = self.order, self.sizes[RETAINED].tolist()
        group_cols = ["bucket", *(f"p{n}" for n in range(1, order + 1))]

        def aggregate_block(rows: pa.Table, ngram_counts: pa.Table) -> pa.Table:
            block = rows.drop_columns("doc_ids").to_pylist()[0]
            counts = counts_per_token(block, ngram_counts, order, [RETAINED])
            estimates, buckets = _mle_estimates(
                counts,
                lengths_to_offsets(unpack(block["lengths"]))[:-1],
                n_docs,
                n_tokens,
            )
            tokens = pa.table([buckets, *estimates.astype(np.float32)], group_cols)
            group_counts = tokens.group_by(group_cols, use_threads=False).aggregate(
                [([], "count_all")]
            )
            return group_counts.rename_columns({"count_all": "count"})

        schema = f"bucket int, {', '.join(f'{name} float' for name in group_cols[1:])}, count long"
        return self.per_block(
            self.blocks.filter(col("role") == TUNING), aggregate_block, schema
        )

    def scores(self, weights: np.ndarray) -> DataFrame:
        order, vocab_size = self.order, self.n_words
        n_docs, n_tokens, _ = self.sizes[[RETAINED, TUNING]].sum(axis=0).tolist()

        def score_block(rows: pa.Table, ngram_counts: pa.Table) -> pa.Table:
            block = rows.drop_columns("doc_ids").to_pylist()[0]
            lengths = unpack(block["lengths"]).view(np.int64)
            starts = lengths_to_offsets(lengths)[:-1]
            counts = counts_per_token(block, ngram_counts, order, [RETAINED, TUNING])
            estimates, buckets = _mle_estimates(counts, starts, n_docs, n_tokens)
            mixture = sum(
                column[buckets] * p
                for column, p in zip(weights.T, [1 / (vocab_size + 1), *estimates])
            )
            return pa.table(
                {
                    "doc_id": rows["doc_ids"][0].values,
                    "trained_on": np.full(len(starts), block["role"] != UNCOUNTED),
                    "n_tokens": lengths,
                    "n_known": np.add.reduceat(counts[0] > 0, starts, dtype=np.int64),
                    "train_tokens": np.full(len(starts), n_tokens),
                    "base_score": np.add.reduceat(
                        np.log10((counts[0] + 1) / (n_tokens + vocab_size + 1)), starts
                    ),
                    "score": np.add.reduceat(np.log10(mixture), starts),
                }
            )

        id_type = self.blocks.schema["doc_ids"].dataType.elementType.simpleString()
        metrics_schema = "n_tokens long, n_known long, train_tokens long, base_score double, score double"
        return self.per_block(
            self.blocks,
            score_block,
            f"doc_id {id_type}, trained_on boolean, {metrics_schema}",
        )


def score_documents(
    docs: DataFrame,
    train: Column,
    order: int = 3,
    tune: Column | None = None,
    block_bytes: int = 1 << 23,
    fan_in: int = 512,
) -> DataFrame:
    """Train an n-gram model on the rows of `docs` where `train` is true, and score every row.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended, so an empty text has one
    token. The weights are fitted on the training rows where `tune` is true (default: one in 16, by hash of `doc_id`).
    If there are no such rows, the weights are equal. `block_bytes` and `fan_in` affect performance, not the result.

    Each row gets `trained_on`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and the log10
    probability of its text under the add-one unigram model (`base_score`) and the interpolated model (`score`).
    Duplicate rows are counted and scored once per occurrence, and ids may be null. With no training rows, both scores
    are 0.
    """
    if order < 1 or fan_in < 2 or block_bytes < _BYTES_PER_TOKEN:
        raise ValueError(
            f"order must be at least 1, fan_in at least 2, and block_bytes at least {_BYTES_PER_TOKEN}."
        )
    spark = docs.sparkSession
    tune = pmod(xxhash64("doc_id"), lit(16)) == 0 if tune is None else tune
    role = when(train, when(tune, TUNING).otherwise(RETAINED)).otherwise(UNCOUNTED)
    output_path = new_scratch_path(spark, "text-scores")
    with temporary_snapshots(spark):
        blocks = build_token_blocks(
            docs.select("doc_id", "text", role.alias("role")), block_bytes
        )
        stored_blocks = snapshot(
            blocks, "token-blocks", reader=clone_session(spark, _LARGE_ROW_CONF)
        )
        corpus = _CountedCorpus(
            stored_blocks, order, fan_in, block_bytes // _BYTES_PER_TOKEN
        )
        held_out = snapshot(corpus.held_out_counts(), "held-out", reader=spark)
        scores = corpus.scores(fit_weights(held_out, order, 1 / (corpus.n_words + 1)))
        return spark.read.schema(save(scores, output_path).schema).parquet(output_path)
