"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword, and each bit is predicted by a logistic classifier over hashed character n-grams.
The codeword with the lowest loss is selected, with each bit weighted by its accuracy on that language (loss-weighted
decoding; Escalera, Pujol and Radeva, 2010). A prediction is ambiguous if the runner-up has almost the same loss.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    create_map,
    explode,
    length,
    lit,
    regexp_extract_all,
    xxhash64,
)

from hazegrid.llm.batches import (
    GOLDEN_RATIO,
    fold,
    folding_table,
    configure_arrow_batch_size,
    map_code_points,
    concat_with_padding,
    releasing,
    collapsed_space_indices,
    text_batch_slices,
)
from hazegrid.llm.columns import sanitized_text
from hazegrid.operators.ordering import get_top_k_per_group
from hazegrid.session import register_pickle_by_value

UNDETERMINED = "und"
_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 18
_PASSAGE_CHARS = 120
_HADAMARD_LANGUAGES, _BITS_PER_DOUBLING = 64, 8
# Use few epochs and a low learning rate because labels are noisy: some passages are quotes in another language.
_EPOCHS = 2
_BATCH_PASSAGES = 64
_LEARNING_RATE = 0.1
_BATCH_BYTES = 1 << 17
_SLICE_CHARS = 1 << 15
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "ambiguous": pa.bool_()}
)


def _parity_masks(width: int) -> np.ndarray:
    """Return one parity bitmask per column of a linear code for `width`-bit integers.

    Using every mask gives a Hadamard code. If that would be too long, greedily select the masks that best separate the
    pairs of codewords that are still close in Hamming distance.
    """
    masks = np.arange(1, 1 << width)
    if len(masks) < _HADAMARD_LANGUAGES:
        return masks
    separates = (
        np.bitwise_count(masks[:, None] & masks) & 1
    )  # indexed by (mask, XOR of two integers)
    selected: list[int] = []
    for _ in range(_BITS_PER_DOUBLING * width):
        gains = separates @ 0.5 ** separates[selected].sum(axis=0)
        gains[selected] = 0
        selected.append(gains.argmax())
    return masks[selected]


def build_codewords(n_languages: int) -> np.ndarray:
    """Build the code matrix, with one row of -1 and 1 values per language.

    Uses an exhaustive code for up to five languages and a Hadamard code for up to 64. Beyond that, the code length, and
    therefore the model size and time per character, grows logarithmically with the number of languages.
    """
    language_ids = np.arange(n_languages)[:, None]
    if n_languages <= 5:
        bits = np.arange(1, 1 << max(n_languages - 1, 0)) >> language_ids
    else:
        bits = np.bitwise_count(
            _parity_masks((n_languages - 1).bit_length()) & language_ids
        )
    return np.where(bits & 1, 1, -1).astype(np.float32)


def _hash_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Hash the n-grams of every length (rows) at every position (columns) where the longest n-gram fits."""
    n_positions = len(code_points) - _MAX_NGRAM_LENGTH + 1
    features = np.empty((_MAX_NGRAM_LENGTH, n_positions), np.uint64)
    hashes = np.ones(n_positions, np.uint64)
    for offset, row in enumerate(features):
        hashes += code_points[offset : offset + n_positions]
        hashes *= GOLDEN_RATIO
        np.right_shift(hashes, 64 - _FEATURE_BITS, out=row)
    return features.view(np.int64)


def _pooling_factors(lengths: np.ndarray) -> np.ndarray:
    """Return the length normalisation factor for each text's summed feature weights.

    Margins grow with text length up to the size of a training passage and are averaged beyond that, so a long
    bilingual text stays between the codewords of its two languages.
    """
    return (np.sqrt(np.minimum(lengths, _PASSAGE_CHARS)) / lengths).astype(np.float32)[
        :, None
    ]


def _sum_feature_weights(
    weights: np.ndarray, features: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Sum each bit classifier's feature weights over the segments beginning at `starts`."""
    position_sums = weights.take(features[0], axis=0)
    for row in features[1:]:
        position_sums += weights.take(row, axis=0)
    return np.add.reduceat(position_sums, starts)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    code: np.ndarray  # shape (n_languages, n_bits)
    weights: np.ndarray  # shape (n_features, n_bits)
    reliability: np.ndarray  # shape (n_languages, n_bits); each row has mean 1

    def margins(self, texts: list[str], char_table: np.ndarray) -> np.ndarray:
        """Compute each bit classifier's margin for each text, working in slices to bound memory use on long texts."""
        overlap = _MAX_NGRAM_LENGTH - 1
        joined, starts = concat_with_padding(texts, overlap)
        weight_sums = np.zeros((len(texts), self.weights.shape[1]))
        lengths = np.zeros(len(texts), np.int64)
        code_points = np.empty(0, np.uint32)
        positions = np.empty(0, np.int64)
        for start in range(0, len(joined), _SLICE_CHARS):
            chunk = map_code_points(joined[start : start + _SLICE_CHARS], char_table)
            code_points = np.append(code_points[-overlap:], chunk)
            positions = np.append(positions[-overlap:], start + np.arange(len(chunk)))
            keep_indices = collapsed_space_indices(code_points)
            code_points = code_points[keep_indices]
            positions = positions[keep_indices]
            offsets = np.searchsorted(positions[:-overlap], starts)
            text_indices = np.flatnonzero(np.diff(offsets))
            weight_sums[text_indices] += _sum_feature_weights(
                self.weights, _hash_ngrams(code_points), offsets[text_indices]
            )
            lengths += np.diff(offsets)
        return weight_sums * _pooling_factors(lengths)

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's nearest codeword index, its softmax probability, and the loss gap to the runner-up."""
        margins = margins.astype(np.float64)
        losses = np.column_stack(
            [
                (np.logaddexp(0, -margins * codeword) * bit_weights).sum(axis=1)
                for codeword, bit_weights in zip(self.code, self.reliability)
            ]
        )
        loss_gaps = np.sort(losses - losses.min(axis=1, keepdims=True), axis=1)
        return (
            losses.argmin(axis=1),
            1 / np.exp(-loss_gaps).sum(axis=1),
            loss_gaps[:, 1:].min(axis=1, initial=np.inf),
        )


def _sample_training_passages(
    labelled: DataFrame, passages_per_language: int, max_languages: int
) -> pa.Table:
    """Split all texts into passages and sample up to `passages_per_language` distinct ones per language by hash."""
    texts = labelled.select(
        col("lang").cast("string"), sanitized_text().alias("text")
    ).filter("lang IS NOT NULL")
    n_passages = F.sum(ceil(length("text") / _PASSAGE_CHARS))
    passage_counts = dict(texts.groupBy("lang").agg(n_passages).take(max_languages + 1))
    if len(passage_counts) > max_languages:
        raise ValueError(
            f"The labels name more than max_languages = {max_languages} languages."
        )
    # Oversample by 4x to allow for passages removed by deduplication.
    rates = [
        lit(entry)
        for lang, count in passage_counts.items()
        for entry in (lang, 4 * passages_per_language / max(count, 1))
    ]
    sample_rate = create_map(*rates).cast("map<string, double>")[col("lang")]
    passage = explode(
        regexp_extract_all("text", lit(f"(?s).{{1,{_PASSAGE_CHARS}}}"), 0)
    )
    candidates = (
        texts.select("lang", passage.alias("passage"))
        .withColumn("draw", xxhash64("passage") / 2.0**64 + 0.5)
        .filter((col("draw") < sample_rate) & col("passage").rlike(r"\p{L}"))
        .distinct()
    )
    sample = get_top_k_per_group(
        candidates, ["lang"], ["draw", "passage"], passages_per_language, "rank"
    ).toArrow()
    return sample.sort_by([("rank", "ascending"), ("lang", "ascending")])


def _fit_bit_classifiers(
    passages: list[str], targets: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit all bit classifiers jointly with AdaGrad.

    Returns the weights and a mask of the bits predicted correctly for each passage before it was first trained on
    (progressive validation).
    """
    char_table = folding_table("LM")
    weights = np.zeros((1 << _FEATURE_BITS, targets.shape[1]), np.float32)
    squared_grad_sums = np.full_like(weights, 1e-3)
    is_correct = np.zeros(targets.shape, bool)
    rng = np.random.default_rng(0)
    for epoch in range(_EPOCHS):
        for batch in np.array_split(
            rng.permutation(len(passages)), -(-len(passages) // _BATCH_PASSAGES)
        ):
            code_points, offsets, *_ = fold(
                [passages[index] for index in batch], char_table, _MAX_NGRAM_LENGTH - 1
            )
            features = _hash_ngrams(code_points)
            pooling = _pooling_factors(np.diff(offsets))
            signed_margins = (
                _sum_feature_weights(weights, features, offsets[:-1])
                * pooling
                * targets[batch]
            )
            if epoch == 0:
                is_correct[batch] = signed_margins > 0
            residuals = (
                targets[batch]
                * np.exp(-np.logaddexp(0, signed_margins))
                * pooling
                * sample_weights[batch, None]
            )
            feature_ids, inverse = np.unique(features, return_inverse=True)
            flat_indices = inverse * len(batch) + np.repeat(
                np.arange(len(batch)), np.diff(offsets)
            )
            counts = np.bincount(
                flat_indices.ravel(), minlength=len(feature_ids) * len(batch)
            ).reshape(len(feature_ids), -1)
            neg_gradient = counts.astype(np.float32) @ residuals
            squared_grad_sums[feature_ids] += neg_gradient**2
            weights[feature_ids] += (
                _LEARNING_RATE * neg_gradient / np.sqrt(squared_grad_sums[feature_ids])
            )
    return weights, is_correct


def fit_languages(
    labelled: DataFrame, passages_per_language: int = 4000, max_languages: int = 256
) -> LanguageModel:
    """Train a language classifier on `text` and `lang`, ignoring rows with no label or no letters.

    Training uses a bounded sample of at most `passages_per_language` passages of 120 characters per language. The
    sample is independent of ids and partitioning. Raises ValueError if there are more than `max_languages` labels.
    """
    sample = _sample_training_passages(labelled, passages_per_language, max_languages)
    languages, labels, class_counts = np.unique(
        sample["lang"].to_numpy(), return_inverse=True, return_counts=True
    )
    codewords = build_codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(
            tuple(languages),
            codewords,
            np.zeros((1 << _FEATURE_BITS, 0), np.float32),
            codewords,
        )
    sample_weights = (class_counts.mean() / class_counts).astype(np.float32)[labels]
    weights, is_correct = _fit_bit_classifiers(
        sample["passage"].to_pylist(), codewords[labels], sample_weights
    )
    accuracy = np.array(
        [
            (is_correct[labels == label].sum(axis=0) + 1) / (count + 2)
            for label, count in enumerate(class_counts)
        ]
    )
    return LanguageModel(
        tuple(languages),
        codewords,
        weights,
        accuracy / accuracy.mean(axis=1, keepdims=True),
    )


def predict_language(model: LanguageModel, min_loss_gap: float = 0.5) -> Column:
    """Return a struct column of `lang_pred`, `score` (0 to 1) and `ambiguous`, based only on the full `text`.

    A prediction is ambiguous if the runner-up's loss is within `min_loss_gap` nats of the best. Ties are broken
    alphabetically. Texts with no letters are labelled `und` with score 0 and are not ambiguous. If the model has no
    languages, every text gets that result.
    """
    register_pickle_by_value()
    char_table = folding_table("LM")
    labels = pa.array([*model.languages, UNDETERMINED], pa.string())

    def predict_batch(texts: pa.Array) -> pa.Array:
        label_ids = np.full(len(texts), len(model.languages))
        scores = np.zeros(len(texts))
        loss_gaps = np.full(len(texts), np.inf)
        valid_indices = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
        if model.languages and len(valid_indices):
            margins = model.margins(texts.take(valid_indices).to_pylist(), char_table)
            (
                label_ids[valid_indices],
                scores[valid_indices],
                loss_gaps[valid_indices],
            ) = model.decode(margins)
        return pa.StructArray.from_arrays(
            [labels.take(label_ids), scores, loss_gaps < min_loss_gap],
            fields=list(_PREDICTION_TYPE),
        )

    @arrow_udf("lang_pred string, score double, ambiguous boolean")
    @releasing
    def language_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            predictions = [
                predict_batch(texts[batch_slice])
                for batch_slice in text_batch_slices(texts, _BATCH_BYTES)
            ]
            yield pa.chunked_array(predictions, _PREDICTION_TYPE).combine_chunks()

    return language_udf(sanitized_text())


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_loss_gap: float = 0.5
) -> DataFrame:
    """Return `doc_id` and the `predict_language` fields for every row of `docs`, including duplicates."""
    prediction = predict_language(model, min_loss_gap).alias("language")
    return (
        configure_arrow_batch_size(docs)
        .select("doc_id", prediction)
        .select("doc_id", "language.*")
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_loss_gap: float = 0.5
) -> DataFrame:
    """Filter out rows whose language is `und` or ambiguous. Preserves all columns and does not shuffle.

    If the model has no languages, only texts with no letters are dropped.
    """
    if not model.languages:
        return docs.filter(sanitized_text().rlike(r"\p{L}"))
    prediction = predict_language(model, min_loss_gap)
    return configure_arrow_batch_size(docs).filter(
        (prediction["lang_pred"] != UNDETERMINED) & ~prediction["ambiguous"]
    )
