"""Train a quality classifier on trusted documents and unlabelled text, without negative examples.

Training minimises the non-negative positive-unlabelled (PU) risk (Kiryo et al., NeurIPS 2017) and
alternates with best-bin estimation of the class prior, the fraction of good documents in the crawl
(Garg et al., NeurIPS 2021). Features are surface statistics, so one model works across languages.
"""

import logging
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from pixelmill.llm.corpus import sample_labels
from pixelmill.llm.words import Words, from_binary, map_texts, shingles
from pixelmill.operators.featurizers import StoredVectors, list_array, map_vectors
from pixelmill.operators.partials import Key, reduce_partials
from pixelmill.runtime import materialize

logger = logging.getLogger(__name__)

CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "pauses": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": "\n",
}
WORD_FEATURES = (
    "short_words",
    "long_words",
    "doubled_words",
    "top_word",
    "repeated_phrases",
)
FEATURES = (*CHARACTER_CLASSES, *WORD_FEATURES)
_TEXT_FEATURIZER = StoredVectors(1 + len(FEATURES))
_CELL_FEATURIZER = StoredVectors(len(FEATURES), "cell")

# Unlabelled data: a design matrix and its counts, or a `_histogram` and its count column name.
Cells = np.ndarray | DataFrame
Counts = np.ndarray | str

# Ratios are noisy for short texts, so deviations shrink by n / (n + SMOOTHING_WORDS) for n words.
SMOOTHING_WORDS = 40
# Ratios within this many deviations of the trusted median are treated as inliers.
INLIER_RANGE = 2
MIN_SPREAD = 0.01
GRID_STEP = 0.25
INITIAL_PRIOR = 0.5
TRAINING_ROUNDS = 3
STEPS = 300
LEARNING_RATE = 0.05
# Divided by the number of trusted texts, since small samples overfit easily.
WEIGHT_DECAY = 0.05


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text: its word count followed by the ratios named in `FEATURES`."""
    words = Words.of(texts)
    n_words = np.diff(words.offsets)
    word_ratios = _word_counts(words) / np.maximum(n_words, 1)[:, None]
    return np.column_stack([n_words, _character_ratios(texts), word_ratios])


def _character_ratios(texts: pa.Array) -> np.ndarray:
    class_lookup = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES.values(), 1):
        class_lookup[list(characters.encode())] = class_id
    data, offsets = from_binary(texts, np.uint8)
    classes = class_lookup.take(data)
    counts = [
        np.diff(np.searchsorted(np.flatnonzero(classes == class_id), offsets))
        for class_id in range(1, len(CHARACTER_CLASSES) + 1)
    ]
    return (
        np.column_stack(counts)
        / np.maximum(pc.utf8_length(texts).to_numpy(), 1)[:, None]
    )


def _word_counts(words: Words) -> np.ndarray:
    n_texts = len(words.offsets) - 1
    text_idx = words.text_numbers()
    length = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    word_keys = (text_idx << 32) | words.codes
    unique_keys, key_counts = np.unique(word_keys, return_counts=True)
    max_word_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_word_repeats, unique_keys >> 32, key_counts - 1)
    shingle_text_idx, hashes = shingles(words, 3)
    shingle_keys = np.sort(
        (shingle_text_idx << 40) | (hashes >> np.uint64(24)).astype(np.int64)
    )

    def count_per_text(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=n_texts)

    counts = {
        "short_words": count_per_text(text_idx[length <= 3]),
        "long_words": count_per_text(text_idx[length > 20]),
        "doubled_words": count_per_text(text_idx[1:][np.diff(word_keys) == 0]),
        "top_word": max_word_repeats,
        "repeated_phrases": count_per_text(
            shingle_keys[1:][np.diff(shingle_keys) == 0] >> 40
        ),
    }
    return np.column_stack([counts[name] for name in WORD_FEATURES])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class Norms:
    """The median and spread of each ratio feature across trusted texts."""

    center: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(cls, trusted_features: np.ndarray) -> "Norms":
        """Compute the median and spread from rows of `text_features`."""
        low, center, high = np.percentile(trusted_features[:, 1:], [16, 50, 84], axis=0)
        return cls(center, np.maximum((high - low) / 2, MIN_SPREAD))

    def deviations(self, features: np.ndarray) -> np.ndarray:
        """Return each ratio's log-scaled distance above (+) or below (-) the inlier range."""
        n_words, ratios = features[:, :1], features[:, 1:]
        scaled = (
            (ratios - self.center) / self.spread * n_words / (n_words + SMOOTHING_WORDS)
        )
        return np.sign(scaled) * np.log1p(np.maximum(np.abs(scaled) - INLIER_RANGE, 0))


def _design_matrix(deviations: np.ndarray) -> np.ndarray:
    """Stack an intercept column with the positive and negative parts of the deviations."""
    rectified = np.maximum(np.hstack([deviations, -deviations]), 0)
    return np.column_stack([np.ones(len(rectified)), rectified])


@dataclass(frozen=True)
class QualityModel:
    """A linear model on a text's deviations from trusted text, and the estimated class prior."""

    norms: Norms
    weights: np.ndarray
    prior: float

    @classmethod
    def neutral(cls) -> "QualityModel":
        """Return an untrained model that scores every text containing words as 0.5."""
        width = len(FEATURES)
        return cls(
            Norms(np.zeros(width), np.ones(width)),
            np.zeros(2 * width + 1),
            INITIAL_PRIOR,
        )

    def score(self, features: np.ndarray) -> pa.Array:
        """Return the probability that each `text_features` row is good, or 0 if it has no words."""
        scores = _sigmoid(
            (_design_matrix(self.norms.deviations(features)) * self.weights).sum(axis=1)
        )
        return pa.array(np.where(features[:, 0] > 0, scores, 0.0))


def _cell_center_inputs(levels: np.ndarray) -> np.ndarray:
    """Return the model inputs at the midpoint of each grid cell."""
    return _design_matrix((levels - np.sign(levels) / 2) * GRID_STEP)


def _sum_cells(
    cells: Cells,
    counts: Counts,
    sum_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    width: int,
) -> np.ndarray:
    """Sum the `width` outputs of `sum_fn` over all cells, on the executors for a DataFrame."""
    if isinstance(cells, np.ndarray):
        return sum_fn(cells, counts)

    def sum_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[Key, np.ndarray]]:
        total = np.zeros((1, width))
        for batch in batches:
            total += sum_fn(
                _cell_center_inputs(_CELL_FEATURIZER(batch[_CELL_FEATURIZER.column])),
                batch[counts].to_numpy(),
            )
        yield (0, 0), total

    return reduce_partials(cells, sum_partition, 8 * width)[0, 0][0]


def _risk_sums(
    weights: np.ndarray, cells: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the text count, the sum of scores and the gradient of that sum as one array."""
    scores = _sigmoid(cells @ weights)
    return np.append(
        [counts.sum(), counts @ scores], (counts * scores * (1 - scores)) @ cells
    )


def minimise_risk(
    positives: np.ndarray,
    cells: Cells,
    counts: Counts,
    prior: float,
    weights: np.ndarray,
) -> np.ndarray:
    """Optimise linear weights with Adam on the non-negative PU risk under the sigmoid loss.

    Each row of `cells` represents `counts` unlabelled texts. The negative-class risk is estimated
    as the unlabelled risk minus the prior-weighted contribution of the positives. An estimate
    below zero indicates overfitting, so that step performs gradient ascent on it instead.
    """
    decay = WEIGHT_DECAY / len(positives)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        sums = _sum_cells(cells, counts, partial(_risk_sums, weights), 2 + len(weights))
        unlabelled_risk = sums[1] / sums[0]
        unlabelled_grad = sums[2:] / sums[0]
        positive_scores = _sigmoid(positives @ weights)
        positive_grad = (
            (positive_scores * (1 - positive_scores)) @ positives / len(positives)
        )
        negative_grad = unlabelled_grad - prior * positive_grad
        if unlabelled_risk < prior * positive_scores.mean():
            gradient = -negative_grad
        else:
            gradient = negative_grad - prior * positive_grad + decay * weights
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        weights = weights - LEARNING_RATE * first_moment / (1 - 0.9**step) / scale
    return weights


def estimate_prior(
    positives: np.ndarray, cells: Cells, counts: Counts, weights: np.ndarray
) -> float:
    """Estimate the fraction of positives among the unlabelled texts by best-bin estimation.

    At a score cutoff that only positives pass, the prior is the unlabelled pass rate divided by
    the positive pass rate. The cutoff with the lowest upper confidence bound on that ratio is used.
    """
    positive_logits = positives @ weights
    cutoffs = np.unique(positive_logits)
    n_bins = len(cutoffs) + 1

    def count_per_bin(inputs: np.ndarray, n_texts: np.ndarray) -> np.ndarray:
        return np.bincount(
            np.searchsorted(cutoffs, inputs @ weights, "right"), n_texts, n_bins
        )

    positive_rate = 1 - np.searchsorted(np.sort(positive_logits), cutoffs) / len(
        positive_logits
    )
    cum_counts = np.cumsum(_sum_cells(cells, counts, count_per_bin, n_bins))
    unlabelled_rate = 1 - cum_counts[:-1] / cum_counts[-1]
    margin = sum(
        np.sqrt(np.log(40) / (2 * n)) for n in (len(positive_logits), cum_counts[-1])
    )
    best_bin = np.argmin((unlabelled_rate + margin) / positive_rate)
    return float(
        np.clip(unlabelled_rate[best_bin] / positive_rate[best_bin], 0.01, 0.99)
    )


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return doc_id and `text_features` for every row, checkpointed to avoid recomputation."""
    features = map_texts(
        lambda texts: list_array(text_features(texts)), "array<double>"
    )
    return materialize(docs.select("doc_id", features.alias(_TEXT_FEATURIZER.column)))


def fit_quality(
    features_df: DataFrame,
    trusted: DataFrame,
    max_examples: int = 20_000,
    max_cells: int = 30_000,
) -> QualityModel:
    """Fit a model on `extract_text_features` output, using the doc_ids in `trusted` as positives.

    The positives are a hash sample of at most `max_examples` distinct trusted ids. Every text with
    words counts as unlabelled in both the risk and the prior; see `_histogram`. Returns
    `QualityModel.neutral()` if no trusted text has words.

    A histogram of up to `max_cells` cells is collected to the driver. A larger one gives the same
    model but is aggregated in Spark, at the cost of one job per training step.
    """
    features_df = features_df.filter(col(_TEXT_FEATURIZER.column)[0] > 0)
    ids = sample_labels(trusted.select("doc_id", lit(1).alias("label")), max_examples)
    examples = features_df.join(broadcast(ids), "doc_id").groupBy("doc_id")
    table = examples.agg(F.min(_TEXT_FEATURIZER.column)).toArrow().sort_by("doc_id")
    if not len(table):
        return QualityModel.neutral()
    features = _TEXT_FEATURIZER(table[1].combine_chunks())
    norms = Norms.of(features)
    positives = _design_matrix(norms.deviations(features))
    grid = _histogram(features_df, norms)
    cells, counts = (
        _collect_histogram(grid) if grid.count() <= max_cells else (grid, "count")
    )

    weights = minimise_risk(
        positives, cells, counts, INITIAL_PRIOR, np.zeros(positives.shape[1])
    )
    for _ in range(TRAINING_ROUNDS):
        prior = estimate_prior(positives, cells, counts, weights)
        weights = minimise_risk(positives, cells, counts, prior, weights)
    logger.info("An estimated %.1f%% of the documents are good", 100 * prior)
    return QualityModel(norms, weights, prior)


def _histogram(features_df: DataFrame, norms: Norms) -> DataFrame:
    """Bin feature deviations on a `GRID_STEP` grid and count the texts in each non-empty cell."""

    def quantize(features: np.ndarray, _: pa.RecordBatch) -> pa.Array:
        steps = norms.deviations(features) / GRID_STEP
        return list_array((np.sign(steps) * np.ceil(np.abs(steps))).astype(np.int8))

    cell = map_vectors(_TEXT_FEATURIZER, quantize, "array<tinyint>").alias(
        _CELL_FEATURIZER.column
    )
    return materialize(
        features_df.select(cell).groupBy(_CELL_FEATURIZER.column).count()
    )


def _collect_histogram(grid: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect a `_histogram` as model inputs and counts, in deterministic order."""
    table = grid.toArrow()
    levels = _CELL_FEATURIZER(table[_CELL_FEATURIZER.column].combine_chunks())
    order = np.lexsort(levels.T)
    return _cell_center_inputs(levels[order]), table["count"].to_numpy()[order]


def score_quality(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return doc_id and a quality `score` for each row of `extract_text_features`.

    Scores range from 0 to 1 (higher is better) and depend only on the full text. Texts with no
    words, including null and empty ones, score 0. Rows with null or duplicate ids are also scored.
    """
    score = map_vectors(
        _TEXT_FEATURIZER, lambda features, _: model.score(features), "double"
    )
    return features_df.select("doc_id", score.alias("score"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.3
) -> DataFrame:
    """Return the rows that score at least `min_score`, preserving all columns.

    Features are recomputed, which is cheaper than shuffling the texts to join them to their scores.
    """
    score = map_texts(lambda texts: model.score(text_features(texts)), "double")
    return docs.filter(score >= min_score)
