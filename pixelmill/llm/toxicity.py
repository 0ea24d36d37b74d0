"""Score toxicity with a weighted lexicon, and fit a lexicon to labelled documents."""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, log, when

from pixelmill.llm.corpus import sample_labels, sanitize_text
from pixelmill.llm.lexicon import (
    BOUNDARY_TOKEN,
    TextNormalizer,
    Lexicon,
    LexiconMatcher,
)
from pixelmill.llm.toxic_terms import SEED_LEXICON
from pixelmill.llm.words import map_texts_with, text_slices
from pixelmill.runtime import materialize, task_slots

STEM_LENGTHS = (4, 5, 6, 7, 8)
MIN_TOXIC_DOCUMENTS = 2
MIN_PRECISION = 0.6
# Log-likelihood gain required per unit of weight, for a term with one unit of evidence.
L1_PENALTY = 0.5
BIAS_PENALTY = 0.1
STEPS = 1500

_COUNT_COLUMNS = ("n_uses", "n_texts", "n_toxic")
_TOXICITY_TYPE = pa.struct({"score": pa.float64(), "terms": pa.list_(pa.string())})
_TERM_RATES_TYPE = pa.list_(pa.struct({"term": pa.string(), "rate": pa.float64()}))


def score_toxicity(docs: DataFrame, lexicon: Lexicon = SEED_LEXICON) -> DataFrame:
    """Add a `toxicity` struct with a document-level `score` from 0 to 1 and the matched `terms`.

    Texts with no matches, including null and empty ones, get the low baseline score set by the
    lexicon's bias. Rows are scored independently, without a shuffle.
    """

    def build_scorer():
        score_text = LexiconMatcher(lexicon).judge
        return lambda texts: pa.array(
            map(score_text, texts.to_pylist()), _TOXICITY_TYPE
        )

    toxicity = map_texts_with(
        build_scorer, "struct<score: double, terms: array<string>>"
    )
    return docs.withColumn("toxicity", toxicity)


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    start: Lexicon = SEED_LEXICON,
    max_examples: int = 30_000,
    max_new_terms: int = 2_000,
) -> Lexicon:
    """Fit a lexicon to `labels` (doc_id, label; 1 is toxic), in whatever languages they cover.

    Trains on the full text of at most `max_examples` documents selected by `sample_labels`. The
    words and stems most predictive of toxicity become candidates, and a sparse logistic regression
    fits their weights together with the terms in `start`. Duplicate doc_ids are resolved to the
    lexicographically greatest text. Returns `start` unchanged unless both classes are present.
    """
    labelled = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sample_labels(labels, max_examples)), "doc_id"
    )
    examples = labelled.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    examples = materialize(
        examples.repartition(task_slots(docs.sparkSession), "doc_id")
    )
    n_examples, n_toxic = examples.agg(count("*"), F.sum("label")).first()
    if not n_toxic or n_toxic == n_examples:
        return start
    evidence = _select_candidate_terms(examples, n_toxic / n_examples, max_new_terms)
    weights = {
        **start.weights,
        **{term: 0.0 for term in evidence if term not in start.weights},
    }
    return _refit_weights(examples, replace(start, weights=weights), evidence)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-slice occurrence, document and toxic document counts for each word and stem.

    Words are deduplicated within each text before counting.
    """
    normalizer = TextNormalizer()
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            texts, labels = (
                batch["text"][chunk].to_pylist(),
                batch["label"][chunk].to_numpy(),
            )
            tokens = pa.array(
                [set(normalizer.words(t)) - {BOUNDARY_TOKEN} for t in texts],
                pa.list_(pa.string()),
            )
            text_idx = tokens.value_parent_indices().to_numpy()
            words = tokens.flatten().dictionary_encode()
            for word_forms in _words_and_stems(words.dictionary):
                terms = word_forms.dictionary_encode()
                term_idx = terms.indices.fill_null(-1).to_numpy()[
                    words.indices.to_numpy()
                ]
                pairs = np.sort(((text_idx << 32) | term_idx)[term_idx >= 0])
                unique_pairs = pairs[np.diff(pairs, prepend=-1) != 0]
                counts = (
                    np.bincount(subset & 0xFFFFFFFF, minlength=len(terms.dictionary))
                    for subset in (
                        pairs,
                        unique_pairs,
                        unique_pairs[labels[unique_pairs >> 32] == 1],
                    )
                )
                yield pa.record_batch(
                    [terms.dictionary, *counts], ["term", *_COUNT_COLUMNS]
                )


def _words_and_stems(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems of each length, with null where a word is too short."""
    yield words
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)


def _select_candidate_terms(
    examples: DataFrame, base_rate: float, max_terms: int
) -> dict[str, float]:
    """Return the top terms by evidence, the log-likelihood ratio of toxic rate vs. `base_rate`."""
    schema = ", ".join(["term string", *(f"{name} bigint" for name in _COUNT_COLUMNS)])
    by_term = examples.mapInArrow(_count_terms, schema).groupBy("term")
    counts = by_term.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    n_toxic = col("n_toxic")
    n_clean = col("n_texts") - col("n_toxic")
    precision = n_toxic / col("n_texts")
    clean_llr = when(
        n_clean > 0, n_clean * log((1 - precision) / (1 - base_rate))
    ).otherwise(0.0)
    evidence = (n_toxic * log(precision / base_rate) + clean_llr).alias("evidence")
    is_predictive = (n_toxic >= MIN_TOXIC_DOCUMENTS) & (
        precision > max(MIN_PRECISION, base_rate)
    )
    candidates = counts.filter(is_predictive).select("term", "n_uses", evidence)
    top_terms = candidates.orderBy(desc("evidence"), "term").limit(max_terms).collect()
    # Drop stems that match no more than a longer term (`lose*` vs. `loser`), as they only risk
    # false positives.
    n_uses = {row.term: row.n_uses for row in top_terms}
    redundant_stems = {
        stem
        for term in n_uses
        for stem in (f"{term[:length]}*" for length in STEM_LENGTHS)
        if stem != term and n_uses.get(stem) == n_uses[term]
    }
    return {
        row.term: row.evidence for row in top_terms if row.term not in redundant_stems
    }


def _refit_weights(
    examples: DataFrame, lexicon: Lexicon, evidence: dict[str, float]
) -> Lexicon:
    """Refit the weights on the matcher's actual matches and drop zero-weight terms."""

    def build_extractor():
        rates = LexiconMatcher(lexicon).rates
        return lambda texts: pa.array(
            [list(rates(t).items()) for t in texts.to_pylist()], _TERM_RATES_TYPE
        )

    rates = map_texts_with(
        build_extractor, "array<struct<term: string, rate: double>>"
    ).alias("rates")
    table = examples.select("doc_id", "label", rates).toArrow().sort_by("doc_id")
    terms = list(lexicon.weights)
    matches = table["rates"].combine_chunks()
    weights, bias = _sparse_logistic_fit(
        rows=matches.value_parent_indices().to_numpy(),
        columns=pc.index_in(
            matches.flatten().field("term"), pa.array(terms, pa.string())
        ).to_numpy(),
        values=matches.flatten().field("rate").to_numpy(),
        labels=table["label"].to_numpy(),
        start=np.array([*lexicon.weights.values(), lexicon.bias]),
        prices=np.array([L1_PENALTY / max(evidence.get(term, 1), 1) for term in terms]),
    )
    nonzero_weights = {
        term: float(weight) for term, weight in zip(terms, weights) if weight > 0
    }
    return replace(lexicon, weights=nonzero_weights, bias=bias)


def _sparse_logistic_fit(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    start: np.ndarray,
    prices: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by accelerated proximal gradient descent from `start`.

    `prices` holds each weight's L1 penalty for deviating from its initial value, so a weight only
    changes when the data supports it.
    """

    def compute_logits(params: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * params[columns], len(labels)) + params[-1]

    def transpose_dot(per_row: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(columns, values * per_row[rows], len(prices)), per_row.sum()
        )

    step_size = 1 / (
        transpose_dot(compute_logits(np.ones_like(start))) / 4 + BIAS_PENALTY
    )
    shrinkage = step_size * np.append(prices, 0)
    params = lookahead = start
    for iteration in range(STEPS):
        gradient = transpose_dot(
            0.5 + 0.5 * np.tanh(compute_logits(lookahead) / 2) - labels
        )
        gradient[-1] += BIAS_PENALTY * (lookahead[-1] - start[-1])
        delta = lookahead - step_size * gradient - start
        updated = start + np.sign(delta) * np.maximum(np.abs(delta) - shrinkage, 0)
        updated[:-1] = np.maximum(updated[:-1], 0)
        params, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - params
        )
    return params[:-1], float(params[-1])
