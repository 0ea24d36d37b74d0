"""Test near-duplicate classes against all-pairs weighted Jaccard similarity."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from pixelmill.llm import near_duplicates
from pixelmill.llm.jobs import duplicate_classes
from pixelmill.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from pixelmill.llm.weighted_minhash import weighted_minhash_signatures
from pixelmill.llm.words import mix64
from tests.llm import made_up
from tests.llm.made_up import create_documents_df, replace_words, prose


def brute_force_classes(rows: list[tuple[int, str]]) -> dict[int, int]:
    """Map each document ID to the smallest ID in its connected component of similar texts."""
    counts, texts_by_shingle = {}, defaultdict(list)
    for text in {text for _, text in rows}:
        words = made_up.tokenize_text(text)
        starts = range(max(len(words) - 4, bool(words)))
        counts[text] = Counter(tuple(words[start : start + 5]) for start in starts)
        for shingle in counts[text]:
            texts_by_shingle[shingle].append(text)

    def sum_weights(shingles: Counter) -> float:
        idfs = (
            1 - math.log(len(texts_by_shingle[shingle]), 1 + len(counts))
            for shingle in shingles
        )
        return sum(n * (1 + 1.25 * idf) for n, idf in zip(shingles.values(), idfs))

    weights = {text: sum_weights(shingles) for text, shingles in counts.items()}
    components = {text: {text} for text in counts}
    for left, right in {
        pair for texts in texts_by_shingle.values() for pair in combinations(texts, 2)
    }:
        if components[left] is not components[right]:
            smaller, larger = sorted((counts[left], counts[right]), key=len)
            overlap = sum_weights(smaller & larger)
            if overlap >= 0.8 * (weights[left] + weights[right] - overlap):
                components |= dict.fromkeys(
                    merged := components[left] | components[right], merged
                )
    min_id_by_text = dict(
        sorted(((text, doc_id) for doc_id, text in rows), reverse=True)
    )
    return {
        doc_id: min(map(min_id_by_text.get, components[text])) for doc_id, text in rows
    }


def collect_classes(result) -> dict[int, int]:
    return dict(result.select("doc_id", "class_id").collect())


@pytest.mark.parametrize("noise", [0.1, 0.5, 2.0])
def test_minhash_collision_rate_approximates_weighted_jaccard_similarity(noise):
    rng = np.random.default_rng(0)
    left = rng.gamma(2, 5, 200)
    right = left * np.exp(noise * rng.normal(size=200))
    features = np.tile(mix64(np.arange(1, 201, dtype=np.uint64)), 2)
    signatures = weighted_minhash_signatures(
        features, np.append(left, right), np.array([0, 200]), 4000, seed=0
    )
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity, abs=0.025
    )


def test_sample_corpus_classes_match_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in made_up.read_table_rows(sample_dir, "documents")
    ]
    assert collect_classes(duplicate_classes(spark, sample_dir)) == brute_force_classes(
        rows
    )


def test_large_buckets_preserve_connected_components(spark):
    rng, template = random.Random(1), prose(200, 1)
    texts = [prose(40, seed) for seed in range(2, 300)]
    # These clusters share a template but are only similar internally, so no bucket leader links them.
    for cluster_id in range(40):
        variant = replace_words(
            template, rng.sample(range(200), rng.choice([1, 3, 4])), cluster_id
        )
        texts += [
            variant,
            variant + " more",
            replace_words(variant, [rng.randrange(200)], 100 + cluster_id),
        ]
    rows = list(enumerate(texts))
    settings = NearDuplicateSettings(block_bytes=5000, chunk_bytes=40_000)
    expected = brute_force_classes(rows)
    assert 10 < len({expected[doc_id] for doc_id, _ in rows[298:]}) < 80
    assert (
        collect_classes(
            near_duplicate_classes(create_documents_df(spark, rows), settings)
        )
        == expected
    )


def test_skewed_class_is_verified_in_small_groups(spark, monkeypatch):
    group_sizes = []
    original_verify = near_duplicates._verify

    def count_and_verify(assignments, *args):
        groups = assignments.groupBy("leader", "first_chunk", "second_chunk").count()
        group_sizes.extend(row["count"] for row in groups.collect())
        return original_verify(assignments, *args)

    monkeypatch.setattr(near_duplicates, "_verify", count_and_verify)
    template = prose(120, 1)
    texts = [f"{template} copy{i}" if i % 3 == 0 else prose(10, i) for i in range(3000)]
    settings = NearDuplicateSettings(chunk_bytes=30_000)
    classes = collect_classes(
        near_duplicate_classes(create_documents_df(spark, enumerate(texts)), settings)
    )
    assert classes == {i: i if i % 3 else 0 for i in range(3000)}
    # Each text is assigned to only a few leaders. Pairing all chunks would replicate it 64 times.
    assert max(group_sizes) < 100 and sum(group_sizes) < 8 * 1000


@pytest.mark.parametrize("n_others", [0, 2000])
def test_many_single_word_variants_form_one_class(spark, n_others):
    # Any two variants share 91 of their 101 shingles, which are the most frequent in the corpus.
    variants = [(i, replace_words(prose(100, 1), [50], i)) for i in range(1000)]
    others = [(i, prose(10, i)) for i in range(1000, 1000 + n_others)]
    classes = collect_classes(
        near_duplicate_classes(create_documents_df(spark, variants + others))
    )
    assert classes == {i: 0 for i, _ in variants} | {i: i for i, _ in others}


def test_rare_and_repeated_shingles_have_higher_weight(spark):
    footer = prose(120, 1)
    body = prose(60, 2)
    repeated_suffix = " la" * 100
    pages = [(i, f"{prose(10, 10 + i)} {footer}") for i in range(30)]
    rows = [
        *pages,
        (40, body + " la" * 5),
        (41, body + repeated_suffix),
        (42, (body + repeated_suffix).upper()),
    ]
    classes = collect_classes(near_duplicate_classes(create_documents_df(spark, rows)))
    assert classes == {**{doc_id: doc_id for doc_id, _ in rows}, 42: 41}


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = dict(made_up.make_edge_case_rows())[903]
    extra = [
        (1, "Two words"),
        (2, "two, WORDS!"),
        (3, "two"),
        (4, replace_words(long_text, [-1], 0)),
    ]
    extra += [(None, "Two words"), (5, prose(50, 906))]
    docs = made_up.with_clashing_columns(
        create_documents_df(spark, made_up.make_edge_case_rows() + extra)
    )
    duplicates = (
        near_duplicate_classes(docs)
        .filter("is_duplicate")
        .drop("is_duplicate")
        .collect()
    )
    assert set(duplicates) == {
        (2, 1, 3),
        (None, 1, 3),
        (901, 900, 2),
        (903, 4, 2),
        (905, 5, 2),
    }
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    ids = Counter(
        row.doc_id
        for row in deduplicated.filter("root = 'theirs'").select("doc_id").collect()
    )
    assert ids == Counter([-908, 1, 3, 4, 5, 900, 902, 905, 907, None])


def test_handles_identical_rows_exceeding_block_size(spark):
    rows = [(1, prose(100, 0))] * 300 + [
        (2, prose(100, 0) + " more"),
        (3, prose(100, 1)),
    ]
    settings = NearDuplicateSettings(block_bytes=50_000)
    classes = near_duplicate_classes(create_documents_df(spark, rows), settings)
    expected = {(1, 1, 301, False): 300, (2, 1, 301, True): 1, (3, 3, 1, False): 1}
    assert Counter(classes.collect()) == expected


def test_handles_empty_table(spark):
    assert near_duplicate_classes(create_documents_df(spark, [])).collect() == []
