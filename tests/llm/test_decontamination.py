"""Test block-max WAND and contamination detection against brute-force references."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixelmill.llm.block_max_wand import BlockMaxIndex
from pixelmill.llm.decontamination import (
    LeakSettings,
    build_completion_items,
    drop_contaminated,
    find_leaks,
)
from pixelmill.llm.jobs import contamination_report
from tests.llm import made_up
from tests.llm.made_up import create_documents_df, replace_words, prose

ITEM_SCHEMA = "item_id bigint, question string, answer string"
ITEMS = [(i, prose(30, 100 + i), prose(6, 200 + i)) for i in range(20)]
ITEMS.append((20, prose(500, 120), None))


@settings(deadline=None, database=None, max_examples=40)
@given(st.integers(0, 10**6), st.sampled_from([1, 4, 64]), st.floats(0.2, 6))
def test_wand_matches_exhaustive_scoring(seed, block_size, threshold):
    rng = np.random.default_rng(seed)
    frequency = 1 / np.arange(1, 61) ** 0.7
    impacts = rng.random((90, 60)) * (rng.random((90, 60)) < frequency)
    queries = rng.random((400, 60)) < frequency * rng.random((400, 1)) * 3
    entries, terms = np.nonzero(impacts)
    index = BlockMaxIndex(terms, entries, impacts[entries, terms], block_size)
    query_idx, term = np.nonzero(queries)
    term_idx = index.term_numbers(term)
    known = np.tile(np.flatnonzero(term_idx >= 0), 2)
    query_idx, entry, score = index.search(query_idx[known], term_idx[known], threshold)
    expected_scores = queries @ impacts.T
    assert sorted(zip(query_idx, entry)) == sorted(
        zip(*np.nonzero(expected_scores >= threshold))
    )
    np.testing.assert_allclose(score, expected_scores[query_idx, entry])


def test_sample_corpus_report_matches_substring_search(spark, sample_dir):
    def read_normalized_texts(table_name: str, id_col: str) -> list[tuple]:
        rows = made_up.read_table_rows(sample_dir, table_name)
        return [
            (row[id_col], f" {' '.join(made_up.tokenize_text(row['text']))} ")
            for row in rows
        ]

    items = read_normalized_texts("benchmark", "item_id")
    expected = {
        doc_id: [item_id for item_id, item in items if item in text]
        for doc_id, text in read_normalized_texts("documents", "doc_id")
    }
    rows = contamination_report(spark, sample_dir).collect()
    assert {
        row.doc_id: [leak.item_id for leak in row.leaks] for row in rows
    } == expected
    assert (
        sum(row.contaminated for row in rows) == sum(map(bool, expected.values())) > 0
    )


def test_overlaps_are_verified_regardless_of_position_and_sharding(spark):
    _, question, answer = ITEMS[3]
    rows = [
        (i, f"{prose(i, 1)} {question.upper()}\n{answer} {prose(150, 2)}")
        for i in range(140)
    ]
    rows += [
        (200, f"{prose(40, 1)} {question}"),
        (201, f"{replace_words(question, [15], 0)} {answer}"),
        (202, " ".join(sorted(f"{question} {answer}".split()))),
        (203, f"{prose(40, 1)} {answer}"),
        (204, f"{prose(40_000, 2)} {ITEMS[20][1]} {question} {answer}"),
        (205, " ".join([prose(40, 1), *question.split()[:15], prose(40, 2)])),
        (206, " ".join([prose(40, 1), *question.split()[:12], prose(40, 2)])),
    ]
    docs = create_documents_df(spark, rows)
    items = spark.createDataFrame(ITEMS, ITEM_SCHEMA)
    unsharded, sharded = (
        {
            (
                row.doc_id,
                leak.item_id,
                leak.question_overlap,
                leak.answer_overlap,
            ): leak.score
            for row in find_leaks(docs, items, LeakSettings(shard_words=size)).collect()
            for leak in row.leaks
        }
        for size in (10**6, 500)
    )
    expected = {(i, 3, 1.0, 1.0) for i in (*range(140), 204)}
    expected |= {(200, 3, 1.0, 0.0), (201, 3, 29 / 30, 1.0), (204, 20, 1.0, None)}
    assert set(unsharded) == expected | {(205, 3, 0.5, 0.0)}
    assert sharded == pytest.approx(unsharded)


def find_leaked_pairs(
    spark, texts, items, leak_settings=LeakSettings()
) -> set[tuple[int, int]]:
    """Return (text index, item index) per leak. Texts, questions and answers are word lists."""
    docs = create_documents_df(spark, enumerate(map(" ".join, texts)))
    rows = [(i, *map(" ".join, parts)) for i, parts in enumerate(items)]
    results = find_leaks(
        docs, spark.createDataFrame(rows, ITEM_SCHEMA), leak_settings
    ).collect()
    assert all(0 <= leak.score <= 1 for row in results for leak in row.leaks)
    return {(row.doc_id, leak.item_id) for row in results for leak in row.leaks}


def test_detects_13_gram_overlap_at_every_item_offset(spark):
    item = made_up.words(60, 1)
    filler = [f"other{i}" for i in range(100)]
    texts = [
        filler[:start] + item[start : start + size] + filler[start:]
        for size in (13, 12)
        for start in range(48)
    ]
    assert find_leaked_pairs(spark, texts, [(item[:40], item[40:])]) == {
        (i, 0) for i in range(48)
    }


def test_detects_exact_edited_or_split_short_part_unless_gap_is_too_large(spark):
    long = made_up.words(23, 1)
    short = made_up.words(9, 2)
    filler = [f"other{i}" for i in range(400)]
    excerpts = [short, *(short[:4] + filler[:gap] + short[5:] for gap in (1, 70, 400))]
    texts = [filler[:50] + excerpt + filler[50:] for excerpt in excerpts]
    pairs = find_leaked_pairs(spark, texts, [(long, short), (short, long)])
    assert pairs == {
        (text_idx, item_idx) for text_idx in range(3) for item_idx in range(2)
    }


@pytest.mark.parametrize(
    "rules",
    [LeakSettings(shard_words=500), LeakSettings(ngram=5, min_words=5, run_words=9)],
)
def test_leaks_in_edited_excerpts_match_brute_force(spark, rules):
    def count_overlap(part: list[str], text: str, ngram_size: int) -> int:
        ngram_size = min(ngram_size, len(part))
        starts = range(len(part) - ngram_size + 1)
        match_starts = [
            i for i in starts if f" {' '.join(part[i : i + ngram_size])} " in text
        ]
        return len({i + offset for i in match_starts for offset in range(ngram_size)})

    def is_leak(text: str, question: list[str], answer: list[str]) -> bool:
        overlaps = [
            (count_overlap(part, text, rules.ngram), len(part))
            for part in (question, answer)
        ]
        n_matched = sum(n for n, length in overlaps if n >= rules.min_overlap * length)
        return (
            max(n_matched, count_overlap(question + answer, text, rules.run_words))
            >= rules.min_words
        )

    rng = np.random.default_rng(0)
    filler = [f"other{i}" for i in range(80)]
    items, texts = [], []
    for seed in range(30):
        item = made_up.words(5 + 2 * seed, seed)
        split_idx = rng.integers(len(item) + 1)
        items.append((item[:split_idx], item[split_idx:]))
        for start in rng.integers(len(item) - 4, size=20):
            excerpt = item[start : start + rng.integers(5, 30)]
            excerpt = [word if rng.random() < 0.93 else "changed" for word in excerpt]
            texts.append(filler[: start + 1] + excerpt + filler[start + 1 :])
    expected = {
        (text_idx, item_idx)
        for text_idx, text in enumerate(map(" ".join, texts))
        for item_idx, item in enumerate(items)
        if is_leak(text, *item)
    }
    assert 0 < len(expected) < len(texts)
    assert find_leaked_pairs(spark, texts, items, rules) == expected


def test_handles_edge_case_rows_and_items_with_conflicting_columns(spark):
    leaked = prose(50, 907)
    benchmark = [
        (1, leaked),
        (1, leaked),
        (None, prose(50, 906)),
        (2, None),
        (3, ""),
        (4, "the"),
    ]
    items = build_completion_items(
        spark.createDataFrame(benchmark, "item_id bigint, text string")
    )
    docs = made_up.with_clashing_columns(
        create_documents_df(spark, made_up.make_edge_case_rows())
    )
    leaks = find_leaks(docs, items).selectExpr("doc_id", "explode(leaks.item_id)")
    assert sorted(leaks.collect()) == [(905, None), (907, 1), (907, 1)]
    decontaminated = drop_contaminated(docs, made_up.with_clashing_columns(items))
    assert decontaminated.columns == docs.columns
    assert (
        decontaminated.filter("leaks = 'theirs'").count()
        == len(made_up.make_edge_case_rows()) - 3
    )


def test_handles_empty_tables(spark):
    items = spark.createDataFrame(ITEMS, ITEM_SCHEMA)
    docs = create_documents_df(spark, [(1, "text")])
    assert find_leaks(create_documents_df(spark, []), items).collect() == []
    assert find_leaks(docs, items.limit(0)).collect() == [(1, "text", [])]
