"""Test bucket boundaries against exhaustive search and batches with a tokenization round trip."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixelmill.llm.jobs import batch_plan
from pixelmill.llm.packing import (
    Tokenizer,
    materialize_batches,
    optimal_boundaries,
    plan_batches,
)
from tests.llm import made_up
from tests.llm.made_up import create_documents_df, prose
from tests.support.executions import watch

PAD_TOKEN_ID = 50_256


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 10**9), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    def padded_size(boundaries) -> int:
        return sum(
            n * min(b for b in boundaries if b >= size) for size, n in histogram.items()
        )

    choices = combinations(histogram, min(n_buckets - 1, len(histogram)))
    actual = optimal_boundaries(histogram, n_buckets)
    assert len(actual) <= n_buckets and actual == sorted(set(actual))
    assert padded_size(actual) == min(
        padded_size([*choice, max(histogram)]) for choice in choices
    )


def test_plan_assigns_all_tokens_and_fills_batches(spark, sample_dir, tokenizer):
    plan = batch_plan(spark, sample_dir).collect()
    encode = tokenizer.encoding().encode_ordinary
    n_tokens, batches = Counter(), defaultdict(list)
    boundaries = optimal_boundaries(Counter(row.n_tokens for row in plan), 16)
    for row in plan:
        n_tokens[row.doc_id] += row.n_tokens
        batches[row.batch_id, row.padded_length].append(row.slot)
        assert row.padded_length == min(b for b in boundaries if b >= row.n_tokens)
    docs = made_up.read_table_rows(sample_dir, "documents")
    assert n_tokens == {doc["doc_id"]: len(encode(doc["text"])) for doc in docs}
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, length), slots in batches.items():
        assert (
            sorted(slots) == list(range(len(slots))) and len(slots) * length <= 32_768
        )
        assert len(slots) == 32_768 // length or (batch_id + 1, length) not in batches


def test_edge_case_rows_round_trip_through_batches(spark, tokenizer):
    rows = [(1, "<|endoftext|>"), *((i, prose(9 * i, i)) for i in range(2, 30))]
    rows += made_up.make_edge_case_rows()
    docs = made_up.with_clashing_columns(create_documents_df(spark, rows))
    plan = plan_batches(docs, tokenizer, max_length=128, n_buckets=4, token_budget=512)
    batches = {
        row.batch_id: row
        for row in materialize_batches(plan, docs, tokenizer, PAD_TOKEN_ID).collect()
    }
    pieces_by_doc = defaultdict(dict)
    doc_counts = Counter()
    for row in plan.collect():
        tokens = batches[row.batch_id].tokens[row.slot]
        assert tokens[row.n_tokens :] == [PAD_TOKEN_ID] * (
            row.padded_length - row.n_tokens
        )
        pieces_by_doc[row.doc_id, row.text_hash][row.piece_no] = tokens[: row.n_tokens]
        doc_counts[row.doc_id, row.text_hash] += row.piece_no == 0
    decode = tokenizer.encoding().decode
    decoded = {
        (
            key[0],
            decode([token for idx in sorted(pieces) for token in pieces[idx]]),
        ): doc_counts[key]
        for key, pieces in pieces_by_doc.items()
    }
    assert decoded == Counter((doc_id, text or "") for doc_id, text in rows)


def test_tokenizer_handles_long_texts_and_long_whitespace_runs(spark, tokenizer):
    long_text = prose(60_000, 0).replace(". B", ".\n  B")
    docs = create_documents_df(spark, [(1, long_text), (2, " " * 2_000_000 + "x")])
    text_tokens, whitespace_tokens = (
        row[1] for row in sorted(docs.select("doc_id", tokenizer.tokens()).collect())
    )
    assert text_tokens == tokenizer.encoding().encode_ordinary(long_text)
    assert tokenizer.encoding().decode(whitespace_tokens) == " " * 2_000_000 + "x"


def test_skewed_bucket_is_batched_deterministically_across_tasks(
    spark, tokenizer, session_settings
):
    session_settings({"spark.sql.adaptive.enabled": "false"})
    docs = spark.range(20_000).selectExpr("id doc_id", "'one two three' text")
    plans = []
    for partitions in ("3", "32"):
        session_settings({"spark.sql.shuffle.partitions": partitions})
        with watch(spark) as executions:
            plans.append(
                sorted(plan_batches(docs, tokenizer, 8, token_budget=100).collect())
            )
    assert plans[0] == plans[1]
    assert max(row.batch_id for row in plans[0]) + 1 == math.ceil(20_000 / 33)
    assert executions.most_rows_in_a_task() < 5000


def test_handles_empty_table_and_rejects_budget_below_max_length(spark, tokenizer):
    assert plan_batches(create_documents_df(spark, []), tokenizer).collect() == []
    with pytest.raises(ValueError, match="longest sequence"):
        plan_batches(
            create_documents_df(spark, []), tokenizer, max_length=10, token_budget=9
        )
