"""Test tokenization and connected components against pure-Python reference results."""

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pixelmill.llm.components import connected_components
from pixelmill.llm.words import Words, shingles
from tests.llm.made_up import tokenize_text


def split(texts: list[str]) -> list[list[str]]:
    words = Words.of(pa.array(["unused", *texts])[1:])
    tokens = words.vocabulary.take(words.codes).to_pylist()
    return [tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])]


@settings(deadline=None, database=None)
@given(st.lists(st.text("aB9 _.\nÉß—“ \x00\U0001f600")))
def test_tokens_are_alphanumeric_sequences(texts):
    assert split(texts) == [tokenize_text(text) for text in texts]


def test_chinese_characters_are_separate_tokens():
    assert split(["abc文字。def"]) == [["abc", "文", "字", "def"]]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from("abc"), max_size=9)))
def test_shingle_hashes_match_iff_tokens_match(token_lists):
    expected = [
        (text_idx, tuple(tokens[start : start + 3]))
        for text_idx, tokens in enumerate(token_lists)
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    text_indices, hashes = shingles(
        Words.of(pa.array(map(" ".join, token_lists), pa.string())), 3
    )
    assert text_indices.tolist() == [text_idx for text_idx, _ in expected]
    expected_shingles = [shingle for _, shingle in expected]
    assert (
        len(set(zip(expected_shingles, hashes)))
        == len(set(expected_shingles))
        == len(set(hashes))
    )


def test_connected_components_with_long_path_star_and_degenerate_edges(spark):
    path_nodes = random.Random(0).sample(range(100, 140), 40)
    star_edges = [(999, leaf) for leaf in range(200, 500)]
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *star_edges,
        (1, 2),
        (2, 1),
        (3, 3),
        (4, None),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "one bigint, other bigint")
    )
    expected = {2: 1, 999: 200} | dict.fromkeys(range(101, 140), 100)
    expected |= dict.fromkeys(range(201, 500), 200)
    assert sorted(components_df.collect()) == sorted(expected.items())
