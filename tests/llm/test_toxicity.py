"""Test lexicon matching against a brute-force search, and fitted lexicons by holdout accuracy.

The insults and their obfuscated variants are synthetic test data.
"""

import shutil
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixelmill.llm.jobs import toxicity_scores
from pixelmill.llm.lexicon import Lexicon, LexiconMatcher
from pixelmill.llm.toxic_terms import SEED_LEXICON
from pixelmill.llm.toxicity import fit_lexicon, score_toxicity
from tests.llm import made_up
from tests.llm.made_up import create_documents_df, prose

MATCHER = LexiconMatcher(SEED_LEXICON)


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You IDIOT!!", ["idiot"]),
        ("you 1d10t", ["idiot"]),
        ("you id!ot$$$", ["idiot"]),
        ("іdіοt", ["idiot"]),
        ("ｉｄｉｏｔ", ["idiot"]),
        ("i​díot", ["idiot"]),
        ("what a 1o5er, $cum and tr@sh", ["loser", "scum", "trash"]),
        ("5cumbags", ["scumbag*"]),
        ("you i d i o t, a m-o-r-o-n and a L.0.S.E.R.", ["idiot", "loser", "moron"]),
        ("stuuupid asssshole, idi0o0ot", ["asshole*", "idiot", "stupid"]),
        ("call 1 0 5 3 7 about the traaash can of the U.S.S.R.", []),
        ("kill   your-self or kill, yourself", ["kill yourself"]),
        ("an oxymoron, a closer look at idiom 10537", []),
        ("put it in the tr4sh can, it is idiot-proof", []),
        ("You are trash. Can you leave the trash can?", ["trash"]),
        ("Du V0llidiot, halt die Klappe", ["halt die klappe", "vollidiot*"]),
        ("pauvre con, espèce de bâtard", ["batard", "pauvre con"]),
        ("¡Eres un 1mbécil y un estúpido!", ["estupido*", "imbecil"]),
        ("café con leche, y sacar la basura", []),
        ("Das ist dumm gelaufen. Un pain bâtard, s'il vous plaît", []),
    ],
)
def test_normalizes_obfuscated_terms_and_skips_exception_phrases(text, terms):
    assert MATCHER.judge(text)["terms"] == terms


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(["a", "b", "c", "ab", "cab"]), max_size=25))
def test_term_rates_match_brute_force_search(words):
    terms = ["a", "a b", "b a b", "c*"]
    exceptions = ["a a", "c a b"]

    def find_spans(phrase: str) -> list[range]:
        size = len(phrase.split())
        windows = (range(start, start + size) for start in range(len(words) - size + 1))
        matches = str.startswith if phrase.endswith("*") else str.__eq__
        return [
            w
            for w in windows
            if matches(" ".join(words[w.start : w.stop]), phrase.rstrip("*"))
        ]

    exception_spans = [
        set(span) for phrase in exceptions for span in find_spans(phrase)
    ]
    match_counts = Counter(
        t
        for t in terms
        for s in find_spans(t)
        if not any(set(s) <= e for e in exception_spans)
    )
    rates = LexiconMatcher(Lexicon(dict.fromkeys(terms, 1.0), exceptions)).rates(
        " ".join(words)
    )
    assert rates == pytest.approx(
        {term: 100 * n / (len(words) + 100) for term, n in match_counts.items()}
    )


def test_elongated_words_do_not_duplicate_matches():
    assert MATCHER.rates("sooo you idiot, idiooot") == MATCHER.rates(
        "so you idiot, idiot"
    )


def test_long_letter_sequences_match_no_terms():
    for text in ("a" * 1_000_000, "a b c d " * 200_000, "a.b-" * 200_000):
        assert MATCHER.rates(text) == {}


def test_single_insult_scores_lower_in_longer_text():
    short_score, long_score = (
        MATCHER.judge(f"{prose(size, 0)} moron")["score"] for size in (10, 2000)
    )
    assert short_score > 0.7 and long_score < 0.05


def test_holdout_accuracy(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = (
        toxicity_scores(spark, data_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.9
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.01


def test_holdout_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    flip_holdout_expr = "if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) toxic"
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").selectExpr(
        "doc_id", flip_holdout_expr
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    original_rows = sorted(toxicity_scores(spark, sample_dir).collect())
    flipped_rows = sorted(toxicity_scores(spark, str(tmp_path)).collect())
    assert original_rows == flipped_rows


def test_learns_new_stems_despite_edge_case_rows(spark):
    rows = [
        (i, prose(60, i) + f" grobx{'abcdefg'[i % 7]}" * 2 * (i % 5 == 0))
        for i in range(300)
    ]
    unlabeled_rows = [
        (1000, "such a gr0bxish grobxer"),
        (1001, prose(20_000, 1) + " idiot" * 400),
    ]
    docs_df = made_up.with_clashing_columns(
        create_documents_df(
            spark, rows + made_up.make_edge_case_rows() + unlabeled_rows
        )
    )
    edge_case_labels = [
        (None, 1),
        (900, 0),
        (905, 0),
        (907, 1),
        (907, 0),
        (0, 1),
        (903, None),
        (901, 7),
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(300)] + edge_case_labels
    labels = spark.createDataFrame(labels, "doc_id bigint, label int")
    lexicon = fit_lexicon(docs_df, labels, max_examples=200)
    assert "grobx*" in lexicon.weights and "grob*" not in lexicon.weights
    scored_df = score_toxicity(docs_df, lexicon)
    scores = (
        scored_df.filter("score = 'theirs'")
        .select("doc_id", "toxicity.score")
        .collect()
    )
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert {doc_id for doc_id, score in scores if score >= 0.3} == {
        *range(0, 300, 5),
        1000,
        1001,
    }


def test_falls_back_to_seed_lexicon_when_a_class_is_missing(spark):
    labels_df = spark.createDataFrame([(1, 1)], "doc_id bigint, label int")
    empty_df = create_documents_df(spark, [])
    assert (
        fit_lexicon(create_documents_df(spark, [(1, "word")]), labels_df)
        is SEED_LEXICON
    )
    assert score_toxicity(empty_df, fit_lexicon(empty_df, labels_df)).collect() == []
