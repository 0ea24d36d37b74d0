"""Test the license scan against a brute-force reference and on real license notices."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixelmill.llm.jobs import license_report
from pixelmill.llm.license_rules import CORE_RULES, RULES, Rule
from pixelmill.llm.licenses import scan_licenses
from tests.llm import made_up
from tests.llm.made_up import create_documents_df
from tests.support.compare import assert_same_rows

LICENSE_NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0 (the License)": ["apache-2"],
    "// SPDX-License-Identifier: BSD-3-Clause-Clear": ["bsd-3-clause-clear"],
    "GNU Lesser General Public License, version 3": ["lgpl-3"],
    "GNU Affero General Public Licence v3 or the GPLv2": ["agpl-3", "gpl-2"],
    "see the GNU General Public License for details": ["gpl"],
    "Photo: CC BY-NC-SA 4.0. Text: CC BY 4.0": ["cc-by", "cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nc-nd/3.0/": ["cc-by-nc-nd"],
    "This is not licensed under the MIT License. All rights reserved.": [
        "all-rights-reserved"
    ],
    "Licensed under the Frobnitz Public License": ["unknown"],
    "TOUS DROITS RÉSERVÉS": ["all-rights-reserved"],
    "Ich gehe mit dem Hund; submit license plates": [],
}


def tokenize(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def detections(text: str | None, rules=RULES) -> list[tuple]:
    """Return all matches without keyword prefiltering, flagging any a higher-ranked one overlaps."""
    normalized = f" {' '.join(tokenize(text)).lower()} "
    matches = []
    for rule_idx, rule in enumerate(rules):
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized):
            start, length = normalized.count(" ", 0, match.start()), match[0].count(" ")
            matches.append(
                (start, length, rule_idx, (rule.priority, length, -rule_idx))
            )

    def is_suppressed(start: int, length: int, rank: tuple) -> bool:
        return any(
            r > rank and s < start + length and start < s + n for s, n, _, r in matches
        )

    return sorted(
        (s, n, i, rules[i].label, r[0], is_suppressed(s, n, r))
        for s, n, i, r in matches
    )


def build_expected_report_row(doc_id: int | None, text: str | None) -> dict:
    words = tokenize(text)
    base_matches = [
        (start, rule.label)
        for rule in CORE_RULES
        for phrase in [rule.pattern.split()]
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    unsuppressed = [match for match in detections(text) if match[3] and not match[5]]
    base_labels = {label for _, label in base_matches}
    return dict(
        doc_id=doc_id,
        n_words=len(words),
        n_base=len(base_matches),
        first_word=min(base_matches, default=[None])[0],
        last_word=max(base_matches, default=[None])[0],
        base_labels=",".join(sorted(base_labels)),
        labels=",".join(sorted(base_labels | {match[3] for match in unsuppressed})),
        score=max((match[4] / 100 for match in unsuppressed), default=0.0),
    )


@settings(deadline=None, database=None, max_examples=4, derandomize=True)
@given(st.data())
def check_gate(rule: Rule, data):
    matching_text = data.draw(st.from_regex(rule.pattern, fullmatch=True))
    assert set(rule.keywords) <= set(matching_text.split(" ")), rule


def test_keyword_prefilter_has_no_false_negatives():
    assert len(RULES) >= 300
    for rule in RULES:
        check_gate(rule)


def test_real_notices_get_most_specific_label(spark):
    scanned = scan_licenses(
        create_documents_df(spark, enumerate(LICENSE_NOTICES))
    ).collect()
    assert {row.text: row.license.labels for row in scanned} == LICENSE_NOTICES
    assert all(row.license.detections == detections(row.text) for row in scanned)


def test_overlap_resolution_matches_pairwise_comparison(spark):
    patterns = [(50, "the"), (50, "the [^ ]+"), (50, "[^ ]+ the")]
    patterns += [(60, "of"), (40, "the(?: [^ ]+){1,5} of")]
    rules = [
        Rule(p, priority, (re.search("the|of", p)[0],), p) for priority, p in patterns
    ]
    docs = create_documents_df(spark, ((i, made_up.prose(300, i)) for i in range(30)))
    for row in scan_licenses(docs, rules).collect():
        assert row.license.detections == detections(row.text, rules)


@pytest.mark.parametrize("table", ["sample", "odd", "empty"])
def test_report_matches_brute_force(spark, sample_dir, tmp_path, table):
    edge_cases = ["cc by nc cc_by_NC", "écc by nc", "under the mİt license"]
    edge_cases += ["apache license version 2é", "apache\nlicense (version: 2)"]
    sample = made_up.read_table_rows(sample_dir, "documents")
    rows = {
        "sample": [(row["doc_id"], row["text"]) for row in sample],
        "odd": [
            *made_up.make_edge_case_rows(),
            *enumerate([*LICENSE_NOTICES, *edge_cases, "\n".join(LICENSE_NOTICES)]),
        ],
        "empty": [],
    }[table]
    docs = made_up.with_clashing_columns(create_documents_df(spark, rows))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        license_report(spark, str(tmp_path)),
        [build_expected_report_row(*row) for row in rows],
    )


def test_scans_repeated_notices_without_shuffle_or_python_udfs(spark, capsys):
    docs = spark.range(1).selectExpr("repeat('CC BY-NC ', 50000 + id) text")
    summary = scan_licenses(docs).selectExpr(
        "size(license.detections)", "license.labels"
    )
    assert summary.collect() == [(100_000, ["cc-by-nc"])]
    summary.explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)
