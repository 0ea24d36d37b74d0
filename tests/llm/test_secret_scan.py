"""Test the secret scan's held-out accuracy and redaction. All credentials here are fake."""

import random
import string

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor

from pixelmill.llm.secret_features import secret_features
from pixelmill.llm.secret_scan import (
    find_candidates,
    fit_forest,
    redact_secrets,
    scan_secrets,
)
from tests.llm import made_up
from tests.llm.made_up import create_documents_df, prose
from tests.support.executions import watch

FINDINGS_SCHEMA = "value string, path string, before string, after string, label int"


def make_random_string(
    length: int, seed: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def make_findings(seeds: range) -> list[tuple]:
    """Generate labelled secrets and false positives that differ only in value, path or context."""
    rows = []
    for seed in seeds:
        value = make_random_string(20 + seed % 25, seed)
        context = prose(3, seed)
        placeholder = "_".join(
            random.Random(seed).sample("your secret token here value".split(), 4)
        )
        rows += [
            (value, "app/main.py", f"{context} token = ", context, 1),
            (value[::-1], None, f"{context} dbPassword: ", None, 1),
            (placeholder, "app/main.py", f"{context} token = ", context, 0),
            (value, "tests/test_main.py", f"{context} token = ", context, 0),
            (value, "app/main.py", f"{context} checksum ", context, 0),
        ]
    return rows


@pytest.fixture(scope="module")
def fitted(spark):
    """Return the fitted forest and the MLlib model it was converted from."""
    models, fit = [], RandomForestRegressor.fit
    rows = make_findings(range(80)) * 2 + [
        (None, None, None, None, 0),
        ("x", "y", "", "", None),
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            RandomForestRegressor,
            "fit",
            lambda *args: models.append(fit(*args)) or models[0],
        )
        return (
            fit_forest(spark.createDataFrame(rows, FINDINGS_SCHEMA), max_examples=350),
            models[0],
        )


def test_held_out_predictions_are_accurate_and_match_mllib(spark, fitted):
    forest, model = fitted
    features = secret_features()
    scored = forest.score(
        spark.createDataFrame(make_findings(range(100, 160)), FINDINGS_SCHEMA)
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    rows = model.transform(assembler.transform(scored.withColumns(features))).collect()
    assert [row.score for row in rows] == pytest.approx(
        [row.prediction for row in rows]
    )
    assert np.mean([(row.score >= 0.5) == row.label for row in rows]) >= 0.98


def test_finds_every_candidate_kind_at_correct_offset(spark):
    secrets_by_kind = {
        "private_key": (
            "--BEGIN RSA PRIVATE KEY-----\n",
            f"{make_random_string(64, 0)}\nAb9=",
            "\n-----END",
        ),
        "aws_access_key": (
            "(",
            "AKIA" + make_random_string(16, 2, string.ascii_uppercase),
            ")",
        ),
        "github_token": ("", "ghp_" + make_random_string(36, 3), ""),
        "slack_token": ("", "xoxb-" + make_random_string(24, 4), ""),
        "google_api_key": ("", "AIza" + make_random_string(35, 5), ""),
        "stripe_key": ("", "sk_live_" + make_random_string(24, 6), ""),
        "web_token": (
            "",
            f"eyJ{make_random_string(20, 7)}.{make_random_string(30, 8)}.{make_random_string(20, 9)}",
            "",
        ),
        "url_password": ("postgres://admin:", "hunter2!", "@db.test/x"),
        "assignment": ('dbPassword": "', "c0rrect-h0rse", '",'),
        "bearer": ("Authorization: Bearer ", make_random_string(18, 10), ""),
        "long_token": ("\U0001f600 é ", "a1" * 5000, "."),
    }
    text = " ".join(
        f"{prose(12, i)} {''.join(parts)}"
        for i, parts in enumerate(secrets_by_kind.values())
    )
    rows = find_candidates(create_documents_df(spark, [(1, text)])).collect()
    expected = {kind: value for kind, (_, value, _) in secrets_by_kind.items()}
    assert {row.kind: row.value for row in rows} == expected
    for row in rows:
        assert text[: row.start].endswith(row.before)
        assert text[row.start :].startswith(row.value + row.after)


def test_scans_and_redacts_edge_case_rows_without_python_udfs(spark, fitted):
    template = f"é\U0001f600 token = {{0}} {prose(30_000, 1)} checksum {make_random_string(30, 2)} token = {{0}}"
    unredacted = template.format(make_random_string(30, 1))
    redacted = template.format("[SECRET]")
    rows = [
        (1, unredacted),
        (1, unredacted),
        (None, unredacted),
        (2, "token = your_secret_token_here"),
    ]
    docs = made_up.with_clashing_columns(
        create_documents_df(spark, rows + made_up.make_edge_case_rows())
    )
    with watch(spark) as executions:
        findings = scan_secrets(docs, fitted[0])
        assert dict(findings.groupBy("is_secret").count().collect()) == {
            True: 4,
            False: 3,
        }
        cleaned = redact_secrets(docs, findings).filter("value = 'theirs'")
        cleaned = cleaned.select("doc_id", "text").collect()
    assert not executions.steps(r"\w*(Python|Arrow|Pandas)")
    expected = [
        (i, redacted if text == unredacted else text)
        for i, text in rows + made_up.make_edge_case_rows()
    ]
    assert sorted(map(tuple, cleaned), key=str) == sorted(expected, key=str)


def test_flags_every_candidate_when_training_data_is_empty(spark):
    forest = fit_forest(spark.createDataFrame([], FINDINGS_SCHEMA))
    findings = scan_secrets(
        create_documents_df(spark, [(1, "pwd=changeme " * 5000)]), forest
    )
    assert findings.filter("is_secret AND start % 13 = 4").count() == 5000
    assert scan_secrets(create_documents_df(spark, []), forest).collect() == []
