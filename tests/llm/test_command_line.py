"""CLI tests for jobs that require user-supplied URL lists and labeled findings.

All hosts and credentials are synthetic.
"""

import hashlib
from datetime import date, datetime, timezone

from pixelmill.llm.__main__ import main
from tests.llm.made_up import create_documents_df


def run_cli_job(spark, data_dir, job: str):
    main([job, str(data_dir), f"{data_dir}/{job}"])
    return spark.read.parquet(f"{data_dir}/{job}")


def make_token(seed: int) -> str:
    return hashlib.sha1(str(seed).encode()).hexdigest()


def test_blocks_captures_only_while_host_is_blocklisted(spark, tmp_path):
    blocklist_df = spark.createDataFrame(
        [("spam", "shop.example", "block", date(2024, 2, 1), date(2024, 3, 1))],
        "list_name string, pattern string, action string, listed_on date, expires_on date",
    )
    fetch_times = {
        month: datetime(2024, month, 1, tzinfo=timezone.utc) for month in (1, 2, 3)
    }
    captures_df = spark.createDataFrame(
        [
            (month, "https://www.shop.example/offer", ts)
            for month, ts in fetch_times.items()
        ],
        "page_id bigint, url string, fetched_at timestamp",
    )
    blocklist_df.write.parquet(f"{tmp_path}/url_entries.parquet")
    captures_df.write.parquet(f"{tmp_path}/captures.parquet")
    verdicts_df = run_cli_job(spark, tmp_path, "capture_verdicts").select(
        "page_id", "blocked"
    )
    assert dict(verdicts_df.collect()) == {1: False, 2: True, 3: False}


def test_reports_secrets_without_values_and_redacts_documents(spark, tmp_path):
    prefixes = ("commit ", "password=")
    findings_df = spark.createDataFrame(
        [(make_token(i), None, prefixes[i % 2], "", i % 2) for i in range(200)],
        "value string, path string, before string, after string, label int",
    )
    texts = {
        1: f"use password={make_token(-1)} here",
        2: f"see commit {make_token(-2)}",
        3: None,
    }
    findings_df.write.parquet(f"{tmp_path}/findings.parquet")
    create_documents_df(spark, texts.items()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    report = run_cli_job(spark, tmp_path, "secret_report").collect()
    assert {row.doc_id: row.is_secret for row in report} == {1: True, 2: False}
    assert make_token(-1) not in str(report)
    redacted = dict(run_cli_job(spark, tmp_path, "redacted_documents").collect())
    assert redacted == texts | {1: "use password=[SECRET] here"}
