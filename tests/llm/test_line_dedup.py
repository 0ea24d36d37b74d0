"""Test line deduplication against a reference SQL query and on hand-written edge cases."""

import duckdb
import pytest

from pixelmill.llm.jobs import REPEATED_LINE_REPORT_SQL, repeated_line_report
from pixelmill.llm.line_dedup import drop_repeated_lines
from tests.llm import made_up
from tests.llm.made_up import create_documents_df
from tests.support.compare import assert_same_rows
from tests.support.executions import watch

FOOTER = "Subscribe to our newsletter"
EDGE_CASES = [
    (1, f"{FOOTER}\nown line\n\t{FOOTER.upper()} \r\n"),
    (2, f"\n{FOOTER}"),
    (2, f"{FOOTER}\nsame id, other text"),
    (None, f"{FOOTER}\nno id"),
    (3, f"{FOOTER}\n{FOOTER}"),
    *((10 + i, f"{'é' * 19}\n{'\U0001f600' * 20}\n{'éÉé'[i] * 25}") for i in range(3)),
    *((20, "only two documents hold this line") for _ in range(3)),
    (21, "only two documents hold this line"),
    (None, "only two documents hold this line"),
    (0, f"{FOOTER}\nkept\n" * 20_000),
]


@pytest.mark.parametrize(
    "rows",
    [None, EDGE_CASES + made_up.make_edge_case_rows(), []],
    ids=["sample", "odd", "empty"],
)
def test_report_matches_reference_sql(spark, sample_dir, tmp_path, rows):
    parquet_path = f"{sample_dir}/documents.parquet"
    if rows is not None:
        create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
        sample_dir = str(tmp_path)
        parquet_path = f"{tmp_path}/documents.parquet/*.parquet"
    with duckdb.connect() as conn:
        conn.read_parquet(parquet_path).create_view("documents")
        expected = conn.sql(REPEATED_LINE_REPORT_SQL).to_arrow_table().to_pylist()
    assert_same_rows(repeated_line_report(spark, sample_dir), expected)


def test_rewrites_text_and_preserves_other_columns(spark):
    docs = made_up.with_clashing_columns(create_documents_df(spark, EDGE_CASES[:5]))
    cleaned = drop_repeated_lines(docs, keep_last=False)
    assert cleaned.columns == [*docs.columns, "n_dropped"]
    assert set(
        cleaned.select("doc_id", "text", "n_lines", "n_dropped", "row").collect()
    ) == {
        (1, "own line\n", 4, 2, "theirs"),
        (2, "", 2, 1, "theirs"),
        (2, "same id, other text", 2, 1, "theirs"),
        (None, "no id", 2, 1, "theirs"),
        (3, "", 2, 2, "theirs"),
    }


def test_deduplicates_line_in_every_document_without_skew_or_python_udfs(
    spark, session_settings
):
    session_settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    docs = spark.range(20_000).selectExpr(
        "id doc_id", f"concat(id, '\\n{FOOTER}') text"
    )
    with watch(spark) as executions:
        assert drop_repeated_lines(docs).filter("n_dropped = 1").count() == 19_999
    assert executions.most_rows_in_a_task() < 5000
    assert not executions.steps(r"\w*(Python|Arrow|Pandas)")
