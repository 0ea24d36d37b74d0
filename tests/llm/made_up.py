"""Synthetic test data: prose, low-quality text and edge cases typical of a web crawl."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()
_STOP_WORDS = "the of and to in is it on".split()

# Names that operators use for their internal and output columns.
CONFLICTING_COLUMN_NAMES = """
row salt score label version text_key text_hash copy root line lines gone n_lines leaks license
toxicity features bucket size rank value start visit blocked width code
""".split()


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def prose(count: int, seed: int) -> str:
    """Generate `count` words grouped into nine-word sentences."""
    tokens = words(count, seed)
    return " ".join(
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, count, 9)
    )


def junk(count: int, seed: int) -> str:
    tokens = words(count, seed)
    variants = [
        "!! ".join(tokens).upper(),
        "### ".join(tokens),
        " ".join([tokens[0]] * count),
    ]
    return variants[seed % len(variants)]


def replace_words(text: str, positions: list[int], seed: int) -> str:
    """Replace the words at the given positions with new tokens."""
    tokens = text.split(" ")
    for position in positions:
        tokens[position] = f"new{seed}x{position}"
    return " ".join(tokens)


def tokenize_text(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame of (doc_id, text) pairs with up to three partitions."""
    rows = list(rows)
    ids, texts = ([row[i] for row in rows] for i in (0, 1))
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).coalesce(3)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("theirs")))


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case (doc_id, text) rows.

    Covers null, empty, punctuation-only and very long text, a null ID, and duplicate IDs and rows.
    """
    return [
        (900, None),
        (901, ""),
        (902, " \n?! "),
        (903, prose(60_000, 903)),
        (None, prose(50, 904)),
        (905, prose(50, 905)),
        (905, prose(50, 906)),
        (907, prose(50, 907)),
        (907, prose(50, 907)),
        (-908, "Ünïcödé 文字 \U0001f600 \x00 text"),
    ]


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()
