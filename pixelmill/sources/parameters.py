"""Storage for filter banks, linear models and cluster centers.

Each is stored as a named matrix, with one table row per matrix row. Matrices are sent to every
task, so size limits are enforced on load.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from pixelmill.functions.random import normal_vector
from pixelmill.layout import PATCH_SIZE, STANDARD_SHAPE
from pixelmill.runtime import create_arrow_table
from pixelmill.sources.tables import SCHEMAS, read_table, table_path

MAX_PARAMETER_ROWS = 10_000
MAX_PARAMETER_BYTES = 256 * 2**20


def collect_matrices(rows: DataFrame) -> dict[str, np.ndarray]:
    """Collect (name, row number, values) rows into one matrix per name, enforcing size limits."""
    rows = rows.toDF("name", "row_no", "values")
    sizes = rows.select(F.size("values")).take(MAX_PARAMETER_ROWS + 1)
    if (
        len(sizes) > MAX_PARAMETER_ROWS
        or 8 * sum(size for (size,) in sizes) > MAX_PARAMETER_BYTES
    ):
        raise ValueError(
            f"parameters are limited to {MAX_PARAMETER_ROWS} rows and {MAX_PARAMETER_BYTES} bytes"
        )
    sorted_pdf = rows.toArrow().to_pandas().sort_values("row_no")
    return {
        name: np.stack(group["values"]) for name, group in sorted_pdf.groupby("name")
    }


@dataclass(frozen=True)
class ParameterTable:
    """A table of named matrices in a data folder."""

    table: str
    name_column: str

    def load_all(
        self, spark: SparkSession, data_dir: str, *names: str
    ) -> dict[str, np.ndarray]:
        """Load the named matrices in the given order, or all matrices if no names are given."""
        rows = read_table(spark, data_dir, self.table)
        if not names:
            return collect_matrices(rows)
        matrices = collect_matrices(rows.filter(col(self.name_column).isin(*names)))
        if missing := set(names) - set(matrices):
            raise KeyError(f"{self.table} holds nothing named {sorted(missing)}")
        return {name: matrices[name] for name in names}

    def load(self, spark: SparkSession, data_dir: str, name: str) -> np.ndarray:
        """Load one matrix by name, ordered by row number."""
        return self.load_all(spark, data_dir, name)[name]

    def to_table(self, name: str, matrix: np.ndarray) -> pa.Table:
        """Convert a named matrix to an Arrow table with this table's schema."""
        schema = SCHEMAS[self.table]
        columns = [name] * len(matrix), range(len(matrix)), list(matrix)
        return create_arrow_table(
            schema, **dict(zip(StructType.fromDDL(schema).names, columns))
        )

    def save(
        self, spark: SparkSession, data_dir: str, name: str, matrix: np.ndarray
    ) -> None:
        """Write one matrix as a new Parquet table at the path that `load` reads."""
        rows = spark.createDataFrame(self.to_table(name, matrix))
        rows.coalesce(1).write.parquet(table_path(data_dir, self.table))


FILTER_BANKS = ParameterTable("filter_banks", "bank_name")
LINEAR_MODELS = ParameterTable("linear_models", "model_name")
CENTER_SETS = ParameterTable("center_sets", "set_name")


def filter_length(channels: int) -> int:
    """Return the number of weights in a filter of the standard patch size."""
    return PATCH_SIZE * PATCH_SIZE * channels


def generate_random_filters(
    spark: SparkSession,
    n_filters: int,
    seed: int,
    channels: int = STANDARD_SHAPE.channels,
) -> np.ndarray:
    """Generate a standard normal filter bank. A given seed always yields the same first n filters."""
    if n_filters < 1:
        raise ValueError(f"a bank needs at least one filter, not {n_filters}")
    ids_df = spark.range(n_filters, numPartitions=1)
    filters_df = ids_df.select(
        lit("drawn"), "id", normal_vector(filter_length(channels), seed, "id")
    )
    return collect_matrices(filters_df)["drawn"]
