"""Stream history, partitioned by day so that a micro-batch reads only the partitions it needs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pixelmill.sources.folders import HadoopFileSystem
from pixelmill.sources.store import TableStore

# A daily partition that reaches this many commits is compacted into a single commit.
MAX_COMMITS_PER_DAY = 64


class DailyHistory:
    """A table partitioned by `day` number, with one `TableStore` per partition."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._spark = spark
        self._folder = folder
        self._schema = schema

    def read(self, days: Iterable[int]) -> DataFrame:
        """Read the given days without listing or opening any other partition."""
        paths = [path for day in days for path in self._day(day).locations("rows")]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def append(self, batch_id: int, rows: DataFrame, days: Iterable[int]) -> None:
        """Append a micro-batch's rows for the given days in a single write.

        Each partition commits independently, so a retry writes only the uncommitted partitions.
        """
        stores = {day: self._day(day) for day in days}
        stores = {
            day: store
            for day, store in stores.items()
            if not store.has_commit(batch_id)
        }
        if not stores:
            return
        days_to_compact = [
            day
            for day, store in stores.items()
            if store.n_commits() >= MAX_COMMITS_PER_DAY
        ]
        rows = rows.filter(col("day").isin(*stores)).unionByName(
            self.read(days_to_compact)
        )
        with HadoopFileSystem(self._spark, self._folder).scratch(
            self._folder
        ) as staging_dir:
            rows.withColumn("part", col("day")).write.partitionBy("part").parquet(
                staging_dir
            )
            for day, store in stores.items():
                store.adopt(
                    batch_id, day in days_to_compact, rows=f"{staging_dir}/part={day}"
                )

    def _day(self, day: int) -> TableStore:
        return TableStore(self._spark, f"{self._folder}/day-{day}", rows=self._schema)


def get_distinct_days(rows: DataFrame) -> list[int]:
    """Return the distinct values of `day` in ascending order."""
    return sorted(day for (day,) in rows.select("day").distinct().collect())
