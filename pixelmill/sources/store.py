"""Parquet tables with atomic commits.

A commit is a numbered subdirectory with one directory per table. It is written to a hidden staging
directory and then renamed, so readers never see a partial commit from an interrupted job.
Commits are never deleted here; those before the latest full commit are left to a retention policy.
"""

import re
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pixelmill.sources.folders import HadoopFileSystem

_COMMIT_NAME = re.compile(r"commit-(\d+)(-full)?")


class TableStore:
    """A single-writer store for related tables in one directory.

    Tables are passed as DataFrames, or as Arrow tables for small data such as model parameters.
    """

    def __init__(self, spark: SparkSession, folder: str, **schemas: str):
        self.spark = spark
        self.folder = folder
        self._schemas = schemas
        self._folders = HadoopFileSystem(spark, folder)

    def last_commit(self) -> int:
        """Return the latest commit ID, or -1 if there are no commits."""
        commits = self._live_commits()
        return int(commits[-1][1]) if commits else -1

    def has_commit(self, commit_id: int) -> bool:
        """Check whether a commit exists, without listing all commits."""
        return any(
            self._folders.exists(self._place(commit_id, full)) for full in (False, True)
        )

    def n_commits(self) -> int:
        """Return the number of commits a reader has to open."""
        return len(self._live_commits())

    def append(
        self, commit_id: int | None = None, **tables: DataFrame | pa.Table
    ) -> None:
        """Append rows to the tables. This is a no-op if the commit ID already exists."""
        self._commit(commit_id, False, tables)

    def replace(
        self, commit_id: int | None = None, **tables: DataFrame | pa.Table
    ) -> None:
        """Like `append`, but overwrite the entire store with the given rows."""
        self._commit(commit_id, True, tables)

    def adopt(
        self, commit_id: int | None, full: bool, **tables: DataFrame | str
    ) -> None:
        """Like `append` (`replace` if `full`), but can move Parquet directories into the commit."""
        self._commit(commit_id, full, tables)

    def is_compact(self) -> bool:
        """Return True if nothing has been appended since the latest `replace`."""
        commits = self._live_commits()
        return not commits or bool(commits[-1][2])

    def holds(self, table: str) -> bool:
        """Check whether any live commit wrote to the table."""
        return any(map(self._folders.has_entries, self.locations(table)))

    def read(self, table: str) -> DataFrame:
        """Read a snapshot of the table; later commits do not affect the result."""
        return self.spark.read.schema(self._schemas[table]).parquet(
            *self.locations(table)
        )

    def locations(self, table: str) -> list[str]:
        """Return the Parquet directories that make up a table."""
        return [f"{self.folder}/{commit[0]}/{table}" for commit in self._live_commits()]

    def _live_commits(self) -> list[re.Match]:
        matches = map(_COMMIT_NAME.fullmatch, self._folders.names_in(self.folder))
        commits = [match for match in matches if match]
        return commits[
            max((i for i, commit in enumerate(commits) if commit[2]), default=0) :
        ]

    def _place(self, commit_id: int, full: bool) -> str:
        return f"{self.folder}/commit-{commit_id:010d}{'-full' if full else ''}"

    def _commit(self, commit_id: int | None, full: bool, tables: dict) -> None:
        if commit_id is None:
            commit_id = self.last_commit() + 1
        elif self.has_commit(commit_id):
            return
        staging_dir = f"{self.folder}/_pending-{uuid.uuid4().hex}"
        self._folders.create(staging_dir)
        for name in self._schemas:
            source = tables.get(name)
            target_dir = f"{staging_dir}/{name}"
            if isinstance(source, DataFrame):
                source.write.parquet(target_dir)
            elif isinstance(source, pa.Table):
                self._write_small(source, f"{target_dir}/part-00000.parquet")
            elif source is not None and self._folders.exists(source):
                self._folders.rename(source, target_dir)
            else:
                self._folders.create(target_dir)
        self._folders.rename(staging_dir, self._place(commit_id, full))

    def _write_small(self, table: pa.Table, path: str) -> None:
        buffer = pa.BufferOutputStream()
        pq.write_table(table, buffer)
        self._folders.write_bytes(path, buffer.getvalue().to_pybytes())
