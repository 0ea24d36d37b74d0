"""Capture the physical plans and task metrics of Spark queries executed within a test block."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


def steps(plan: str, operator_name: str) -> list[str]:
    """Return the descriptions of operators with the given name in a formatted plan."""
    return [
        node
        for node in plan.split("\n\n")
        if re.match(rf"\s*\(\d+\) {operator_name}", node)
    ]


def _items(scala_sequence) -> list:
    return [scala_sequence.apply(i) for i in range(scala_sequence.size())]


@dataclass
class QueryExecutions:
    """Queries executed within a `watch` block, as recorded in Spark's status store."""

    spark: SparkSession
    queries: list = field(default_factory=list)

    def steps(self, operator_name: str) -> list[str]:
        plans = (query.physicalPlanDescription() for query in self.queries)
        return [node for plan in plans for node in steps(plan, operator_name)]

    def n_reading(self, column: str) -> int:
        """Count the Parquet scans that read the column in the final physical plans."""
        count = 0
        for plan in (query.physicalPlanDescription() for query in self.queries):
            final_plan_tree = plan.split("\n\n")[0].split("== Initial Plan ==")[0]
            for scan in steps(plan, "Scan parquet"):
                operator_id = scan.split()[0]
                count += operator_id in final_plan_tree and bool(
                    re.search(f"ReadSchema: .*{column}", scan)
                )
        return count

    def most_rows_in_a_task(self) -> int:
        """Return the maximum number of shuffle records read by a single task."""
        store = self.spark.sparkContext._jsc.sc().statusStore()
        max_records = 0
        for stage_id in {
            sid for query in self.queries for sid in _items(query.stages().toList())
        }:
            for task in _items(store.taskList(stage_id, 0, 1000)):
                if task.taskMetrics().isDefined():
                    max_records = max(
                        max_records,
                        task.taskMetrics().get().shuffleReadMetrics().recordsRead(),
                    )
        return max_records


@contextmanager
def watch(spark: SparkSession) -> Iterator[QueryExecutions]:
    store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_queries(count: int) -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return _items(store.executionsList().takeRight(count))

    executions = QueryExecutions(spark)
    last_id = max((q.executionId() for q in get_latest_queries(1)), default=-1)
    yield executions
    # Getting the partition count is also recorded as a query, but does not trigger a job.
    new_queries = (
        query for query in get_latest_queries(300) if query.executionId() > last_id
    )
    executions.queries = [query for query in new_queries if query.jobs().nonEmpty()]
