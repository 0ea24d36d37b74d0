"""Run a corpus job on the tables of a data folder and write its result as Parquet."""

import argparse

from pyspark.sql import SparkSession

from pixelmill.llm import jobs

JOBS = {
    job.__name__: job
    for job in (
        jobs.quality_scores,
        jobs.toxicity_scores,
        jobs.capture_verdicts,
        jobs.license_report,
        jobs.secret_report,
        jobs.redacted_documents,
        jobs.repeated_line_report,
        jobs.duplicate_classes,
        jobs.contamination_report,
        jobs.embedding_neighbours,
        jobs.batch_plan,
    )
}


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="pixelmill.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new folder")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(args.job).getOrCreate()
    JOBS[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
