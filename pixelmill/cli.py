"""Train classifiers on binary image files, cluster them, or run any job on a data folder.

A location is a binary file, a folder or glob of them, or a `.parquet` table of deliveries. The
master and all other Spark settings come from the environment, as with any `spark-submit` program.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from pixelmill.jobs import discover_jobs
from pixelmill.layout import STANDARD_SHAPE, ImageShape
from pixelmill.operators.kmeans import DEFAULT_CLUSTERS
from pixelmill.operators.linear import DEFAULT_PENALTY
from pixelmill.plans import classifiers
from pixelmill.plans.files import export_images, scan_images
from pixelmill.plans.filters import conv_feature_store
from pixelmill.plans.image_clusters import assign_images, cluster_images
from pixelmill.plans.image_tables import load_images, summarize_load, upsert_images
from pixelmill.runtime import ensure_min_parallelism, new_run_folder
from pixelmill.sources.binary_files import list_files
from pixelmill.sources.parameters import FILTER_BANKS
from pixelmill.sources.records import read_deliveries


def pixel_classifier(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit least squares to gray pixels and report the train and test error."""
    output = args.output or new_run_folder(spark, "pixel_classifier")
    run = classifiers.train_pixel_classifier(
        spark, args.train, args.test, output, args.shape
    )
    run.errors.show()


def conv_classifier(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit ridge to pooled convolution features of a sample and report its error."""
    run = classifiers.train_conv_classifier(
        spark,
        args.train,
        args.test,
        args.output or new_run_folder(spark, "conv_classifier"),
        n_filters=args.filters,
        penalty=args.penalty,
        fraction=args.fraction,
        filters=FILTER_BANKS.load(spark, *args.bank) if args.bank else None,
        seed=args.seed,
        whiten=args.whiten,
        shape=args.shape,
    )
    if args.save:
        classifiers.save_conv_model(
            run.filters, run.model, args.save, args.shape, run.whitener
        )
    run.errors.show()


def predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Label a table of decoded images with a saved convolution classifier."""
    images = ensure_min_parallelism(spark.read.parquet(args.images), "image_id")
    classifiers.label_images(images, args.model, args.output).show()


def cluster(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cluster images by their gray pixels; save the model and export the results as JSON lines."""
    run = cluster_images(spark, args.source, args.output, args.k, args.seed, args.shape)
    run.assignments.drop("features").show()


def assign(spark: SparkSession, args: argparse.Namespace) -> None:
    """Assign a table of decoded images to the clusters of a saved model."""
    assign_images(spark.read.parquet(args.images), args.model).write.parquet(
        args.output
    )


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a table of labeled images as folders of binary train and test files."""
    export_images(
        spark.read.parquet(args.images), args.output, args.overwrite, args.shape
    )


def store_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the convolution features of a data folder's new images to a named table."""
    conv_feature_store(spark, args.data_dir, args.table, args.location, args.bank)


def scan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Decode a binary file, or a folder or glob of them, into a new table of numbered images."""
    images, _ = scan_images(list_files(spark, args.files), args.shape)
    images.write.parquet(args.output)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the files that are not loaded yet to a stored image table and its quarantine."""
    store = load_images(read_deliveries(spark, args.source), args.output)
    summarize_load(store).groupBy("outcome").sum("n_records").show()


def upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a stored image table up to date with the newest version of each file."""
    images = upsert_images(
        read_deliveries(spark, args.source), args.output, n_batches=1
    )
    images.groupBy("label").count().orderBy("label").show()


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job on the tables of a data folder, and show or store its result."""
    result = discover_jobs()[args.job](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _image_shape(text: str) -> ImageShape:
    return ImageShape(*map(int, text.split("x")))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pixelmill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        handler: Callable, *locations: str, **settings
    ) -> argparse.ArgumentParser:
        name = handler.__name__.replace("_", "-")
        summary = _get_doc_summary(handler)
        options = commands.add_parser(
            name, help=summary, description=summary, **settings
        )
        options.set_defaults(handler=handler)
        for location in locations:
            options.add_argument(location)
        return options

    pixels = command(pixel_classifier, "train", "test")
    conv = command(conv_classifier, "train")
    conv.add_argument("test", nargs="?")
    conv.add_argument("--filters", type=int, default=classifiers.DEFAULT_FILTERS)
    conv.add_argument("--penalty", type=float, default=DEFAULT_PENALTY)
    conv.add_argument("--fraction", type=float, default=classifiers.DEFAULT_FRACTION)
    conv.add_argument(
        "--bank", nargs=2, metavar=("DATA_DIR", "NAME"), help="use stored filters"
    )
    conv.add_argument("--save", metavar="MODEL", help="new folder for the fitted model")
    conv.add_argument("--whiten", action="store_true", help="decorrelate patches first")
    command(predict, "model", "images", "output")
    clusters = command(cluster, "source", "output")
    clusters.add_argument("-k", type=int, default=DEFAULT_CLUSTERS)
    scanning = command(scan, "files", "output")
    command(assign, "model", "images", "output")
    exporting = command(export, "images", "output")
    exporting.add_argument(
        "--overwrite", action="store_true", help="set an existing folder aside"
    )
    command(load, "source", "output")
    command(upsert, "source", "output")
    command(store_features, "data_dir", "table", "location").add_argument(
        "--bank", default="base"
    )
    for options in (pixels, conv):
        options.add_argument(
            "--output", help="folder for the quarantine of bad records"
        )
    for options in (conv, clusters):
        options.add_argument("--seed", type=int, default=0)
    for options in (pixels, conv, clusters, scanning, exporting):
        options.add_argument(
            "--shape", type=_image_shape, default=STANDARD_SHAPE, metavar="HxWxC"
        )

    jobs = discover_jobs()
    listing = "\n".join(
        f"{name}\n    {_get_doc_summary(job)}" for name, job in jobs.items()
    )
    any_job = command(
        run, epilog=listing, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    any_job.add_argument("job", choices=jobs, metavar="job")
    any_job.add_argument("data_dir")
    any_job.add_argument("--output", help="new Parquet folder for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pixelmill").setLevel(logging.INFO)
    args.handler(SparkSession.builder.appName("pixelmill").getOrCreate(), args)
