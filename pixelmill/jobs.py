"""Registry of the jobs that run on a data folder, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pixelmill.plans import (
    classifiers,
    evaluation,
    experiments,
    feature_maps,
    files,
    filters,
    image_clusters,
    image_tables,
    images,
    labels,
    linear_fits,
    patches,
    vector_clusters,
    vectors,
)
from pixelmill.streaming import image_streams, models, monitors, pairing

Job = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (
    files,
    image_tables,
    images,
    filters,
    patches,
    feature_maps,
    labels,
    vectors,
    linear_fits,
    evaluation,
    classifiers,
    experiments,
    image_clusters,
    vector_clusters,
    image_streams,
    monitors,
    pairing,
    models,
)


def discover_jobs() -> dict[str, Job]:
    """Find the job modules' public functions whose first parameters are `spark` and `data_dir`."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
