"""Export tables as JSON Lines."""

from pyspark.sql import DataFrame

from pixelmill.sources.folders import HadoopFileSystem


def export_json(df: DataFrame, folder: str, overwrite: bool = False) -> DataFrame:
    """Write a DataFrame to a new folder as JSON Lines and return a DataFrame that reads it back.

    Fails if the folder exists, unless `overwrite` is set; see `HadoopFileSystem.publishing`.
    """
    spark = df.sparkSession
    folder = folder.rstrip("/")
    with HadoopFileSystem(spark, folder).publishing(folder, overwrite) as staging_path:
        df.write.json(staging_path)
    return spark.read.schema(df.schema).option("mode", "FAILFAST").json(folder)
