"""Reading the lake's registry and log tables from a folder of Parquet files."""

from pyspark.sql import DataFrame, SparkSession

from mirrorlake import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``; registry and log tables get their fixed schema."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = schemas.BY_NAME.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


class Tables:
    """Lazy accessor: ``Tables(spark, folder).mirrors`` reads ``mirrors.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
