"""Reading input tables and staging intermediate ones in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.session import scratch_path, staged

__all__ = ["Temporary", "read_table", "staged"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


class Temporary:
    """A staged table that is removed when its block ends; nothing lazy may read it after that."""

    def __init__(self, df: DataFrame, name: str):
        self.df, self.path = df, scratch_path(df.sparkSession, name)

    def __enter__(self) -> DataFrame:
        return staged(self.df, "", self.path)

    def __exit__(self, *_) -> None:
        context = self.df.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
