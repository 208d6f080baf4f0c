"""Tables that streaming queries write in numbered batches.

A batch that was written before a failure is not written again, and one that
was left half-written gets a new folder, so readers never see a batch in part
or twice and nothing is deleted under them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _file_system(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path
    return path, path(folder).getFileSystem(spark._jsc.hadoopConfiguration())


def make_folder(spark: SparkSession, folder: str) -> str:
    path, files = _file_system(spark, folder)
    files.mkdirs(path(folder))
    return folder


class BatchTable:
    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark, self.folder = spark, folder
        self.schema = StructType.fromDDL(schema)
        self._stored = StructType.fromDDL(f"{schema}, batch_id long")

    def _complete(self) -> dict[int, str]:
        """The folder of each complete batch."""
        path, files = _file_system(self.spark, self.folder)
        if not files.exists(path(self.folder)):
            return {}
        names = sorted(status.getPath().getName() for status in files.listStatus(path(self.folder)))
        done = {}
        for name in names:
            number = int(name.split("-")[0])
            if number not in done and files.exists(path(f"{self.folder}/{name}/_SUCCESS")):
                done[number] = f"{self.folder}/{name}"
        return done

    def write(self, df: DataFrame, batch_id: int) -> None:
        if batch_id not in self._complete():
            columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema]
            df.select(*columns, F.lit(batch_id).cast("long").alias("batch_id")).write.parquet(
                f"{self.folder}/{batch_id:012d}-{uuid.uuid4().hex}"
            )

    def read(self, upto: int | None = None) -> DataFrame:
        """All rows with their ``batch_id``, of batches up to ``upto``."""
        paths = [p for b, p in self._complete().items() if upto is None or b <= upto]
        reader = self.spark.read.schema(self._stored)
        return reader.parquet(*paths) if paths else self.spark.createDataFrame([], self._stored)

    def latest(self, key: list[str], upto: int | None = None, where: str = "true") -> DataFrame:
        """The newest row of each key."""
        row = F.struct(*self.schema.names)
        return self.read(upto).where(where).groupBy(*key).agg(F.max_by(row, "batch_id").alias("_row")).select("_row.*")
