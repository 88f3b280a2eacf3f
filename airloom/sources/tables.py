"""Writing job tables and creating the raw table.

Parquet tables cannot be updated in place, and a table cannot be overwritten
while a query reads it.  Each write therefore goes to a new folder of the
job's run (under the cluster's shared checkpoint folder unless a location is
given) and is read back, which also cuts the lineage for later steps.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from airloom.config import new_run_dir


class RunTables:
    """Tables written by one run of a job, each in its own folder."""

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        self.job = re.sub(r"[^a-z0-9_]", "_", job.lower())
        self.root = root.rstrip("/") if root else new_run_dir(spark, job)
        self._catalog_tables: list[str] = []

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the stored table."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        if partition_by:
            # Partition columns come back from the folder names, after the data columns.
            return self.spark.read.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_bucketed(self, df: DataFrame, name: str, key: str, buckets: int | None = None) -> DataFrame:
        """Write ``df`` hash-bucketed and sorted by ``key`` and return it as a bucketed table.

        Joins and aggregations on ``key`` over the returned table need no
        shuffle.  The rows are repartitioned by the key first so that each
        bucket is one file.  The table is registered in the session catalog
        under a name of this run (see ``forget_catalog_tables``).
        """
        n = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        table = f"airloom_{self.job}_{uuid.uuid4().hex[:12]}"
        (
            df.repartition(n, key)
            .write.mode("overwrite")
            .bucketBy(n, key)
            .sortBy(key)
            .option("path", self.path(name))
            .saveAsTable(table)
        )
        self._catalog_tables.append(table)
        return self.spark.table(table)

    def forget_catalog_tables(self) -> None:
        """Drop the catalog entries this run registered; their files stay in the run folder."""
        for table in self._catalog_tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self._catalog_tables = []

    def _file(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self, name: str) -> bool:
        files, path = self._file(name)
        return files.exists(path)

    def make_folder(self, name: str) -> None:
        files, path = self._file(name)
        files.mkdirs(path)

    def move(self, name: str, to: str) -> None:
        """Give a folder of this run another name; one that doesn't exist appears there empty."""
        files, path = self._file(name)
        _, target = self._file(to)
        files.mkdirs(target.getParent())
        if not (files.rename(path, target) if files.exists(path) else files.mkdirs(target)):
            raise OSError(f"{path} can't be moved to {target}")

    def append(self, df: DataFrame, name: str) -> None:
        """Add files to table ``name`` without rewriting what is there."""
        df.write.mode("append").parquet(self.path(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))


def ensure_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str,
    database: str | None = None,
    database_location: str | None = None,
) -> DataFrame:
    """Create an empty Parquet table with ``schema`` if it does not exist.

    Existing tables are left as they are; repeating the call changes nothing.
    Returns the table.
    """
    qualified = name
    if database:
        where = f" LOCATION '{database_location}'" if database_location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
        qualified = f"`{database}`.`{name}`"
    else:
        qualified = f"`{name}`"
    columns = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}{'' if f.nullable else ' NOT NULL'}" for f in schema.fields
    )
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({columns}) USING parquet LOCATION '{location}'")
    return spark.table(qualified)
