"""Catalog sinks and sources: namespaces, stored tables, published views and
relational databases over JDBC.

Tables are stored as Parquet under the session's warehouse directory (or a
location given by the caller) and registered in the catalog. A full refresh
replaces a table by writing a new version folder and re-pointing the
catalog, so a rerun yields the same contents and readers of the previous
version are not disturbed. A few earlier versions stay for them.

Only what this process has written is ever removed: old versions of tables
when newer ones replace them, and intermediate results when it ends.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

KEPT_VERSIONS = 3  # of a table, the current one included

# Version folders written by this process, by table folder, oldest first.
_written: dict[str, list[str]] = {}

_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def validate_identifier(name: str, what: str) -> str:
    if not isinstance(name, str) or not _IDENTIFIER.fullmatch(name):
        raise ValueError(f"invalid {what} name: {name!r}")
    return name


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    Spark applies that setting to the context at start-up; a context whose
    folder is unset gets it from the session conf. Without either there is
    no shared folder, and lineage cannot be cut safely.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Compute df once, store it as Parquet in a new folder under the shared
    checkpoint folder and return it read back (by another session, if given). This cuts the lineage (it can
    then replace a table it was read from, and a lost executor re-reads
    files instead of recomputing), and readers get column pruning. An RDD
    checkpoint would compute df twice unless it were also cached. The folder
    is removed when the session's process ends."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    remove_at_exit(spark, path)
    return (reader or spark).read.parquet(path)


def _file_system(spark: SparkSession, path: str):
    """The path as Hadoop's class, and its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written when the process ends."""
    folder, files = _file_system(spark, path)
    files.deleteOnExit(folder)


class Warehouse:
    """A catalog database holding the stored tables and published views of
    one warehouse."""

    def __init__(self, spark: SparkSession, database: str = "warehouse",
                 location: str | None = None):
        self.spark = spark
        self.database = validate_identifier(database, "schema")
        base = location or spark.conf.get("spark.sql.warehouse.dir")
        self.location = base.rstrip("/") + f"/{database}.db"

    def ensure_namespace(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")

    def qualified(self, name: str) -> str:
        validate_identifier(name, "table")
        return f"`{self.database}`.`{name}`"

    def table_path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def save_table(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace table `name` (data and schema) with df and return it read
        back from storage.

        Each replacement writes a new version folder and then points the
        catalog table at it, so a reader that already holds an earlier version
        keeps a consistent snapshot, and a failed write leaves the earlier
        version in place. With unchanged columns, readers find the table at
        any moment. Of the versions that this process has written, the last
        KEPT_VERSIONS stay."""
        self.ensure_namespace()
        version = f"{self.table_path(name)}/v={time.time_ns():020d}_{uuid.uuid4().hex[:8]}"
        df.write.partitionBy(*partition_by or []).parquet(version)
        self._point_at(name, df.schema, partition_by or [], version)
        written = _written.setdefault(self.table_path(name), [])
        written.append(version)
        while len(written) > KEPT_VERSIONS:
            folder, files = _file_system(self.spark, written.pop(0))
            files.delete(folder, True)
        return self.spark.table(self.qualified(name))

    def _point_at(self, name: str, schema: StructType, partition_by: list[str], version: str) -> None:
        """Let the catalog's table `name` read the files of a version."""
        table = self.qualified(name)
        fields = [f for f in schema if f.name not in partition_by] + [schema[c] for c in partition_by]
        columns = [(f.name, f.dataType.simpleString(), f.name in partition_by) for f in fields]
        if self._is_view(name):
            self.spark.sql(f"DROP VIEW {table}")
        elif self.has_table(name):
            if [(c.name, c.dataType, c.isPartition) for c in self.spark.catalog.listColumns(table)] == columns:
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
                self.spark.catalog.refreshTable(table)
                return
            self.spark.sql(f"DROP TABLE {table}")
        # Partitions are found by their folders, so that a new location brings its own.
        setting = "spark.sql.hive.manageFilesourcePartitions"
        managed = self.spark.conf.get(setting)
        self.spark.conf.set(setting, "false")
        try:
            parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)}) " if partition_by else ""
            self.spark.sql(f"CREATE TABLE {table} ({StructType(fields).toDDL()}) USING parquet {parts}LOCATION '{version}'")
        finally:
            self.spark.conf.set(setting, managed)

    def _is_view(self, name: str) -> bool:
        return self.has_table(name) and self.spark.catalog.getTable(self.qualified(name)).tableType == "VIEW"

    def define_view(self, name: str, query: str) -> None:
        """Store a query under `name` in the catalog, in place of the view or
        table of that name."""
        self.ensure_namespace()
        if self.has_table(name) and not self._is_view(name):
            self.spark.sql(f"DROP TABLE {self.qualified(name)}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def current_version(self, name: str) -> str:
        """The folder that the table reads."""
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}")
        return described.where("col_name = 'Location'").first()["data_type"]

    def set_property(self, name: str, key: str, value: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET TBLPROPERTIES ('{key}' = '{value}')")

    def get_property(self, name: str, key: str) -> str | None:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").where(F.col("key") == key).collect()
        return rows[0]["value"] if rows else None

    def versions(self, name: str) -> list[str]:
        """The stored version folders of a table, oldest first. Those of
        earlier processes stay until their owner removes them."""
        folder, files = _file_system(self.spark, self.table_path(name))
        return sorted(str(f.getPath()) for f in files.listStatus(folder) if f.getPath().getName().startswith("v="))

    def save_table_counted(self, df: DataFrame, name: str,
                           partition_by: list[str] | None = None) -> tuple[DataFrame, int]:
        """save_table that also reports the rows written, counted while
        writing (an observed metric) instead of by a second pass."""
        observation = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
        observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
        stored = self.save_table(observed, name, partition_by)
        return stored, int(observation.get["rows"])

    def append_table(self, df: DataFrame, name: str) -> None:
        """Append df's rows to the current version of an existing table."""
        columns = self.table(name).columns
        df.select(*columns).write.insertInto(self.qualified(name))
        self.spark.catalog.refreshTable(self.qualified(name))

    def has_table(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def publish_view(self, df: DataFrame, name: str) -> DataFrame:
        """Publish df under `name` without storing it; readers recompute it."""
        validate_identifier(name, "view")
        df.createOrReplaceTempView(name)
        return self.spark.table(f"`{name}`")


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace a database table (data and columns) with df's rows over JDBC;
    no index column is written."""
    if not url:
        raise ValueError("a database connection URL is required")
    df.write.mode("overwrite").jdbc(url, table, properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    if not url:
        raise ValueError("a database connection URL is required")
    return spark.read.jdbc(url, table, properties=properties or {})
