"""A document table on plain Parquet: one ``version=`` partition per load.

Each load writes all its documents as one new version, so rerunning a load
after a stop replaces what the stopped attempt may have committed instead of
adding to it.  A small ledger (``_loads``, ignored by Parquet readers) maps
each load's name to the version it was given.  A rerun reuses that version
until the load is marked finished; then the version never changes again.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versadoc.operators.snapshot import latest_versions


LEDGER_SCHEMA = "load string, version long, finished boolean, recorded_at timestamp"
#: Versions count 10-nanosecond steps since the Unix epoch, like the store's commit stamps.
VERSION_UNITS_PER_SECOND = 100_000_000


def clock_version() -> int:
    return int(time.time() * VERSION_UNITS_PER_SECOND)


class DocumentTable:
    """A versioned document table at ``path`` (partitioned by ``version``)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.ledger_path = f"{self.path}/_loads"
        self._written_schema = None

    def _ledger(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LEDGER_SCHEMA).json(self.ledger_path)
        except Exception as err:  # the ledger folder does not exist yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def version_for(self, load: str, above: int | None = None) -> int:
        """The version of load ``load``: the recorded one if it isn't finished, else a new one, greater than all others and ``above``.

        The ledger holds a row or two per load, so reading it is small.
        """
        ledger = self._ledger()
        if ledger is not None:
            row = ledger.agg(
                F.max(F.when(F.col("load") == load, F.col("version"))).alias("mine"),
                F.max(F.when((F.col("load") == load) & F.col("finished"), F.col("version"))).alias("done"),
                F.max("version").alias("newest"),
            ).first()
            if row["mine"] is not None and row["mine"] != row["done"]:
                return int(row["mine"])
            newest = row["newest"]
        else:
            newest = None
        newest = max((v for v in (newest, above) if v is not None), default=None)
        version = clock_version()
        if newest is not None and version <= newest:
            version = int(newest) + 1
        self._record(load, version, finished=False)
        return version

    def loads(self) -> DataFrame:
        """The name of the load that wrote each version, as ``load`` and ``version``."""
        return self.spark.read.schema(LEDGER_SCHEMA).json(self.ledger_path).select("load", "version").distinct()

    def _record(self, load: str, version: int, finished: bool) -> None:
        entry = self.spark.createDataFrame([(load, version, finished)], "load string, version long, finished boolean")
        entry.withColumn("recorded_at", F.current_timestamp()).coalesce(1).write.mode("append").json(self.ledger_path)

    def finish(self, load: str, version: int) -> None:
        """Mark the load complete: running it again appends a new version and leaves this one as it is."""
        self._record(load, version, finished=True)

    def write_version(self, docs: DataFrame, version: int) -> None:
        """Write ``docs`` as version ``version``, replacing only that version, also if ``docs`` is empty."""
        versioned = docs.withColumn("version", F.lit(version).cast("long"))
        self._written_schema = versioned.schema
        docs.drop("version").write.mode("overwrite").parquet(f"{self.path}/version={version}")

    def exists(self) -> bool:
        """Whether any version has been written."""
        try:
            self.spark.read.parquet(self.path).schema
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return False
            raise
        return True

    def read(self) -> DataFrame:
        """All versions in the table."""
        return self.spark.read.parquet(self.path)

    def compact(self, out: str) -> DataFrame:
        """Write each URI's current version to a new table at ``out`` and return it.

        Readers of the current documents can then scan one row per URI
        instead of every version.  ``out`` must not exist yet; nothing is
        deleted.
        """
        latest_versions(self.read()).write.mode("errorifexists").parquet(out)
        return self.spark.read.parquet(out)

    def read_version(self, version: int) -> DataFrame:
        """The documents of one version (partition pruning reads only its folder).

        A version whose load had no documents reads as an empty frame.
        """
        if not self.exists() and self._written_schema is not None:
            return self.spark.createDataFrame([], self._written_schema)
        return self.read().where(F.col("version") == F.lit(version))
