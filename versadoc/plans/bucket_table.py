"""A table whose rows lie in buckets by URI, so that an update rewrites only the buckets it touches.

Every load writes to a folder of its own and is then entered in a small list
of commits, which says where each bucket lies.  Until then readers see the
table as it was, and what a stopped load has written is never read.  There may
be many readers, but only one load at a time.

Rows are *current*, and replaced together with their bucket, or *past*, and
only ever added to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from versadoc.plans.doc_table import clock_version

COMMIT_SCHEMA = "generation long, load string, buckets int, current array<int>, past array<int>"


class BucketTable:
    """Rows with a column ``uri`` under ``path``, in as many ``buckets`` as the table was made with."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16):
        self.spark, self.path = spark, path.rstrip("/")
        commits = self._commits()
        self.buckets = commits[0]["buckets"] if commits else buckets

    def _commits(self) -> list:
        """One small row per load, oldest first."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.path}/_commits").orderBy("generation").collect()
        except Exception as err:  # the first load has not been committed
            if "PATH_NOT_FOUND" in str(err):
                return []
            raise

    def has(self, load: str) -> bool:
        """Whether ``load`` is part of the table."""
        return any(commit["load"] == load for commit in self._commits())

    def bucket(self, uri: str = "uri") -> Column:
        return F.pmod(F.xxhash64(uri), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that the URIs of ``rows`` fall into."""
        return sorted(row[0] for row in rows.select(self.bucket()).distinct().collect())

    def current(self) -> dict[int, str]:
        """The folder that holds each bucket's current rows."""
        found = {}
        for commit in self._commits():
            found |= {b: f"{self.path}/generation={commit['generation']}/state=current/bucket={b}" for b in commit["current"]}
        return found

    def read(self, buckets: list[int] | None = None, past: bool = True) -> DataFrame:
        """The rows of the given ``buckets`` (all by default), with or without past ones."""
        wanted = lambda found: [b for b in found if buckets is None or b in buckets]
        current = self.current()
        folders = [current[b] for b in wanted(current)]
        for commit in self._commits() if past else ():
            folders += [f"{self.path}/generation={commit['generation']}/state=past/bucket={b}" for b in wanted(commit["past"])]
        if not folders:
            raise ValueError(f"no rows to read in {self.path}")
        return self.spark.read.option("basePath", self.path).parquet(*folders).drop("generation", "state", "bucket")

    def fetch(self, uris: list[str], past: bool = False) -> DataFrame:
        """The rows of a short list of URIs: their buckets only, where Bloom filters rule out most parts of the files."""
        asked = self.spark.createDataFrame([(uri,) for uri in uris], "uri string")
        return self.read(self.touched(asked), past).where(F.col("uri").isin(uris))

    def write(self, load: str, rows: DataFrame, past: Column | None = None, sort: tuple[str, ...] = ()) -> None:
        """Make ``rows`` the current rows of the buckets they fall into, except those that are ``past``, which are added.

        Rows of a bucket are sorted by ``sort`` in each file.
        """
        generation = clock_version()
        state = F.lit("current") if past is None else F.when(past, "past").otherwise("current")
        dealt = rows.withColumn("state", state).withColumn("bucket", self.bucket()).hint("rebalance", "state", "bucket")
        out = f"{self.path}/generation={generation}"
        writer = dealt.sortWithinPartitions("state", "bucket", *sort).write.partitionBy("state", "bucket")
        writer.option("parquet.bloom.filter.enabled#uri", "true").option("parquet.bloom.filter.adaptive.enabled", "true").parquet(out)
        # Partition folders are all that this reads.
        written = self.spark.read.parquet(out).select("state", "bucket").distinct().collect() if self._any(out) else []
        by_state = [sorted(int(row["bucket"]) for row in written if row["state"] == name) for name in ("current", "past")]
        commit = self.spark.createDataFrame([(generation, load, self.buckets, *by_state)], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").json(f"{self.path}/_commits")

    def _any(self, path: str) -> bool:
        """Whether a load wrote any rows: Spark finds no schema in a folder without them."""
        try:
            return bool(self.spark.read.parquet(path).columns)
        except Exception as err:
            if "UNABLE_TO_INFER_SCHEMA" in str(err):
                return False
            raise
