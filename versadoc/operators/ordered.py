"""Order-dependent operators that stay parallel when one group is huge.

A window partitioned by a group column runs each group in one task, so a
shard holding a third of all URIs, or one URI rewritten millions of times,
would serialise the job.  Both operators here range-partition on the group
*and* the order columns instead, so a big group is split over many tasks, do
the order-dependent step inside each range partition, and stitch neighbouring
partitions together with a table that has at most one row per partition and
group.

Range bounds come from sampling, and a sample drawn twice can differ, so the
range-partitioned rows are checkpointed with their partition number as a
column before any step reads them.  Every later step then agrees on which
rows share a partition, including after an executor is lost.  The checkpoint
folder is the session's (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from versadoc.session import shared_folder

_PID = "_range_part"
_MAX_LONG = (1 << 63) - 1


def _sort_columns(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _range_split(df: DataFrame, sort_cols: list[Column], num_partitions: int | None) -> DataFrame:
    """Rows range-partitioned on ``sort_cols`` with their partition number in column ``_range_part``, fixed once."""
    shared_folder(df.sparkSession)
    args = [num_partitions] if num_partitions else []
    return df.repartitionByRange(*args, *sort_cols).withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)


def ordinal(
    df: DataFrame,
    order_by: Sequence[str | Column],
    within: Sequence[str] = (),
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order_by`` order within ``within`` groups.

    Equivalent to ``row_number() OVER (PARTITION BY within ORDER BY order_by)``
    but computed over range partitions, so no group has to fit one task.
    ``order_by`` should make rows unique within a group, otherwise ties are
    numbered in an unspecified order.  Null group values form one group.
    """
    within = list(within)
    sort_cols = [*_sort_columns(within), *_sort_columns(order_by)]
    ranged = _range_split(df, sort_cols, num_partitions)

    local_window = Window.partitionBy(_PID, *within).orderBy(*_sort_columns(order_by))
    numbered = ranged.withColumn("_local", F.row_number().over(local_window))

    # One row per (range partition, group): how many rows of the group precede it.
    counts = ranged.groupBy(_PID, *within).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*within).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")

    cond = [numbered[_PID] == offsets[_PID]] + [numbered[c].eqNullSafe(offsets[c]) for c in within]
    joined = numbered.join(offsets, cond, "inner")
    out_cols = [numbered[c] for c in df.columns]
    return joined.select(*out_cols, (offsets["_offset"] + numbered["_local"]).cast("long").alias(name))


def running_max(df: DataFrame, order_by: Sequence[str | Column], value: str, name: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the greatest ``value`` among each row and all rows before it in ``order_by`` order.

    Each range partition is scanned alone; the greatest value of all earlier
    partitions comes from a table with one row per partition.
    """
    ranged = _range_split(df, _sort_columns(order_by), num_partitions)
    so_far = Window.partitionBy(_PID).orderBy(*_sort_columns(order_by)).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy(_PID).agg(F.max(value).alias("_top")).select(_PID, F.max("_top").over(earlier).alias("_carry"))
    local = ranged.withColumn("_local", F.max(value).over(so_far))
    return local.join(carried, _PID).select(*df.columns, F.greatest("_local", "_carry").alias(name))


def following(df: DataFrame, key: str, order: str, name: str = "following", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the whole next row of the same ``key`` in ``order``, as a struct; null for a key's last row.

    Equivalent to ``lead`` in a window by ``key``, but a key's rows may lie in
    many range partitions.  Only the first row of each partition is looked up
    from the one before it.
    """
    ranged = _range_split(df, [F.col(key), F.col(order)], num_partitions)
    whole = F.struct(*df.columns)
    near = ranged.withColumn("_near", F.lead(whole).over(Window.partitionBy(_PID, key).orderBy(order)))
    firsts = ranged.groupBy(_PID).agg(F.min_by(whole, F.struct(key, order)).alias("_first"))
    after = firsts.select(_PID, F.lead("_first").over(Window.orderBy(_PID)).alias("_after"))
    far = F.when(F.col(f"_after.{key}") == F.col(key), F.col("_after"))
    return near.join(after, _PID).select(*df.columns, F.coalesce("_near", far).alias(name))


def asof_merge(
    requests: DataFrame,
    versions: DataFrame,
    key: str,
    request_at: str,
    request_id: str,
    version_col: str = "version",
    result: str = "matched_version",
    num_partitions: int | None = None,
) -> DataFrame:
    """For each request row, the greatest ``version_col`` of ``versions`` with the same key not above ``request_at``.

    A null ``request_at`` means "latest".  ``request_id`` must identify a
    request row; it may be of any type, a struct of several columns included.  Adds column ``result`` (null when no version qualifies) and
    keeps every request column.

    The work is linear in the input: requests and versions are merged in one
    sorted stream instead of pairing each request with every version of its
    key, so a key with millions of versions and requests costs no more than
    it weighs.
    """
    id_type = requests.schema[request_id].dataType
    marks = versions.select(
        F.col(key).alias("_k"),
        F.col(version_col).cast("long").alias("_t"),
        F.lit(0).alias("_kind"),
        F.col(version_col).cast("long").alias("_v"),
        F.lit(None).cast(id_type).alias("_req"),
    ).where(F.col("_k").isNotNull() & F.col("_t").isNotNull())
    asks = requests.select(
        F.col(key).alias("_k"),
        F.coalesce(F.col(request_at).cast("long"), F.lit(_MAX_LONG)).alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("long").alias("_v"),
        F.col(request_id).alias("_req"),
    )
    # A version equal to the requested one is visible to it: versions sort first.  The request
    # itself comes last, so any number of requests for the same key and time can be split.
    order = [F.col("_k"), F.col("_t"), F.col("_kind"), F.col("_req")]
    merged = _range_split(asks.unionByName(marks), order, num_partitions)

    run = Window.partitionBy(_PID, "_k").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    local = merged.withColumn("_seen", F.last("_v", ignorenulls=True).over(run)).where(F.col("_kind") == 1)

    # Per range partition: its first key, and the last version row it holds.
    summary = merged.groupBy(_PID).agg(
        F.min("_k").alias("_first_k"),
        F.max_by(F.struct("_k", "_v"), F.when(F.col("_kind") == 0, F.struct("_k", "_t"))).alias("_last"),
    )
    # The version carried into partition p for its first key is the last version row of that
    # key in an earlier partition: a running "last" over at most two rows per partition.
    carry_in = summary.select(
        F.col(_PID), F.col("_first_k").alias("_ck"), F.lit(1).alias("_ord"), F.lit(None).cast("long").alias("_cv")
    ).unionByName(
        summary.where(F.col("_last").isNotNull()).select(
            F.col(_PID), F.col("_last._k").alias("_ck"), F.lit(2).alias("_ord"), F.col("_last._v").alias("_cv")
        )
    )
    earlier = Window.partitionBy("_ck").orderBy(_PID, "_ord").rowsBetween(Window.unboundedPreceding, 0)
    carried = (
        carry_in.withColumn("_carry", F.last("_cv", ignorenulls=True).over(earlier))
        .where(F.col("_ord") == 1)
        .select(F.col(_PID).alias("_cp"), F.col("_ck"), "_carry")
    )
    resolved = local.join(carried, (local[_PID] == carried["_cp"]) & (local["_k"] == carried["_ck"]), "left").select(
        "_req", F.coalesce("_seen", "_carry").alias(result)
    )
    return requests.join(resolved, requests[request_id] == resolved["_req"], "left").drop("_req")
