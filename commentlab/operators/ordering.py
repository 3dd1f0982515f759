"""Global ranks and running sums without a single-task window.

A window with no partition clause, or one partitioned by a hot key, sends a
whole table or a whole group to one task.  These helpers instead range-partition
the rows on the full sort key (Spark samples the key, so a hot group is split
over many tasks), number or sum the rows inside each partition, checkpoint the
result so partition membership is fixed, and add each partition's offset.
Only one number per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commentlab.session import ensure_checkpoint_dir

_PART = "_part"
_LOCAL = "_local"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _offsets_column(offsets: list[int | float], dtype: str) -> Column:
    """The offset of the current row's partition, as a literal lookup."""
    if not offsets:
        return F.lit(0).cast(dtype)
    table = F.array(*[F.lit(v).cast(dtype) for v in offsets])
    return F.element_at(table, F.col(_PART) + 1)


def _exclusive_scan(totals: dict[int, float], n: int) -> list[float]:
    running, out = 0, []
    for part in range(n):
        out.append(running)
        running += totals.get(part, 0) or 0
    return out


def row_positions(
    df: DataFrame,
    order: Sequence[str | Column],
    out: str = "pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the 0-based position of each row in the total order ``order``.

    ``order`` must be a total order (add a unique tie-breaker) for positions
    to be repeatable.  Runs in the JVM: range exchange, sort within partitions,
    a per-partition row number from ``monotonically_increasing_id``.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = _partitions(df, num_partitions)
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(
            _LOCAL,
            F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33),
        )
        .checkpoint(eager=True)
    )
    sizes = {
        r[_PART]: r["n"]
        for r in tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("n")).collect()
    }
    offsets = [int(v) for v in _exclusive_scan(sizes, n)]
    return tagged.withColumn(out, _offsets_column(offsets, "long") + F.col(_LOCAL)).drop(
        _PART, _LOCAL
    )


def prefix_sums(
    df: DataFrame,
    order: Sequence[str | Column],
    values: Sequence[str],
    prefix: str = "before_",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``<prefix><v>``: the sum of ``v`` over all rows strictly earlier in ``order``.

    Null values count as 0.  Value columns must be numeric; sums are doubles
    for fractional inputs and longs otherwise.  Per-partition sums are computed
    with pandas over Arrow batches, the only step Spark has no operator for.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = _partitions(df, num_partitions)
    ordered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
    )
    kinds = {}
    for v in values:
        dt = ordered.schema[v].dataType
        kinds[v] = "double" if isinstance(dt, (T.DoubleType, T.FloatType, T.DecimalType)) else "long"
    out_fields = list(ordered.schema.fields) + [
        T.StructField(prefix + v, T.DoubleType() if kinds[v] == "double" else T.LongType())
        for v in values
    ]
    out_schema = T.StructType(out_fields)

    def local_scan(batches):
        running = {v: 0 for v in values}
        for pdf in batches:
            extra = {}
            for v in values:
                col = pd.to_numeric(pdf[v]).fillna(0)
                col = col.astype("float64" if kinds[v] == "double" else "int64")
                extra[prefix + v] = col.cumsum() - col + running[v]
                running[v] += col.sum()
            yield pdf.assign(**extra)

    scanned = ordered.mapInPandas(local_scan, out_schema).checkpoint(eager=True)
    totals_row = scanned.groupBy(_PART).agg(
        *[F.sum(F.coalesce(F.col(v), F.lit(0))).alias(v) for v in values]
    ).collect()
    result = scanned
    for v in values:
        totals = {r[_PART]: r[v] for r in totals_row}
        offsets = _exclusive_scan(totals, n)
        dtype = kinds[v]
        result = result.withColumn(
            prefix + v, F.col(prefix + v) + _offsets_column(offsets, dtype)
        )
    return result.drop(_PART)


def grouped_prefix_sums(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    values: Sequence[str],
    prefix: str = "before_",
    num_partitions: int | None = None,
) -> DataFrame:
    """Exclusive running sums of non-negative ``values`` within each group.

    A global running sum over ``group + order`` minus its value at the group's
    first row.  The group minimum is a hash aggregate, so no group ever has
    to fit in one task.
    """
    scanned = prefix_sums(df, list(group) + list(order), values, prefix, num_partitions)
    starts = scanned.groupBy(*group).agg(
        *[F.min(prefix + v).alias("_start_" + v) for v in values]
    )
    joined = scanned.join(starts, list(group))
    for v in values:
        joined = joined.withColumn(prefix + v, F.col(prefix + v) - F.col("_start_" + v)).drop(
            "_start_" + v
        )
    return joined


def top_k_by_count(
    df: DataFrame, count_col: str, key_col: str, k: int | None
) -> DataFrame:
    """The ``k`` rows with the largest ``count_col``, ties by ``key_col`` ascending.

    Avoids shipping ``k`` rows per partition to one task: a histogram of the
    count values (at most sqrt(2 * total) distinct values) gives the cut-off
    count; rows above it are kept by a filter, and only the rows tied at the
    cut-off go through a limited sort.
    """
    if k is None:
        return df
    hist = df.groupBy(count_col).agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.orderBy(F.col(count_col).desc()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = hist.withColumn("_through", F.sum("_rows").over(w))
    cut = ranked.filter(F.col("_through") >= k).orderBy(F.col(count_col).desc()).limit(1).collect()
    if not cut:
        return df
    cut_count = cut[0][count_col]
    above = cut[0]["_through"] - cut[0]["_rows"]
    strict = df.filter(F.col(count_col) > F.lit(cut_count))
    tied = (
        df.filter(F.col(count_col) == F.lit(cut_count))
        .orderBy(F.col(key_col).asc())
        .limit(int(k - above))
    )
    return strict.unionByName(tied)
