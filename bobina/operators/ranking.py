"""Ranks, running totals, top-n lists and ABC classes without single-task windows.

A window with no ``partitionBy`` (or one whose partition holds a third of the data) runs in one
task. :func:`ranked` computes exact 1-based ranks and running sums over any number of rows instead:

1. rows are range-partitioned on (group, order) into slices, whose number grows with the input's
   size, and the slice number is pinned by writing the rows with it as a temporary Parquet table
   under the shared checkpoint root (``spark.checkpoint.dir``), so retries and both uses below read
   the same slices; the session deletes the table when it ends;
2. per (group, slice) counts and sums are aggregated (at most groups + slices rows) and turned into
   offsets by a window over each group's slices;
3. each slice ranks its own rows and adds the offsets of the slices before it.

Hot groups spread over many slices, so no task holds more than about one slice of rows. Top-n
lists use ``row_number() <= n``, which Spark plans as a partial ``WindowGroupLimit`` before the
shuffle, so at most n rows per group leave each map task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bobina.session import temporary_table

EXACT = "decimal(38,6)"
HELD = 1e20  # sums of 10**12 smaller values fit the decimal
NOISE = 1e-14


def exact(col: Column) -> Column:
    """The part of a money or quantity value that an exact decimal holds; NULL from 1e20 on."""
    return F.when(F.abs(col) < HELD, col).cast(EXACT)


def beyond(col: Column) -> Column:
    """What :func:`exact` leaves over of a double: digits below 1e-6, or all of a huge value. NULL if
    that is nothing but the double's rounding noise."""
    value = F.nanvl(col, F.lit(None).cast("double"))
    rest = value - F.coalesce(exact(value).cast("double"), F.lit(0.0))
    return F.when(F.abs(rest) > F.abs(value) * NOISE, rest)


def exact_sum(col: Column) -> Column:
    """Sum of a double column, returned as double; empty sums give NULL.

    Decimals make it independent of row order; what they can't hold is added as doubles.
    """
    rest = F.sum(beyond(col))
    return F.coalesce(F.sum(exact(col)).cast("double") + F.coalesce(rest, F.lit(0.0)), rest)


SLICE_BYTES = 512 << 20
UNKNOWN_BYTES = 1 << 62  # the optimizer gives unknown inputs the largest size there is


def input_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` reads, by the optimizer's figures; inputs of unknown size count 0."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(str(leaves.apply(k).stats().sizeInBytes())) for k in range(leaves.size())]
    return sum(size for size in sizes if size < UNKNOWN_BYTES)


def _slices(df: DataFrame) -> int:
    at_least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))
    return max(at_least, -(-input_bytes(df) // SLICE_BYTES), 1)


def ranked(
    df: DataFrame,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
    running: Mapping[str, Column] | None = None,
    rank_col: str = "rank",
    slices: int | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``rank_col`` (1-based ``row_number`` by ``order`` within ``partition_by``) and, for each
    ``name: value`` of ``running``, the running sum ``name`` (rows up to and including this one)
    and the group total ``name_total``. For each ``name: column`` of ``previous``, ``name`` is that
    column of the row before in the group, NULL for the first; this needs an ascending ``order``.

    ``order`` must be a total order (end it with a unique key) for ranks to be deterministic.
    Running values should be exact decimals (see :func:`exact`).
    """
    running, previous = dict(running or {}), dict(previous or {})
    groups = list(partition_by)
    n = slices or _slices(df)
    value_cols = {name: f"_v_{i}" for i, name in enumerate(running)}
    base = df.withColumns({value_cols[name]: expr for name, expr in running.items()}) if running else df
    spark = df.sparkSession
    range_keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    pinned = temporary_table(spark, "ranked")
    (base.repartitionByRange(n, *range_keys)
     .withColumn("_slice", F.spark_partition_id())
     .write.parquet(pinned))
    stable = spark.read.parquet(pinned)
    last = F.struct(*[key.alias(f"_by{i}") for i, key in enumerate(order)], *[F.col(c).alias(f"_is{i}") for i, c in enumerate(previous.values())])
    stats = stable.groupBy(*groups, "_slice").agg(
        F.count(F.lit(1)).alias("_count"),
        *[F.sum(c).alias(f"_s{c}") for c in value_cols.values()],
        *([F.max(last).alias("_last")] if previous else []),
    )
    in_group = Window.partitionBy(*groups).orderBy("_slice")
    before = in_group.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offsets = stats.select(
        *[F.col(g).alias(f"_g_{i}") for i, g in enumerate(groups)],
        F.col("_slice").alias("_o_slice"),
        F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_rank0"),
        *[F.coalesce(F.sum(f"_s{c}").over(before), F.lit(0)).alias(f"_r0{c}") for c in value_cols.values()],
        *[F.sum(f"_s{c}").over(whole).alias(f"_t{c}") for c in value_cols.values()],
        *([F.lag("_last").over(in_group).alias("_before")] if previous else []),
    )
    if not groups:
        # At most `n` rows: one per slice.
        offsets = F.broadcast(offsets)
    cond = [stable["_slice"] == offsets["_o_slice"]] + [
        stable[g].eqNullSafe(offsets[f"_g_{i}"]) for i, g in enumerate(groups)
    ]
    joined = stable.join(offsets, on=cond, how="inner")
    in_slice = Window.partitionBy(*groups, "_slice").orderBy(*order)
    upto = in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.withColumn("_nth", F.row_number().over(in_slice)).withColumn(rank_col, F.col("_rank0") + F.col("_nth"))
    for name, c in value_cols.items():
        out = out.withColumn(name, F.col(f"_r0{c}") + F.sum(c).over(upto))
        out = out.withColumn(f"{name}_total", F.col(f"_t{c}"))
    out = out.withColumns({
        name: F.when(F.col("_nth") == 1, F.col(f"_before._is{i}")).otherwise(F.lag(c).over(in_slice))
        for i, (name, c) in enumerate(previous.items())})
    helper = ["_slice", "_o_slice", "_rank0", "_nth", *(["_before"] if previous else []), *[f"_g_{i}" for i in range(len(groups))]]
    helper += [c for v in value_cols.values() for c in (v, f"_r0{v}", f"_t{v}")]
    return out.drop(*helper)


def top_n(
    df: DataFrame, n: int, order: Sequence[Column], partition_by: Sequence[str] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..n by ``order`` within ``partition_by``, with their ``rank_col``."""
    w = Window.partitionBy(*partition_by).orderBy(*order) if partition_by else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def abc_classes(
    totals: DataFrame, key_order: Sequence[Column], a_limit: int = 80, b_limit: int = 95, first: int | None = None,
) -> DataFrame:
    """ABC classes of keys with a ``spend_exact`` column (see :func:`exact_sum`).

    Adds ``rank`` by spend descending (ties by ``key_order``), ``share``, ``cum_share`` and
    ``abc``: 'A' while the running spend including the row is at most ``a_limit`` percent of the
    total, 'B' up to ``b_limit`` percent, else 'C'. Comparisons use exact sums. A total of zero or
    less makes all shares 0 and all classes 'A'. With ``first``, only that many keys are ranked and
    returned.
    """
    spend = F.col("spend_exact")
    order = [spend.desc(), *key_order]
    running = {"cum_held": F.coalesce(exact(spend), F.lit(0).cast(EXACT)), "cum_rest": F.coalesce(beyond(spend), F.lit(0.0))}
    if first is None:
        r = ranked(totals, order=order, running=running)
    else:
        whole = totals.agg(F.struct(*[F.sum(value).alias(name) for name, value in running.items()])).scalar()
        upto = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # over ``first`` rows
        r = top_n(totals, first, order).withColumns({name: F.sum(value).over(upto) for name, value in running.items()})
        r = r.withColumn("_whole", whole).withColumns({"rank": F.col("rank").cast("long"), **{f"{c}_total": F.col(f"_whole.{c}") for c in running}})
    total = F.col("cum_held_total").cast("double") + F.col("cum_rest_total")
    positive = total > 0

    def within(limit: int) -> Column:
        held = F.col("cum_held_total") * limit - F.col("cum_held") * 100
        return held.cast("double") + (F.col("cum_rest_total") * limit - F.col("cum_rest") * 100) >= 0

    return (
        r.withColumn("cum_spend", F.col("cum_held").cast("double") + F.col("cum_rest"))
        .withColumn("share", F.when(positive, spend / total).otherwise(F.lit(0.0)))
        .withColumn("cum_share", F.when(positive, F.col("cum_spend") / total).otherwise(F.lit(0.0)))
        .withColumn("abc", F.when(~positive, F.lit("A")).when(within(a_limit), F.lit("A"))
                    .when(within(b_limit), F.lit("B")).otherwise(F.lit("C")))
        .drop("cum_held", "cum_rest", "cum_held_total", "cum_rest_total")
    )
