"""Ordered selections per group: newest N, pages, and dense sequence numbers.

Spark has no row order, so each operator takes an explicit order key.  Per
symbol limits up to ``TOP_K_THRESHOLD`` are planned as a window group limit: a
partial top-k runs inside each input partition before the shuffle, so at most
k rows per symbol and partition move, however large or skewed a symbol is.
Larger limits (and pages far from either end) use range-partitioned sequence
numbers instead, so no group is ever sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _small(k: int) -> bool:
    """Whether a per-group limit of ``k`` rows plans as a partial top-k."""
    from marketframe.session import TOP_K_THRESHOLD
    return k <= TOP_K_THRESHOLD


def _by_position(df: DataFrame, group: Sequence[str], order: Sequence[str], keep, position: str | None,
                 relabel=None) -> DataFrame:
    """Rows whose 1-based position from the oldest satisfies ``keep(position, group size)``.

    Positions come from range-partitioned numbering; group sizes from a small
    per-group count joined back.  ``relabel(position, size)`` renumbers the
    returned rows (default: their position from the oldest).
    """
    numbered = number_rows(df, group, order, "_pos")
    counts = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    out = numbered.join(counts, list(group)).where(keep(F.col("_pos"), F.col("_n")))
    if position is None:
        return out.select(*df.columns)
    label = relabel(F.col("_pos"), F.col("_n")) if relabel else F.col("_pos")
    return out.select(*df.columns, label.cast("long").alias(position))


def last_n(df: DataFrame, group: Sequence[str], order: Sequence[str], n: int | None,
           position: str | None = None) -> DataFrame:
    """Per group, the last ``n`` rows in ``order``; ``None`` or 0 keeps all rows.

    With ``position`` set, rows are numbered 1.. from the oldest returned row.
    """
    if not n:
        if position is None:
            return df
        return number_rows(df, group, order, position)
    if not _small(n):
        return _by_position(df, group, order, lambda pos, cnt: pos > cnt - n, position,
                            lambda pos, cnt: pos - F.greatest(F.lit(0), cnt - n))
    desc = Window.partitionBy(*group).orderBy(*[F.col(c).desc() for c in order])
    kept = df.withColumn("_rn", F.row_number().over(desc)).where(F.col("_rn") <= n)
    if position is None:
        return kept.drop("_rn")
    count = F.count(F.lit(1)).over(Window.partitionBy(*group))
    return kept.withColumn(position, (count - F.col("_rn") + 1).cast("long")).drop("_rn")


def first_n(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], n: int | None,
            position: str | None = None) -> DataFrame:
    """Per group, the first ``n`` rows in ``order`` (all rows if ``n`` is None)."""
    names = all(isinstance(c, str) for c in order)
    if names and (n is None or not _small(n)):
        if n is None:
            return number_rows(df, group, list(order), position) if position else df
        return _by_position(df, group, list(order), lambda pos, cnt: pos <= n, position)
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    ranked = df.withColumn("_rn", F.row_number().over(w))
    if n is not None:
        ranked = ranked.where(F.col("_rn") <= n)
    if position is None:
        return ranked.drop("_rn")
    return ranked.withColumnRenamed("_rn", position).withColumn(position, F.col(position).cast("long"))


def page_head(df: DataFrame, group: Sequence[str], order: Sequence[str], offset: int, limit: int,
              position: str = "position") -> DataFrame:
    """Rows numbered [offset, offset + limit) from the oldest, per group."""
    if not _small(offset + limit):
        return _by_position(df, group, order, lambda pos, cnt: (pos > offset) & (pos <= offset + limit), position)
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    ranked = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= offset + limit)
    return (ranked.where(F.col("_rn") > offset)
            .withColumn(position, F.col("_rn").cast("long")).drop("_rn"))


def page_tail(df: DataFrame, group: Sequence[str], order: Sequence[str], offset: int, limit: int,
              position: str = "position") -> DataFrame:
    """A page counted from the newest row: skip the newest ``offset``, then take ``limit``.

    With n rows numbered 0..n-1 from the oldest, the page is
    [max(0, n - offset - limit), n - offset); position is number + 1.
    """
    if not _small(offset + limit):
        def keep(pos: Column, cnt: Column) -> Column:
            return (pos - 1 >= F.greatest(F.lit(0), cnt - offset - limit)) & (pos - 1 < cnt - offset)
        return _by_position(df, group, order, keep, position)
    desc = Window.partitionBy(*group).orderBy(*[F.col(c).desc() for c in order])
    ranked = df.withColumn("_rn", F.row_number().over(desc)).where(F.col("_rn") <= offset + limit)
    kept = ranked.where(F.col("_rn") > offset)
    counts = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    return (kept.join(counts, list(group))
            .withColumn(position, (F.col("_n") - F.col("_rn") + 1).cast("long"))
            .drop("_rn", "_n"))


def ranged_slices(df: DataFrame, keys: Sequence[str], partitions: int | None = None, copies: bool = False) -> DataFrame:
    """Range partition ``df`` on ``keys`` and tag each row with its slice (``_part``) and place (``_row``).

    Places rise in the order of ``keys`` and have no gaps within a slice.  Without ``partitions``, the
    rows are counted, so that a slice stays small however large the table is.  With ``copies``, rows
    that agree in ``keys`` count once; they meet in one slice, so this takes no other shuffle.

    The result is checkpointed: range bounds come from sampling rows whose order
    after a shuffle is not fixed, so recomputing could move rows between slices.
    Materialising once makes every later use see the same slices and cuts the
    lineage, so a lost executor does not recompute the upstream plan.
    """
    from marketframe.session import shared_dir, tasks_for

    spark = df.sparkSession
    shared_dir(spark)
    slices = df.repartitionByRange(partitions or tasks_for(spark, df.count()), *keys)
    return ((slices.dropDuplicates(list(keys)) if copies else slices).sortWithinPartitions(*keys)
            .withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
            .checkpoint(eager=True))


def number_rows(df: DataFrame, group: Sequence[str], order: Sequence[str], position: str = "position",
                partitions: int | None = None, copies: bool = False) -> DataFrame:
    """Dense 1..n numbering of every row within its group, in ``order``.

    A plain ``row_number`` over a group sends the whole group to one task, which
    fails for a symbol holding a third of all rows.  Instead rows are range
    partitioned on (group, order), so one group may span many partitions; each
    partition numbers its slice locally, and a small table of per-partition
    counts (one row for each group and partition it spans) gives each slice its
    starting offset.  The rows themselves are shuffled once.
    The order key must be unique within a group, or with ``copies`` equal only in copies
    of a row, which count once.
    """
    ranged = ranged_slices(df, list(group) + list(order), partitions, copies)
    slices = ranged.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_row").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("_part", *group, (F.coalesce(F.sum("_cnt").over(before), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), ["_part", *group])
            .withColumn(position, F.col("_offset") + F.col("_row"))
            .drop("_part", "_row", "_offset"))


def with_previous(df: DataFrame, group: Sequence[str], order: str, carry: Sequence[str],
                  partitions: int | None = None) -> DataFrame:
    """Attach the previous row's ``order`` and ``carry`` values within each group.

    Equivalent to ``lag`` over (group ORDER BY order) but without sending a group
    to a single task: rows are range partitioned on (group, order), each slice
    uses a local ``lag``, and the first row of a slice takes the last row of the
    preceding slice of the same group from a small per-slice summary table.
    Output columns: ``prev_<order>`` and ``prev_<c>`` for each carried column.
    """
    from marketframe.session import spread, tasks_for

    rows = 0 if partitions else df.count()
    ranged = ranged_slices(df, [*group, order], partitions or tasks_for(df.sparkSession, rows))
    local_w = Window.partitionBy("_part", *group).orderBy(order)
    names = [order, *carry]
    local = spread(ranged, rows, "_part", *group)
    for c in names:
        local = local.withColumn(f"prev_{c}", F.lag(c).over(local_w))
    last_row = F.max_by(F.struct(*[F.col(c) for c in names]), F.col(order))
    slices = (ranged.groupBy("_part", *group)
              .agg(F.min(order).alias("_first"), last_row.alias("_last")))
    prev_slice = Window.partitionBy(*group).orderBy("_part")
    boundary = (slices.withColumn("_before", F.lag("_last").over(prev_slice))
                .select("_part", *group, "_first", "_before"))
    joined = local.join(F.broadcast(boundary), ["_part", *group])
    at_start = F.col(order) == F.col("_first")
    for c in names:
        joined = joined.withColumn(f"prev_{c}", F.when(at_start, F.col("_before")[c]).otherwise(F.col(f"prev_{c}")))
    return joined.drop("_part", "_row", "_first", "_before")
