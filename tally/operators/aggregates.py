"""Grouping operators used by the reports.

All of them are single ``groupBy`` aggregations, so Spark combines rows
map-side before the shuffle: a hot key (a state holding a third of the rows)
costs one partial row per task, not a skewed partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_columns(df: DataFrame, wanted) -> DataFrame:
    """Only the listed columns that exist, in the table's own order."""
    wanted = set(wanted)
    return df.select([c for c in df.columns if c in wanted])


def union_by_name(frames) -> DataFrame:
    """Union-all aligned by column name."""
    return reduce(DataFrame.unionByName, frames)


def outer_merge(frames, on) -> DataFrame:
    """N-way full outer equi-join; a key missing from a side leaves its columns null."""
    return reduce(lambda a, b: a.join(b, on, "full"), frames)


def count_by(df: DataFrame, keys, name: str = "QTD_PESSOAS", drop_null_keys: bool = True) -> DataFrame:
    """Rows per key; rows with a null key are left out unless asked otherwise."""
    if drop_null_keys:
        df = df.na.drop(how="any", subset=list(keys))
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def merge_partial_counts(frames, keys, measure: str = "QTD_PESSOAS") -> DataFrame:
    """Fold several count tables over the same keys into one by summing."""
    return union_by_name(frames).groupBy(*keys).agg(F.sum(measure).alias(measure))


def sum_flags(df: DataFrame, keys, flags) -> DataFrame:
    """Sum of each 0/1 flag column per key; null keys form their own groups."""
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in flags])


def sum_over_bands(df: DataFrame, keys, band: str, measure: str, band_sets: dict) -> DataFrame:
    """Roll disjoint bands up into named sums over band sets in one aggregation.

    A set with no row in a group sums to null, as after an outer merge.
    """
    b = F.col(band)
    return df.groupBy(*keys).agg(
        *[F.sum(F.when(b.isin(*labels), F.col(measure))).alias(name) for name, labels in band_sets.items()]
    )


def dedup_last_wins(df: DataFrame, keys, value: str, pos: str) -> DataFrame:
    """One row per key: the value at the greatest position, and the least position."""
    return df.groupBy(*keys).agg(
        F.max_by(F.col(value), F.col(pos)).alias(value), F.min(pos).alias(pos)
    )


def collapse_to_other(
    df: DataFrame,
    group_keys,
    label: str,
    measure: str,
    pos: str,
    keep: Column,
    other: str = "OUTRA",
    seed: DataFrame | None = None,
) -> DataFrame:
    """Keep rows whose ``keep`` condition holds and sum the rest into ``other``.

    ``seed`` holds one row per group (the ``group_keys`` only); each gets an
    ``other`` row with count 0 and position -1, so ``other`` always exists.
    """
    group_keys = list(group_keys)
    lab = F.when(keep, F.col(label)).otherwise(F.lit(other))
    p = F.when(keep, F.col(pos)).otherwise(F.lit(-1))
    rows = df.select(*group_keys, lab.alias(label), F.col(measure).cast("long").alias(measure), p.alias(pos))
    if seed is not None:
        seeded = seed.select(
            *group_keys,
            F.lit(other).alias(label),
            F.lit(0).cast("long").alias(measure),
            F.lit(-1).alias(pos),
        )
        rows = rows.unionByName(seeded)
    return rows.groupBy(*group_keys, label).agg(F.sum(measure).alias(measure), F.min(pos).alias(pos))


def top_k_per_group(df: DataFrame, partition_by, order_by, k: int, rank: str = "rank") -> DataFrame:
    """First ``k`` rows of each group in the given order, with a 1-based rank.

    Never more than ``k`` rows, even inside a tie. Spark plans the filter on
    ``row_number`` as a group limit that also runs before the shuffle, so each
    task forwards at most ``k`` rows per group.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def latest_per_key(df: DataFrame, keys, order_by) -> DataFrame:
    """The first row of each key in the given order (e.g. latest load first).

    Spark plans the ``row_number() == 1`` filter as a group limit that also
    runs in every task before the shuffle, so a key with a great many copies
    reaches the shuffle as one row per task, never whole.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")
