"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargemart.runtime import get_shuffle_partitions

# Tables up to this size are broadcast even when automatic broadcast joins are disabled.
TINY_BYTES = 64 * 1024

# A key is hot if its rows would fill this fraction of an average partition. It is then split into
# much smaller salt buckets, because hash partitioning distributes the buckets unevenly.
HOT_KEY_FILL_RATIO = 1 / 4
SHARD_FILL_RATIO = 1 / 16

# Hot keys are detected from a sample of about this size. Keys with too few sampled rows are ignored.
SAMPLE_BYTES_PER_PARTITION = 16 * 1024
MIN_SAMPLE_FRACTION = 0.001
MIN_SAMPLED_ROWS = 20


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | Column | None = None,
    skew_of: DataFrame | None = None,
    measure: bool = False,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has at most one row per join key.

    A lookup within the session's broadcast threshold is broadcast. A larger one uses a shuffle join
    with hot keys salted: their rows are bucketed by a hash of ``spread_by`` (a row id) or, by default,
    of all columns, and the matching lookup row is replicated for each bucket. Both strategies return
    the same result as a plain join.

    Hot key detection scans the join key of ``rows``; if ``rows`` is expensive to compute, pass its
    source table as ``skew_of``. Set ``measure`` to check the actual size of a materialized lookup
    that is derived from large tables but is likely to be small.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    on = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(lookup, measure):
        return rows.join(F.broadcast(lookup), on, how)

    num_buckets = salt_buckets_per_key(rows if skew_of is None else skew_of, on)
    if num_buckets is None:
        return rows.join(lookup, on, how)
    row_hash = F.xxhash64(*rows.columns) if spread_by is None else F.xxhash64(spread_by)
    # The salt is never null. Marking it non-nullable avoids a null filter that would evaluate it twice.
    salted_df = rows.withColumn(
        "_salt", F.coalesce(F.pmod(row_hash, num_buckets).cast("int"), F.lit(0))
    )
    salted_lookup_df = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(salted_lookup_df, [*on, "_salt"], how).drop("_salt")


def salt_buckets_per_key(rows: DataFrame, key: Sequence[str]) -> Column | None:
    """Return each key's salt bucket count as a column (1 unless hot), or None if no key is hot.

    Sampling only affects partitioning, never the result. Keys are compared by hash, so null,
    composite and very long keys need no special handling. Every hot key is salted: there can be only
    a few per partition, which bounds the data collected to the driver.
    """
    if is_broadcastable(rows):
        return None
    key_hash = F.xxhash64(
        *[F.col(name).try_cast(rows.schema[name].dataType) for name in key]
    )
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    sample_fraction = (
        SAMPLE_BYTES_PER_PARTITION * num_partitions / _estimated_bytes(rows)
    )
    top_key_counts = dict(
        rows.select(*key)
        .sample(min(max(sample_fraction, MIN_SAMPLE_FRACTION), 1.0), seed=0)
        .rollup(key_hash)
        .count()
        .filter(F.col("count") >= MIN_SAMPLED_ROWS)
        .orderBy(F.desc("count"))
        .take(math.ceil(num_partitions / HOT_KEY_FILL_RATIO) + 1)
    )
    rows_per_partition = top_key_counts.pop(None, 0) / num_partitions
    buckets_by_hash = {
        hash_value: math.ceil(sample_count / (rows_per_partition * SHARD_FILL_RATIO))
        for hash_value, sample_count in top_key_counts.items()
        if sample_count >= rows_per_partition * HOT_KEY_FILL_RATIO
    }
    if not buckets_by_hash:
        return None
    bucket_map = F.map_from_arrays(
        F.lit(list(buckets_by_hash)), F.lit(list(buckets_by_hash.values()))
    )
    return F.when(key_hash.isin(*buckets_by_hash), bucket_map[key_hash]).otherwise(1)


def anti_join_new(source_df: DataFrame, target_df: DataFrame, on: str) -> DataFrame:
    """Return the rows of ``source_df`` (assumed unique per key) whose key is not in ``target_df``.

    Target keys are deduplicated before the shuffle, so repeated keys do not skew the join.
    """
    return source_df.join(target_df.select(on).distinct(), on, "left_anti")


def build_key_filter(batch_df: DataFrame, on: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a large table to a batch's keys, at a cost that scales with the batch.

    The key range is pushed down to the scan, which skips files and pages of a table sorted by that key.
    The keys are broadcast if their measured size is within the broadcast threshold, and shuffled otherwise.
    """
    key = F.col(on)
    min_key, max_key, num_bytes = batch_df.agg(
        F.min(key), F.max(key), F.sum(_row_bytes(batch_df.select(on)))
    ).first()
    keys_df = batch_df.select(on)
    keys_df = (
        F.broadcast(keys_df)
        if (num_bytes or 0) <= _broadcast_threshold(batch_df)
        else keys_df.distinct()
    )
    return lambda rows: rows.filter(key.between(F.lit(min_key), F.lit(max_key))).join(
        keys_df, on, "left_semi"
    )


def is_broadcastable(rows: DataFrame, measure: bool = False) -> bool:
    """Return whether ``rows`` fits within the session's broadcast threshold.

    Uses the planner's size estimate, which is derived from file sizes and ignores reductions from
    filters, joins or aggregations. With ``measure``, an estimate above the threshold is rechecked by a scan.
    """
    limit = _broadcast_threshold(rows)
    return _estimated_bytes(rows) <= limit or (
        measure and (rows.agg(F.sum(_row_bytes(rows))).first()[0] or 0) <= limit
    )


def _broadcast_threshold(rows: DataFrame) -> int:
    return max(
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold(),
        TINY_BYTES,
    )


def _estimated_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _row_bytes(rows: DataFrame) -> Column:
    var_length_cols = [
        name for name, dtype in rows.dtypes if dtype in ("string", "binary")
    ]
    return sum(
        (F.zeroifnull(F.octet_length(name)) for name in var_length_cols),
        F.lit(8 * (len(rows.columns) + 1)),
    )
