"""Join a large DataFrame to a right side that is usually small but grows with the data.

The right side is broadcast only if its measured (not estimated) size is small. Otherwise, hot keys are salted.
Adaptive query execution isn't enough: it detects skew by compressed size, and duplicate rows compress to almost nothing.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gradestar.scratch import checkpoint
from gradestar.session import get_shuffle_partitions

# Maximum size to broadcast, measured as uncompressed text.
BROADCAST_THRESHOLD_BYTES = 48 * 2**20

# The high bits of a key's hash select one of the Bloom filter's 2**20 words; the low bits select bits in that word.
_BLOOM_FILTER_BITS = 20
_BLOOM_FILTER_PROBES = (0, 6, 12)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and hint a broadcast join if it is small, or a sort-merge join otherwise."""
    df, is_small = _checkpoint_and_check_size(df)
    return df.hint("broadcast" if is_small else "merge")


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    salt_by: Sequence[str],
) -> DataFrame:
    """Run an inner, left, semi or anti join that stays balanced regardless of key skew in ``left``.

    The ``salt_by`` columns must distinguish rows with the same join key. If ``right`` is too large to broadcast,
    the keys of ``left`` are scanned one extra time to find hot keys.
    """
    right, is_small = _checkpoint_and_check_size(right)
    if is_small:
        return left.join(F.broadcast(right), list(on), how)

    hot_keys = F.broadcast(_find_hot_keys(left, on))

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("key_hash", F.xxhash64(*on))
            .join(hot_keys, "key_hash", "left")
            .drop("key_hash")
        )

    salt_count = F.coalesce("pieces", F.lit(1))
    salted = (
        with_salt_count(left)
        .withColumn("salt", F.pmod(F.xxhash64(*salt_by), salt_count))
        .drop("pieces")
    )
    replicated = (
        with_salt_count(right)
        .withColumn("salt", F.explode(F.sequence(F.lit(0), salt_count - 1)))
        .drop("pieces")
    )
    return salted.join(replicated.hint("merge"), [*on, "salt"], how).drop("salt")


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a stored table is within the session's broadcast threshold."""
    return (
        _estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def should_hash_join(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two stored tables should use a shuffled hash join built on ``right``, to avoid sorting ``left``.

    A hash table can't spill, so Spark's own limits apply: ``right`` is at most a third the size of ``left``, and
    each partition is under the broadcast threshold. Returns False if all of ``right`` fits, so Spark can broadcast it.
    """
    spark = left.sparkSession
    threshold = spark._jconf.autoBroadcastJoinThreshold()
    size = _estimate_size_bytes(right)
    return threshold < size < threshold * get_shuffle_partitions(
        spark
    ) and 3 * size <= _estimate_size_bytes(left)


def split_by_bloom_filter(
    left: DataFrame, right: DataFrame, key: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``left``, without shuffling it, into possible matches and definite non-matches on ``key`` in ``right``.

    Only a Bloom filter of bounded size is broadcast, so the false positive rate grows with the size of ``right``.
    """
    key_hash = F.col("key_hash")
    one = F.lit(1).cast("bigint")
    # The constant seeds the hash so that it differs from any hash used to partition the input.
    hashed_left, right = (
        df.withColumn("key_hash", F.xxhash64(one, key)) for df in (left, right)
    )
    word_index = F.shiftrightunsigned(key_hash, 64 - _BLOOM_FILTER_BITS)
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _BLOOM_FILTER_PROBES
    )
    bitmask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom_filter = checkpoint(
        right.groupBy(word_index.alias("filter_word")).agg(
            F.bit_or(bitmask).alias("filter_bits")
        )
    )
    probed = hashed_left.join(
        F.broadcast(bloom_filter), F.col("filter_word") == word_index, "left"
    )
    might_match = F.col("filter_bits").isNotNull() & (
        F.col("filter_bits").bitwiseAND(bitmask) == bitmask
    )
    return probed.filter(might_match).select(*left.columns), probed.filter(
        ~might_match
    ).select(*left.columns)


def salt_column(spark: SparkSession, *columns: Column | str) -> Column:
    """Return a salt that distributes rows across all shuffle partitions by hashing ``columns``."""
    return F.pmod(F.xxhash64(*columns), F.lit(get_shuffle_partitions(spark))).cast(
        "int"
    )


def may_be_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching every key larger than a quarter of an average partition, with few false positives.

    Counts hash buckets (eight per shuffle partition) instead of keys, so the shuffle stays minimal even if most
    keys are unique. A bucket containing a hot key is over twice the average size.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(8 * num_partitions))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = sum(bucket_sizes.values()) // (4 * num_partitions) + 1
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    salt_by: Sequence[str],
) -> DataFrame:
    """Add group aggregates to each row, like a window over non-null ``keys``, without sending a group to one task.

    Each group's aggregates are replicated only to the salts that occur in that group. ``df`` is read twice.
    """
    salted = df.withColumn("group_salt", salt_column(df.sparkSession, *salt_by))
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    groups = salted.groupBy(*keys).agg(
        *agg_exprs, F.collect_set("group_salt").alias("group_salt")
    )
    replicated = groups.withColumn("group_salt", F.explode("group_salt"))
    return salted.join(replicated.hint("merge"), [*keys, "group_salt"]).drop(
        "group_salt"
    )


def _checkpoint_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint ``df`` and report whether it can be broadcast. Its size is measured during the write."""
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return checkpoint(df), False
    observation = Observation()
    df = checkpoint(
        df.observe(
            observation, F.sum(F.octet_length(F.to_json(F.struct("*")))).alias("bytes")
        )
    )
    return df, (observation.get.get("bytes") or 0) <= BROADCAST_THRESHOLD_BYTES


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses for join planning, which for a stored table is its file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Find keys larger than a quarter of an average partition, and the number of salts (``pieces``) each needs.

    This threshold limits the result to four keys per shuffle partition.
    """
    counts = checkpoint(df.groupBy(F.xxhash64(*on).alias("key_hash")).count())
    rows_per_salt = (counts.agg(F.sum("count")).first()[0] or 0) // (
        4 * get_shuffle_partitions(df.sparkSession)
    ) + 1
    hot_keys = counts.filter(F.col("count") > rows_per_salt)
    return hot_keys.select(
        "key_hash", F.ceil(F.col("count") / rows_per_salt).alias("pieces")
    )
