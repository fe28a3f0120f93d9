"""Join helpers that handle data skew and avoid shuffling a large table for a few keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Broadcasting this many 64-bit hashes takes about 100 MB.
MAX_BROADCAST_KEYS = 2_000_000

# Maximum Bloom filter size in 64-bit words. Each key sets a few bits within a single word.
FILTER_WORDS = 2**19
_BITS_PER_KEY = 4


def prefilter(
    df: DataFrame, keys: DataFrame, on: Sequence[Column | str] = ()
) -> DataFrame:
    """Drop rows of ``df`` that cannot match a row of ``keys``, ahead of the exact join.

    ``on`` lists the join keys in ``df`` and defaults to the column names of ``keys``. The keys are
    counted eagerly. Up to ``MAX_BROADCAST_KEYS``, their hashes are broadcast so rows are filtered
    without a shuffle. Above that, ``df`` is returned unchanged for the shuffle join to filter.
    """
    if keys.count() > MAX_BROADCAST_KEYS:
        return df
    hashes = keys.select(xxhash64(*keys.columns).alias("_wanted"))
    hash_matches = xxhash64(*(on or keys.columns)) == col("_wanted")
    return df.join(broadcast(hashes), hash_matches, "left_semi")


def single_bit(index: Column) -> Column:
    """Return a 64-bit mask with only bit ``index`` modulo 64 set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), index.bitwiseAND(63).cast("int")
    )


def _with_filter_bits(df: DataFrame, key: Sequence[Column | str]) -> DataFrame:
    bits = [single_bit(shiftright("_digest", 6 * i)) for i in range(_BITS_PER_KEY)]
    word_index = pmod(shiftright("_digest", 6 * _BITS_PER_KEY), lit(FILTER_WORDS))
    bloom_cols = {
        "_word": word_index,
        "_bits": reduce(lambda acc, bit: acc.bitwiseOR(bit), bits),
    }
    return df.withColumn("_digest", xxhash64(*key)).withColumns(bloom_cols)


def split_by_bloom_filter(
    df: DataFrame,
    keys: DataFrame,
    on: Sequence[Column | str] = (),
    also: Column | bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys`` and rows that cannot, without shuffling it.

    See ``prefilter`` for ``on``. The broadcast Bloom filter is bounded in size, so more keys only
    raise the false positive rate. Rows that satisfy ``also`` are included in the first DataFrame
    too. That condition must never be null.
    """
    words = _with_filter_bits(keys, keys.columns).groupBy("_word")
    bloom = broadcast(words.agg(bit_or("_bits").alias("_set")))
    rows = _with_filter_bits(df, on or keys.columns).join(bloom, "_word", "left")
    may_match = col("_set").bitwiseAND(col("_bits")).eqNullSafe(col("_bits")) | also
    return rows.filter(may_match).select(*df.columns), rows.filter(~may_match).select(
        *df.columns
    )


def _semi_join_keys(
    df: DataFrame, keys: DataFrame, on: Sequence[Column | str]
) -> DataFrame:
    aliases = [f"_key_{i}" for i in range(len(keys.columns))]
    left_keys = [
        col(key) if isinstance(key, str) else key for key in on or keys.columns
    ]
    join_conditions = [key == col(name) for key, name in zip(left_keys, aliases)]
    return df.join(keys.toDF(*aliases), join_conditions, "left_semi")


def matching(
    df: DataFrame, keys: DataFrame, on: Sequence[Column | str] = ()
) -> DataFrame:
    """Prefilter ``df``, then semi-join it with ``keys``. See ``prefilter`` for ``on``."""
    return _semi_join_keys(prefilter(df, keys, on), keys, on)


def semi_join_many_keys(
    df: DataFrame, keys: DataFrame, on: Sequence[Column | str] = ()
) -> DataFrame:
    """Like ``matching``, but use a Bloom filter for keys that may exceed the broadcast limit."""
    candidates, _ = split_by_bloom_filter(df, keys, on)
    return _semi_join_keys(candidates, keys, on)


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to their per-key aggregates, tolerating heavily skewed keys.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. A side already grouped by the keys would skip it, so a redundant join key forces one.
    """
    left, right = (side.withColumn("_hash", F.hash(*keys)) for side in (df, summary))
    return left.join(right, [*keys, "_hash"], how).drop("_hash")


def with_group_total(
    df: DataFrame, keys: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add the per-group sum of ``column`` as ``name``. The grouping keys must not be null.

    Uses a join because a window function would send all rows of a skewed key to one task.
    """
    return join_summary(df, df.groupBy(*keys).agg(F.sum(column).alias(name)), keys)
