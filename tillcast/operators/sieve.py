"""Bloom filter that excludes non-matching rows from a join's shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions import all_not_null

# Maximum Bloom filter size in 64-bit words. A million keys give a 3% false positive rate.
SIEVE_WORDS = 2**19


def split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``probe_df`` into rows whose key may be in ``build_df`` and rows that cannot match.

    Rows with a null key never match. Each key of ``build_df`` sets one bit in a bounded-size
    bitmap, which is broadcast to avoid shuffling ``probe_df``. The candidates can include false
    positives, so they still need an exact join. Use an inner or left join: Spark would push a semi
    or anti join below the Bloom filter.
    """
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(probe_df.schema[key].dataType) for key in keys)
    )
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(SIEVE_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = build_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    probed = probe_df.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_match = all_not_null(*keys) & (
        F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    )
    candidates, unmatched = (
        probed.filter(condition).drop("_word", "_bits")
        for condition in (might_match, ~might_match)
    )
    return candidates, unmatched
