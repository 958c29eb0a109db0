"""A distributed Bloom filter stored as a DataFrame, so it is not limited by the memory of a single machine.

Each key sets a few bits within one 64-bit word. The filter is built by aggregation and probed by a join on word index.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstrata.operators.lookup import lookup_join

# Together these give a false positive rate of about 0.5%.
_BITS_PER_KEY = 15
_NUM_HASHES = 6


def build_bloom_filter(df: DataFrame, key_hash: Column, num_keys: int) -> DataFrame:
    """Build a Bloom filter from 64-bit key hashes, sized for up to about ``num_keys`` distinct keys at 2 bytes each."""
    num_words = num_keys * _BITS_PER_KEY // 64 + 1
    hashes = df.select(key_hash.alias("_hash"))
    bloom_filter = hashes.groupBy(_word_index(num_words).alias("word_no")).agg(
        F.bit_or(_bit_mask()).alias("bits")
    )
    return bloom_filter.withColumn("words", F.lit(num_words).cast("long"))


def probe_bloom_filter(
    df: DataFrame, key_hash: Column, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add boolean column ``output_col``: true if the key might be in the filter, false if it definitely is not."""
    first_row = bloom_filter.select("words").first()
    hashed = df.withColumn("_hash", key_hash).withColumn(
        "word_no", _word_index(first_row.words if first_row else 1)
    )
    all_set = F.col("bits").bitwiseAND(_bit_mask()).eqNullSafe(_bit_mask())
    return lookup_join(hashed, bloom_filter.drop("words"), ["word_no"]).select(
        *df.columns, all_set.alias(output_col)
    )


def _word_index(num_words: int) -> Column:
    return F.pmod(F.xxhash64("_hash"), F.lit(num_words))


def _bit_mask() -> Column:
    bits = [
        F.expr(f"shiftleft(1L, int(shiftright(_hash, {6 * bit}) & 63))")
        for bit in range(_NUM_HASHES)
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
