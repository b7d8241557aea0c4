"""A blocked Bloom filter built from DataFrame operations, used to pre-filter joins.

All bits for a key fall in one 256-bit block, so the filter is a table with one row per block.
Building it takes one aggregation and probing it takes one lookup.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogsift.operators.skew import join_salted

WORDS_PER_BLOCK = 4
KEYS_PER_BLOCK = 16
# Caps the broadcast bitset at 32 MiB. Exceeding capacity only raises the false positive rate.
MAX_BLOCKS = 1 << 20


class BloomFilter:
    """Bloom filter over key columns, with no false negatives and about 0.1% false positives."""

    def __init__(self, keys_df: DataFrame, *columns: str) -> None:
        self.columns = columns
        self.n_blocks = min(keys_df.count() // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
        words = [
            F.bit_or(_bit_mask(first).bitwiseOR(_bit_mask(second))).alias(f"word{word}")
            for word, (first, second) in enumerate(_bits())
        ]
        by_block = self._hashed(keys_df).groupBy(self._block().alias("bloom_block"))
        self.blocks = by_block.agg(F.struct(*words).alias("bloom_words"))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches."""
        may_match = F.col("bloom_words").isNotNull()
        for word, positions in enumerate(_bits()):
            for position in positions:
                may_match &= F.getbit(f"bloom_words.word{word}", position) == 1
        join_condition = self._block() == F.col("bloom_block")
        probed = self._hashed(df).join(F.broadcast(self.blocks), join_condition, "left")
        temp_cols = ["bloom_hash", *self.blocks.columns]
        return probed.filter(may_match).drop(*temp_cols), probed.filter(
            ~may_match
        ).drop(*temp_cols)

    def possible(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self.split(df)[0]

    def _hashed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bloom_hash", F.xxhash64(*self.columns))

    def _block(self) -> Column:
        return F.pmod(F.xxhash64("bloom_hash"), F.lit(self.n_blocks))


def bloom_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Run an exact inner or left join, shuffling only the rows that pass a Bloom filter.

    Hot keys are salted by ``spread_by`` to reduce skew. Both inputs are scanned multiple times.
    """
    candidates, unmatched = BloomFilter(lookup_df, key).split(df)
    joined = join_salted(candidates, lookup_df, [key], [spread_by], how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def _bits() -> list[tuple[Column, Column]]:
    """Derive two bit positions from the hash for each 64-bit word in the block."""
    positions = [
        F.shiftrightunsigned("bloom_hash", 6 * index).bitwiseAND(63).cast("int")
        for index in range(2 * WORDS_PER_BLOCK)
    ]
    return list(zip(positions[::2], positions[1::2]))


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)
