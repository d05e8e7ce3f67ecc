"""Use a Bloom filter to isolate the few rows that a join could match, without a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.bloom import BloomFilter
from tallyroll.storage.scratch import materialize


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys_df`` and rows that definitely do not.

    Matching is null-safe and uses all columns of ``keys_df``. Each output scans ``df`` separately.
    """
    # Equal values of different types have different hashes.
    if df.select(keys_df.columns).dtypes != keys_df.dtypes:
        return df, df.filter(F.lit(False))
    key_hash = F.xxhash64(*keys_df.columns)
    return BloomFilter(materialize(keys_df.select(key_hash.alias("key")))).split(
        df, key_hash
    )
