"""Keep rows out of a shuffle when their key surely has no partner."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Bits of the filter: 8 MB however many keys there are. With very many keys it lets more rows pass, never fewer.
BITS = 1 << 26


def mark_possible(df: DataFrame, key: str, keys: DataFrame, flag: str) -> DataFrame:
    """``df`` with a boolean ``flag``: false only where the whole number ``key`` is not in the column of that name in ``keys``."""
    def bit(column: str):
        return F.pmod(F.xxhash64(column), F.lit(BITS))

    maps = (keys.select(bit(key).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("filter_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("filter_bits")))
    place = F.bitmap_bit_position(bit(key))
    byte = F.conv(F.hex(F.substring("filter_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (df.withColumn("filter_bucket", F.bitmap_bucket_number(bit(key)))
            .join(F.broadcast(maps), "filter_bucket", "left")
            .withColumn(flag, F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False)))
            .drop("filter_bucket", "filter_bits"))
