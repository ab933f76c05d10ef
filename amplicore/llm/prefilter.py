"""Leave out rows without a partner before a shuffle, by a table of bits of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the table; it is broadcast as at most one row for every 64 of them, whatever the size of the data.
BITS = 1 << 24


def likely_in(rows: DataFrame, key: Column, wanted: DataFrame, column: str) -> DataFrame:
    """Those of ``rows`` whose ``key`` is in ``wanted[column]``, and a few others.

    Every wanted key sets one bit, so no wanted row is lost. The more keys are
    wanted, the more other rows pass; an exact join must follow.
    """
    def word(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(BITS // 64))

    def bit(value: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(value, F.lit(1)), F.lit(64)).cast("int"))

    words = wanted.groupBy(word(F.col(column)).alias("_word")).agg(F.bit_or(bit(F.col(column))).alias("_bits"))
    found = rows.join(F.broadcast(words), word(key) == F.col("_word")).where(F.col("_bits").bitwiseAND(bit(key)) != 0)
    return found.drop("_word", "_bits")
