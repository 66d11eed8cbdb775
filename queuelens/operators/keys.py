"""Dense, repeatable row numbers on tables of any size.

``row_number()`` over an unpartitioned window sends every row to one task.
Here the rows are range-partitioned and sorted by the full ordering (so one
heavy leading value is still split on the later columns), each row takes its
partition index and its position inside the partition from
``monotonically_increasing_id``, and the sorted result is written once to
the checkpoint folder so that those positions can never change on
recomputation.  Per-partition row counts (one row per partition) then give
each partition its starting offset.  Equal rows get distinct consecutive
numbers; which of two equal rows gets which number does not matter because
they are equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelens.session import materialize

# monotonically_increasing_id puts the partition index in the upper 31 bits
# and the record position inside the partition in the lower 33 bits.
_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def _sort_key(c: str | Column) -> Column:
    """Ascending with NULLs first unless the column already says otherwise."""
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def dense_row_numbers(df: DataFrame, order_by: Sequence[str | Column], key: str, key_type: str = "bigint") -> DataFrame:
    """Add ``key`` numbering the rows 1..n in ``order_by`` order, without gaps.

    For tables that grow with the data.  ``order_by`` holds column names
    (ascending, NULLs first) or sort expressions such as ``F.col('fecha').desc()``.
    """
    ordering = [_sort_key(c) for c in order_by]
    ranged = materialize(df.orderBy(*ordering).withColumn("_mid", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright(F.col("_mid"), _POSITION_BITS)
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: bounded by the partition count, not by the data.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
    )
    numbered = ranged.join(F.broadcast(offsets), part == F.col("_part"))
    number = F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_POSITION_MASK)) + 1
    return numbered.select(number.cast(key_type).alias(key), *df.columns)


def category_keys(values: DataFrame, order_by: Sequence[str | Column], key: str) -> DataFrame:
    """Number the distinct rows of ``values`` 1..n; the key column comes first.

    For names of categories (case types, districts, statuses), whose distinct
    values are few whatever the size of the table: one sorted window numbers them.
    """
    distinct = values.distinct()
    number = F.row_number().over(Window.orderBy(*[_sort_key(c) for c in order_by]))
    return distinct.select(number.cast("bigint").alias(key), *values.columns)
