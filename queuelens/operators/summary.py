"""A daily summary of the warehouse, small enough to answer the dashboard for any filter without its facts.

The summary is kept as partial sums: a merge adds the sums of what it changes, and readers add them up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.operators.dashboard import RowMeasures, normalize_frame

KEYS = ["fecha", "distrito", "tipo_tramite", "estado", "nivel_congestion"]
#: Summed measures and the types of their sums.
SUMS = {
    "personas_cola": "bigint",
    "tiempo_espera_min": "bigint",
    "promedio_atencion": "decimal(15,2)",
    "personas_por_ventanilla": "decimal(15,2)",
}


class SummaryMeasures(RowMeasures):
    """How the numbers of a group of cases come from the rows of the summary."""

    def cases(self, where: Column | None = None) -> Column:
        return F.coalesce(F.sum("tramites" if where is None else F.when(where, F.col("tramites"))), F.lit(0))

    def total(self, column: str) -> Column:
        return super().total(f"sum_{column}")

    def mean(self, column: str) -> Column:
        return F.try_divide(F.sum(f"sum_{column}").cast("double"), F.sum(f"n_{column}"))


SUMMARY = SummaryMeasures()


def summarize(wide: DataFrame) -> DataFrame:
    """Cases, sums and counts of the measures per day, district, type, status and level.

    Rows of the wide frame without a date, district, type or status are left out.
    """
    rows = normalize_frame(wide.na.drop(subset=KEYS[:-1]))
    measures = []
    for c, kind in SUMS.items():
        measures += [F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(f"sum_{c}"), F.count(c).alias(f"n_{c}")]
    return rows.groupBy(KEYS).agg(F.count(F.lit(1)).alias("tramites"), *measures)


def take_back(sums: DataFrame) -> DataFrame:
    """Partial sums that cancel the given ones."""
    return sums.select(*KEYS, *[(-F.col(c)).cast(kind).alias(c) for c, kind in sums.dtypes if c not in KEYS])


def add_up(parts: DataFrame) -> DataFrame:
    """One row per key from partial sums; keys without cases are left out."""
    sums = parts.groupBy(KEYS).agg(*[F.sum(c).cast(kind).alias(c) for c, kind in parts.dtypes if c not in KEYS])
    return sums.where("tramites > 0")
