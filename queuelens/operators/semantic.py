"""Semantic layer: the three published KPIs, their targets and history.

'Attendance' and 'cancellation' are read from the congestion level: the
share of rows at a low or medium level, and the share at a high level.
Levels spelled any other way count only in the denominator, so the two
rates need not add up to 100.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelens.functions.formatting import two_decimals


@dataclass(frozen=True)
class KpiSpec:
    name: str
    value_column: str
    target: float
    higher_is_better: bool

    def met(self, value: Column, target: Column) -> Column:
        return value >= target if self.higher_is_better else value <= target


# The published KPIs, their history names and targets.
KPIS = [
    KpiSpec("Tasa Asistencia", "asistencia", 85.0, True),
    KpiSpec("Tasa Cancelacion", "cancelacion", 10.0, False),
    KpiSpec("Tiempo Promedio", "tiempo_promedio", 30.0, False),
]
ATTENDED_LEVELS = ["BAJA", "MEDIA"]
CANCELLED_LEVELS = ["ALTA"]

EMPTY_FACT = "the fact table is empty: no KPIs to compute"

HISTORY_SCHEMA = "kpikey bigint, nombrekpi string, valor decimal(10,2), meta decimal(10,2), fechacalculo timestamp"


def _kpis(fact: DataFrame, *by: str) -> DataFrame:
    """total, asistencia, cancelacion, tiempo_promedio for each group of fact rows."""
    level = F.upper(F.col("nivel_congestion"))
    total = F.count(F.lit(1))
    return fact.groupBy(*by).agg(
        total.alias("total"),
        F.try_divide(F.lit(100.0) * F.count_if(level.isin(ATTENDED_LEVELS)), total).alias("asistencia"),
        F.try_divide(F.lit(100.0) * F.count_if(level.isin(CANCELLED_LEVELS)), total).alias("cancelacion"),
        F.avg(F.col("tiempo_espera_min").cast("double")).alias("tiempo_promedio"),
    )


def semantic_kpis(fact: DataFrame) -> DataFrame:
    """total, asistencia, cancelacion, tiempo_promedio over all fact rows.

    An empty fact raises when any of the columns is computed.
    """
    kpis = _kpis(fact)
    empty = F.raise_error(F.lit(EMPTY_FACT))
    # The guard stands in every column, as a column that isn't read isn't computed.
    return kpis.select(
        *(F.when(F.col("total") == 0, empty.cast(kind)).otherwise(F.col(name)).alias(name) for name, kind in kpis.dtypes)
    )


def kpis_by_status(fact: DataFrame, dim_estado: DataFrame) -> DataFrame:
    """The KPIs of each case status, as shares of the status's own rows.

    Attendance and cancellation are read from the congestion level, not from the status; this
    table shows how the two relate.  Rows without a known status form one row with a NULL status.
    """
    if fact.isEmpty():
        raise ValueError(EMPTY_FACT)
    return _kpis(fact.join(dim_estado.select("id_estado", "estado"), "id_estado", "left"), "estado")


def kpi_targets(kpis: DataFrame) -> DataFrame:
    """The KPIs in long form: nombrekpi, valor, meta, met."""
    rows = F.array(
        *[
            F.struct(
                F.lit(k.name).alias("nombrekpi"),
                F.col(k.value_column).cast("double").alias("valor"),
                F.lit(k.target).alias("meta"),
                k.met(F.col(k.value_column), F.lit(k.target)).alias("met"),
            )
            for k in KPIS
        ]
    )
    return kpis.select(F.inline(rows))


def kpi_rows(kpis: DataFrame, at: dt.datetime, first_key: Column) -> DataFrame:
    """The three new history rows with keys first_key, +1, +2.

    ``valor`` and ``meta`` are decimal(10,2), rounded half up.  A time without
    a zone is taken as UTC, whatever the zone of the machine.
    """
    at = at.replace(tzinfo=dt.UTC) if at.tzinfo is None else at
    rows = F.array(
        *[
            F.struct(
                (first_key + i).cast("bigint").alias("kpikey"),
                F.lit(k.name).alias("nombrekpi"),
                F.col(k.value_column).cast("decimal(10,2)").alias("valor"),
                F.lit(k.target).cast("decimal(10,2)").alias("meta"),
                F.timestamp_micros(F.lit(round(at.timestamp() * 1_000_000))).alias("fechacalculo"),
                k.met(
                    F.col(k.value_column).cast("decimal(10,2)"),
                    F.lit(k.target).cast("decimal(10,2)"),
                ).alias("met"),
            )
            for i, k in enumerate(KPIS)
        ]
    )
    return kpis.select(F.inline(rows))


def district_productivity(fact: DataFrame, dim_geografia: DataFrame, k: int = 5) -> DataFrame:
    """The k districts with most fact rows (the productivity index)."""
    counts = (
        fact.join(dim_geografia.select("id_distrito", "distrito"), "id_distrito")
        .groupBy("distrito")
        .agg(F.count(F.lit(1)).alias("tramites"))
    )
    top = counts.orderBy(F.desc("tramites"), F.asc("distrito")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("tramites"), F.asc("distrito")))
    return top.select(
        rank.alias("rank"),
        "distrito",
        "tramites",
        F.col("tramites").cast("double").alias("kpi_productividad"),
    )


def kpi_history_trend(history: DataFrame) -> DataFrame:
    """Per KPI and UTC month: calculations, mean, last value and target, met."""
    month = F.trunc(F.to_date(F.col("fechacalculo")), "month")
    latest = F.struct("fechacalculo", "kpikey")
    grouped = history.groupBy("nombrekpi", month.alias("month")).agg(
        F.count(F.lit(1)).alias("calculations"),
        F.avg(F.col("valor").cast("double")).alias("avg_valor"),
        F.max_by(F.struct("valor", "meta"), latest).alias("_last"),
    )
    met = None
    for k in KPIS:
        cond = F.col("nombrekpi") == k.name
        test = k.met(F.col("_last.valor"), F.col("_last.meta"))
        met = F.when(cond, test) if met is None else met.when(cond, test)
    return grouped.select(
        "nombrekpi",
        "month",
        "calculations",
        "avg_valor",
        F.col("_last.valor").alias("last_valor"),
        F.col("_last.meta").alias("meta"),
        met.alias("met"),
    )


# Titles and units of the KPI cards on the semantic page, in the order of KPIS.
CARDS = [
    ("Tasa de Atención Eficiente", "%"),
    ("Tasa de Abandono / Congestión Alta", "%"),
    ("Tiempo Promedio de Espera", " min"),
]


def semantic_page(kpis: DataFrame, top_districts: DataFrame) -> DataFrame:
    """The semantic page as text: section, position, title, tramites, value, meta.

    Section ``kpi`` holds the three cards with their targets, ``distrito`` the productivity table.
    """
    cards = F.array(
        *[
            F.struct(
                F.lit("kpi").alias("section"),
                F.lit(i).alias("position"),
                F.lit(title).alias("title"),
                F.lit(None).cast("bigint").alias("tramites"),
                F.concat(two_decimals(F.col(k.value_column)), F.lit(unit)).alias("value"),
                F.lit(f"{'>=' if k.higher_is_better else '<='} {k.target:.2f}{unit}").alias("meta"),
            )
            for i, (k, (title, unit)) in enumerate(zip(KPIS, CARDS, strict=True), start=1)
        ]
    )
    districts = top_districts.select(
        F.lit("distrito").alias("section"),
        F.col("rank").alias("position"),
        F.col("distrito").alias("title"),
        "tramites",
        two_decimals(F.col("kpi_productividad")).alias("value"),
        F.lit(None).cast("string").alias("meta"),
    )
    return kpis.select(F.inline(cards)).unionByName(districts)
