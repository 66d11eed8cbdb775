"""Dashboard tables over the wide frame.

The dashboard reads the fact joined to its dimensions, fills missing
categories with 'Sin dato', filters it by date range and four categories,
and shows headline KPIs, a daily trend, the case-type share and two
district rankings.  Every table here is an aggregate computed on the
cluster; only the small results are meant to be collected.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelens.functions.formatting import format_decimal, format_short_number, round_half_even
from queuelens.functions.rules import congestion_band
from queuelens.operators.keys import dense_row_numbers
from queuelens.operators.warehouse import WIDE_COLUMNS

NO_DATA = "Sin dato"
ALL = "Todas"
CATEGORIES = ["distrito", "tipo_tramite", "estado", "nivel_congestion"]
HIGH_LEVEL = "alta"

# Share below which the case-type chart prints no percent label.
LABEL_MIN_PCT = 4
RANKING_SIZE = 8


def normalize_frame(wide: DataFrame) -> DataFrame:
    """Rows with a date; missing categories become 'Sin dato'."""
    filled = {c: F.coalesce(F.col(c), F.lit(NO_DATA)) for c in CATEGORIES if c in wide.columns}
    return wide.where(F.col("fecha").isNotNull()).withColumns(filled)


@dataclass(frozen=True)
class Filters:
    """One dashboard filter set; 'Todas', '' or None disables a category."""

    start_date: dt.date | str | None = None
    end_date: dt.date | str | None = None
    district: str | None = ALL
    tramite_type: str | None = ALL
    state: str | None = ALL
    congestion: str | None = ALL

    def predicate(self, raw: bool = False) -> Column:
        """The filter as one column expression.

        With ``raw`` the predicate is written for the wide frame before the
        'Sin dato' fill, so each comparison is on a stored column and reaches
        the Parquet scans (the date on the fact, a district on its dimension).
        """
        preds: list[Column] = []
        if self.start_date and self.end_date:
            start = F.lit(str(self.start_date)).cast("date")
            end = F.lit(str(self.end_date)).cast("date")
            preds.append(F.col("fecha").between(start, end))
        for column, value in (
            ("distrito", self.district),
            ("tipo_tramite", self.tramite_type),
            ("estado", self.state),
            ("nivel_congestion", self.congestion),
        ):
            if value in (None, "", ALL):
                continue
            same = F.col(column) == F.lit(value)
            preds.append(same | F.col(column).isNull() if raw and value == NO_DATA else same)
        return reduce(lambda a, b: a & b, preds, F.lit(True))


def apply_filters(frame: DataFrame, filters: Filters) -> DataFrame:
    """Rows of the normalized frame that match one filter set."""
    return frame.where(filters.predicate())


def filtered_frame(wide: DataFrame, filters: Filters) -> DataFrame:
    """The normalized frame's rows matching ``filters``, filtering first.

    Same rows as ``apply_filters(normalize_frame(wide), filters)``, but the
    comparisons run on the stored columns and are pushed into the scans.
    """
    return normalize_frame(wide.where(filters.predicate(raw=True)))


class RowMeasures:
    """How the numbers of a group of cases come from a frame with a row for each case."""

    def cases(self, where: Column | None = None) -> Column:
        return F.count(F.lit(1)) if where is None else F.count_if(where)

    def total(self, column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    def mean(self, column: str) -> Column:
        return F.avg(F.col(column).cast("double"))


ROWS = RowMeasures()


def _kpi_aggregates(measures: RowMeasures = ROWS) -> list[Column]:
    total = measures.cases()
    high = measures.cases(F.lower(F.col("nivel_congestion")) == HIGH_LEVEL)
    return [
        total.alias("total_tramites"),
        measures.total("personas_cola").alias("personas_cola"),
        measures.mean("tiempo_espera_min").alias("tiempo_prom_espera"),
        measures.mean("promedio_atencion").alias("prom_atencion"),
        measures.mean("personas_por_ventanilla").alias("personas_por_ventanilla"),
        F.try_divide(F.lit(100.0) * high, total).alias("nivel_congestion_pct"),
    ]


KPI_COLUMNS = [
    "total_tramites",
    "personas_cola",
    "tiempo_prom_espera",
    "prom_atencion",
    "personas_por_ventanilla",
    "nivel_congestion_pct",
]


def dashboard_kpis(frame: DataFrame, measures: RowMeasures = ROWS) -> DataFrame:
    """The six headline numbers, one row."""
    return frame.agg(*_kpi_aggregates(measures))


def dashboard_kpis_by_filter(frame: DataFrame) -> DataFrame:
    """Headline numbers for every district x case-type choice, 'Todas' included.

    A cube over the two columns: each input row feeds its own pair, its
    district, its type and the grand total, aggregated map-side first.
    """
    cubed = frame.cube("distrito", "tipo_tramite").agg(
        F.grouping("distrito").alias("_gd"), F.grouping("tipo_tramite").alias("_gt"), *_kpi_aggregates()
    )
    return cubed.select(
        F.when(F.col("_gd") == 1, F.lit(ALL)).otherwise(F.col("distrito")).alias("distrito"),
        F.when(F.col("_gt") == 1, F.lit(ALL)).otherwise(F.col("tipo_tramite")).alias("tipo_tramite"),
        *KPI_COLUMNS,
    )


# Titles of the six KPI cards, in display order.
CARD_TITLES = [
    "TOTAL TRÁMITES",
    "PERSONAS EN COLA",
    "TIEMPO PROM. ESPERA",
    "PROM. ATENCIÓN",
    "PERSONAS / VENTANILLA",
    "NIVEL CONGESTIÓN",
]


def kpi_cards(kpis: DataFrame) -> DataFrame:
    """The six KPI cards as (ordinal, title, value text)."""
    texts = [
        format_short_number(F.col("total_tramites")),
        format_short_number(F.col("personas_cola")),
        format_decimal(F.col("tiempo_prom_espera")),
        format_decimal(F.col("prom_atencion")),
        format_decimal(F.col("personas_por_ventanilla")),
        F.concat(format_decimal(F.col("nivel_congestion_pct")), F.lit("%")),
    ]
    cards = F.array(
        *[
            F.struct(F.lit(i + 1).alias("ordinal"), F.lit(t).alias("title"), v.alias("value"))
            for i, (t, v) in enumerate(zip(CARD_TITLES, texts))
        ]
    )
    return kpis.select(F.inline(cards))


def daily_trend(frame: DataFrame, measures: RowMeasures = ROWS) -> DataFrame:
    """Cases per date, ascending; days without cases are absent."""
    return frame.groupBy("fecha").agg(measures.cases().alias("tramites")).orderBy("fecha")


def category_share(frame: DataFrame, column: str = "tipo_tramite", measures: RowMeasures = ROWS) -> DataFrame:
    """Count, percent of all rows and chart label per value of ``column``.

    The grand total is a window over the grouped result, whose size is the
    number of distinct values, not the number of rows.
    """
    counts = frame.groupBy(column).agg(measures.cases().alias("tramites"))
    pct = F.lit(100.0) * F.col("tramites") / F.sum("tramites").over(Window.partitionBy())
    shares = counts.withColumn("pct", pct)
    label = F.when(
        F.col("pct") >= LABEL_MIN_PCT,
        F.concat(round_half_even(F.col("pct")).cast("bigint").cast("string"), F.lit("%")),
    ).otherwise(F.lit(""))
    return shares.withColumn("label", label).orderBy(F.desc("tramites"), column)


def filter_options(frame: DataFrame) -> DataFrame:
    """(filter, position, value): 'Todas' at 0, then sorted distinct values."""
    stacked = frame.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("filter"), F.col(c).alias("value")) for c in CATEGORIES])
        )
    )
    values = stacked.where(F.col("value").isNotNull()).distinct()
    ranked = values.select(
        "filter",
        F.row_number().over(Window.partitionBy("filter").orderBy("value")).alias("position"),
        "value",
    )
    heads = frame.sparkSession.createDataFrame(
        [(c, 0, ALL) for c in CATEGORIES], "filter string, position int, value string"
    )
    return heads.unionByName(ranked)


def date_bounds(frame: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """Earliest and latest date; the run date (today by default) when empty."""
    fallback = F.lit(run_date).cast("date") if run_date else F.current_date()
    return frame.agg(
        F.coalesce(F.min("fecha"), fallback).alias("min_fecha"),
        F.coalesce(F.max("fecha"), fallback).alias("max_fecha"),
    )


def most_congested(frame: DataFrame, k: int = RANKING_SIZE, measures: RowMeasures = ROWS) -> DataFrame:
    """The k districts with the largest total queue, then mean wait (unrounded).

    ``orderBy`` + ``limit`` plans as a per-partition top-k merged once.
    """
    per_district = frame.groupBy("distrito").agg(
        measures.total("personas_cola").alias("total_personas_cola"),
        measures.mean("tiempo_espera_min").alias("promedio_espera"),
    )
    order = [F.desc("total_personas_cola"), F.desc_nulls_last("promedio_espera"), F.asc("distrito")]
    rank = F.row_number().over(Window.orderBy(*order))
    return per_district.orderBy(*order).limit(k).select(rank.alias("rank"), *per_district.columns)


def congestion_ranking(frame: DataFrame, k: int = RANKING_SIZE) -> DataFrame:
    """The k most congested districts as shown: the mean wait with one decimal, ties to even, and a text band.

    The band comes from the unrounded mean.
    """
    mean = F.col("promedio_espera")
    return most_congested(frame, k).select(
        "rank",
        "distrito",
        "total_personas_cola",
        round_half_even(mean, 1).alias("promedio_espera"),
        congestion_band(mean).alias("nivel_congestion_texto"),
    )


def top_districts(frame: DataFrame, k: int = RANKING_SIZE, measures: RowMeasures = ROWS) -> DataFrame:
    """The k districts with most cases, numbered smallest to largest."""
    counts = frame.groupBy("distrito").agg(measures.cases().alias("tramites"))
    top = counts.orderBy(F.desc("tramites"), F.asc("distrito")).limit(k)
    position = F.row_number().over(Window.orderBy(F.asc("tramites"), F.desc("distrito")))
    return top.select(position.alias("position"), "distrito", "tramites")


def panel_values(frame: DataFrame, measures: RowMeasures = ROWS) -> DataFrame:
    """The numbers behind the panels as one table: panel, item, metric, value.

    ``item`` is the date, case type or district that a number belongs to, '' for the headline KPIs.
    """
    panels = [
        ("dashboard_kpis", dashboard_kpis(frame, measures), F.lit(""), KPI_COLUMNS),
        ("daily_trend", daily_trend(frame, measures), F.col("fecha").cast("string"), ["tramites"]),
        ("case_type_share", category_share(frame, measures=measures), F.col("tipo_tramite"), ["tramites", "pct"]),
        ("congestion_ranking", most_congested(frame, measures=measures), F.col("distrito"), ["rank", "total_personas_cola", "promedio_espera"]),
        ("top_districts_by_cases", top_districts(frame, measures=measures), F.col("distrito"), ["position", "tramites"]),
    ]
    parts = []
    for name, table, item, metrics in panels:
        values = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
        parts.append(table.select(F.lit(name).alias("panel"), item.alias("item"), F.inline(F.array(*values))))
    return reduce(DataFrame.unionByName, parts)


def detail_rows(filtered: DataFrame) -> DataFrame:
    """Filtered wide rows numbered by date descending, then district.

    Numbering uses the distributed dense row numbers, so the table can be
    as large as the fact.
    """
    order = [F.col("fecha").desc(), F.col("distrito").asc(), *[F.col(c).asc_nulls_first() for c in WIDE_COLUMNS[2:]]]
    numbered = dense_row_numbers(filtered.select(*WIDE_COLUMNS), order, "row_order", "int")
    return numbered
