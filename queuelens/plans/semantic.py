"""Semantic-layer jobs: KPIs on the fact, targets, history and top districts."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from queuelens.operators import semantic
from queuelens.sources.sinks import append_kpi_history
from queuelens.sources.tables import kpi_history, read_table


def semantic_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Attendance rate, cancellation rate and mean wait of the fact."""
    return semantic.semantic_kpis(read_table(spark, root, "fact_tramites"))


def kpi_targets(spark: SparkSession, root: str) -> DataFrame:
    """The three KPIs with targets and whether each is met."""
    return semantic.kpi_targets(semantic.semantic_kpis(read_table(spark, root, "fact_tramites")))


def district_productivity_top5(spark: SparkSession, root: str) -> DataFrame:
    """The five districts with most fact rows."""
    return semantic.district_productivity(
        read_table(spark, root, "fact_tramites"), read_table(spark, root, "dim_geografia")
    )


def kpi_history_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly history of each KPI."""
    return semantic.kpi_history_trend(kpi_history(spark, root))


def kpi_by_status(spark: SparkSession, root: str) -> DataFrame:
    """The three KPIs of each case status."""
    return semantic.kpis_by_status(read_table(spark, root, "fact_tramites"), read_table(spark, root, "dim_estado"))


def semantic_page(spark: SparkSession, root: str) -> DataFrame:
    """The KPI cards and the productivity table as the semantic page words them."""
    return semantic.semantic_page(semantic_kpis(spark, root), district_productivity_top5(spark, root))


@dataclass
class SemanticLayerResult:
    kpis: DataFrame
    top_districts: DataFrame


def run_semantic_layer(
    spark: SparkSession, root: str, history_path: str, at: dt.datetime
) -> SemanticLayerResult:
    """Compute the KPIs of ``root``'s fact, append them to the history at
    ``history_path`` and return them with the top-5 districts.

    An empty fact raises before anything is appended.
    """
    fact = read_table(spark, root, "fact_tramites")
    kpis = append_kpi_history(spark, semantic.semantic_kpis(fact), history_path, at)
    top = semantic.district_productivity(fact, read_table(spark, root, "dim_geografia"))
    return SemanticLayerResult(kpis=kpis, top_districts=top)
