"""Analytics jobs over the published warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.operators import analytics, spellings
from queuelens.operators.ml import drop_incomplete
from queuelens.plans.common import wide_frame
from queuelens.session import materialize, work_path
from queuelens.sources.tables import WIDE_TABLES, read_table, read_warehouse


def monthly_district_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cases, queue, wait and high share per month and district."""
    return analytics.monthly_district_summary(wide_frame(spark, root), read_table(spark, root, "dim_tiempo"))


def weekday_congestion_profile(spark: SparkSession, root: str) -> DataFrame:
    """Cases, active days, wait and high share per weekday."""
    return analytics.weekday_congestion_profile(wide_frame(spark, root), read_table(spark, root, "dim_tiempo"))


def approx_distinct_cases_by_district(spark: SparkSession, root: str) -> DataFrame:
    """Rows and an approximate count of distinct cases per district."""
    wh = read_warehouse(spark, root)
    rows = wh.fact_tramites.join(wh.dim_tramite.select("sk_tramite", "id_tramite"), "sk_tramite").join(
        wh.dim_geografia.select("id_distrito", "distrito"), "id_distrito"
    )
    return analytics.approx_distinct_cases(rows)


def approx_wait_quantiles_by_district(spark: SparkSession, root: str) -> DataFrame:
    """Rows and approximate median and 90th percentile of the wait per district."""
    return analytics.approx_wait_quantiles(wide_frame(spark, root))


def classify_congestion(spark: SparkSession, root: str) -> DataFrame:
    """The rule-derived congestion level of every fact row."""
    return analytics.classify_congestion(read_table(spark, root, "fact_tramites"))


def label_rule_disagreements(spark: SparkSession, root: str) -> DataFrame:
    """Per district, stored levels that differ from the rule."""
    return analytics.label_rule_disagreements(
        read_table(spark, root, "fact_tramites"), read_table(spark, root, "dim_geografia")
    )


def drop_incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    """Wide rows with every value training and ranking need."""
    needed = ["tipo_tramite", "distrito", "personas_cola", "tiempo_espera_min", "nivel_congestion"]
    return drop_incomplete(wide_frame(spark, root), needed)


def current_case_status(spark: SparkSession, root: str) -> DataFrame:
    """Current status, district and dates of every case."""
    tables = (read_table(spark, root, name) for name in ("fact_tramites", "dim_tramite", "dim_geografia", "dim_estado"))
    return analytics.current_case_status(*tables)


def case_bottlenecks(spark: SparkSession, root: str) -> DataFrame:
    """How long cases stay in each status before they move to the next; spellings of a status count as one."""
    tables = {name: read_table(spark, root, name) for name in WIDE_TABLES}
    members = spellings.merged_members(tables).where(F.col("dimension") == "estado")
    statuses = members.select(F.col("id").alias("id_estado"), F.col("merged_id").alias("status_id"), F.col("merged_name").alias("estado"))
    return analytics.case_bottlenecks(tables["fact_tramites"], statuses)


def wait_drivers(spark: SparkSession, root: str) -> DataFrame:
    """How much the wait depends on district, type, status, open counters, weekday and month."""
    return analytics.wait_drivers(wide_frame(spark, root))


def forecast_daily_cases(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Each district's daily cases, forecast four weeks ahead; the error on the last four weeks is stored under ``target``."""
    target = target or work_path(spark, "forecast")
    counts = materialize(wide_frame(spark, root).where("fecha IS NOT NULL").groupBy("distrito", "fecha").agg(F.count(F.lit(1)).alias("tramites")), "daily-cases")
    forecast = analytics.forecast_daily_cases(counts)
    analytics.forecast_error(counts, forecast).write.parquet(f"{target}/error")
    return forecast
