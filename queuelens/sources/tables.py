"""Readers for the Parquet tables the jobs work on.

A *root* is a folder holding one ``<table>.parquet`` per table: the upload
tables (``case_uploads``, ``upload_files``), the published snowflake
warehouse and the KPI history.

A root may also hold ``_parts``, a list of the folders that each table consists of.  That way a
new version of a warehouse shares all rows that it has in common with earlier ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.session import configure, path_exists

UPLOAD_CELLS = [
    "id_tramite",
    "distrito",
    "tipo_tramite",
    "fecha",
    "personas_cola",
    "tiempo_espera_min",
    "ventanillas",
    "estado",
    "promedio_atencion",
    "personas_por_ventanilla",
    "nivel_congestion",
    "oficina",
    "duracion_horas",
    "tiempo_atencion_horas",
]

WAREHOUSE_TABLES = [
    "dim_tipo_tramite",
    "dim_tramite",
    "dim_geografia",
    "dim_estado",
    "dim_tiempo",
    "fact_tramites",
]


_PARTS = "table string, position int, path string"
#: Types that cases got after their row was stored; read with ``dim_tramite``, as few rows as there were corrections.
CASE_TYPES = "dim_tramite_types"


def parts_of_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, list[str]]:
    """The folders that each table consists of, oldest first; none for a table that the root lacks."""
    root = root.rstrip("/")
    if path_exists(spark, f"{root}/_parts"):
        rows = spark.read.schema(_PARTS).json(f"{root}/_parts").collect()
        rows.sort(key=lambda r: r["position"])
        return {name: [r["path"] for r in rows if r["table"] == name] for name in names}
    paths = {name: f"{root}/{name}.parquet" for name in names}
    return {name: [path] if path_exists(spark, path) else [] for name, path in paths.items()}


def table_parts(spark: SparkSession, root: str, name: str) -> list[str]:
    """The folders that one table consists of."""
    return parts_of_tables(spark, root, [name])[name]


def write_parts(spark: SparkSession, root: str, parts: dict[str, list[str]]) -> None:
    """Make ``root`` a folder whose tables consist of the given folders."""
    rows = [(name, position, path) for name, paths in parts.items() for position, path in enumerate(paths)]
    spark.createDataFrame(rows, _PARTS).coalesce(1).write.json(f"{root}/_parts")


def read_tables(spark: SparkSession, root: str, names: Sequence[str]) -> dict[str, DataFrame]:
    """Several tables of a root folder by name."""
    configure(spark)
    parts = parts_of_tables(spark, root, [*names, CASE_TYPES] if "dim_tramite" in names else names)
    tables = {name: spark.read.parquet(*(parts[name] or [f"{root.rstrip('/')}/{name}.parquet"])) for name in names}
    if parts.get(CASE_TYPES):
        tables["dim_tramite"] = with_case_types(tables["dim_tramite"], spark.read.parquet(*parts[CASE_TYPES]))
    return tables


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a root folder."""
    return read_tables(spark, root, [name])[name]


def with_case_types(cases: DataFrame, types: DataFrame) -> DataFrame:
    """The case dimension with later types in place of stored ones; ``types`` has each ``sk_tramite`` once."""
    types = types.select("sk_tramite", F.col("id_tipo_tramite").alias("_corrected"))
    known = cases.join(types, "sk_tramite", "left")
    return known.withColumn("id_tipo_tramite", F.coalesce("_corrected", "id_tipo_tramite")).select(cases.columns)


def case_uploads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "case_uploads")


def upload_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "upload_files")


def kpi_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "factkpis")


@dataclass(frozen=True)
class Warehouse:
    """The six snowflake tables as DataFrames."""

    dim_tipo_tramite: DataFrame
    dim_tramite: DataFrame
    dim_geografia: DataFrame
    dim_estado: DataFrame
    dim_tiempo: DataFrame
    fact_tramites: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in WAREHOUSE_TABLES}


# What the wide frame joins, in the order of its joins.
WIDE_TABLES = ["fact_tramites", "dim_tramite", "dim_tipo_tramite", "dim_geografia", "dim_estado"]


def read_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Lazily open the six warehouse tables of a root folder."""
    return Warehouse(**read_tables(spark, root, WAREHOUSE_TABLES))
