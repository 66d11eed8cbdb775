"""Adding a staging batch to existing warehouse tables, new keys after the largest old ones.

``old`` is the warehouse before the merge; ``tables`` holds the tables of the new version, as far as
they are stored.  Each step returns the new rows of one table; old rows are never copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.operators.keys import category_keys, dense_row_numbers
from queuelens.operators.staging import ROW_ID
from queuelens.operators.warehouse import (
    DISTRICT_DIMENSION,
    FACT_COLUMNS,
    MEASURES,
    STATUS_DIMENSION,
    TYPE_DIMENSION,
    DimensionSpec,
    build_date_dimension,
)
from queuelens.session import materialize
from queuelens.sources.tables import CASE_TYPES, Warehouse


def last_key(table: DataFrame, key: str) -> int:
    """The largest key of a table, 0 when it is empty."""
    return table.agg(F.max(key)).first()[0] or 0


def _typed_cases(dim_tramite: DataFrame, dim_type: DataFrame) -> DataFrame:
    """id_tramite, sk_tramite and tipo_tramite (NULL if unknown) of each case, by its smallest key."""
    cases = dim_tramite.groupBy("id_tramite").agg(
        F.min("sk_tramite").alias("sk_tramite"), F.min_by("id_tipo_tramite", "sk_tramite").alias("id_tipo_tramite")
    )
    return cases.join(dim_type, "id_tipo_tramite", "left").select("id_tramite", "sk_tramite", "tipo_tramite")


def _types_given(batch: DataFrame) -> DataFrame:
    """The first and last type that the batch gives each case id; NULL when it gives none."""
    rows = batch.where(F.col("id_tramite").isNotNull())
    return rows.groupBy("id_tramite").agg(F.min("tipo_tramite").alias("_given"), F.max("tipo_tramite").alias("_other"))


def conflicting_cases(accepted: DataFrame, old: Warehouse) -> DataFrame:
    """Case ids whose types in the batch differ from each other or from the warehouse."""
    known = _typed_cases(old.dim_tramite, old.dim_tipo_tramite)
    both = _types_given(accepted).join(known, "id_tramite", "left")
    differs = (F.col("_given") != F.col("_other")) | (F.col("_given") != F.col("tipo_tramite"))
    return both.where(differs).select("id_tramite")


def _new_names(dim: DataFrame, batch: DataFrame, spec: DimensionSpec) -> DataFrame:
    names = batch.select(spec.column).where(F.col(spec.column).isNotNull()).distinct()
    new = category_keys(names.join(dim, spec.column, "left_anti"), [spec.column], spec.key)
    return new.withColumn(spec.key, F.col(spec.key) + last_key(dim, spec.key))


def _new_dates(dim: DataFrame, batch: DataFrame) -> DataFrame:
    return build_date_dimension(batch).join(dim, "fecha", "left_anti")


def _key_of_name(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    return dim.groupBy(spec.column).agg(F.min(spec.key).alias(spec.key))


def _types_by_case(batch: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """The type key that the batch gives each of its cases, for those that it gives one."""
    types = _key_of_name(tables["dim_tipo_tramite"], TYPE_DIMENSION)
    given = _types_given(batch).join(types, F.col("_given") == F.col("tipo_tramite"))
    return given.select("id_tramite", "id_tipo_tramite")


def _late_types(old: Warehouse, batch: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Types for old cases that had none: ``sk_tramite, id_tipo_tramite`` for each of their rows without one."""
    known = _typed_cases(old.dim_tramite, old.dim_tipo_tramite)
    untyped = known.where(F.col("tipo_tramite").isNull()).select("id_tramite")
    rows = old.dim_tramite.join(untyped, "id_tramite", "left_semi").join(old.dim_tipo_tramite, "id_tipo_tramite", "left_anti")
    return rows.select("id_tramite", "sk_tramite").distinct().join(_types_by_case(batch, tables), "id_tramite").drop("id_tramite")


def _new_cases(old: Warehouse, batch: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """The batch's typed cases that the warehouse lacks."""
    new = _types_by_case(batch, tables).join(old.dim_tramite, "id_tramite", "left_anti")
    numbered = dense_row_numbers(new, ["id_tramite"], "sk_tramite")
    return numbered.withColumn("sk_tramite", F.col("sk_tramite") + last_key(old.dim_tramite, "sk_tramite"))


def _new_facts(old: Warehouse, batch: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """The batch's rows with a typed case, district, status and date, each with the uploaded line that it was."""
    cases = _typed_cases(tables["dim_tramite"], tables["dim_tipo_tramite"]).where(F.col("tipo_tramite").isNotNull())
    rows = (
        batch.where(F.col("fecha").isNotNull())
        .join(cases.select("id_tramite", "sk_tramite"), "id_tramite")
        .join(_key_of_name(tables["dim_geografia"], DISTRICT_DIMENSION), "distrito")
        .join(_key_of_name(tables["dim_estado"], STATUS_DIMENSION), "estado")
    )
    columns = [*FACT_COLUMNS[1:], *ROW_ID]
    new = dense_row_numbers(materialize(rows.select(*columns), "new-facts"), columns, "id_fact")
    return new.withColumn("id_fact", F.col("id_fact") + last_key(old.fact_tramites, "id_fact"))


# What each table gains, in the order in which they need each other.
ADDITIONS = {
    "dim_tipo_tramite": lambda old, batch, _: _new_names(old.dim_tipo_tramite, batch, TYPE_DIMENSION),
    "dim_geografia": lambda old, batch, _: _new_names(old.dim_geografia, batch, DISTRICT_DIMENSION),
    "dim_estado": lambda old, batch, _: _new_names(old.dim_estado, batch, STATUS_DIMENSION),
    "dim_tiempo": lambda old, batch, _: _new_dates(old.dim_tiempo, batch),
    CASE_TYPES: _late_types,
    "dim_tramite": _new_cases,
    "fact_tramites": _new_facts,
}


def facts_with_names(tables: dict[str, DataFrame], last_old: int) -> DataFrame:
    """Every fact row with the names its keys lead to (NULL if none), marked new after key ``last_old``."""
    joined = (
        tables["fact_tramites"]
        .join(tables["dim_tramite"], "sk_tramite", "left")
        .join(tables["dim_tipo_tramite"], "id_tipo_tramite", "left")
        .join(tables["dim_geografia"], "id_distrito", "left")
        .join(tables["dim_estado"], "id_estado", "left")
    )
    names = ["id_tramite", "distrito", "tipo_tramite", "fecha", "estado"]
    return joined.select((F.col("id_fact") > last_old).alias("is_new"), *names, *MEASURES, "nivel_congestion")


def cases_to_forget(wh: Warehouse, typed_by_merges: DataFrame, rest: DataFrame) -> DataFrame:
    """``id_tramite, sk_tramite`` of the cases whose type none of the remaining lines gives.

    ``typed_by_merges`` has the keys of the cases whose type came from uploads, and ``rest`` the lines that stay.
    """
    typed = wh.dim_tramite.join(typed_by_merges, "sk_tramite", "left_semi").join(wh.dim_tipo_tramite, "id_tipo_tramite")
    return typed.join(rest, ["id_tramite", "tipo_tramite"], "left_anti").select("id_tramite", "sk_tramite")
