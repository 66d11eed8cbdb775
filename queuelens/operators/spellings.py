"""Dimension members that are one name in different spellings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from queuelens.operators.warehouse import DISTRICT_DIMENSION, STATUS_DIMENSION, TYPE_DIMENSION

DIMENSIONS = [DISTRICT_DIMENSION, TYPE_DIMENSION, STATUS_DIMENSION]


def plain_name(name: str) -> str:
    """Composed Unicode, lower case, single inner spaces; accents stay."""
    return " ".join(unicodedata.normalize("NFC", name).lower().split())


@F.pandas_udf(StringType())
def _plain_names(names: pd.Series) -> pd.Series:
    # Spark has no function for Unicode composition; only dimension members come here.
    return names.map(plain_name, na_action="ignore")


def _rows_per_member(fact: DataFrame, dim_tramite: DataFrame) -> DataFrame:
    """Fact rows per (dimension, id); case types are reached through the cases."""
    by_case = fact.groupBy("sk_tramite").agg(F.count(F.lit(1)).alias("_n"))
    by_type = by_case.join(dim_tramite.select("sk_tramite", "id_tipo_tramite"), "sk_tramite")
    counts = by_type.groupBy(F.lit("tipo_tramite").alias("dimension"), F.col("id_tipo_tramite").alias("id")).agg(
        F.sum("_n").alias("fact_rows")
    )
    for spec in (DISTRICT_DIMENSION, STATUS_DIMENSION):
        per_key = fact.groupBy(F.lit(spec.column).alias("dimension"), F.col(spec.key).alias("id"))
        counts = counts.unionByName(per_key.agg(F.count(F.lit(1)).alias("fact_rows")))
    return counts


def merged_members(tables: dict[str, DataFrame]) -> DataFrame:
    """Every member of the three name dimensions with the member that stays in its place.

    Of the spellings of one name the one with the most fact rows stays, ties by the smallest
    key.  Members without a name stay themselves.
    """
    members = None
    for spec in DIMENSIONS:
        named = tables[spec.table].select(
            F.lit(spec.column).alias("dimension"), F.col(spec.key).alias("id"), F.col(spec.column).alias("name")
        )
        members = named if members is None else members.unionByName(named)
    counted = members.join(
        _rows_per_member(tables["fact_tramites"], tables["dim_tramite"]), ["dimension", "id"], "left"
    ).withColumns({"fact_rows": F.coalesce("fact_rows", F.lit(0)), "_plain": _plain_names("name")})
    unnamed = F.when(F.col("name").isNull(), F.col("id"))
    spellings = Window.partitionBy("dimension", "_plain", unnamed).orderBy(F.desc("fact_rows"), "id")
    return counted.select(
        "dimension", "id", "name", "fact_rows",
        F.first("id").over(spellings).alias("merged_id"),
        F.first("name").over(spellings).alias("merged_name"),
    )


def point_to_kept(table: DataFrame, members: DataFrame, dimension: str, key: str) -> DataFrame:
    """``table`` with every key of a merged member replaced by the key that stays."""
    moved = members.where((F.col("dimension") == dimension) & (F.col("id") != F.col("merged_id")))
    kept = table.join(moved.select(F.col("id").alias(key), F.col("merged_id").alias("_kept")), key, "left")
    return kept.withColumn(key, F.coalesce("_kept", key)).select(*table.columns)
