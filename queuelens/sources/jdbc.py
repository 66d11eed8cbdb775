"""Parallel reads of the warehouse from a SQL database over JDBC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.operators.warehouse import denormalize
from queuelens.session import configure
from queuelens.sources.tables import Warehouse


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """One table read in ``num_partitions`` parallel range queries.

    ``properties`` carries the caller's credentials (``user``, ``password``)
    and the ``driver`` class; nothing is read from the environment.  Without
    a partition column the table is read by a single query.  Filters applied
    to the result are pushed into the database's WHERE clause.
    """
    configure(spark)
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties,
    )


def _key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str]) -> tuple[int, int]:
    """min and max of a key, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return int(row[0] or 0), int(row[1] or 0)


def read_warehouse_jdbc(
    spark: SparkSession,
    url: str,
    properties: dict[str, str],
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
    num_partitions: int = 8,
    schema: str | None = None,
) -> DataFrame:
    """The wide frame of a warehouse kept in a SQL database.

    The fact is read in parallel ranges of ``id_fact`` and the inclusive
    date filter reaches the database as a pushed predicate; the small
    dimensions are read whole and the large case dimension in ranges of its
    key.  Joins then run in Spark.
    """
    prefix = f"{schema}." if schema else ""

    def table(name: str, key: str | None) -> DataFrame:
        if key is None:
            return read_jdbc_table(spark, url, prefix + name, properties)
        lo, hi = _key_bounds(spark, url, prefix + name, key, properties)
        return read_jdbc_table(spark, url, prefix + name, properties, key, lo, hi + 1, num_partitions)

    fact = table("fact_tramites", "id_fact")
    if start_date and end_date:
        fact = fact.where(
            F.col("fecha").between(F.lit(str(start_date)).cast("date"), F.lit(str(end_date)).cast("date"))
        )
    wh = Warehouse(
        dim_tipo_tramite=table("dim_tipo_tramite", None),
        dim_tramite=table("dim_tramite", "sk_tramite"),
        dim_geografia=table("dim_geografia", None),
        dim_estado=table("dim_estado", None),
        dim_tiempo=table("dim_tiempo", None),
        fact_tramites=fact,
    )
    return denormalize(wh.fact_tramites, wh.dim_tramite, wh.dim_tipo_tramite, wh.dim_geografia, wh.dim_estado)
