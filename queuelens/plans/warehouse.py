"""Warehouse jobs: build the snowflake from uploads, publish it, check it."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.operators import quality, warehouse
from queuelens.operators.staging import ROW_ID, STAGING_COLUMNS, read_staged, stage_rows
from queuelens.plans.common import staged_uploads, staging_from_uploads, wide_frame
from queuelens.plans.uploads import write_staging
from queuelens.session import materialize, path_exists, work_path
from queuelens.sources.sinks import write_csv
from queuelens.sources.tables import WAREHOUSE_TABLES, Warehouse, case_uploads, read_warehouse

CONFLICT_REASON = "type_conflict"


def assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Dense surrogate keys for the distinct case ids of the staging batch."""
    return warehouse.assign_surrogate_keys(staging_from_uploads(spark, root))


def build_type_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The case-type dimension of the staging batch."""
    return warehouse.build_dimension(staging_from_uploads(spark, root), warehouse.TYPE_DIMENSION)


def build_district_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The district dimension of the staging batch."""
    return warehouse.build_dimension(staging_from_uploads(spark, root), warehouse.DISTRICT_DIMENSION)


def build_status_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The status dimension of the staging batch."""
    return warehouse.build_dimension(staging_from_uploads(spark, root), warehouse.STATUS_DIMENSION)


def build_case_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The snowflaked case dimension of the staging batch."""
    stg = staging_from_uploads(spark, root)
    dim_type = warehouse.build_dimension(stg, warehouse.TYPE_DIMENSION)
    return warehouse.build_case_dimension(stg, dim_type).select("sk_tramite", "id_tramite", "id_tipo_tramite")


def build_date_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The date dimension of the staging batch."""
    return warehouse.build_date_dimension(staging_from_uploads(spark, root))


def build_fact_table(spark: SparkSession, root: str) -> DataFrame:
    """The fact table of the staging batch."""
    stg = staging_from_uploads(spark, root)
    return warehouse.build_fact(stg, warehouse.build_dimensions(stg))


def trace_uploaded_lines(spark: SparkSession, root: str) -> DataFrame:
    """The fact row that every uploaded line became in a load of all uploads, or why it became none."""
    staged = materialize(staged_uploads(spark, root), "staged-lines")
    conflicts = materialize(warehouse.case_type_conflicts(staged).select("id_tramite"), "conflict-ids")
    batch = staged.where("accepted").join(conflicts, "id_tramite", "left_anti")
    dims = warehouse.build_dimensions(batch)
    return warehouse.trace_lines(staged, conflicts, dims, warehouse.build_fact(batch, dims, tuple(ROW_ID)))


# ---------------------------------------------------------------------------
# Full refresh with an atomic publish.


class LoadError(RuntimeError):
    """The load was refused; the published warehouse is unchanged."""


def _versions(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema("version string, published_at timestamp").json(f"{target}/_published")


def published_version(spark: SparkSession, target: str) -> str | None:
    """The newest published version of a warehouse folder, if any."""
    if not path_exists(spark, f"{target}/_published"):
        return None
    return _versions(spark, target).agg(F.max("version")).first()[0]


def read_published(spark: SparkSession, target: str) -> Warehouse:
    """The six tables of the newest published version."""
    version = published_version(spark, target)
    if version is None:
        raise LoadError(f"no published warehouse under {target}")
    return read_warehouse(spark, f"{target}/versions/{version}")


def new_version() -> str:
    """A version name that sorts after all earlier ones."""
    return dt.datetime.now(dt.UTC).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def publish(spark: SparkSession, target: str, version: str) -> Warehouse:
    """Make a fully written version the one that readers see."""
    spark.createDataFrame(
        [(version, dt.datetime.now(dt.UTC).replace(tzinfo=None))], "version string, published_at timestamp"
    ).write.mode("append").json(f"{target}/_published")
    return read_warehouse(spark, f"{target}/versions/{version}")


def load_snowflake(
    spark: SparkSession,
    uploads: DataFrame,
    target: str,
    allow_empty: bool = False,
    version: str | None = None,
) -> Warehouse:
    """Rebuild the six warehouse tables from one upload batch and publish them.

    Steps: type and validate every row; write the staging table and the
    quarantine (rejected rows and every row of a case id with conflicting
    types, with reasons); build the dimensions and the fact from the
    remaining rows; write all six tables into a new version folder; check
    keys and foreign keys; only then append the version to the
    ``_published`` log.  Readers take the newest published version, so they
    see the old tables until the very end, and a stopped run leaves only an
    unpublished folder.  Keys depend only on the data, so a rerun gives the
    same tables.  The KPI history is not touched.
    """
    version = version or new_version()
    build_version(spark, uploads, target, version, allow_empty)
    return publish(spark, target, version)


def build_version(spark: SparkSession, uploads: DataFrame, target: str, version: str, allow_empty: bool = False) -> Warehouse:
    """Build and check a version of the warehouse as :func:`load_snowflake` does, without publishing it."""
    vdir = f"{target}/versions/{version}"
    rows_path = write_staging(stage_rows(uploads), f"{vdir}/_load")
    accepted = read_staged(spark, rows_path).where(F.col("accepted"))
    conflict_ids = warehouse.case_type_conflicts(accepted).select("id_tramite")
    conflict_ids.write.mode("overwrite").parquet(f"{vdir}/_load/conflict_ids")
    conflict_ids = spark.read.parquet(f"{vdir}/_load/conflict_ids")
    accepted.join(conflict_ids, "id_tramite").select(
        "upload_id", "line_no", *STAGING_COLUMNS, F.array(F.lit(CONFLICT_REASON)).alias("reasons")
    ).write.mode("overwrite").parquet(f"{vdir}/_load/conflicts")
    batch = accepted.select(*STAGING_COLUMNS).join(conflict_ids, "id_tramite", "left_anti")
    batch.write.mode("overwrite").parquet(f"{vdir}/_load/batch")
    batch = spark.read.parquet(f"{vdir}/_load/batch")
    if not allow_empty and batch.isEmpty():
        raise LoadError("the staging batch is empty; pass allow_empty=True to publish empty tables")

    def write(name: str, table: DataFrame) -> DataFrame:
        table.write.mode("overwrite").parquet(f"{vdir}/{name}.parquet")
        return spark.read.parquet(f"{vdir}/{name}.parquet")

    for spec in (warehouse.DISTRICT_DIMENSION, warehouse.STATUS_DIMENSION):
        write(spec.table, warehouse.build_dimension(batch, spec))
    types = write("dim_tipo_tramite", warehouse.build_dimension(batch, warehouse.TYPE_DIMENSION))
    write("dim_tramite", warehouse.build_case_dimension(batch, types).select("sk_tramite", "id_tramite", "id_tipo_tramite"))
    write("dim_tiempo", warehouse.build_date_dimension(batch))
    written = read_warehouse_dims(spark, vdir)
    fact = warehouse.build_fact(batch, written)
    # Files cover date ranges (ids break ties inside a busy day), so the
    # dashboards' date filters skip whole files and row groups.
    by_date = fact.repartitionByRange("fecha", "id_fact").sortWithinPartitions("fecha", "id_fact")
    by_date.write.mode("overwrite").parquet(f"{vdir}/fact_tramites.parquet")

    new = read_warehouse(spark, vdir)
    for found in (quality.check_keys(new), quality.check_foreign_keys(new)):
        if examples := found.limit(5).collect():
            raise LoadError(f"{found.count()} check failures, version {version} not published; among them {examples}")
    return new


def read_warehouse_dims(spark: SparkSession, vdir: str) -> warehouse.Dimensions:
    """The five dimension tables of a version folder."""
    t = {n: spark.read.parquet(f"{vdir}/{n}.parquet") for n in WAREHOUSE_TABLES if n != "fact_tramites"}
    return warehouse.Dimensions(**t)


def loaded_rows(wh: Warehouse) -> DataFrame:
    """The fact joined back to its dimensions, in staging columns."""
    wide = warehouse.denormalize(
        wh.fact_tramites, wh.dim_tramite, wh.dim_tipo_tramite, wh.dim_geografia, wh.dim_estado, ("id_tramite",)
    )
    return wide.select(F.col("id_tramite").cast("int").alias("id_tramite"), *STAGING_COLUMNS[1:])


def load_snowflake_warehouse(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Full refresh of a warehouse from all upload rows; returns the loaded rows."""
    target = target or work_path(spark, "warehouse")
    return loaded_rows(load_snowflake(spark, case_uploads(spark, root), target))


def compare_refresh(published: Warehouse, refreshed: Warehouse) -> DataFrame:
    """What a refresh changes, per case: its records before and after, and those found in both."""
    sides = loaded_rows(published).withColumns({"_before": F.lit(1), "_after": F.lit(0)}).unionByName(
        loaded_rows(refreshed).withColumns({"_before": F.lit(0), "_after": F.lit(1)})
    )
    records = sides.groupBy(*STAGING_COLUMNS).agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    cases = records.groupBy("id_tramite").agg(
        F.sum("_before").alias("records_before"), F.sum("_after").alias("records_after"), F.sum(F.least("_before", "_after")).alias("records_kept")
    )
    before, after, kept = (F.col(f"records_{c}") for c in ("before", "after", "kept"))
    change = F.when(before == 0, "added").when(after == 0, "removed").when((before == kept) & (after == kept), "same").otherwise("changed")
    return cases.select("id_tramite", change.alias("change"), "records_before", "records_after", "records_kept")


def compare_full_refreshes(spark: SparkSession, root: str, target: str | None = None, published_at: str = "2024-01-01 00:00:00") -> DataFrame:
    """What the uploads received since the last refresh, at ``published_at`` (UTC), change per case.

    The warehouse of the earlier uploads is published; that of all uploads is built beside it and stays unpublished.
    """
    target = target or work_path(spark, "refreshed-warehouse")
    uploads = case_uploads(spark, root)
    published = load_snowflake(spark, uploads.where(F.col("received_at") < F.lit(published_at).cast("timestamp")), target, allow_empty=True)
    return compare_refresh(published, build_version(spark, uploads, target, new_version(), allow_empty=True))


# ---------------------------------------------------------------------------
# Reading and checking the published warehouse.


def denormalize_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """The fact joined back to its dimensions (the dashboard's wide frame)."""
    return wide_frame(spark, root)


def check_warehouse_keys(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key, unique and not-null violations."""
    return quality.check_keys(read_warehouse(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Orphan rows of the five foreign keys."""
    return quality.check_foreign_keys(read_warehouse(spark, root))


def describe_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Data dictionary of the six warehouse tables."""
    return quality.describe_tables(read_warehouse(spark, root).tables())


TRAINING_EXPORT_COLUMNS = [
    "id_tramite",
    "tipo_tramite",
    "distrito",
    "estado",
    "fecha",
    "personas_cola",
    "tiempo_espera_min",
    "ventanillas",
    "promedio_atencion",
    "personas_por_ventanilla",
    "nivel_congestion",
]
TRAINING_EXPORT_SCHEMA = (
    "id_tramite bigint, tipo_tramite string, distrito string, estado string, fecha date, "
    "personas_cola int, tiempo_espera_min int, ventanillas int, promedio_atencion decimal(5,2), "
    "personas_por_ventanilla decimal(5,2), nivel_congestion string"
)


def export_training_csv(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the warehouse's training projection as CSV; return it read back."""
    target = target or work_path(spark, "training-export")
    rows = wide_frame(spark, root, ("id_tramite",)).select(*TRAINING_EXPORT_COLUMNS)
    path = write_csv(rows, f"{target}/dataset", quote_all=False)
    return spark.read.schema(TRAINING_EXPORT_SCHEMA).csv(path, **csv_read_options())


def csv_read_options(quote_all: bool = False) -> dict[str, object]:
    """Options that read back exactly what :func:`write_csv` wrote.

    Written with quotes only where needed, an unquoted empty field is NULL
    and ``""`` the empty text (a NUL character is the null marker, so only
    missing fields come back as NULL).  With every field quoted, NULL is
    written as ``""`` too and reads back as NULL.
    """
    return {
        "nullValue": "" if quote_all else "\u0000",
        "header": True,
        "escape": '"',
        "quote": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "mode": "FAILFAST",
    }
