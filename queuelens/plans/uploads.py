"""Jobs over the raw upload rows: cleaning, typing, validation and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.operators import quality, staging
from queuelens.operators.warehouse import case_type_conflicts as find_type_conflicts
from queuelens.plans.common import staged_uploads
from queuelens.session import materialize, work_path
from queuelens.sources.tables import case_uploads, upload_files


def clean_text_cells(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed text cells of every upload row, blanks as NULL."""
    cols = [*staging.TEXT_COLUMNS, "oficina"]
    df = staging.clean_text_cells(case_uploads(spark, root), cols)
    return df.select("upload_id", "line_no", "distrito", "tipo_tramite", "estado", "nivel_congestion", "oficina")


def parse_integer_measures(spark: SparkSession, root: str) -> DataFrame:
    """The three integer measures by the lenient rule; invalid ones NULL."""
    df = staging.parse_integer_measures(case_uploads(spark, root))
    return df.select("upload_id", "line_no", *staging.INT_MEASURES)


def parse_decimal_measures(spark: SparkSession, root: str) -> DataFrame:
    """The two decimal(5,2) measures by the lenient rule; overflows NULL."""
    df = staging.parse_decimal_measures(case_uploads(spark, root))
    return df.select("upload_id", "line_no", *staging.DECIMAL_MEASURES)


def parse_case_dates(spark: SparkSession, root: str) -> DataFrame:
    """The date cell as a UTC date with a validity flag."""
    return staging.parse_case_dates(case_uploads(spark, root)).select(
        "upload_id", "line_no", "fecha", "fecha_valid"
    )


def coerce_staging_types(spark: SparkSession, root: str) -> DataFrame:
    """Every upload row typed into the eleven staging columns."""
    return staging.coerce_staging_types(case_uploads(spark, root))


def conform_staging_schema(spark: SparkSession, root: str) -> DataFrame:
    """The eleven staging columns as untouched text."""
    return staging.conform_staging_schema(case_uploads(spark, root))


def validate_upload_rows(spark: SparkSession, root: str) -> DataFrame:
    """Accepted flag and rejection reasons per upload row."""
    return staging.validate_upload_rows(case_uploads(spark, root))


def upload_quality_score(spark: SparkSession, root: str) -> DataFrame:
    """Share of valid upload rows as a whole percent, and the error count."""
    return quality.quality_score(staging.validate_upload_rows(case_uploads(spark, root)))


def rejection_summary_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows per file and reason, with file name and uploader."""
    validated = staging.validate_upload_rows(case_uploads(spark, root))
    return quality.rejection_summary(validated, upload_files(spark, root))


def uploader_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per uploader: files, rows, rejected rows and share, top rejection reason."""
    validated = staging.validate_upload_rows(case_uploads(spark, root))
    return quality.uploader_quality(validated, upload_files(spark, root))


def profile_upload_columns(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs, blanks and distinct values of every raw cell column."""
    return quality.profile_columns(case_uploads(spark, root))


def duplicate_upload_rows(spark: SparkSession, root: str) -> DataFrame:
    """Groups of upload rows whose fourteen cells repeat."""
    return quality.duplicate_rows(case_uploads(spark, root))


def case_type_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Case ids that accepted upload rows give two or more types."""
    return find_type_conflicts(staged_uploads(spark, root))


def upload_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns and bytes per uploaded file, with a total row."""
    return quality.upload_manifest(case_uploads(spark, root), upload_files(spark, root))


def upload_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first ten lines of every uploaded file."""
    return quality.upload_preview(case_uploads(spark, root))


def normalize_upload_headers(spark: SparkSession, root: str) -> DataFrame:
    """Normalized header names of every uploaded file."""
    return quality.normalize_headers(upload_files(spark, root))


def write_staging(staged: DataFrame, target: str) -> str:
    """Replace the staged rows under ``target``: ``accepted=true`` is the
    staging table, ``accepted=false`` the quarantine with reasons."""
    path = f"{target}/rows"
    staging.write_staged(staged, path)
    return path


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """Staging and quarantine read back as one typed, validated table."""
    cols = ["upload_id", "line_no", *staging.STAGING_COLUMNS, "accepted", "reasons"]
    return staging.read_staged(spark, path).select(*cols)


def stage_uploads(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Type and validate every upload row, write staging and quarantine,
    and return both read back."""
    target = target or work_path(spark, "staging")
    return read_staging(spark, write_staging(staged_uploads(spark, root), target))


STAGING_SCHEMA = (
    "id_tramite int, distrito string, tipo_tramite string, fecha date, personas_cola int, "
    "tiempo_espera_min int, ventanillas int, estado string, promedio_atencion decimal(5,2), "
    "personas_por_ventanilla decimal(5,2), nivel_congestion string"
)


def export_staging_csv(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Export every accepted staging row as CSV with all fields quoted.

    All rows, not a preview; inner quotes are doubled and NULL is an empty
    field (``""``, as every field is quoted; staging text is never empty, so
    it reads back as NULL).  Returns the written files read back with the
    staging schema.
    """
    from queuelens.plans.warehouse import csv_read_options
    from queuelens.sources.sinks import write_csv

    target = target or work_path(spark, "staging-export")
    path = write_staging(staged_uploads(spark, root), target)
    accepted = staging.read_staged(spark, path).where(F.col("accepted")).select(*staging.STAGING_COLUMNS)
    out = write_csv(accepted, f"{target}/staging.csv", quote_all=True)
    return spark.read.schema(STAGING_SCHEMA).csv(out, **csv_read_options(quote_all=True))


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows a full load would quarantine, per reason.

    Rejected rows count once under each of their reasons; accepted rows of
    a case id with conflicting types count under 'type_conflict'.  Typed
    rows are written once and both parts read them back.
    """
    from queuelens.plans.warehouse import CONFLICT_REASON

    staged = materialize(staged_uploads(spark, root), "staged")
    rejected = staged.select(F.explode("reasons").alias("reason"))
    conflict_ids = find_type_conflicts(staged).select("id_tramite")
    conflicting = (
        staged.where(F.col("accepted")).join(conflict_ids, "id_tramite").select(F.lit(CONFLICT_REASON).alias("reason"))
    )
    return rejected.unionByName(conflicting).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
