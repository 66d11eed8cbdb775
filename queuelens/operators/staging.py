"""Staging: from raw upload cells to typed, validated staging rows.

The upload rows hold every cell as text.  The load types them with lenient
rules (blank measures become zero) and rejects a row when a cell cannot be
stored: an id without digits, a measure that overflows, an unreadable date
or a text longer than its column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.functions.dates import date_from_parts, parse_date, parsed_date
from queuelens.functions.numbers import (
    decimal_from_parts,
    exact_cents,
    id_from_parts,
    int_from_parts,
    is_number,
    leading_digits,
    parse_decimal_measure,
    parse_int_measure,
)
from queuelens.functions.text import clean_text, strip_space
from queuelens.session import spread_over_cores

STAGING_COLUMNS = [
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
]
TEXT_COLUMNS = ["distrito", "tipo_tramite", "estado", "nivel_congestion"]
INT_MEASURES = ["personas_cola", "tiempo_espera_min", "ventanillas"]
DECIMAL_MEASURES = ["promedio_atencion", "personas_por_ventanilla"]

# Longest text each staging column stores, in characters.
TEXT_LIMITS = {"distrito": 100, "tipo_tramite": 100, "estado": 50, "nivel_congestion": 50}

# Rejection reasons, in sorted order.
BAD_DATE, BAD_ID, BAD_MEASURE, TOO_LONG = "bad_date", "bad_id", "bad_measure", "too_long"

ROW_ID = ["upload_id", "line_no"]


def _cell(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def conform_staging_schema(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Exactly the eleven staging columns, untyped, in staging order.

    Absent columns become NULL text and extra columns are dropped; cells are
    not touched.  ``keep`` lists identifying columns to carry in front.
    """
    keep = [c for c in (ROW_ID if keep is None else keep) if c in df.columns]
    return df.select(*keep, *[_cell(df, c).alias(c) for c in STAGING_COLUMNS])


def clean_text_cells(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Trim and blank-to-NULL the text cells, keeping every other column."""
    columns = columns or [*TEXT_COLUMNS, "oficina"]
    return df.withColumns({c: clean_text(_cell(df, c)) for c in columns})


def parse_integer_measures(df: DataFrame) -> DataFrame:
    """The three integer measures by the lenient rule, plus ``<col>_invalid``."""
    out = {}
    for c in INT_MEASURES:
        value, invalid = parse_int_measure(_cell(df, c))
        out[c], out[f"{c}_invalid"] = value, invalid
    return df.withColumns(out)


def parse_decimal_measures(df: DataFrame) -> DataFrame:
    """The two decimal(5,2) measures by the lenient rule, plus ``<col>_invalid``."""
    out = {}
    for c in DECIMAL_MEASURES:
        value, invalid = parse_decimal_measure(_cell(df, c))
        out[c], out[f"{c}_invalid"] = value, invalid
    return df.withColumns(out)


def parse_case_dates(df: DataFrame) -> DataFrame:
    """``fecha`` as a UTC date plus ``fecha_valid``."""
    value, valid = parse_date(_cell(df, "fecha"))
    return df.withColumns({"fecha": value, "fecha_valid": valid})


def _cell_parts(df: DataFrame) -> DataFrame:
    """Trimmed cells plus the regex results the rules need, computed once.

    Typing runs many regular expressions per row, so a small input read as
    a single split is first spread over the cores.  Two projections: the first trims every cell, the second runs each
    regular expression once per cell.  Later projections only combine these
    columns, so no regex is evaluated twice for a row.
    """
    keep = [c for c in ROW_ID if c in df.columns]
    cells = spread_over_cores(df).select(
        *keep, *[strip_space(_cell(df, c)).alias(c) for c in STAGING_COLUMNS]
    )
    parts = {"id_tramite__digits": leading_digits(F.col("id_tramite"))}
    for c in INT_MEASURES:
        parts[f"{c}__num"] = is_number(F.col(c))
        parts[f"{c}__digits"] = leading_digits(F.col(c))
    for c in DECIMAL_MEASURES:
        parts[f"{c}__num"] = is_number(F.col(c))
        parts[f"{c}__cents"] = exact_cents(F.col(c))
    parts["fecha__parsed"] = parsed_date(F.col("fecha"))
    return cells.withColumns(parts)


def _typed_and_checks(df: DataFrame) -> tuple[DataFrame, dict[str, Column], Column]:
    """Cell parts, the typed staging columns and the sorted rejection reasons."""
    cells = _cell_parts(df)
    typed: dict[str, Column] = {}
    id_value, id_invalid = id_from_parts(F.col("id_tramite"), F.col("id_tramite__digits"))
    typed["id_tramite"] = id_value
    for c in TEXT_COLUMNS:
        typed[c] = F.nullif(F.col(c), F.lit(""))
    fecha, fecha_valid = date_from_parts(F.col("fecha"), F.col("fecha__parsed"))
    typed["fecha"] = fecha
    measure_invalid = F.lit(False)
    for c in INT_MEASURES:
        value, invalid = int_from_parts(F.col(f"{c}__num"), F.col(f"{c}__digits"))
        typed[c] = value
        measure_invalid = measure_invalid | invalid
    for c in DECIMAL_MEASURES:
        value, invalid = decimal_from_parts(F.col(f"{c}__num"), F.col(f"{c}__cents"))
        typed[c] = value
        measure_invalid = measure_invalid | invalid
    too_long = F.lit(False)
    for c, limit in TEXT_LIMITS.items():
        too_long = too_long | F.coalesce(F.length(F.col(c)) > limit, F.lit(False))
    reasons = F.array_compact(
        F.array(
            F.when(~fecha_valid, F.lit(BAD_DATE)),
            F.when(id_invalid, F.lit(BAD_ID)),
            F.when(measure_invalid, F.lit(BAD_MEASURE)),
            F.when(too_long, F.lit(TOO_LONG)),
        )
    )
    return cells, typed, reasons


def coerce_staging_types(df: DataFrame) -> DataFrame:
    """Type every upload row into the staging columns; invalid values are NULL."""
    cells, typed, _ = _typed_and_checks(df)
    keep = [c for c in ROW_ID if c in df.columns]
    return cells.select(*keep, *[typed[c].alias(c) for c in STAGING_COLUMNS])


def validate_upload_rows(df: DataFrame) -> DataFrame:
    """``accepted`` and the sorted ``reasons`` the load would reject a row for.

    Missing values are not reasons: such rows are accepted and may simply
    not reach the fact.
    """
    cells, _, reasons = _typed_and_checks(df)
    keep = [c for c in ROW_ID if c in df.columns]
    return cells.select(*keep, (F.size(reasons) == 0).alias("accepted"), reasons.alias("reasons"))


def stage_rows(df: DataFrame) -> DataFrame:
    """Typed staging columns with ``accepted`` and ``reasons``, in one pass."""
    cells, typed, reasons = _typed_and_checks(df)
    keep = [c for c in ROW_ID if c in df.columns]
    staged = cells.select(
        *keep, *[typed[c].alias(c) for c in STAGING_COLUMNS], reasons.alias("reasons")
    )
    return staged.select(
        *keep, *STAGING_COLUMNS, (F.size("reasons") == 0).alias("accepted"), "reasons"
    )


def write_staged(staged: DataFrame, path: str) -> None:
    """Write typed rows once, partitioned by ``accepted``.

    ``accepted=true`` is the staging table and ``accepted=false`` the
    quarantine with its reasons.  One pass: the rows are parsed a single
    time, and readers of either part prune to their folder.  (Filtering the
    typed rows before writing would let the optimizer push the whole
    validation into the scan and run it twice.)
    """
    staged.write.mode("overwrite").partitionBy("accepted").parquet(path)


STAGED_SCHEMA = (
    "upload_id bigint, line_no int, id_tramite int, distrito string, tipo_tramite string, fecha date, "
    "personas_cola int, tiempo_espera_min int, ventanillas int, estado string, "
    "promedio_atencion decimal(5,2), personas_por_ventanilla decimal(5,2), nivel_congestion string, "
    "reasons array<string>, accepted boolean"
)


def read_staged(spark, path: str) -> DataFrame:
    """Rows written by :func:`write_staged` (none when the batch was empty)."""
    return spark.read.schema(STAGED_SCHEMA).parquet(path)


def accepted_rows(staged: DataFrame) -> DataFrame:
    """Accepted staging rows: the staging table."""
    return staged.where(F.col("accepted")).drop("accepted", "reasons")


def quarantined_rows(staged: DataFrame) -> DataFrame:
    """Rejected staging rows with their reasons: the quarantine."""
    return staged.where(~F.col("accepted")).drop("accepted")
