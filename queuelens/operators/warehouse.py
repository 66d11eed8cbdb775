"""Snowflake warehouse: dimensions, the fact table and the wide frame.

The warehouse has one fact (one row per loaded staging row, repeats kept),
four dimensions keyed by dense surrogate keys (case type, district, status,
date) and the snowflaked case dimension that links a case id to its type.
Keys are numbered in natural-key order so that a rebuild from the same
staging batch gives the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.functions.dates import date_parts
from queuelens.operators.keys import category_keys, dense_row_numbers
from queuelens.session import materialize

MEASURES = [
    "personas_cola",
    "tiempo_espera_min",
    "ventanillas",
    "promedio_atencion",
    "personas_por_ventanilla",
]
FACT_COLUMNS = [
    "id_fact",
    "sk_tramite",
    "id_distrito",
    "fecha",
    "id_estado",
    *MEASURES,
    "nivel_congestion",
]
WIDE_COLUMNS = [
    "fecha",
    "distrito",
    "tipo_tramite",
    "estado",
    *MEASURES,
    "nivel_congestion",
]


@dataclass(frozen=True)
class DimensionSpec:
    """A flat dimension built from one staging column."""

    column: str
    key: str
    table: str


TYPE_DIMENSION = DimensionSpec("tipo_tramite", "id_tipo_tramite", "dim_tipo_tramite")
DISTRICT_DIMENSION = DimensionSpec("distrito", "id_distrito", "dim_geografia")
STATUS_DIMENSION = DimensionSpec("estado", "id_estado", "dim_estado")


def case_type_conflicts(staged: DataFrame) -> DataFrame:
    """Case ids that accepted rows give two or more distinct non-null types.

    One row per such id with the sorted distinct types and its row count.
    ``staged`` holds typed rows with an ``accepted`` flag (all accepted when
    the column is absent).  The distinct (id, type) pairs are reduced
    map-side first, so a case id with very many rows does not pile up in
    one task; rejected rows are left out by a conditional count rather than
    a filter, which the optimizer would push into the parsing.
    """
    ok = F.col("accepted") if "accepted" in staged.columns else F.lit(True)
    counted = ok & F.col("id_tramite").isNotNull()
    pairs = staged.groupBy("id_tramite", "tipo_tramite").agg(F.count_if(counted).alias("n"))
    pairs = pairs.where(F.col("n") > 0)
    per_id = pairs.groupBy("id_tramite").agg(
        F.array_sort(F.collect_list("tipo_tramite")).alias("types"),
        F.count("tipo_tramite").alias("n_types"),
        F.sum("n").alias("rows"),
    )
    return per_id.where(F.col("n_types") >= 2).select("id_tramite", "types", "rows")


def build_dimension(staging: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Distinct non-null values of one column, keyed 1..n in code-point order."""
    values = staging.select(spec.column).where(F.col(spec.column).isNotNull())
    return category_keys(values, [spec.column], spec.key)


def assign_surrogate_keys(staging: DataFrame) -> DataFrame:
    """Every distinct non-null case id with a dense key in ascending id order."""
    ids = staging.select("id_tramite").where(F.col("id_tramite").isNotNull())
    return dense_row_numbers(ids.distinct(), ["id_tramite"], "sk_tramite").select("id_tramite", "sk_tramite")


def build_case_dimension(staging: DataFrame, dim_type: DataFrame) -> DataFrame:
    """One row per typed case id with its case-type key.

    Expects conflicting ids to be removed already, so every id has at most
    one type.  Ids whose rows all lack a type are absent.
    """
    pairs = (
        staging.where(F.col("id_tramite").isNotNull() & F.col("tipo_tramite").isNotNull())
        .select("id_tramite", "tipo_tramite")
        .distinct()
        .join(dim_type, "tipo_tramite")
        .select("id_tramite", "id_tipo_tramite")
    )
    return dense_row_numbers(pairs, ["id_tramite"], "sk_tramite")


def build_date_dimension(staging: DataFrame) -> DataFrame:
    """Dates that occur, with year, month, day and weekday name."""
    dates = staging.select("fecha").where(F.col("fecha").isNotNull()).distinct()
    return dates.select("fecha", *[c.alias(n) for n, c in date_parts(F.col("fecha")).items()])


@dataclass(frozen=True)
class Dimensions:
    dim_tipo_tramite: DataFrame
    dim_tramite: DataFrame
    dim_geografia: DataFrame
    dim_estado: DataFrame
    dim_tiempo: DataFrame


def build_dimensions(staging: DataFrame) -> Dimensions:
    """All five dimensions of one staging batch (conflicts already removed)."""
    dim_type = build_dimension(staging, TYPE_DIMENSION)
    return Dimensions(
        dim_tipo_tramite=dim_type,
        dim_tramite=build_case_dimension(staging, dim_type),
        dim_geografia=build_dimension(staging, DISTRICT_DIMENSION),
        dim_estado=build_dimension(staging, STATUS_DIMENSION),
        dim_tiempo=build_date_dimension(staging),
    )


def build_fact(staging: DataFrame, dims: Dimensions, extra: tuple[str, ...] = ()) -> DataFrame:
    """Swap natural keys for surrogate keys; repeated rows stay.

    A row survives when its id is in the case dimension (so a row without a
    type inherits the type another row gave its id) and its district,
    status and date are known.  ``id_fact`` numbers the rows in the order of
    all fact columns, NULLs first.  ``extra`` carries more columns of the batch behind them.
    """
    rows = staging.where(
        F.col("distrito").isNotNull() & F.col("estado").isNotNull() & F.col("fecha").isNotNull()
    )
    keyed = (
        rows.join(dims.dim_tramite.select("id_tramite", "sk_tramite"), "id_tramite")
        .join(dims.dim_geografia, "distrito")
        .join(dims.dim_estado, "estado")
        .select(*FACT_COLUMNS[1:], *extra)
    )
    # Every join is to a unique key, so the fact has at most the batch's rows.  They are stored before the
    # numbering, which looks at its input twice: once to find even ranges, once to sort.
    return dense_row_numbers(materialize(keyed, "fact-rows"), FACT_COLUMNS[1:], "id_fact")


def denormalize(
    fact: DataFrame,
    dim_tramite: DataFrame,
    dim_tipo_tramite: DataFrame,
    dim_geografia: DataFrame,
    dim_estado: DataFrame,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """The fact joined back to case, type, district and status.

    Inner joins, so a NULL or orphan key drops the row.  ``extra`` carries
    more columns of the joined rows (for instance ``id_fact`` or
    ``id_tramite``) in front of the wide columns.
    """
    joined = (
        fact.join(dim_tramite.select("sk_tramite", "id_tramite", "id_tipo_tramite"), "sk_tramite")
        .join(dim_tipo_tramite.select("id_tipo_tramite", "tipo_tramite"), "id_tipo_tramite")
        .join(dim_geografia.select("id_distrito", "distrito"), "id_distrito")
        .join(dim_estado.select("id_estado", "estado"), "id_estado")
    )
    return joined.select(*extra, *WIDE_COLUMNS)


def trace_lines(staged: DataFrame, conflicts: DataFrame, dims: Dimensions, fact: DataFrame) -> DataFrame:
    """What became of every uploaded line: ``upload_id, line_no, outcome, reasons, id_fact``.

    ``staged`` has all typed lines, ``conflicts`` the ids left out for their types, and ``fact`` the loaded rows
    with their lines.  A line is rejected, in conflict, incomplete (the reasons name what is missing) or loaded.
    """
    known = staged.join(conflicts.select("id_tramite", F.lit(True).alias("_conflict")), "id_tramite", "left").join(
        dims.dim_tramite.select("id_tramite", F.lit(True).alias("_typed")), "id_tramite", "left"
    )
    missing = [F.when(F.col(c).isNull(), F.lit(c)) for c in ("distrito", "estado", "fecha", "id_tramite")]
    missing.append(F.when(F.col("id_tramite").isNotNull() & F.col("_typed").isNull(), F.lit("tipo_tramite")))
    outcome = F.when(~F.col("accepted"), "rejected").when(F.col("_conflict"), "conflict").otherwise("incomplete")
    reasons = (
        F.when(~F.col("accepted"), F.col("reasons"))
        .when(F.col("_conflict"), F.array(F.lit("type_conflict")))
        .otherwise(F.array_compact(F.array(*missing)))
    )
    kept_out = known.select("upload_id", "line_no", outcome.alias("outcome"), reasons.alias("reasons"), F.lit(None).cast("bigint").alias("id_fact"))
    loaded = fact.select("upload_id", "line_no", F.lit("loaded").alias("outcome"), F.array().cast("array<string>").alias("reasons"), "id_fact")
    return kept_out.where(F.size("reasons") > 0).unionByName(loaded)
