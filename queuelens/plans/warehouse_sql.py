"""Reference SQL (DuckDB) for the warehouse jobs in :mod:`queuelens.plans.warehouse`."""

from queuelens.plans.frames_sql import STAGED_SQL, STAGING_BATCH_SQL, WIDE_COLUMNS_SQL, WIDE_SQL


def _dimension(column: str, key: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY {column}) AS {key}, {column}
FROM (SELECT DISTINCT {column} FROM ({STAGING_BATCH_SQL}) b WHERE {column} IS NOT NULL) v
"""


BUILD_TYPE_DIMENSION_SQL = _dimension("tipo_tramite", "id_tipo_tramite")
BUILD_DISTRICT_DIMENSION_SQL = _dimension("distrito", "id_distrito")
BUILD_STATUS_DIMENSION_SQL = _dimension("estado", "id_estado")

ASSIGN_SURROGATE_KEYS_SQL = f"""
SELECT id_tramite, row_number() OVER (ORDER BY id_tramite) AS sk_tramite
FROM (SELECT DISTINCT id_tramite FROM ({STAGING_BATCH_SQL}) b WHERE id_tramite IS NOT NULL) v
"""

BUILD_CASE_DIMENSION_SQL = f"""
WITH b AS ({STAGING_BATCH_SQL}),
types AS ({BUILD_TYPE_DIMENSION_SQL}),
pairs AS (
  SELECT DISTINCT b.id_tramite, t.id_tipo_tramite
  FROM b JOIN types t ON b.tipo_tramite = t.tipo_tramite
  WHERE b.id_tramite IS NOT NULL
)
SELECT row_number() OVER (ORDER BY id_tramite) AS sk_tramite, id_tramite, id_tipo_tramite FROM pairs
"""

BUILD_DATE_DIMENSION_SQL = f"""
SELECT fecha, CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS mes,
       CAST(day(fecha) AS INTEGER) AS dia, dayname(fecha) AS dia_semana
FROM (SELECT DISTINCT fecha FROM ({STAGING_BATCH_SQL}) b WHERE fecha IS NOT NULL) d
"""

_FACT_BODY = f"""
WITH b AS ({STAGING_BATCH_SQL}),
cases AS ({BUILD_CASE_DIMENSION_SQL}),
districts AS ({BUILD_DISTRICT_DIMENSION_SQL}),
statuses AS ({BUILD_STATUS_DIMENSION_SQL}),
keyed AS (
  SELECT c.sk_tramite, d.id_distrito, b.fecha, s.id_estado, b.personas_cola, b.tiempo_espera_min,
         b.ventanillas, b.promedio_atencion, b.personas_por_ventanilla, b.nivel_congestion
  FROM b
  JOIN cases c ON b.id_tramite = c.id_tramite
  JOIN districts d ON b.distrito = d.distrito
  JOIN statuses s ON b.estado = s.estado
  WHERE b.fecha IS NOT NULL
)
"""

BUILD_FACT_TABLE_SQL = (
    _FACT_BODY
    + """
SELECT row_number() OVER (ORDER BY sk_tramite NULLS FIRST, id_distrito NULLS FIRST, fecha NULLS FIRST,
         id_estado NULLS FIRST, personas_cola NULLS FIRST, tiempo_espera_min NULLS FIRST,
         ventanillas NULLS FIRST, promedio_atencion NULLS FIRST, personas_por_ventanilla NULLS FIRST,
         nivel_congestion NULLS FIRST) AS id_fact, *
FROM keyed
"""
)

LOAD_SNOWFLAKE_WAREHOUSE_SQL = f"""
WITH b AS ({STAGING_BATCH_SQL}),
typed AS (
  SELECT id_tramite, min(tipo_tramite) AS case_type FROM b
  WHERE id_tramite IS NOT NULL AND tipo_tramite IS NOT NULL GROUP BY id_tramite
)
SELECT b.id_tramite, b.distrito, t.case_type AS tipo_tramite, b.fecha, b.personas_cola,
       b.tiempo_espera_min, b.ventanillas, b.estado, b.promedio_atencion,
       b.personas_por_ventanilla, b.nivel_congestion
FROM b JOIN typed t ON b.id_tramite = t.id_tramite
WHERE b.distrito IS NOT NULL AND b.estado IS NOT NULL AND b.fecha IS NOT NULL
"""

# Equal fact rows may swap their ids, so id_fact is left open here.
TRACE_UPLOADED_LINES_SQL = f"""
WITH staged AS ({STAGED_SQL}),
given AS (
  SELECT id_tramite, count(DISTINCT tipo_tramite) AS types FROM staged WHERE accepted AND id_tramite IS NOT NULL GROUP BY id_tramite
), traced AS (
  SELECT upload_id, line_no, accepted, reasons, coalesce(types, 0) AS types, list_filter([
    CASE WHEN distrito IS NULL THEN 'distrito' END, CASE WHEN estado IS NULL THEN 'estado' END, CASE WHEN fecha IS NULL THEN 'fecha' END,
    CASE WHEN id_tramite IS NULL THEN 'id_tramite' WHEN coalesce(types, 0) = 0 THEN 'tipo_tramite' END], lambda x: x IS NOT NULL) AS missing
  FROM staged LEFT JOIN given USING (id_tramite)
)
SELECT upload_id, line_no,
       CASE WHEN NOT accepted THEN 'rejected' WHEN types > 1 THEN 'conflict' WHEN len(missing) > 0 THEN 'incomplete' ELSE 'loaded' END AS outcome,
       CASE WHEN NOT accepted THEN reasons WHEN types > 1 THEN ['type_conflict'] ELSE missing END AS reasons,
       CAST(NULL AS BIGINT) AS id_fact
FROM traced
"""

_EARLIER_LOAD_SQL = LOAD_SNOWFLAKE_WAREHOUSE_SQL.replace(
    "FROM case_uploads", "FROM (SELECT * FROM case_uploads WHERE received_at < TIMESTAMP '2024-01-01') earlier_uploads"
)
COMPARE_FULL_REFRESHES_SQL = f"""
WITH records AS (
  SELECT * EXCLUDE (side), count(*) FILTER (WHERE side = 1) AS b, count(*) FILTER (WHERE side = 2) AS a
  FROM (SELECT 1 AS side, * FROM ({_EARLIER_LOAD_SQL}) x UNION ALL SELECT 2, * FROM ({LOAD_SNOWFLAKE_WAREHOUSE_SQL}) y) z
  GROUP BY ALL
), cases AS (
  SELECT id_tramite, sum(b) AS records_before, sum(a) AS records_after, sum(least(a, b)) AS records_kept FROM records GROUP BY id_tramite
)
SELECT id_tramite,
       CASE WHEN records_before = 0 THEN 'added' WHEN records_after = 0 THEN 'removed'
            WHEN records_before = records_kept AND records_after = records_kept THEN 'same' ELSE 'changed' END AS change,
       records_before, records_after, records_kept
FROM cases
"""

DENORMALIZE_WAREHOUSE_SQL = f"SELECT {WIDE_COLUMNS_SQL} FROM ({WIDE_SQL}) w"

_UNIQUE = [
    ("dim_tipo_tramite", "id_tipo_tramite"), ("dim_tipo_tramite", "tipo_tramite"),
    ("dim_tramite", "sk_tramite"), ("dim_tramite", "id_tramite"),
    ("dim_geografia", "id_distrito"), ("dim_geografia", "distrito"),
    ("dim_estado", "id_estado"), ("dim_estado", "estado"),
    ("dim_tiempo", "fecha"), ("fact_tramites", "id_fact"),
]
CHECK_WAREHOUSE_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value,
       CASE WHEN {c} IS NULL THEN 'null' ELSE 'duplicate' END AS problem, count(*) AS occurrences
FROM {t} GROUP BY {c} HAVING {c} IS NULL OR count(*) > 1"""
    for t, c in _UNIQUE
)

_FKS = [
    ("dim_tramite", "id_tipo_tramite", "dim_tipo_tramite", "sk_tramite"),
    ("fact_tramites", "sk_tramite", "dim_tramite", "id_fact"),
    ("fact_tramites", "id_distrito", "dim_geografia", "id_fact"),
    ("fact_tramites", "fecha", "dim_tiempo", "id_fact"),
    ("fact_tramites", "id_estado", "dim_estado", "id_fact"),
]
CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS child_table, '{k}' AS fk_column, CAST(x.{k} AS VARCHAR) AS key_value,
       CAST(x.{r} AS BIGINT) AS row_key
FROM {c} x WHERE x.{k} IS NOT NULL AND x.{k} NOT IN (SELECT {k} FROM {p} WHERE {k} IS NOT NULL)"""
    for c, k, p, r in _FKS
)

EXPORT_TRAINING_CSV_SQL = f"""
SELECT id_tramite, tipo_tramite, distrito, estado, fecha, personas_cola, tiempo_espera_min, ventanillas,
       promedio_atencion, personas_por_ventanilla, nivel_congestion
FROM ({WIDE_SQL}) w
"""

# The published warehouse's columns, in table order.
_WAREHOUSE_COLUMNS = {
    "dim_tipo_tramite": ["id_tipo_tramite", "tipo_tramite"],
    "dim_tramite": ["sk_tramite", "id_tramite", "id_tipo_tramite"],
    "dim_geografia": ["id_distrito", "distrito"],
    "dim_estado": ["id_estado", "estado"],
    "dim_tiempo": ["fecha", "anio", "mes", "dia", "dia_semana"],
    "fact_tramites": [
        "id_fact", "sk_tramite", "id_distrito", "fecha", "id_estado", "personas_cola", "tiempo_espera_min",
        "ventanillas", "promedio_atencion", "personas_por_ventanilla", "nivel_congestion",
    ],
}

DESCRIBE_WAREHOUSE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {i} AS ordinal, '{c}' AS column_name, "
    f"{'true' if c.startswith(('id_', 'sk_')) or c == 'fecha' else 'false'} AS is_key, "
    f"count(*) AS rows, count({c}) AS non_null FROM {t}"
    for t, cols in _WAREHOUSE_COLUMNS.items()
    for i, c in enumerate(cols, start=1)
)
