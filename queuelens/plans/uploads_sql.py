"""Reference SQL (DuckDB) for the upload jobs in :mod:`queuelens.plans.uploads`."""

from queuelens.plans.frames_sql import STAGED_SQL, WS

_UPLOAD_CELLS = [
    "id_tramite", "distrito", "tipo_tramite", "fecha", "personas_cola", "tiempo_espera_min",
    "ventanillas", "estado", "promedio_atencion", "personas_por_ventanilla", "nivel_congestion",
    "oficina", "duracion_horas", "tiempo_atencion_horas",
]
_STAGING = _UPLOAD_CELLS[:11]


def _clean(c: str) -> str:
    return f"nullif(trim({c}, {WS}), '')"


CLEAN_TEXT_CELLS_SQL = f"""
SELECT upload_id, line_no, {_clean('distrito')} AS distrito, {_clean('tipo_tramite')} AS tipo_tramite,
       {_clean('estado')} AS estado, {_clean('nivel_congestion')} AS nivel_congestion,
       {_clean('oficina')} AS oficina
FROM case_uploads
"""

COERCE_STAGING_TYPES_SQL = f"""
SELECT upload_id, line_no, {', '.join(_STAGING)} FROM ({STAGED_SQL}) s
"""

VALIDATE_UPLOAD_ROWS_SQL = f"SELECT upload_id, line_no, accepted, reasons FROM ({STAGED_SQL}) s"

PARSE_INTEGER_MEASURES_SQL = (
    f"SELECT upload_id, line_no, personas_cola, tiempo_espera_min, ventanillas FROM ({STAGED_SQL}) s"
)

PARSE_DECIMAL_MEASURES_SQL = (
    f"SELECT upload_id, line_no, promedio_atencion, personas_por_ventanilla FROM ({STAGED_SQL}) s"
)

PARSE_CASE_DATES_SQL = f"SELECT upload_id, line_no, fecha, fecha_valid FROM ({STAGED_SQL}) s"

CONFORM_STAGING_SCHEMA_SQL = f"SELECT upload_id, line_no, {', '.join(_STAGING)} FROM case_uploads"

UPLOAD_QUALITY_SCORE_SQL = f"""
SELECT count(*) AS total, count(*) FILTER (WHERE accepted) AS valid,
       count(*) - count(*) FILTER (WHERE accepted) AS errors,
       CASE WHEN count(*) = 0 THEN 0
            ELSE CAST(round(100.0 * count(*) FILTER (WHERE accepted) / count(*), 0) AS INTEGER) END AS score
FROM ({STAGED_SQL}) s
"""

REJECTION_SUMMARY_BY_FILE_SQL = f"""
SELECT r.upload_id, f.file_name, f.uploaded_by, r.reason, count(*) AS rejected_rows
FROM (SELECT upload_id, unnest(reasons) AS reason FROM ({STAGED_SQL}) s WHERE NOT accepted) r
LEFT JOIN upload_files f ON r.upload_id = f.upload_id
GROUP BY ALL
"""

_PROFILE_PARTS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS cell, {_clean(c)} AS value FROM case_uploads" for c in _UPLOAD_CELLS
)
PROFILE_UPLOAD_COLUMNS_SQL = f"""
SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE cell IS NULL) AS nulls,
       count(*) FILTER (WHERE cell IS NOT NULL AND value IS NULL) AS blanks,
       count(DISTINCT value) AS distinct_values
FROM ({_PROFILE_PARTS}) p
GROUP BY column_name
"""

DUPLICATE_UPLOAD_ROWS_SQL = f"""
SELECT first.u AS upload_id, first.l AS line_no, copies, lines
FROM (
  SELECT min({{'u': upload_id, 'l': line_no}}) AS first, count(*) AS copies,
         count(DISTINCT (upload_id, line_no)) AS lines
  FROM case_uploads
  GROUP BY {', '.join(_UPLOAD_CELLS)}
  HAVING count(*) > 1
)
"""

CASE_TYPE_CONFLICTS_SQL = f"""
SELECT id_tramite, list_sort(list(DISTINCT tipo_tramite) FILTER (WHERE tipo_tramite IS NOT NULL)) AS types,
       count(*) AS rows
FROM ({STAGED_SQL}) s
WHERE accepted AND id_tramite IS NOT NULL
GROUP BY id_tramite
HAVING count(DISTINCT tipo_tramite) >= 2
"""

UPLOAD_MANIFEST_SQL = """
SELECT f.upload_id, f.file_name, f.file_format, coalesce(l.rows, 0) AS rows,
       CAST(coalesce(len(f.header_names), 0) AS INTEGER) AS columns, f.size_bytes
FROM upload_files f
LEFT JOIN (SELECT upload_id, count(DISTINCT line_no) AS rows FROM case_uploads GROUP BY upload_id) l
  ON f.upload_id = l.upload_id
UNION ALL
SELECT NULL, 'TOTAL', NULL, coalesce(sum(coalesce(l.rows, 0)), 0), NULL, coalesce(sum(f.size_bytes), 0)
FROM upload_files f
LEFT JOIN (SELECT upload_id, count(DISTINCT line_no) AS rows FROM case_uploads GROUP BY upload_id) l
  ON f.upload_id = l.upload_id
"""

UPLOAD_PREVIEW_SQL = f"""
SELECT upload_id, line_no, {', '.join(f"coalesce({c}, '-') AS {c}" for c in _UPLOAD_CELLS)}
FROM (
  SELECT DISTINCT ON (upload_id, line_no) * FROM case_uploads
) d
QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY line_no) <= 10
"""

NORMALIZE_UPLOAD_HEADERS_SQL = f"""
WITH h AS (
  SELECT upload_id, CAST(generate_subscripts(header_names, 1) AS INTEGER) AS ordinal,
         unnest(header_names) AS raw_name
  FROM upload_files
), n AS (
  SELECT upload_id, ordinal, raw_name,
         regexp_replace(lower(trim(raw_name, {WS})), '[' || {WS} || ']+', '_', 'g') AS column_name
  FROM h
)
SELECT *, ordinal = max(ordinal) OVER (PARTITION BY upload_id, column_name) AS kept FROM n
"""

STAGE_UPLOADS_SQL = f"""
SELECT upload_id, line_no, {', '.join(_STAGING)}, accepted, reasons FROM ({STAGED_SQL}) s
"""


EXPORT_STAGING_CSV_SQL = f"SELECT {', '.join(_STAGING)} FROM ({STAGED_SQL}) s WHERE accepted"

UPLOADER_QUALITY_SQL = f"""
WITH v AS (SELECT upload_id, accepted, reasons FROM ({STAGED_SQL}) s),
per_file AS (SELECT upload_id, count(*) AS rows, count(*) FILTER (WHERE NOT accepted) AS rejected FROM v GROUP BY upload_id),
per_reason AS (
  SELECT f.uploaded_by, r.reason, count(*) AS n
  FROM (SELECT upload_id, unnest(reasons) AS reason FROM v) r JOIN upload_files f ON r.upload_id = f.upload_id
  GROUP BY ALL
),
top AS (SELECT uploaded_by, arg_min(reason, (-n, reason)) AS top_reason FROM per_reason GROUP BY uploaded_by),
totals AS (
  SELECT f.uploaded_by, count(*) AS files, CAST(coalesce(sum(p.rows), 0) AS BIGINT) AS rows,
         CAST(coalesce(sum(p.rejected), 0) AS BIGINT) AS rejected_rows
  FROM upload_files f LEFT JOIN per_file p ON f.upload_id = p.upload_id GROUP BY f.uploaded_by
)
SELECT t.uploaded_by, t.files, t.rows, t.rejected_rows,
       CASE WHEN t.rows > 0 THEN 100.0 * t.rejected_rows / t.rows END AS rejected_pct, top.top_reason
FROM totals t LEFT JOIN top ON t.uploaded_by = top.uploaded_by
"""

QUARANTINE_SUMMARY_SQL = f"""
WITH s AS ({STAGED_SQL}),
conflicts AS (
  SELECT id_tramite FROM s
  WHERE accepted AND id_tramite IS NOT NULL AND tipo_tramite IS NOT NULL
  GROUP BY id_tramite HAVING count(DISTINCT tipo_tramite) >= 2
)
SELECT reason, count(*) AS rows FROM (
  SELECT unnest(reasons) AS reason FROM s
  UNION ALL
  SELECT 'type_conflict' FROM s WHERE accepted AND id_tramite IN (SELECT id_tramite FROM conflicts)
) GROUP BY reason
"""
