"""Reference SQL (DuckDB dialect) for the frames several queries share.

These statements restate the jobs' rules in plain SQL over the same tables
(registered as views under their table names).  Tests run them with DuckDB
and compare the results with the Spark jobs.
"""

from queuelens.functions.text import WHITESPACE_CHARS

# The white-space set as a DuckDB string expression.
WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE_CHARS)

NUMBER_RE = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
LEADING_RE = r"^[+-]?\d+"

WIDE_SQL = """
SELECT f.id_fact, t.id_tramite, f.fecha, g.distrito, tt.tipo_tramite, e.estado,
       f.personas_cola, f.tiempo_espera_min, f.ventanillas, f.promedio_atencion,
       f.personas_por_ventanilla, f.nivel_congestion
FROM fact_tramites f
JOIN dim_tramite t ON f.sk_tramite = t.sk_tramite
JOIN dim_tipo_tramite tt ON t.id_tipo_tramite = tt.id_tipo_tramite
JOIN dim_geografia g ON f.id_distrito = g.id_distrito
JOIN dim_estado e ON f.id_estado = e.id_estado
"""

WIDE_COLUMNS_SQL = (
    "fecha, distrito, tipo_tramite, estado, personas_cola, tiempo_espera_min, ventanillas, "
    "promedio_atencion, personas_por_ventanilla, nivel_congestion"
)

DASHBOARD_FRAME_SQL = f"""
SELECT fecha, coalesce(distrito, 'Sin dato') AS distrito,
       coalesce(tipo_tramite, 'Sin dato') AS tipo_tramite,
       coalesce(estado, 'Sin dato') AS estado,
       personas_cola, tiempo_espera_min, ventanillas, promedio_atencion,
       personas_por_ventanilla, coalesce(nivel_congestion, 'Sin dato') AS nivel_congestion
FROM ({WIDE_SQL}) w
WHERE fecha IS NOT NULL
"""

_CELLS = [
    "id_tramite", "distrito", "tipo_tramite", "fecha", "personas_cola", "tiempo_espera_min",
    "ventanillas", "estado", "promedio_atencion", "personas_por_ventanilla", "nivel_congestion",
]
_TRIMMED = ",\n       ".join(f"trim({c}, {WS}) AS {c}" for c in _CELLS)


def _int_measure(c: str) -> str:
    num = f"coalesce(regexp_full_match({c}, '{NUMBER_RE}'), false)"
    v = f"TRY_CAST(nullif(regexp_extract({c}, '{LEADING_RE}', 0), '') AS INTEGER)"
    return f"CASE WHEN {num} THEN {v} ELSE 0 END AS {c}_v, ({num} AND {v} IS NULL) AS {c}_bad"


def _decimal_measure(c: str) -> str:
    num = f"coalesce(regexp_full_match({c}, '{NUMBER_RE}'), false)"
    r = f"TRY_CAST({c} AS DECIMAL(38,2))"
    fits = f"({r} IS NOT NULL AND abs({r}) < 1000)"
    return (
        f"CASE WHEN NOT {num} THEN CAST(0 AS DECIMAL(5,2)) WHEN {fits} THEN CAST({r} AS DECIMAL(5,2)) END AS {c}_v, "
        f"({num} AND NOT {fits}) AS {c}_bad"
    )


_DATE = r"""CASE
  WHEN regexp_full_match(fecha, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(fecha, '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match(fecha, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN CAST(try_strptime(fecha, '%Y-%m-%d %H:%M:%S') AS DATE)
  WHEN regexp_full_match(fecha, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})')
    THEN CAST(timezone('UTC', TRY_CAST(fecha AS TIMESTAMPTZ)) AS DATE)
  WHEN regexp_full_match(fecha, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(fecha, '%m/%d/%Y') AS DATE)
  WHEN regexp_full_match(fecha, '\d{1,5}') THEN CAST(DATE '1899-12-30' + CAST(fecha AS INTEGER) AS DATE)
END"""

# Every upload row typed, with its rejection reasons (the load's rules).
STAGED_SQL = f"""
WITH cells AS (
  SELECT upload_id, line_no,
       {_TRIMMED}
  FROM case_uploads
), parts AS (
  SELECT upload_id, line_no,
    CASE WHEN id_tramite IS NULL OR id_tramite = '' THEN NULL
         ELSE TRY_CAST(nullif(regexp_extract(id_tramite, '{LEADING_RE}', 0), '') AS INTEGER) END AS id_v,
    coalesce(id_tramite <> '' AND TRY_CAST(nullif(regexp_extract(id_tramite, '{LEADING_RE}', 0), '') AS INTEGER) IS NULL, false) AS id_bad,
    nullif(distrito, '') AS distrito, nullif(tipo_tramite, '') AS tipo_tramite,
    nullif(estado, '') AS estado, nullif(nivel_congestion, '') AS nivel_congestion,
    CASE WHEN fecha IS NULL OR fecha = '' THEN NULL ELSE {_DATE} END AS fecha_v,
    (fecha IS NULL OR fecha = '' OR ({_DATE}) IS NOT NULL) AS fecha_valid,
    {_int_measure('personas_cola')},
    {_int_measure('tiempo_espera_min')},
    {_int_measure('ventanillas')},
    {_decimal_measure('promedio_atencion')},
    {_decimal_measure('personas_por_ventanilla')}
  FROM cells
), checked AS (
  SELECT *,
    list_filter([
      CASE WHEN NOT fecha_valid THEN 'bad_date' END,
      CASE WHEN id_bad THEN 'bad_id' END,
      CASE WHEN personas_cola_bad OR tiempo_espera_min_bad OR ventanillas_bad
                OR promedio_atencion_bad OR personas_por_ventanilla_bad THEN 'bad_measure' END,
      CASE WHEN coalesce(length(distrito) > 100, false) OR coalesce(length(tipo_tramite) > 100, false)
                OR coalesce(length(estado) > 50, false) OR coalesce(length(nivel_congestion) > 50, false)
           THEN 'too_long' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM parts
)
SELECT upload_id, line_no, id_v AS id_tramite, distrito, tipo_tramite, fecha_v AS fecha,
       personas_cola_v AS personas_cola, tiempo_espera_min_v AS tiempo_espera_min,
       ventanillas_v AS ventanillas, estado, promedio_atencion_v AS promedio_atencion,
       personas_por_ventanilla_v AS personas_por_ventanilla, nivel_congestion,
       len(reasons) = 0 AS accepted, reasons, fecha_valid
FROM checked
"""

# The staging batch of a load: accepted rows minus every row of a case id
# with two or more distinct non-null types.
STAGING_BATCH_SQL = f"""
WITH staged AS ({STAGED_SQL}),
accepted AS (SELECT * FROM staged WHERE accepted),
conflicts AS (
  SELECT id_tramite FROM accepted
  WHERE id_tramite IS NOT NULL AND tipo_tramite IS NOT NULL
  GROUP BY id_tramite HAVING count(DISTINCT tipo_tramite) >= 2
)
SELECT id_tramite, distrito, tipo_tramite, fecha, personas_cola, tiempo_espera_min, ventanillas,
       estado, promedio_atencion, personas_por_ventanilla, nivel_congestion
FROM accepted
WHERE id_tramite IS NULL OR id_tramite NOT IN (SELECT id_tramite FROM conflicts)
"""
