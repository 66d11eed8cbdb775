"""Reference SQL (DuckDB) for the dashboard jobs in :mod:`queuelens.plans.dashboard`."""

from queuelens.plans.frames_sql import DASHBOARD_FRAME_SQL

D = f"({DASHBOARD_FRAME_SQL}) d"

NORMALIZE_DASHBOARD_FRAME_SQL = f"SELECT * FROM {D}"

FILTER_DASHBOARD_ROWS_SQL = f"""
SELECT * FROM {D}
WHERE fecha BETWEEN DATE '2023-01-01' AND DATE '2023-06-30'
  AND distrito = (SELECT distrito FROM dim_geografia WHERE id_distrito = 1)
  AND nivel_congestion = 'Alta'
"""

_KPIS = """count(*) AS total_tramites,
       CAST(coalesce(sum(personas_cola), 0) AS BIGINT) AS personas_cola,
       avg(CAST(tiempo_espera_min AS DOUBLE)) AS tiempo_prom_espera,
       avg(CAST(promedio_atencion AS DOUBLE)) AS prom_atencion,
       avg(CAST(personas_por_ventanilla AS DOUBLE)) AS personas_por_ventanilla,
       100.0 * count(*) FILTER (WHERE lower(nivel_congestion) = 'alta') / count(*) AS nivel_congestion_pct"""

DASHBOARD_KPIS_SQL = f"SELECT {_KPIS} FROM {D}"

DASHBOARD_KPIS_BY_FILTER_SQL = f"""
SELECT CASE WHEN grouping(distrito) = 1 THEN 'Todas' ELSE distrito END AS distrito,
       CASE WHEN grouping(tipo_tramite) = 1 THEN 'Todas' ELSE tipo_tramite END AS tipo_tramite,
       {_KPIS}
FROM {D}
GROUP BY CUBE (distrito, tipo_tramite)
"""

DAILY_TREND_SQL = f"SELECT fecha, count(*) AS tramites FROM {D} GROUP BY fecha"

CASE_TYPE_SHARE_SQL = f"""
SELECT tipo_tramite, tramites, pct,
       CASE WHEN pct >= 4 THEN CAST(CAST(round_even(pct, 0) AS BIGINT) AS VARCHAR) || '%' ELSE '' END AS label
FROM (
  SELECT tipo_tramite, count(*) AS tramites, 100.0 * count(*) / sum(count(*)) OVER () AS pct
  FROM {D} GROUP BY tipo_tramite
)
"""

FILTER_OPTIONS_SQL = f"""
WITH v AS (
  SELECT 'distrito' AS filter, distrito AS value FROM {D}
  UNION SELECT 'tipo_tramite', tipo_tramite FROM {D}
  UNION SELECT 'estado', estado FROM {D}
  UNION SELECT 'nivel_congestion', nivel_congestion FROM {D}
)
SELECT filter, CAST(row_number() OVER (PARTITION BY filter ORDER BY value) AS INTEGER) AS position, value FROM v
UNION ALL
SELECT * FROM (VALUES ('distrito', 0, 'Todas'), ('tipo_tramite', 0, 'Todas'), ('estado', 0, 'Todas'),
                      ('nivel_congestion', 0, 'Todas')) t(filter, position, value)
"""

DATE_BOUNDS_SQL = f"SELECT min(fecha) AS min_fecha, max(fecha) AS max_fecha FROM {D}"

CONGESTION_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_personas_cola DESC, m DESC NULLS LAST, distrito) AS INTEGER) AS rank,
       distrito, total_personas_cola, round_even(m * 10, 0) / 10 AS promedio_espera,
       CASE WHEN m >= 30 THEN 'ALTO' WHEN m >= 15 THEN 'MEDIO' ELSE 'BAJO' END AS nivel_congestion_texto
FROM (
  SELECT distrito, CAST(coalesce(sum(personas_cola), 0) AS BIGINT) AS total_personas_cola,
         avg(CAST(tiempo_espera_min AS DOUBLE)) AS m
  FROM {D} GROUP BY distrito
)
ORDER BY total_personas_cola DESC, m DESC NULLS LAST, distrito
LIMIT 8
"""

TOP_DISTRICTS_BY_CASES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY tramites, distrito DESC) AS INTEGER) AS position, distrito, tramites
FROM (SELECT distrito, count(*) AS tramites FROM {D} GROUP BY distrito ORDER BY tramites DESC, distrito LIMIT 8)
"""

LOAD_WITH_FALLBACK_SQL = f"SELECT fecha, distrito, tipo_tramite, estado, nivel_congestion, 'warehouse' AS source FROM {D}"


def _short(v: str) -> str:
    return f"""CASE WHEN {v} IS NULL THEN '0'
  WHEN abs({v}) >= 1e6 THEN replace(format('{{:.1f}}', {v} / 1e6), '.0', '') || ' M'
  WHEN abs({v}) >= 1e3 THEN format('{{:.0f}}', {v} / 1e3) || ' mil'
  WHEN {v} = floor({v}) THEN format('{{:.0f}}', {v})
  ELSE replace(format('{{:.1f}}', {v}), '.', ',') END"""


def _dec(v: str) -> str:
    return f"coalesce(replace(format('{{:.1f}}', {v}), '.', ','), '0,0')"


KPI_CARDS_SQL = f"""
WITH k AS (SELECT {_KPIS} FROM {D}),
v AS (
  SELECT CAST(total_tramites AS DOUBLE) AS t, CAST(personas_cola AS DOUBLE) AS p, tiempo_prom_espera AS w,
         prom_atencion AS a, personas_por_ventanilla AS pv, nivel_congestion_pct AS c FROM k
)
SELECT 1 AS ordinal, 'TOTAL TRÁMITES' AS title, {_short('t')} AS value FROM v
UNION ALL SELECT 2, 'PERSONAS EN COLA', {_short('p')} FROM v
UNION ALL SELECT 3, 'TIEMPO PROM. ESPERA', {_dec('w')} FROM v
UNION ALL SELECT 4, 'PROM. ATENCIÓN', {_dec('a')} FROM v
UNION ALL SELECT 5, 'PERSONAS / VENTANILLA', {_dec('pv')} FROM v
UNION ALL SELECT 6, 'NIVEL CONGESTIÓN', {_dec('c')} || '%' FROM v
"""
