"""Reference SQL (DuckDB) for the analytics jobs in :mod:`queuelens.plans.analytics`."""

from queuelens.plans.frames_sql import WIDE_COLUMNS_SQL, WIDE_SQL, WS
from queuelens.plans.upkeep_sql import UNIFY_DIMENSION_SPELLINGS_SQL

W = f"({WIDE_SQL}) w"

MONTHLY_DISTRICT_SUMMARY_SQL = f"""
SELECT t.anio, t.mes, w.distrito, count(*) AS tramites,
       CAST(coalesce(sum(w.personas_cola), 0) AS BIGINT) AS total_personas_cola,
       avg(CAST(w.tiempo_espera_min AS DOUBLE)) AS promedio_espera,
       100.0 * count(*) FILTER (WHERE lower(w.nivel_congestion) = 'alta') / count(*) AS pct_alta
FROM {W} JOIN dim_tiempo t ON w.fecha = t.fecha
GROUP BY t.anio, t.mes, w.distrito
"""

WEEKDAY_CONGESTION_PROFILE_SQL = f"""
SELECT t.dia_semana, count(*) AS tramites, count(DISTINCT w.fecha) AS dias,
       count(*) / count(DISTINCT w.fecha) AS tramites_por_dia,
       avg(CAST(w.tiempo_espera_min AS DOUBLE)) AS promedio_espera,
       100.0 * count(*) FILTER (WHERE lower(w.nivel_congestion) = 'alta') / count(*) AS pct_alta
FROM {W} JOIN dim_tiempo t ON w.fecha = t.fecha
GROUP BY t.dia_semana
"""

CLASSIFY_CONGESTION_SQL = """
SELECT id_fact,
       CASE WHEN coalesce(personas_cola, 0) > 50 OR coalesce(tiempo_espera_min, 0) > 60 THEN 'Alta'
            WHEN coalesce(personas_cola, 0) >= 30 THEN 'Media' ELSE 'Baja' END AS nivel_derivado
FROM fact_tramites
"""

LABEL_RULE_DISAGREEMENTS_SQL = f"""
SELECT g.distrito, count(*) AS labelled_rows,
       count(*) FILTER (WHERE lower(trim(f.nivel_congestion, {WS}))
                           <> lower(CASE WHEN coalesce(f.personas_cola, 0) > 50 OR coalesce(f.tiempo_espera_min, 0) > 60 THEN 'Alta'
                                         WHEN coalesce(f.personas_cola, 0) >= 30 THEN 'Media' ELSE 'Baja' END)) AS disagreements,
       100.0 * count(*) FILTER (WHERE lower(trim(f.nivel_congestion, {WS}))
                           <> lower(CASE WHEN coalesce(f.personas_cola, 0) > 50 OR coalesce(f.tiempo_espera_min, 0) > 60 THEN 'Alta'
                                         WHEN coalesce(f.personas_cola, 0) >= 30 THEN 'Media' ELSE 'Baja' END)) / count(*) AS pct
FROM fact_tramites f JOIN dim_geografia g ON f.id_distrito = g.id_distrito
WHERE f.nivel_congestion IS NOT NULL
GROUP BY g.distrito
"""

DROP_INCOMPLETE_ROWS_SQL = f"""
SELECT {WIDE_COLUMNS_SQL} FROM {W}
WHERE tipo_tramite IS NOT NULL AND distrito IS NOT NULL AND personas_cola IS NOT NULL
  AND tiempo_espera_min IS NOT NULL AND nivel_congestion IS NOT NULL
"""

CURRENT_CASE_STATUS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sk_tramite ORDER BY fecha DESC NULLS LAST, id_fact DESC) AS age,
         count(*) OVER (PARTITION BY sk_tramite) AS registros,
         min(fecha) OVER (PARTITION BY sk_tramite) AS primera_fecha,
         max(fecha) OVER (PARTITION BY sk_tramite) AS ultima_fecha
  FROM fact_tramites WHERE sk_tramite IS NOT NULL
)
SELECT sk_tramite, id_tramite, registros, primera_fecha, ultima_fecha, distrito, estado, nivel_congestion
FROM ranked LEFT JOIN dim_tramite USING (sk_tramite) LEFT JOIN dim_geografia USING (id_distrito)
LEFT JOIN dim_estado USING (id_estado)
WHERE age = 1
"""

CASE_BOTTLENECKS_SQL = f"""
WITH records AS (
  SELECT sk_tramite, fecha, id_fact, merged_name AS estado
  FROM fact_tramites JOIN ({UNIFY_DIMENSION_SPELLINGS_SQL}) m ON dimension = 'estado' AND id = id_estado
  WHERE sk_tramite IS NOT NULL AND fecha IS NOT NULL
), marked AS (
  SELECT *, lag(estado) OVER (PARTITION BY sk_tramite ORDER BY fecha, id_fact) AS earlier FROM records
), stays AS (
  SELECT estado, fecha, lead(estado) OVER w AS siguiente_estado, lead(fecha) OVER w AS until
  FROM marked WHERE earlier IS DISTINCT FROM estado WINDOW w AS (PARTITION BY sk_tramite ORDER BY fecha, id_fact)
)
SELECT estado, siguiente_estado, count(*) AS estancias, avg(until - fecha) AS dias_promedio, max(until - fecha) AS dias_max
FROM stays GROUP BY estado, siguiente_estado
"""

_FACTOR_VALUES = {
    "distrito": "distrito", "tipo_tramite": "tipo_tramite", "estado": "estado", "ventanillas": "ventanillas",
    "dia_semana": "dayofweek(fecha)", "mes": "month(fecha)",
}
WAIT_DRIVERS_SQL = "\nUNION ALL\n".join(
    f"""
SELECT '{factor}' AS factor, count(*) AS rows, count(DISTINCT value) AS groups,
       CASE WHEN count(*) > count(DISTINCT value) AND min(wait) < max(wait)
            THEN (sum((wait - own) ** 2) / (count(*) - count(DISTINCT value))) / (sum((wait - overall) ** 2) / (count(*) - 1)) END AS unexplained
FROM (SELECT value, wait, avg(wait) OVER (PARTITION BY value) AS own, avg(wait) OVER () AS overall
      FROM (SELECT {value} AS value, tiempo_espera_min AS wait FROM {W}) v WHERE value IS NOT NULL AND wait IS NOT NULL) g"""
    for factor, value in _FACTOR_VALUES.items()
)
