"""Reference SQL (DuckDB) for the semantic-layer jobs in :mod:`queuelens.plans.semantic`."""

SEMANTIC_KPIS_SQL = """
SELECT count(*) AS total,
       100.0 * count(*) FILTER (WHERE upper(nivel_congestion) IN ('BAJA', 'MEDIA')) / count(*) AS asistencia,
       100.0 * count(*) FILTER (WHERE upper(nivel_congestion) = 'ALTA') / count(*) AS cancelacion,
       avg(CAST(tiempo_espera_min AS DOUBLE)) AS tiempo_promedio
FROM fact_tramites
"""

KPI_TARGETS_SQL = f"""
WITH k AS ({SEMANTIC_KPIS_SQL})
SELECT 'Tasa Asistencia' AS nombrekpi, asistencia AS valor, 85.0 AS meta, asistencia >= 85 AS met FROM k
UNION ALL SELECT 'Tasa Cancelacion', cancelacion, 10.0, cancelacion <= 10 FROM k
UNION ALL SELECT 'Tiempo Promedio', tiempo_promedio, 30.0, tiempo_promedio <= 30 FROM k
"""

DISTRICT_PRODUCTIVITY_TOP5_SQL = """
SELECT CAST(row_number() OVER (ORDER BY tramites DESC, distrito) AS INTEGER) AS rank, distrito, tramites,
       CAST(tramites AS DOUBLE) AS kpi_productividad
FROM (
  SELECT g.distrito, count(*) AS tramites
  FROM fact_tramites f JOIN dim_geografia g ON f.id_distrito = g.id_distrito
  GROUP BY g.distrito ORDER BY tramites DESC, g.distrito LIMIT 5
)
"""

KPI_HISTORY_TREND_SQL = """
SELECT nombrekpi, month, calculations, avg_valor, last.valor AS last_valor, last.meta AS meta,
       CASE nombrekpi WHEN 'Tasa Asistencia' THEN last.valor >= last.meta
                      WHEN 'Tasa Cancelacion' THEN last.valor <= last.meta
                      WHEN 'Tiempo Promedio' THEN last.valor <= last.meta END AS met
FROM (
  SELECT nombrekpi, CAST(date_trunc('month', timezone('UTC', fechacalculo)) AS DATE) AS month,
         count(*) AS calculations, avg(CAST(valor AS DOUBLE)) AS avg_valor,
         arg_max({'valor': valor, 'meta': meta}, (fechacalculo, kpikey)) AS last
  FROM factkpis GROUP BY ALL
)
"""

APPEND_KPI_HISTORY_SQL = """
SELECT kpikey, nombrekpi, valor, meta, timezone('UTC', fechacalculo) AS fechacalculo FROM factkpis
UNION ALL
SELECT m + 1, 'Tasa Asistencia', CAST(70.50 AS DECIMAL(10,2)), CAST(85 AS DECIMAL(10,2)), TIMESTAMP '2025-01-01 00:00:00'
FROM (SELECT coalesce(max(kpikey), 0) AS m FROM factkpis)
UNION ALL
SELECT m + 2, 'Tasa Cancelacion', CAST(25.26 AS DECIMAL(10,2)), CAST(10 AS DECIMAL(10,2)), TIMESTAMP '2025-01-01 00:00:00'
FROM (SELECT coalesce(max(kpikey), 0) AS m FROM factkpis)
UNION ALL
SELECT m + 3, 'Tiempo Promedio', CAST(31.13 AS DECIMAL(10,2)), CAST(30 AS DECIMAL(10,2)), TIMESTAMP '2025-01-01 00:00:00'
FROM (SELECT coalesce(max(kpikey), 0) AS m FROM factkpis)
"""

RUN_SEMANTIC_LAYER_SQL = f"""
WITH k AS ({SEMANTIC_KPIS_SQL}), m AS (SELECT coalesce(max(kpikey), 0) AS m FROM factkpis)
SELECT m + 1 AS kpikey, 'Tasa Asistencia' AS nombrekpi, CAST(CAST(asistencia AS DECIMAL(18,6)) AS DECIMAL(10,2)) AS valor,
       CAST(85 AS DECIMAL(10,2)) AS meta, TIMESTAMP '2025-01-01 00:00:00' AS fechacalculo,
       CAST(CAST(asistencia AS DECIMAL(18,6)) AS DECIMAL(10,2)) >= 85 AS met FROM k, m
UNION ALL
SELECT m + 2, 'Tasa Cancelacion', CAST(CAST(cancelacion AS DECIMAL(18,6)) AS DECIMAL(10,2)), CAST(10 AS DECIMAL(10,2)),
       TIMESTAMP '2025-01-01 00:00:00', CAST(CAST(cancelacion AS DECIMAL(18,6)) AS DECIMAL(10,2)) <= 10 FROM k, m
UNION ALL
SELECT m + 3, 'Tiempo Promedio', CAST(CAST(tiempo_promedio AS DECIMAL(18,6)) AS DECIMAL(10,2)), CAST(30 AS DECIMAL(10,2)),
       TIMESTAMP '2025-01-01 00:00:00', CAST(CAST(tiempo_promedio AS DECIMAL(18,6)) AS DECIMAL(10,2)) <= 30 FROM k, m
"""

KPI_BY_STATUS_SQL = """
SELECT estado, count(*) AS total,
       100.0::DOUBLE * count(*) FILTER (upper(nivel_congestion) IN ('BAJA', 'MEDIA')) / count(*) AS asistencia,
       100.0::DOUBLE * count(*) FILTER (upper(nivel_congestion) = 'ALTA') / count(*) AS cancelacion,
       avg(tiempo_espera_min) AS tiempo_promedio
FROM fact_tramites LEFT JOIN dim_estado USING (id_estado)
GROUP BY estado
"""
