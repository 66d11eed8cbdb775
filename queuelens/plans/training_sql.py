"""Reference SQL (DuckDB) for the training jobs in :mod:`queuelens.plans.training`."""

from queuelens.plans.frames_sql import WIDE_SQL

PREPARE_TRAINING_FRAME_SQL = f"""
SELECT id_fact, tipo_tramite, distrito,
       coalesce(CAST(personas_cola AS DOUBLE), 0) AS personas_cola,
       coalesce(CAST(tiempo_espera_min AS DOUBLE), 0) AS tiempo_espera_min,
       coalesce(CAST(ventanillas AS DOUBLE), 0) AS ventanillas,
       coalesce(CAST(promedio_atencion AS DOUBLE), 0) AS promedio_atencion,
       coalesce(CAST(personas_por_ventanilla AS DOUBLE), 0) AS personas_por_ventanilla,
       nivel_congestion AS label
FROM ({WIDE_SQL}) w
WHERE tipo_tramite IS NOT NULL AND distrito IS NOT NULL AND nivel_congestion IS NOT NULL
"""

P = f"({PREPARE_TRAINING_FRAME_SQL}) p"

LABEL_ENCODE_FEATURES_SQL = f"""
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT 'tipo_tramite' AS column_name, tipo_tramite AS value FROM {P}
      UNION SELECT DISTINCT 'distrito', distrito FROM {P})
"""

CONGESTION_CROSSTAB_SQL = f"""
WITH d AS (SELECT DISTINCT distrito FROM {P}), l AS (SELECT DISTINCT label FROM {P}),
c AS (SELECT distrito, label, count(*) AS n FROM {P} GROUP BY ALL)
SELECT d.distrito, l.label, coalesce(c.n, 0) AS rows
FROM d CROSS JOIN l LEFT JOIN c ON c.distrito = d.distrito AND c.label = l.label
"""

MODEL_ACCURACY_SQL = f"""
SELECT count(*) AS rows,
       count(*) FILTER (WHERE label = CASE WHEN personas_cola > 50 OR tiempo_espera_min > 60 THEN 'Alta'
                                           WHEN personas_cola >= 30 THEN 'Media' ELSE 'Baja' END) AS correct,
       count(*) FILTER (WHERE label = CASE WHEN personas_cola > 50 OR tiempo_espera_min > 60 THEN 'Alta'
                                           WHEN personas_cola >= 30 THEN 'Media' ELSE 'Baja' END) / count(*) AS accuracy
FROM {P}
"""

STRATIFIED_SPLIT_SQL = f"""
WITH p AS (SELECT id_fact, label FROM {P}),
n AS (SELECT count(*) AS n, CAST(ceil(0.2 * count(*)) AS BIGINT) AS t FROM p),
cc AS (SELECT label, count(*) AS nc FROM p GROUP BY label),
k AS (SELECT count(*) AS k, min(nc) AS mn FROM cc),
strat AS (SELECT (k.mn >= 2 AND n.t >= k.k AND n.n - n.t >= k.k) AS s FROM n, k),
q AS (SELECT cc.label, (n.t * cc.nc) // n.n AS base, (n.t * cc.nc) % n.n AS rem FROM cc, n),
qq AS (
  SELECT label, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, label)
                                 <= (SELECT t FROM n) - sum(base) OVER () THEN 1 ELSE 0 END AS quota
  FROM q
),
ranked AS (
  SELECT id_fact, label,
         row_number() OVER (PARTITION BY label ORDER BY md5('42:' || CAST(id_fact AS VARCHAR)), id_fact) AS rk_c,
         row_number() OVER (ORDER BY md5('42:' || CAST(id_fact AS VARCHAR)), id_fact) AS rk
  FROM p
)
SELECT r.id_fact, r.label, CASE WHEN strat.s THEN r.rk_c <= qq.quota ELSE r.rk <= n.t END AS is_test
FROM ranked r JOIN qq ON r.label = qq.label, strat, n
"""
