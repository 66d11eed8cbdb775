"""Reference SQL (DuckDB) for the upkeep jobs in :mod:`queuelens.plans.upkeep`."""

from queuelens.plans.frames_sql import STAGED_SQL, WS

UNIFY_DIMENSION_SPELLINGS_SQL = f"""
WITH members AS (
  SELECT 'distrito' AS dimension, id_distrito AS id, distrito AS name,
         (SELECT count(*) FROM fact_tramites f WHERE f.id_distrito = d.id_distrito) AS fact_rows
  FROM dim_geografia d
  UNION ALL
  SELECT 'estado', id_estado, estado, (SELECT count(*) FROM fact_tramites f WHERE f.id_estado = d.id_estado)
  FROM dim_estado d
  UNION ALL
  SELECT 'tipo_tramite', id_tipo_tramite, tipo_tramite,
         (SELECT count(*) FROM fact_tramites f JOIN dim_tramite t USING (sk_tramite)
          WHERE t.id_tipo_tramite = d.id_tipo_tramite)
  FROM dim_tipo_tramite d
), plain AS (
  SELECT *, regexp_replace(trim(lower(nfc_normalize(name)), {WS}), '\\s+', ' ', 'g') AS same FROM members
)
SELECT dimension, id, name, fact_rows, first_value(id) OVER w AS merged_id, first_value(name) OVER w AS merged_name
FROM plain WINDOW w AS (PARTITION BY dimension, same ORDER BY fact_rows DESC, id)
"""

MERGE_UPLOADS_SQL = f"""
WITH accepted AS (SELECT * FROM ({STAGED_SQL}) s WHERE accepted),
known AS (
  SELECT id_tramite, arg_min(sk_tramite, sk_tramite) AS sk_tramite,
         (SELECT tipo_tramite FROM dim_tipo_tramite t
          WHERE t.id_tipo_tramite = first(c.id_tipo_tramite ORDER BY c.sk_tramite)) AS known_type
  FROM dim_tramite c GROUP BY id_tramite
), given AS (
  SELECT id_tramite, min(tipo_tramite) AS low, max(tipo_tramite) AS high FROM accepted
  WHERE id_tramite IS NOT NULL GROUP BY id_tramite
), cases AS (
  SELECT g.id_tramite, coalesce(known_type, low) AS case_type FROM given g LEFT JOIN known k USING (id_tramite)
  WHERE low IS NOT DISTINCT FROM high AND (low IS NULL OR known_type IS NULL OR low = known_type)
)
SELECT true AS is_new, a.id_tramite, a.distrito, c.case_type AS tipo_tramite, a.fecha, a.estado, a.personas_cola,
       a.tiempo_espera_min, a.ventanillas, a.promedio_atencion, a.personas_por_ventanilla, a.nivel_congestion
FROM accepted a JOIN cases c USING (id_tramite)
WHERE c.case_type IS NOT NULL AND a.distrito IS NOT NULL AND a.estado IS NOT NULL AND a.fecha IS NOT NULL
UNION ALL
SELECT false, t.id_tramite, g.distrito, coalesce(tt.tipo_tramite, c.case_type), f.fecha, e.estado, f.personas_cola,
       f.tiempo_espera_min, f.ventanillas, f.promedio_atencion, f.personas_por_ventanilla, f.nivel_congestion
FROM fact_tramites f
LEFT JOIN dim_tramite t ON f.sk_tramite = t.sk_tramite
LEFT JOIN dim_tipo_tramite tt ON t.id_tipo_tramite = tt.id_tipo_tramite
LEFT JOIN cases c ON c.id_tramite = t.id_tramite
LEFT JOIN dim_geografia g ON f.id_distrito = g.id_distrito
LEFT JOIN dim_estado e ON f.id_estado = e.id_estado
"""

# The merge of all uploads but the one received last.
WITHDRAW_NEWEST_UPLOAD_SQL = MERGE_UPLOADS_SQL.replace(
    "FROM case_uploads",
    """FROM (SELECT * FROM case_uploads WHERE upload_id <>
      (SELECT upload_id FROM case_uploads ORDER BY received_at DESC, upload_id DESC LIMIT 1)) kept_uploads""",
)

REFRESH_DASHBOARD_SUMMARY_SQL = f"""
SELECT fecha, distrito, tipo_tramite, estado, coalesce(nivel_congestion, 'Sin dato') AS nivel_congestion, count(*) AS tramites,
       coalesce(sum(personas_cola), 0) AS sum_personas_cola, count(personas_cola) AS n_personas_cola,
       coalesce(sum(tiempo_espera_min), 0) AS sum_tiempo_espera_min, count(tiempo_espera_min) AS n_tiempo_espera_min,
       coalesce(sum(promedio_atencion), 0) AS sum_promedio_atencion, count(promedio_atencion) AS n_promedio_atencion,
       coalesce(sum(personas_por_ventanilla), 0) AS sum_personas_por_ventanilla,
       count(personas_por_ventanilla) AS n_personas_por_ventanilla
FROM ({MERGE_UPLOADS_SQL}) merged
WHERE fecha IS NOT NULL AND distrito IS NOT NULL AND tipo_tramite IS NOT NULL AND estado IS NOT NULL
GROUP BY ALL
"""
