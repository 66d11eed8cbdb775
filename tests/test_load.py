"""The warehouse load on a small hand-made batch: which rows reach the fact,
dimension sizes, KPIs, ranking, dense keys and the atomic publish."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from queuelens.operators import dashboard, semantic
from queuelens.operators.keys import dense_row_numbers
from queuelens.operators.quality import upload_preview
from queuelens.plans import warehouse
from queuelens.session import configure, spread_over_cores
from queuelens.sources.tables import UPLOAD_CELLS

# Made-up upload rows: repeats, a missing type inherited from another row of
# the same case, and rows without id, district, date or status.
HEADER = [
    "id_tramite", "distrito", "tipo_tramite", "fecha", "personas_cola", "tiempo_espera_min",
    "ventanillas", "estado", "promedio_atencion", "personas_por_ventanilla", "nivel_congestion",
]
ROWS = [
    "1,Norte,Licencia,2024-03-04,10,10,2,Atendido,5.00,5.00,Baja",
    "2,Norte,Permiso,2024-03-04,30,20,3,Atendido,6.50,10.00,media",
    "3,Sur,Licencia,2024-03-05,51,30,3,Pendiente,8.25,17.00,ALTA",
    "3,Sur,Licencia,2024-03-05,51,30,3,Pendiente,8.25,17.00,ALTA",
    "1,Este,,2024-03-07,40,14,4,Atendido,4.00,10.00,",
    "4,Oeste,,2024-03-08,5,5,1,Atendido,3.00,5.00,Baja",
    ",Norte,Registro,2024-03-04,5,5,1,Atendido,3.00,5.00,Baja",
    "5,,Permiso,2024-03-04,5,5,1,Atendido,3.00,5.00,Baja",
    "6,Sur,Permiso,,5,5,1,Atendido,3.00,5.00,Baja",
    "7,Sur,Permiso,2024-03-05,5,5,1,,3.00,5.00,Baja",
]


def uploads(spark, rows=ROWS):
    records = []
    for i, line in enumerate(rows, start=2):
        cells = dict(zip(HEADER, line.split(",")))
        records.append((1, i, dt.datetime(2024, 3, 9), *[cells.get(c) for c in UPLOAD_CELLS]))
    schema = "upload_id bigint, line_no int, received_at timestamp, " + ", ".join(f"{c} string" for c in UPLOAD_CELLS)
    return spark.createDataFrame(records, schema)


def test_load_edge_cases(spark, scratch):
    wh = warehouse.load_snowflake(spark, uploads(spark), scratch)
    sizes = {name: df.count() for name, df in wh.tables().items()}
    assert sizes == {
        "dim_tipo_tramite": 3, "dim_tramite": 6, "dim_geografia": 4, "dim_estado": 2, "dim_tiempo": 4,
        "fact_tramites": 5,
    }
    loaded = warehouse.loaded_rows(wh)
    ids = sorted(r["id_tramite"] for r in loaded.collect())
    assert ids == [1, 1, 2, 3, 3]
    inherited = loaded.where((F.col("id_tramite") == 1) & (F.col("distrito") == "Este")).first()
    assert inherited["tipo_tramite"] == "Licencia" and inherited["nivel_congestion"] is None

    kpis = semantic.semantic_kpis(wh.fact_tramites).first()
    assert (kpis["asistencia"], kpis["cancelacion"], kpis["tiempo_promedio"]) == (40.0, 40.0, 20.8)

    frame = dashboard.normalize_frame(
        warehouse.warehouse.denormalize(
            wh.fact_tramites, wh.dim_tramite, wh.dim_tipo_tramite, wh.dim_geografia, wh.dim_estado
        )
    )
    ranking = [tuple(r)[1:] for r in dashboard.congestion_ranking(frame).collect()]
    assert ranking == [("Sur", 102, 30.0, "ALTO"), ("Norte", 40, 15.0, "MEDIO"), ("Este", 40, 14.0, "BAJO")]


def test_conflicting_types_are_quarantined(spark, scratch):
    rows = ROWS + ["2,Norte,Licencia,2024-03-04,1,1,1,Atendido,1.00,1.00,Baja"]
    wh = warehouse.load_snowflake(spark, uploads(spark, rows), scratch)
    assert wh.dim_tramite.where(F.col("id_tramite") == 2).count() == 0
    version = warehouse.published_version(spark, scratch)
    conflicts = spark.read.parquet(f"{scratch}/versions/{version}/_load/conflicts")
    assert conflicts.count() == 2 and {r["reasons"][0] for r in conflicts.collect()} == {"type_conflict"}


def test_failed_load_keeps_published_version(spark, scratch):
    warehouse.load_snowflake(spark, uploads(spark), scratch)
    before = warehouse.published_version(spark, scratch)
    with pytest.raises(warehouse.LoadError):
        warehouse.load_snowflake(spark, uploads(spark, []), scratch)
    assert warehouse.published_version(spark, scratch) == before
    assert warehouse.read_published(spark, scratch).fact_tramites.count() == 5


def test_reload_gives_same_tables(spark, scratch):
    first = warehouse.load_snowflake(spark, uploads(spark), scratch + "/a")
    second = warehouse.load_snowflake(spark, uploads(spark).repartition(3), scratch + "/b")
    for name, df in first.tables().items():
        other = second.tables()[name]
        assert sorted(map(tuple, df.collect())) == sorted(map(tuple, other.collect())), name


def test_dense_numbers_ignore_partitioning(spark):
    # Made-up values with repeats and NULLs.
    values = [(i % 7 if i % 5 else None, i % 3) for i in range(200)]
    df = spark.createDataFrame(values, "a int, b int")
    one = dense_row_numbers(df.coalesce(1), ["a", "b"], "k")
    many = dense_row_numbers(df.repartition(9), ["a", "b"], "k")
    for numbered in (one, many):
        rows = sorted(numbered.collect(), key=lambda r: r["k"])
        assert [r["k"] for r in rows] == list(range(1, 201))
        keys = [((r["a"] is not None, r["a"] or 0), r["b"]) for r in rows]
        assert keys == sorted(keys)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_dealing_rows_to_the_cores_sorts_none(spark):
    rows = configure(spark).range(40).coalesce(1).selectExpr("id AS upload_id", "CAST(id AS INT) AS line_no", "'x' AS distrito")
    dealt = spread_over_cores(rows)
    assert sorted(dealt.collect()) == sorted(rows.collect())
    assert dealt.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert "RoundRobin" not in dealt._jdf.queryExecution().executedPlan().toString()
    # A table with a folder for each of a few values is written without sorting by them.
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) >= 2


def test_preview_ranks_line_numbers_only(spark, scratch):
    # Made-up lines: 14 of file 1 and 3 of file 2, each sent twice.
    lines = [(file, line, f"{file}-{line}") for file, last in ((1, 15), (2, 4)) for line in range(2, last + 1)] * 2
    empty = {c: F.lit(None).cast("string") for c in UPLOAD_CELLS if c != "distrito"}
    spark.createDataFrame(lines, "upload_id bigint, line_no int, distrito string").withColumns(empty).write.parquet(f"{scratch}/lines")
    shown = upload_preview(spark.read.parquet(f"{scratch}/lines"))
    expected = [(1, n, f"1-{n}", "-") for n in range(2, 12)] + [(2, n, f"2-{n}", "-") for n in (2, 3, 4)]
    assert sorted(map(tuple, shown.select("upload_id", "line_no", "distrito", "estado").collect())) == expected
    assert "ReadSchema: struct<upload_id:bigint,line_no:int>" in shown._jdf.queryExecution().executedPlan().toString()
