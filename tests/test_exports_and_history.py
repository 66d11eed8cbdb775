"""CSV export formats, the KPI history log and the empty-fact guard."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from queuelens.operators import quality, semantic
from queuelens.plans import uploads, warehouse
from queuelens.sources.tables import UPLOAD_CELLS


def _lines(folder: str) -> list[str]:
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*.csv"))):
        with open(path, encoding="utf-8") as fh:
            out += fh.read().splitlines()
    return out


def test_staging_export_quotes_every_field(spark, small_root, scratch):
    back = uploads.export_staging_csv(spark, small_root, scratch)
    lines = _lines(os.path.join(scratch, "staging.csv"))
    assert lines[0].startswith('"id_tramite","distrito"')
    data = [ln for ln in lines if not ln.startswith('"id_tramite"')]
    assert len(data) == back.count()
    assert all(ln.startswith('"') or ln.startswith(",") for ln in data)


def test_a_profile_of_no_rows_has_every_column(spark):
    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in UPLOAD_CELLS))
    assert {tuple(r) for r in quality.profile_columns(empty).collect()} == {(c, 0, 0, 0, 0) for c in UPLOAD_CELLS}


def test_empty_fact_is_an_error(spark):
    empty = spark.createDataFrame([], "nivel_congestion string, tiempo_espera_min int")
    with pytest.raises(Exception, match="empty"):
        semantic.semantic_kpis(empty).collect()


def test_kpis_of_an_empty_selection_are_null(spark):
    from queuelens.operators import dashboard

    empty = spark.createDataFrame(
        [], "personas_cola int, tiempo_espera_min int, promedio_atencion decimal(5,2), "
        "personas_por_ventanilla decimal(5,2), nivel_congestion string"
    )
    row = dashboard.dashboard_kpis(empty).first()
    assert (row["total_tramites"], row["personas_cola"], row["nivel_congestion_pct"]) == (0, 0, None)
    cards = [r["value"] for r in dashboard.kpi_cards(dashboard.dashboard_kpis(empty)).collect()]
    assert cards == ["0", "0", "0,0", "0,0", "0,0", "0,0%"]
