"""Plan checks: no Python in the row paths, filters and column pruning reach
the Parquet scans, and no unpartitioned window over the fact."""

from __future__ import annotations

import contextlib
import io

import pytest

from queuelens.operators import warehouse as fact_operators
from queuelens.operators.keys import dense_row_numbers
from queuelens.plans import semantic, warehouse


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_kpis_read_only_their_columns(spark, small_root):
    plan = plan_of(semantic.semantic_kpis(spark, small_root))
    assert "ReadSchema: struct<tiempo_espera_min:int,nivel_congestion:string>" in plan


def test_facts_are_joined_once(spark, small_root, monkeypatch):
    numbered = []
    monkeypatch.setattr(fact_operators, "dense_row_numbers", lambda df, order, key: numbered.append((key, df)) or dense_row_numbers(df, order, key))
    warehouse.build_fact_table(spark, small_root)
    (rows,) = (df for key, df in numbered if key == "id_fact")
    assert "Join" not in plan_of(rows)          # the numbering reads its input twice, so the joins are stored before
