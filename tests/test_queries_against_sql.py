"""Every job with a reference SQL statement gives the same rows as DuckDB,
on the small tables and on the copy with nulls, repeats and odd keys."""

from __future__ import annotations

from collections import Counter

import pytest

from queuelens.plans import (
    uploads,
    warehouse,
    warehouse_sql,
)
from tests.oracle import assert_same, spark_rows


@pytest.mark.parametrize("which", ["small", "odd"])
def test_every_uploaded_line_is_traced(spark, small_root, odd_root, which):
    root = small_root if which == "small" else odd_root
    traced = warehouse.trace_uploaded_lines(spark, root).cache()
    assert_same(traced, root, warehouse_sql.TRACE_UPLOADED_LINES_SQL, ignore=("id_fact",))
    loaded = traced.where("outcome = 'loaded'")
    typed = uploads.coerce_staging_types(spark, root).dropDuplicates(["upload_id", "line_no"])
    values = ["id_fact", "fecha", "personas_cola", "tiempo_espera_min", "ventanillas", "nivel_congestion"]
    became, fact = loaded.join(typed, ["upload_id", "line_no"]).select(values), warehouse.build_fact_table(spark, root).select(values)
    assert Counter(spark_rows(became)) == Counter(spark_rows(fact))
    assert traced.where("outcome != 'loaded' AND id_fact IS NOT NULL").isEmpty()
