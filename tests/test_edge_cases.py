"""Uploaded files as people write them, empty facts, time zones, sketches and the tree's inputs."""

from __future__ import annotations

import datetime as dt
import io
import os
import time
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from queuelens.operators import analytics, ml
from queuelens.operators.keys import dense_row_numbers
from queuelens.plans import analytics as analytics_jobs
from queuelens.plans import training
from queuelens.plans.common import wide_frame
from queuelens.sources.tables import read_table
from queuelens.streaming.uploads import read_result


def write(folder: str, name: str, content: str | bytes) -> None:
    with open(os.path.join(folder, name), "wb") as file:
        file.write(content.encode() if isinstance(content, str) else content)


def workbook(rows: list[list[str]]) -> bytes:
    """A minimal workbook; cells that look like numbers are numbers."""

    def cell(value: str) -> str:
        if value.replace(".", "").isdigit():
            return f"<c><v>{value}</v></c>"
        return f'<c t="inlineStr"><is><t>{value}</t></is></c>'

    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    office = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    package = "http://schemas.openxmlformats.org/package/2006/relationships"
    sheet = "".join(f"<row>{''.join(map(cell, row))}</row>" for row in rows)
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as parts:
        book = f'<workbook xmlns="{main}" xmlns:r="{office}"><sheets><sheet name="a" sheetId="1" r:id="r1"/></sheets></workbook>'
        parts.writestr("xl/workbook.xml", book)
        link = f'<Relationships xmlns="{package}"><Relationship Id="r1" Type="sheet" Target="worksheets/s.xml"/></Relationships>'
        parts.writestr("xl/_rels/workbook.xml.rels", link)
        parts.writestr("xl/worksheets/s.xml", f'<worksheet xmlns="{main}"><sheetData>{sheet}</sheetData></worksheet>')
    return data.getvalue()


FACT = "nivel_congestion string, tiempo_espera_min int"


@pytest.mark.parametrize("root", ["small_root", "odd_root"])
def test_approximate_reports_stay_within_their_errors(spark, request, root):
    root = request.getfixturevalue(root)
    wide = wide_frame(spark, root)
    fact, cases, districts = (read_table(spark, root, t) for t in ("fact_tramites", "dim_tramite", "dim_geografia"))
    named = fact.join(cases, "sk_tramite").join(districts, "id_distrito").groupBy("distrito")
    exact = {r[0]: r[1] for r in named.agg(F.countDistinct("id_tramite")).collect()}
    for row in analytics_jobs.approx_distinct_cases_by_district(spark, root).collect():
        assert abs(row["cases"] - exact[row["distrito"]]) <= 0.05 * exact[row["distrito"]]
        assert row["cases"] <= row["rows"]
    waits: dict = {}
    for district, wait in wide.where("tiempo_espera_min IS NOT NULL").select("distrito", "tiempo_espera_min").collect():
        waits.setdefault(district, []).append(wait)
    for row in analytics.approx_wait_quantiles(wide).collect():
        values = sorted(waits[row["distrito"]])
        for share, found in ((0.5, row["p50"]), (0.9, row["p90"])):
            below, upto = sum(v < found for v in values), sum(v <= found for v in values)
            slack = 0.01 * len(values) + 1
            assert below - slack <= share * len(values) <= upto + slack


def test_rows_are_numbered_by_range_not_in_one_task(spark):
    numbered = dense_row_numbers(spark.range(1000).select((999 - F.col("id")).alias("v")), ["v"], "k")
    assert all(r["k"] == r["v"] + 1 for r in numbered.collect())
    numbers = spark.range(5000).selectExpr("id % 7 AS v", "id")
    assert sorted(r["k"] for r in dense_row_numbers(numbers, ["v"], "k").collect()) == list(range(1, 5001))


@pytest.mark.parametrize("stratified", [True, False])
def test_split_takes_the_smallest_keys_of_each_class(spark, stratified):
    rows = [(i, "abc"[(i % 10 > 6) + (i % 10 > 8)]) for i in range(3000)] + ([] if stratified else [(5000, "rare")])
    prepared = spark.createDataFrame(rows, "id_fact long, label string").repartition(5)
    plan = ml.plan_split(ml.class_counts(prepared))
    assert (plan.quotas is not None) == stratified
    keyed = ml.stratified_split(prepared, 42, plan).withColumn("k", ml.split_key(42)).collect()
    quotas = plan.quotas or {"": plan.test_size}
    for label, quota in quotas.items():
        ordered = sorted((r for r in keyed if not label or r["label"] == label), key=lambda r: r["k"])
        assert [r["is_test"] for r in ordered] == [True] * quota + [False] * (len(ordered) - quota)


def test_the_tree_does_not_depend_on_the_layout(spark, small_root, scratch, monkeypatch):
    monkeypatch.setattr(ml, "FITTING_ROWS", 800)
    data = training.training_input(spark, training.prepare_training_frame(spark, small_root), scratch)
    trees = []
    for partitions in (1, 7):
        data.encoded = data.encoded.repartition(partitions)
        trees.append(training.fit_tree(data, training.split_of(data, 42), 5, 42).toDebugString.split("\n", 1)[1])
    assert trees[0] == trees[1]


def test_search_goes_on_past_the_first_seed(spark, small_root, scratch):
    run = training.run_training_job(spark, wide_frame(spark, small_root, ("id_fact",)), scratch, max_seeds=3)
    assert {t[0] for t in run.trials} == {42, 43, 44} or run.best_accuracy >= ml.STOP_ACCURACY
    assert sum(t[4] for t in run.trials) == 1
    assert run.best_accuracy == max(t[3] for t in run.trials)


def test_an_old_result_stays_readable_while_a_new_one_is_written(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/batch_id=0")
    before = read_result(spark, scratch)
    spark.range(5).write.parquet(f"{scratch}/batch_id=1")
    assert before.count() == 3
    assert read_result(spark, scratch).count() == 5
