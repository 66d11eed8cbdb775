"""Training: the split plan, guards, the seeded split, cut trees and reports."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from queuelens.operators import ml
from queuelens.plans import training


def test_split_plan_quotas():
    plan = ml.plan_split({"Alta": 3, "Baja": 9, "Media": 8})
    assert plan.test_size == 4 and sum(plan.quotas.values()) == 4
    assert plan.quotas == {"Alta": 1, "Baja": 2, "Media": 1}


def test_split_plan_falls_back():
    assert ml.plan_split({"a": 1, "b": 9}).quotas is None          # a class with one row
    assert ml.plan_split({"a": 3, "b": 2}).quotas is None          # one test row, two classes
    assert ml.plan_split({"a": 10, "b": 10}).quotas == {"a": 2, "b": 2}


def test_seed_count():
    assert [ml.seed_count(n) for n in (1, 5, 20, 40)] == [10, 10, 40, 50]


def _rows(spark, n, label=True):
    # Made-up training rows whose label follows the congestion rule exactly.
    data = []
    for i in range(n):
        queue, wait = (i * 7) % 71, (i * 13) % 90
        level = "Alta" if queue > 50 or wait > 60 else ("Media" if queue >= 30 else "Baja")
        data.append((i + 1, f"T{i % 3}", f"D{i % 4}", queue, wait, 1 + i % 5, 1.5, 2.5, level))
    schema = (
        "id_fact bigint, tipo_tramite string, distrito string, personas_cola int, tiempo_espera_min int, "
        "ventanillas int, promedio_atencion double, personas_por_ventanilla double, nivel_congestion string"
    )
    df = spark.createDataFrame(data, schema)
    return df if label else df.drop("nivel_congestion")


def test_too_few_rows_fail(spark):
    with pytest.raises(ml.TrainingError):
        ml.prepare_training(_rows(spark, 4))


def test_missing_label_is_derived(spark):
    prepared = ml.prepare_training(_rows(spark, 30, label=False))
    expected = ml.prepare_training(_rows(spark, 30))
    assert sorted(map(tuple, prepared.collect())) == sorted(map(tuple, expected.collect()))


def test_split_is_exact_and_repeatable(spark):
    prepared = ml.prepare_training(_rows(spark, 200))
    counts = ml.class_counts(prepared)
    plan = ml.plan_split(counts)
    first = ml.stratified_split(prepared, 42, plan)
    again = ml.stratified_split(prepared.repartition(5), 42, plan)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    per_class = {r[0]: r[1] for r in first.where("is_test").groupBy("label").count().collect()}
    assert per_class == {c: q for c, q in plan.quotas.items() if q}
    assert first.where("is_test").count() == plan.test_size


def test_query_on_many_splits_stays_short(spark):
    prepared = ml.prepare_training(_rows(spark, 200))
    plan = ml.plan_split(ml.class_counts(prepared))
    limits = ml.split_limits(prepared, range(42, 82), plan)
    rows = ml.with_test_seeds(prepared, limits, plan)
    for seed in (42, 61, 81):
        expected = ml.stratified_split(prepared, seed, plan).where("is_test").select("id_fact")
        found = rows.where(F.array_contains("test_seeds", seed)).select("id_fact")
        assert sorted(found.collect()) == sorted(expected.collect())
    one = ml.with_test_seeds(prepared, {42: limits[42]}, plan)
    sizes = [len(df._jdf.queryExecution().analyzed().toString()) for df in (one, rows)]
    assert sizes[1] < 1.1 * sizes[0]


def test_cut_tree_matches_separate_fit(spark, scratch):
    prepared = ml.prepare_training(_rows(spark, 300))
    data = training.training_input(spark, prepared, scratch)
    split = training.split_of(data, 42)
    train = split.where(~F.col("is_test"))
    depths = (1, 2, 3, None)
    ml.tree_classifier(None, 42).fit(train).write().save(f"{scratch}/deep")
    tree = ml.read_trees(spark, {42: f"{scratch}/deep"})[42]
    for depth, cut in zip(depths, tree.predict(np.array([r[0].toArray() for r in split.select("features").collect()]), depths)):
        shallow = ml.tree_classifier(depth, 42).fit(train)
        assert [r[0] for r in shallow.transform(split).select("prediction_index").collect()] == cut.tolist()


def test_grown_trees_equal_the_library_s(spark, scratch):
    # Made-up rows: noisy levels, more distinct values than bins in one measure, zeros only in another.
    rows = _rows(spark, 3000).withColumns({
        "nivel_congestion": F.expr("IF(xxhash64(id_fact) % 3 = 0, elt(1 + id_fact % 4, 'Alta', 'ALTA', 'Baja', 'media'), nivel_congestion)"),
        "promedio_atencion": F.expr("pmod(xxhash64(id_fact, 1), 1700) / 8 - 20"),
        "personas_por_ventanilla": F.lit(0.0),
    })
    data = training.training_input(spark, ml.prepare_training(rows), scratch)
    tests = {seed: F.pmod(F.xxhash64("id_fact", F.lit(seed)), F.lit(5)) == 0 for seed in (42, 43)}
    grown = ml.grow_trees(data.encoded, data.features, tests)
    assert grown.select("seed").distinct().count() == 2
    trees = ml.compact_trees(grown)
    scored = ml.vectorize(data.encoded, data.features)
    for seed, test in tests.items():
        model = ml.tree_classifier(None, seed).fit(scored.where(~test))
        found = model.transform(scored).select("features", "prediction_index").collect()
        predicted = trees[seed].predict(np.array([r[0].toArray() for r in found]), [None])[0]
        assert predicted.tolist() == [r[1] for r in found]


def test_seeds_searched_together_as_one_by_one(spark, scratch):
    rows = _rows(spark, 400).withColumn("nivel_congestion", F.expr("IF(xxhash64(id_fact) % 3 = 0, 'Alta', nivel_congestion)"))
    data = training.training_input(spark, ml.prepare_training(rows), scratch)
    run = training.search_trees(spark, data, scratch, max_seeds=4, parallelism=2)
    expected = []
    for seed in range(42, 46):
        split = training.split_of(data, seed)
        test = split.where("is_test")
        for depth in ml.DEPTHS:
            scored = training.fit_tree(data, split, depth, seed).transform(test)
            expected.append((seed, depth, scored.where("prediction_index = label_index").count() / test.count()))
    assert [(seed, depth, accuracy) for seed, _, depth, accuracy, _ in run.trials] == expected


def test_search_stops_early_and_reports(spark, scratch):
    run = training.run_training_job(spark, _rows(spark, 300), scratch, parallelism=2)
    assert run.best_accuracy >= 0.95
    assert {t[0] for t in run.trials} == {42}          # stopped after the first seed
    assert sum(1 for t in run.trials if t[4]) == 1
    matrix = spark.read.parquet(f"{scratch}/confusion_matrix")
    assert matrix.count() == len(run.classes) ** 2
    test_rows = training.split_of(
        training.training_input(spark, ml.prepare_training(_rows(spark, 300)), scratch + "/again"), run.best_seed
    ).where("is_test").count()
    assert matrix.agg(F.sum("rows")).first()[0] == test_rows
    metrics = spark.read.json(f"{scratch}/metrics").first()
    assert metrics["status"] == ml.STATUS_PASS and metrics["rows"] == 300
    nodes = spark.read.parquet(f"{scratch}/tree_nodes")
    assert nodes.where("depth = 0").count() == 1


def test_monitored_tree_learns_from_earlier_rows_only(spark, scratch):
    # Made-up cases: rule-following until March 2024, when half of the levels are written differently.
    day = F.make_date(F.when(F.col("id_fact") <= 300, 2023).otherwise(2024), F.when(F.col("id_fact") <= 350, 2).otherwise(3), F.lit(5))
    rows = _rows(spark, 400).withColumn("fecha", F.when(F.col("id_fact") != 400, day))
    march, odd = F.month("fecha") == 3, F.col("id_fact") % 2 == 1
    rows = rows.withColumn("nivel_congestion", F.when(march & odd, F.upper("nivel_congestion")).otherwise(F.col("nivel_congestion")))
    rows = rows.withColumn("distrito", F.when(march, F.lit("C9")).otherwise(F.col("distrito")))
    found = training.monitor_model(spark, rows, f"{scratch}/mixed").orderBy("month").collect()
    assert [(str(r["month"]), r["rows"]) for r in found] == [("2024-02-01", 50), ("2024-03-01", 49)]
    assert found[0]["accuracy"] >= 0.9 and found[0]["status"] == ml.STATUS_PASS
    assert found[1]["correct"] <= 24 and found[1]["status"] == ml.STATUS_IMPROVE
    assert all(r["accuracy"] == r["correct"] / r["rows"] for r in found)

    training.monitor_model(spark, rows.where("fecha < '2024-03-01'"), f"{scratch}/short")
    saved = [ml.read_nodes(spark, f"{scratch}/{name}/model") for name in ("mixed", "short")]
    assert sorted(saved[0], key=lambda n: n.node_id) == sorted(saved[1], key=lambda n: n.node_id)
    with pytest.raises(ml.TrainingError):
        training.monitor_model(spark, rows.where("fecha >= '2024-01-01'"), f"{scratch}/none")
