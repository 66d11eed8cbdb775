"""Merging uploads, uniting spellings and comparing reloads; training and level filling on uploads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from queuelens.operators import dashboard, merging, ml, quality, spellings
from queuelens.plans import training, upkeep
from queuelens.plans.common import wide_frame
from queuelens.plans.warehouse import LoadError, published_version, read_published
from queuelens.sources.tables import UPLOAD_CELLS, case_uploads, read_table


def test_a_second_merge_and_an_empty_one_add_nothing(spark, small_root, scratch):
    first = upkeep.merge_uploads_into_warehouse(spark, small_root, scratch)
    assert first.where("is_new").count() > 0
    again = upkeep.merge_uploads_into_warehouse(spark, small_root, scratch)
    assert again.where("is_new").count() == 0 and again.count() == first.count()
    empty = upkeep.merge_uploads(spark, case_uploads(spark, small_root).limit(0), small_root, scratch + "/empty")
    assert empty.count() == read_table(spark, small_root, "fact_tramites").count()
    merged = read_published(spark, scratch)
    for key, table in (("id_fact", merged.fact_tramites), ("sk_tramite", merged.dim_tramite)):
        assert table.count() == table.select(key).distinct().count()
    assert quality.check_foreign_keys(merged).count() == 0


def test_a_merge_stores_only_its_own_rows(spark, small_root, scratch):
    uploads = case_uploads(spark, small_root)
    old = read_table(spark, small_root, "fact_tramites")
    first, second = (r[0] for r in uploads.groupBy("upload_id").count().orderBy(F.desc("count")).limit(2).collect())
    versions = []
    for upload in (first, second):
        base = versions[-1] if versions else small_root
        facts = upkeep.merge_uploads(spark, uploads.where(F.col("upload_id") == upload), base, scratch)
        versions.append(f"{scratch}/versions/{published_version(spark, scratch)}")
        assert spark.read.parquet(f"{versions[-1]}/fact_tramites.parquet").count() == facts.where("is_new").count() > 0
    sizes = [read_table(spark, root, "fact_tramites").count() for root in (small_root, *versions)]
    assert sizes[0] == old.count() < sizes[1] < sizes[2]          # old versions stay readable
    kept = read_table(spark, versions[-1], "fact_tramites").join(old.select("id_fact"), "id_fact", "left_semi")
    assert kept.exceptAll(old.select(kept.columns)).isEmpty() and kept.count() == old.count()


def test_the_summary_answers_the_dashboard(spark, small_root, scratch):
    first = upkeep.refresh_dashboard_summary(spark, small_root, scratch)
    root = f"{scratch}/versions/{published_version(spark, scratch)}"
    frame = dashboard.normalize_frame(wide_frame(spark, root))
    district = frame.groupBy("distrito").count().orderBy(F.desc("count")).first()[0]
    for filters in (dashboard.Filters(), dashboard.Filters("2022-01-01", "2023-06-30", district), dashboard.Filters(district="nowhere")):
        scanned = dashboard.panel_values(dashboard.apply_filters(frame, filters)).collect()
        summed = upkeep.dashboard_from_summary(spark, root, filters).collect()
        assert len(scanned) >= 6
        assert {tuple(r)[:3]: r["value"] for r in summed} == pytest.approx({tuple(r)[:3]: r["value"] for r in scanned})
    again = upkeep.refresh_dashboard_summary(spark, small_root, scratch)
    assert again.exceptAll(first).isEmpty() and again.count() == first.count()


def test_a_merge_with_a_broken_key_is_refused(spark, small_root, scratch, monkeypatch):
    upkeep.merge_uploads(spark, case_uploads(spark, small_root).limit(0), small_root, scratch)
    before = published_version(spark, scratch)
    add = merging.ADDITIONS["fact_tramites"]
    for broken in ({"id_fact": F.lit(read_table(spark, small_root, "fact_tramites").first()["id_fact"])}, {"id_distrito": F.lit(-1)}):
        monkeypatch.setitem(merging.ADDITIONS, "fact_tramites", lambda *args, change=broken: add(*args).withColumns(change))
        with pytest.raises(LoadError):
            upkeep.merge_uploads(spark, case_uploads(spark, small_root), small_root, scratch)
    assert published_version(spark, scratch) == before


def test_united_spellings_stay_united(spark, small_root, scratch):
    members = upkeep.unify_dimension_spellings(spark, small_root, scratch)
    assert members.where("id != merged_id").count() > 0
    united = f"{scratch}/versions/{published_version(spark, scratch)}"
    assert upkeep.unify_dimension_spellings(spark, united, scratch + "/again").where("id != merged_id").count() == 0
    before, after = (read_table(spark, root, "fact_tramites").drop("id_distrito", "id_estado") for root in (small_root, united))
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_plain_names_keep_accents():
    assert spellings.plain_name("  San  MARTÍN ") == "san martín" != spellings.plain_name("San Martin")


def test_reloads_are_identical_and_differences_are_counted(spark, small_root, scratch):
    report = upkeep.reload_idempotence(spark, small_root, scratch).collect()
    assert len(report) == 6 and all(r["identical"] and r["rows_first"] == r["rows_second"] > 0 for r in report)
    one = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "a")], "n int, t string")
    other = spark.createDataFrame([(1, None), (2, "A")], "n int, t string")
    found = quality.compare_tables({"t": one}, {"t": other}).first()
    assert tuple(found) == ("t", 4, 2, 3, 1, False)


def test_training_rows_of_uploads(spark):
    # Made-up upload lines: numbers as people write them, a copy, and lines without an office or a type.
    cells = dict.fromkeys(UPLOAD_CELLS) | {"tipo_tramite": " Permiso ", "distrito": "Norte", "oficina": "Central", "nivel_congestion": "Alta"}
    changes = [
        {"personas_cola": "12.9", "duracion_horas": "abc"}, {"personas_cola": "3000000000"}, {"personas_cola": "1e999"},
        {"personas_cola": " .5 "}, {"oficina": " "}, {"tipo_tramite": None}, {"nivel_congestion": ""},
    ]
    rows = [(7, n, *(cells | change).values()) for n, change in enumerate(changes, start=2)]
    schema = "upload_id bigint, line_no int, " + ", ".join(f"{c} string" for c in cells)
    prepared = ml.prepare_training(training.upload_training_rows(spark.createDataFrame(rows + rows[:1], schema)), "line_id")
    assert prepared.columns == ["line_id", *ml.FEATURES, "label"] and len(ml.FEATURES) == 10
    queues = {r["line_id"]: (r["tipo_tramite"], r["personas_cola"], r["duracion_horas"]) for r in prepared.collect()}
    assert queues == {
        "7:2": ("Permiso", 12.9, 0.0), "7:3": ("Permiso", 3e9, 0.0), "7:4": ("Permiso", 0.0, 0.0), "7:5": ("Permiso", 0.5, 0.0),
    }


def test_training_on_uploads(spark, small_root, scratch):
    record = training.train_on_uploads(spark, small_root, scratch, max_seeds=2).first()
    assert record["features"] == ml.FEATURES and record["accuracy"] > 60
    assert {r["seed"] for r in spark.read.parquet(f"{scratch}/trials").collect()} == {42, 43}
    assert spark.read.parquet(f"{scratch}/predictions").count() == record["rows"]


def test_codes_of_values_that_training_never_saw(spark):
    codes = spark.createDataFrame([("distrito", "B", 0), ("distrito", "D", 1)], "column_name string, value string, code int")
    rows = spark.createDataFrame([("A",), ("B",), ("C",), ("E",)], "distrito string")
    found = {r["value"]: r["code"] for r in ml.codes_for_new_rows(rows, codes).collect()}
    assert found == {"A": -0.5, "B": 0.0, "C": 0.5, "D": 1.0, "E": 1.5}


def test_withdrawing_an_upload_undoes_what_it_caused(spark, small_root, scratch):
    # Made-up lines: upload 1 alone types case 901, contradicts upload 2 on case 902, and shares an equal row of case 903.
    cells = dict.fromkeys(UPLOAD_CELLS) | {"distrito": "Norte", "estado": "Nuevo", "fecha": "2024-03-04", "personas_cola": "3"}
    known = wide_frame(spark, small_root, ("id_tramite",)).select("id_tramite").first()[0]
    lines = [
        (1, 2, "901", "Permiso"), (2, 2, "901", None), (1, 3, "902", "Permiso"), (2, 3, "902", "Licencia"),
        (1, 4, "903", "Permiso"), (1, 4, "903", "Permiso"), (2, 4, "903", "Permiso"), (2, 5, str(known), None),
    ]
    rows = [(u, n, *(cells | {"id_tramite": "99999" + case if case.startswith("90") else case, "tipo_tramite": kind}).values()) for u, n, case, kind in lines]
    uploads = spark.createDataFrame(rows, "upload_id bigint, line_no int, " + ", ".join(f"{c} string" for c in cells))
    base = upkeep.start_summary(spark, small_root, scratch)
    merged = upkeep.merge_uploads(spark, uploads, base, scratch).where("is_new")
    assert merged.count() == 6 and merged.where("id_tramite = 99999902").isEmpty()
    before = read_published(spark, scratch).fact_tramites

    left = upkeep.withdraw_upload(spark, 1, scratch)
    expected = upkeep.merge_uploads(spark, uploads.where("upload_id = 2"), small_root, scratch + "/expected")
    assert left.exceptAll(expected).isEmpty() and left.count() == expected.count()
    assert {r[0] for r in left.where("is_new").select("id_tramite").collect()} == {99999902, 99999903, known}
    after = read_published(spark, scratch)
    assert before.join(after.fact_tramites, "id_fact").count() == before.count() - 4
    assert quality.check_keys(after).isEmpty() and quality.check_foreign_keys(after).isEmpty()
    root = f"{scratch}/versions/{published_version(spark, scratch)}"
    scanned = dashboard.panel_values(dashboard.normalize_frame(wide_frame(spark, root))).collect()
    summed = upkeep.dashboard_from_summary(spark, root).collect()
    assert {tuple(r)[:3]: r["value"] for r in summed} == pytest.approx({tuple(r)[:3]: r["value"] for r in scanned})

    assert upkeep.withdraw_upload(spark, 1, scratch).count() == left.count()
    assert published_version(spark, scratch) == root.rpartition("/")[2]
    again = upkeep.merge_uploads(spark, uploads.where("upload_id = 1 AND line_no = 4"), root, scratch)
    assert again.where("is_new").count() == 2
