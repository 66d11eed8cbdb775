"""Hand-computed cases for the column rules: coercion, dates, congestion
rules and number formats."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from queuelens.functions import (
    clean_text,
    derive_congestion_level,
    normalize_name,
    parse_date,
    parse_decimal_measure,
    parse_id,
    parse_int_measure,
)
from queuelens.session import configure


def _eval(spark, values, fn, dtype="string"):
    configure(spark)
    df = spark.createDataFrame([(v,) for v in values], f"c {dtype}")
    return [tuple(r) for r in df.select(*fn(F.col("c"))).collect()]


def test_id_cells(spark):
    got = _eval(spark, ["7", "12abc", "", "abc", "  42\t", None, "#REF!", "3000000000", "-5x"], parse_id)
    assert got == [
        (7, False), (12, False), (None, False), (None, True), (42, False),
        (None, False), (None, True), (None, True), (-5, False),
    ]


def test_integer_measures(spark):
    cells = ["12.9", "-3.7", "1e3", "12abc", "1,5", "", ".5", "3000000000", "NaN", "N/A", None, " 8 "]
    got = _eval(spark, cells, parse_int_measure)
    assert got == [
        (12, False), (-3, False), (1, False), (0, False), (0, False), (0, False),
        (None, True), (None, True), (0, False), (0, False), (0, False), (8, False),
    ]


def test_decimal_measures(spark):
    cells = ["1.005", "1e2", "abc", "NaN", "1000", "999.995", "999.994", "0,75", None, "-2.345"]
    got = _eval(spark, cells, parse_decimal_measure)
    assert got == [
        (Decimal("1.01"), False), (Decimal("100.00"), False), (Decimal("0.00"), False),
        (Decimal("0.00"), False), (None, True), (None, True), (Decimal("999.99"), False),
        (Decimal("0.00"), False), (Decimal("0.00"), False), (Decimal("-2.35"), False),
    ]


def test_dates(spark):
    cells = [
        "2024-03-04", "03/04/2024", "3/4/2024", "2024-03-04T23:30:00-05:00", "2024-03-04 00:00:00",
        "45355", "", None, "soon", "2023-02-30", "\t2022-02-28T22:30:00Z ", "2/29/2023",
    ]
    d = dt.date(2024, 3, 4)
    assert _eval(spark, cells, parse_date) == [
        (d, True), (d, True), (d, True), (dt.date(2024, 3, 5), True), (d, True), (d, True),
        (None, True), (None, True), (None, False), (None, False), (dt.date(2022, 2, 28), True), (None, False),
    ]


def test_text_cleaning_is_idempotent(spark):
    # Made-up cells with tabs, no-break and ideographic spaces.
    cells = ["  Alta ", " Norte　", "", " ", None, "San  Isidro", "ALTA"]
    once = _eval(spark, cells, lambda c: [clean_text(c)])
    twice = _eval(spark, cells, lambda c: [clean_text(clean_text(c))])
    assert once == twice == [("Alta",), ("Norte",), (None,), (None,), (None,), ("San  Isidro",), ("ALTA",)]


def test_header_names(spark):
    got = _eval(spark, [" Tipo  Tramite ", "ID_Tramite", "Distrito\t", "tiempo  espera  min"], lambda c: [normalize_name(c)])
    assert got == [("tipo_tramite",), ("id_tramite",), ("distrito",), ("tiempo_espera_min",)]


@pytest.mark.parametrize(
    "queue,wait,level",
    [(29, 60, "Baja"), (30, 0, "Media"), (50, 60, "Media"), (51, 0, "Alta"), (0, 61, "Alta"), (None, None, "Baja")],
)
def test_congestion_rule(spark, queue, wait, level):
    df = spark.createDataFrame([(queue, wait)], "q int, w int")
    assert df.select(derive_congestion_level(F.col("q"), F.col("w"))).first()[0] == level
