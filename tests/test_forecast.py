"""Forecasting daily cases per district."""

from __future__ import annotations

import datetime as dt

from queuelens.operators.analytics import forecast_daily_cases, forecast_error
from queuelens.plans import analytics
from queuelens.plans.common import wide_frame


def test_a_weekly_rhythm_is_found(spark):
    # Made-up counts: Norte is busy on Mondays and closed on Sundays; Sur opens in the last four weeks.
    days = [dt.date(2024, 1, 1) + dt.timedelta(n) for n in range(140)]
    rows = [("Norte", day, 9 if day.weekday() == 0 else 4) for day in days if day.weekday() < 6] + [("Sur", days[-1], 1), ("Sur", days[-3], 1)]
    counts = spark.createDataFrame(rows, "distrito string, fecha date, tramites bigint")
    forecast = forecast_daily_cases(counts)
    found = {r["fecha"]: r for r in forecast.collect()}
    assert len(found) == forecast.count() == 56 and {r["distrito"] for r in found.values()} == {"Norte"}
    for day, row in found.items():
        expected = {0: 9, 6: 0}.get(day.weekday(), 4)
        assert row["pronostico"] == expected and row["tramites"] == (expected if day <= days[-1] else None)
    assert tuple(forecast_error(counts, forecast).first()) == (0, 0)
    assert forecast_daily_cases(counts.limit(0)).isEmpty()


def test_the_forecast_beats_weekday_means(spark, small_root, scratch):
    forecast = analytics.forecast_daily_cases(spark, small_root, scratch)
    error = spark.read.parquet(f"{scratch}/error").first()
    assert error["forecast"] <= error["weekday_means"]
    last = wide_frame(spark, small_root).agg({"fecha": "max"}).first()[0]
    assert forecast.where("pronostico < 0 OR pronostico IS NULL").isEmpty()
    assert forecast.where("tramites IS NULL").agg({"fecha": "min"}).first()[0] == last + dt.timedelta(1)
