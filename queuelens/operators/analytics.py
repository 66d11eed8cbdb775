"""Warehouse analytics beyond the dashboard: calendar profiles, sketches and
label checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelens.functions.rules import derive_congestion_level
from queuelens.functions.text import strip_space

HIGH_LEVEL = "alta"


def monthly_district_summary(wide: DataFrame, dim_tiempo: DataFrame) -> DataFrame:
    """Per (year, month, district): cases, total queue, mean wait, % high."""
    rows = wide.join(dim_tiempo.select("fecha", "anio", "mes"), "fecha")
    high = F.count_if(F.lower(F.col("nivel_congestion")) == HIGH_LEVEL)
    total = F.count(F.lit(1))
    return rows.groupBy("anio", "mes", "distrito").agg(
        total.alias("tramites"),
        F.coalesce(F.sum("personas_cola"), F.lit(0)).cast("bigint").alias("total_personas_cola"),
        F.avg(F.col("tiempo_espera_min").cast("double")).alias("promedio_espera"),
        (F.lit(100.0) * high / total).alias("pct_alta"),
    )


def weekday_congestion_profile(wide: DataFrame, dim_tiempo: DataFrame) -> DataFrame:
    """Per weekday: cases, active days, cases per day, mean wait, % high.

    Days are counted from a per-(weekday, date) pre-aggregate, so the
    distinct count works on at most one row per date.
    """
    rows = wide.join(dim_tiempo.select("fecha", "dia_semana"), "fecha")
    per_day = rows.groupBy("dia_semana", "fecha").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("tiempo_espera_min").cast("double")).alias("wait_sum"),
        F.count("tiempo_espera_min").alias("wait_n"),
        F.count_if(F.lower(F.col("nivel_congestion")) == HIGH_LEVEL).alias("high"),
    )
    agg = per_day.groupBy("dia_semana").agg(
        F.sum("n").alias("tramites"),
        F.count(F.lit(1)).alias("dias"),
        F.sum("wait_sum").alias("wait_sum"),
        F.sum("wait_n").alias("wait_n"),
        F.sum("high").alias("high"),
    )
    return agg.select(
        "dia_semana",
        "tramites",
        "dias",
        (F.col("tramites") / F.col("dias")).alias("tramites_por_dia"),
        F.try_divide(F.col("wait_sum"), F.col("wait_n")).alias("promedio_espera"),
        (F.lit(100.0) * F.col("high") / F.col("tramites")).alias("pct_alta"),
    )


def approx_distinct_cases(rows: DataFrame, by: str = "distrito", lg_registers: int = 14) -> DataFrame:
    """Exact rows and a HyperLogLog estimate of distinct cases per group.

    The sketch is merged map-side, so a group holding a large share of the
    rows still costs one small sketch per partition (16,384 registers: small
    groups are counted almost exactly, large ones within about 1%).  The estimate is capped
    at the exact row count, which it can never truly exceed.
    """
    agg = rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("id_tramite", F.lit(lg_registers))).alias("_est"),
    )
    return agg.select(by, "rows", F.least(F.col("_est"), F.col("rows")).alias("cases"))


def approx_wait_quantiles(wide: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact rows and approximate p50 / p90 of the wait per district.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    partition; with accuracy 10000 the rank error is at most n / 10000.
    """
    waits = wide.where(F.col("tiempo_espera_min").isNotNull())
    q = F.percentile_approx("tiempo_espera_min", [0.5, 0.9], accuracy)
    agg = waits.groupBy("distrito").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select(
        "distrito",
        "rows",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
    )


def classify_congestion(fact: DataFrame) -> DataFrame:
    """The rule-derived level of every fact row (stored level ignored)."""
    return fact.select(
        "id_fact",
        derive_congestion_level(F.col("personas_cola"), F.col("tiempo_espera_min")).alias(
            "nivel_derivado"
        ),
    )


def label_rule_disagreements(fact: DataFrame, dim_geografia: DataFrame) -> DataFrame:
    """Per district, labelled rows whose level differs from the rule's."""
    rows = fact.where(F.col("nivel_congestion").isNotNull()).join(
        dim_geografia.select("id_distrito", "distrito"), "id_distrito"
    )
    derived = F.lower(derive_congestion_level(F.col("personas_cola"), F.col("tiempo_espera_min")))
    stored = F.lower(strip_space(F.col("nivel_congestion")))
    agg = rows.groupBy("distrito").agg(
        F.count(F.lit(1)).alias("labelled_rows"),
        F.count_if(stored != derived).alias("disagreements"),
    )
    return agg.withColumn("pct", F.lit(100.0) * F.col("disagreements") / F.col("labelled_rows"))


def current_case_status(
    fact: DataFrame, dim_tramite: DataFrame, dim_geografia: DataFrame, dim_estado: DataFrame
) -> DataFrame:
    """One row per case: its latest record's district, status and level, its records and dates.

    The fact holds a row per record, so a backlog counted there counts cases several times.
    The latest record has the latest date, then the largest id; a missing date is the earliest.
    """
    newest = F.struct(F.col("fecha").isNotNull(), "fecha", "id_fact")
    cases = (
        fact.where(F.col("sk_tramite").isNotNull())
        .groupBy("sk_tramite")
        .agg(
            F.count(F.lit(1)).alias("registros"),
            F.min("fecha").alias("primera_fecha"),
            F.max("fecha").alias("ultima_fecha"),
            F.max_by(F.struct("id_distrito", "id_estado", "nivel_congestion"), newest).alias("_last"),
        )
        .select("*", "_last.*")
    )
    named = (
        cases.join(dim_tramite.select("sk_tramite", "id_tramite"), "sk_tramite", "left")
        .join(dim_geografia.select("id_distrito", "distrito"), "id_distrito", "left")
        .join(dim_estado.select("id_estado", "estado"), "id_estado", "left")
    )
    return named.select(
        "sk_tramite", "id_tramite", "registros", "primera_fecha", "ultima_fecha", "distrito", "estado", "nivel_congestion"
    )


def case_bottlenecks(fact: DataFrame, statuses: DataFrame) -> DataFrame:
    """How long cases stay in a status before the next: stays, mean and longest days per pair of statuses.

    ``statuses`` has ``id_estado``, and the ``status_id`` and ``estado`` that its spellings share.  Neighbouring
    records of a case with one status are one stay, from its first record to the next stay's.
    The last stay of a case has no next status and no days.  Records without a case, a date or a known status are left out.
    """
    records = fact.where("sk_tramite IS NOT NULL AND fecha IS NOT NULL").join(statuses, "id_estado")
    in_order = Window.partitionBy("sk_tramite").orderBy("fecha", "id_fact")
    changed = ~F.lag("status_id").over(in_order).eqNullSafe(F.col("status_id"))
    stays = records.select("sk_tramite", "fecha", "id_fact", "estado", changed.alias("_starts")).where("_starts")
    ended = stays.select(
        "estado",
        F.lead("estado").over(in_order).alias("siguiente_estado"),
        F.date_diff(F.lead("fecha").over(in_order), "fecha").alias("_days"),
    )
    return ended.groupBy("estado", "siguiente_estado").agg(
        F.count(F.lit(1)).alias("estancias"), F.avg("_days").alias("dias_promedio"), F.max("_days").alias("dias_max")
    )


WAIT_FACTORS = {
    "distrito": F.col,
    "tipo_tramite": F.col,
    "estado": F.col,
    "ventanillas": F.col,
    "dia_semana": lambda _: F.dayofweek("fecha"),
    "mes": lambda _: F.month("fecha"),
}


def wait_drivers(wide: DataFrame) -> DataFrame:
    """For each factor, the share of the wait's variance that it leaves unexplained, corrected for its number of groups.

    Near 1 means that the factor explains nothing.  Rows without a wait or without the factor are left out.
    The share is NULL when there are no more rows than groups or all waits are equal.  One scan serves all factors.
    """
    values = F.array(*[F.struct(F.lit(n).alias("factor"), of(n).cast("string").alias("value")) for n, of in WAIT_FACTORS.items()])
    rows = wide.where("tiempo_espera_min IS NOT NULL").select("tiempo_espera_min", F.explode(values).alias("_v")).select("*", "_v.*")
    wait = F.col("tiempo_espera_min").cast("double")
    groups = rows.where("value IS NOT NULL").groupBy("factor", "value").agg(
        F.count(F.lit(1)).alias("n"), F.avg(wait).alias("mean"), F.var_pop(wait).alias("variance"), F.min(wait).alias("low"), F.max(wait).alias("high")
    )
    of_factor = Window.partitionBy("factor")
    groups = groups.withColumn("off", F.col("mean") - F.sum(F.col("n") * F.col("mean")).over(of_factor) / F.sum("n").over(of_factor))
    within, between = F.sum(F.col("n") * F.col("variance")), F.sum(F.col("n") * F.col("off") * F.col("off"))
    n, k = F.sum("n"), F.count(F.lit(1))
    share = F.try_divide(within, n - k) / F.try_divide(within + between, n - 1)
    found = groups.groupBy("factor").agg(
        n.alias("rows"), k.alias("groups"), F.when((n > k) & (F.min("low") < F.max("high")), share).alias("unexplained")
    )
    factors = wide.sparkSession.createDataFrame([(name,) for name in WAIT_FACTORS], "factor string")
    zero = F.lit(0).cast("bigint")
    return factors.join(found, "factor", "left").select(
        "factor", F.coalesce("rows", zero).alias("rows"), F.coalesce("groups", zero).alias("groups"), "unexplained"
    )


#: Days forecast ahead, and tested on before; and the days that the forecast learns from.
FORECAST_DAYS = 28
FORECAST_MEMORY = 364


def _daily_forecast(counts: DataFrame, districts: DataFrame, first: Column, last: Column, memory: int) -> DataFrame:
    """Forecast cases per district for the days from ``first`` to ``last``, from the ``memory`` days before ``first``.

    The mean of the district on the same weekday; a day without cases counts as 0.
    """
    known = counts.where((F.col("fecha") < first) & (F.col("fecha") >= F.date_sub(first, memory)))
    means = known.groupBy("distrito", F.dayofweek("fecha").alias("_weekday")).agg((F.sum("tramites") / (memory / 7)).alias("pronostico"))
    days = districts.select("distrito", F.explode(F.sequence(first, last)).alias("fecha")).withColumn("_weekday", F.dayofweek("fecha"))
    joined = days.join(means, ["distrito", "_weekday"], "left")
    return joined.select("distrito", "fecha", F.coalesce("pronostico", F.lit(0.0)).alias("pronostico"))


def forecast_daily_cases(counts: DataFrame) -> DataFrame:
    """Each district's cases per day: the last four weeks beside their forecast, and the next four weeks.

    ``counts`` has ``distrito, fecha, tramites``, days without cases left out.  The forecast of the last four weeks
    knows only the days before them.  Only districts with cases before them are listed; no cases at all give no rows.
    """
    first_day, last_day = (day or dt.date(1970, 1, 1) for day in counts.agg(F.min("fecha"), F.max("fecha")).first())
    last = F.lit(last_day)
    start = F.date_sub(last, FORECAST_DAYS - 1)
    # Whole weeks only, and none from before the first case.
    weeks = ((last_day - first_day).days - FORECAST_DAYS + 1) // 7
    memory = min(max(7 * weeks, 7), FORECAST_MEMORY)
    districts = counts.where(F.col("fecha") < start).select("distrito").distinct()
    tested = _daily_forecast(counts, districts, start, last, memory)
    ahead = _daily_forecast(counts, districts, F.date_add(last, 1), F.date_add(last, FORECAST_DAYS), memory)
    days = tested.unionByName(ahead).join(counts, ["distrito", "fecha"], "left")
    known = F.when(F.col("fecha") <= last, F.coalesce("tramites", F.lit(0))).cast("bigint")
    return days.select("distrito", "fecha", known.alias("tramites"), "pronostico")


def forecast_error(counts: DataFrame, forecast: DataFrame) -> DataFrame:
    """Mean squared error on the last four weeks: of the forecast, and of the weekday means of eight weeks before."""
    tested = forecast.where("tramites IS NOT NULL")
    span = tested.agg(F.min("fecha"), F.max("fecha")).first()
    first, last = (F.lit(day or dt.date(1970, 1, 1)) for day in span)
    plain = _daily_forecast(counts, tested.select("distrito").distinct(), first, last, 56).withColumnRenamed("pronostico", "_plain")
    errors = [F.avg((F.col(c) - F.col("tramites")) ** 2).alias(name) for c, name in (("pronostico", "forecast"), ("_plain", "weekday_means"))]
    return tested.join(plain, ["distrito", "fecha"]).agg(*errors)
