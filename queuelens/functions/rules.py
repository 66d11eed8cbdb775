"""Fixed congestion rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Row-level congestion rule: queue above 50 or wait above 60 is high;
# otherwise a queue of 30 or more is medium; else low.
HIGH_QUEUE = 50
HIGH_WAIT = 60
MEDIUM_QUEUE = 30
LEVEL_HIGH, LEVEL_MEDIUM, LEVEL_LOW = "Alta", "Media", "Baja"

# District band on the mean wait in minutes.
BAND_HIGH_WAIT = 30
BAND_MEDIUM_WAIT = 15
BAND_HIGH, BAND_MEDIUM, BAND_LOW = "ALTO", "MEDIO", "BAJO"


def derive_congestion_level(queue: Column, wait: Column) -> Column:
    """'Alta', 'Media' or 'Baja' from queue size and wait; NULL counts as 0."""
    q = F.coalesce(queue, F.lit(0))
    w = F.coalesce(wait, F.lit(0))
    return (
        F.when((q > HIGH_QUEUE) | (w > HIGH_WAIT), F.lit(LEVEL_HIGH))
        .when(q >= MEDIUM_QUEUE, F.lit(LEVEL_MEDIUM))
        .otherwise(F.lit(LEVEL_LOW))
    )


def congestion_band(mean_wait: Column) -> Column:
    """'ALTO', 'MEDIO' or 'BAJO' from an unrounded mean wait; NULL is 'BAJO'."""
    return (
        F.when(mean_wait >= BAND_HIGH_WAIT, F.lit(BAND_HIGH))
        .when(mean_wait >= BAND_MEDIUM_WAIT, F.lit(BAND_MEDIUM))
        .otherwise(F.lit(BAND_LOW))
    )
