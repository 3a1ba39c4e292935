"""Rule-based alerts on readings.

Rules are strict comparisons, and a NaN or null measurement never meets a rule
(Spark orders NaN above every number, so ``NaN > 35`` would otherwise be
true).  The first rule that holds names the alert.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alert types and their fixed detail texts (the º is U+00BA, as the alert consumers expect).
HIGH_TEMPERATURE = ("HIGH_TEMPERATURE", "Temperature exceed 35ºC")
LOW_HUMIDITY = ("LOW_HUMIDITY", "humidity below 20%")


def above(col: str, limit: float) -> Column:
    c = F.col(col)
    return F.coalesce((c > F.lit(limit)) & ~F.isnan(c), F.lit(False))


def below(col: str, limit: float) -> Column:
    c = F.col(col)
    return F.coalesce((c < F.lit(limit)) & ~F.isnan(c), F.lit(False))


def classify(rules: list[tuple[Column, tuple[str, str]]]) -> tuple[Column, Column]:
    """Alert type and details from ordered rules; null when no rule holds."""
    kind = None
    details = None
    for cond, (name, text) in rules:
        kind = F.when(cond, F.lit(name)) if kind is None else kind.when(cond, F.lit(name))
        details = F.when(cond, F.lit(text)) if details is None else details.when(cond, F.lit(text))
    return kind, details


def sensor_rules(max_temperature: float = 35.0, min_humidity: float = 20.0) -> list:
    return [(above("temperature", max_temperature), HIGH_TEMPERATURE),
            (below("humidity", min_humidity), LOW_HUMIDITY)]
