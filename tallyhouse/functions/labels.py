"""Binary flags and their display labels for reports and dashboards."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at, when

from tallyhouse.functions.text import blank_to_null

# Labels and risk band thresholds that the dashboards filter on.
DELIVERY_STATUS = {0: "On Time", 1: "Delayed"}
STOCK_STATUS = {0: "Safe", 1: "At Risk"}
DELAY_GROUP = {0: "Low Delay", 1: "High Delay"}
LOW_RISK = "Low Risk"
MEDIUM_RISK = "Medium Risk"
HIGH_RISK = "High Risk"
MEDIUM_RISK_FROM, HIGH_RISK_FROM = 0.4, 0.7
UNKNOWN_REASON = "Unknown"
TRANSPORT_MODES = ("Air", "Rail", "Road", "Sea")


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def decode_label(code: Column, labels: Mapping) -> Column:
    """Look up a code in ``labels``, returning null for unmapped codes."""
    entries = [lit(item) for entry in labels.items() for item in entry]
    return try_element_at(create_map(entries), code) if entries else lit(None)


def risk_band(
    probability: Column, high: float = HIGH_RISK_FROM, medium: float = MEDIUM_RISK_FROM
) -> Column:
    """Bucket a probability into a risk band. The thresholds are inclusive lower bounds."""
    return (
        when(probability >= high, HIGH_RISK)
        .when(probability >= medium, MEDIUM_RISK)
        .otherwise(LOW_RISK)
    )


def fill_reason(reason: Column) -> Column:
    """Replace a null or blank downtime reason with ``Unknown``."""
    return coalesce(blank_to_null(reason), lit(UNKNOWN_REASON))
