"""The six operating KPIs.

Each KPI is defined once as a SQL template, so the published views and the DataFrame functions stay
in sync. The templates have placeholders for the input relations and optional grouping columns.
"""

from collections.abc import Mapping, Sequence
from string import Formatter

from pyspark.sql import DataFrame

from tallyhouse.operators.combine import merge_columns

# Defined over the many-to-many join of demand and stock rows on product. To avoid row explosion,
# each side is pre-aggregated and its total is multiplied by the other side's row count.
INVENTORY_TURNOVER = """
WITH demanded AS (
    SELECT {product}, CAST(count(*) AS DECIMAL(19)) AS periods, sum(historical_demand) AS demand
    FROM {demand} GROUP BY {product}
), held AS (
    SELECT {product}, CAST(count(*) AS DECIMAL(19)) AS positions, sum(current_stock) AS stock
    FROM {stock} GROUP BY {product}
)
SELECT {by} try_divide(
           CAST(sum(demand * positions) AS DOUBLE),
           sum(stock * periods) {divided_by} sum(positions * periods)
       ) AS inventory_turnover
FROM demanded JOIN held USING ({product})
GROUP BY ALL
"""

# Defined over the many-to-many join of purchases and stock rows on product. With order quantities
# and stock levels sorted together, the running order count gives the number of orders each level
# can fill. It is computed within buckets of 65,536 levels and then across buckets, so no window
# partition exceeds that many rows.
ORDER_FILL_RATE = """
WITH levels AS (
    SELECT {product}, units, shiftright(units, 16) AS band,
           sum(orders) AS orders, CAST(sum(positions) AS DOUBLE) AS positions
    FROM (
        SELECT {product}, quantity AS units, 1 AS orders, 0 AS positions FROM {purchases}
        UNION ALL
        SELECT {product}, current_stock, 0, 1 FROM {stock}
    )
    GROUP BY {product}, units
), filled_within_band AS (
    SELECT *, positions * sum(orders) OVER (PARTITION BY {product}, band ORDER BY units) AS filled
    FROM levels
), bands AS (
    SELECT {product}, band,
           sum(orders) AS orders, sum(positions) AS positions, sum(filled) AS filled
    FROM filled_within_band GROUP BY {product}, band
), pairs AS (
    SELECT {product},
           positions * sum(orders) OVER (PARTITION BY {product}) AS pairs,
           filled + positions * coalesce(sum(nvl2(band, orders, 0)) OVER lower_bands, 0) AS filled
    FROM bands
    WINDOW lower_bands AS (
        PARTITION BY {product} ORDER BY band ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT {by} try_divide(100D * sum(filled), sum(pairs)) AS order_fill_rate_pct
FROM pairs
GROUP BY ALL
"""

SUPPLIER_ON_TIME_PCT = """
SELECT {by} try_divide(100D * count_if(delay_days <= 0), count(*)) AS on_time_delivery_pct
FROM {purchases}
GROUP BY ALL
"""

# Cost per 100 units. A purchase's quantity is counted once for each of its shipments.
LOGISTICS_COST_PCT = """
SELECT {by} try_divide(100D * sum(shipment_cost), sum(quantity)) AS logistics_cost_pct
FROM {shipments}
GROUP BY ALL
"""

PRODUCTION_DOWNTIME_RATIO = """
SELECT {by} try_divide(CAST(sum(downtime_hours) AS DOUBLE), sum(output_quantity)) AS downtime_ratio
FROM {runs}
GROUP BY ALL
"""

# The standard deviation uses the exact mean, even when the reported mean is truncated to days.
LEAD_TIME_VARIABILITY = """
SELECT {by} sum(lead_time_days) {divided_by} nullif(count(lead_time_days), 0) AS avg_lead_time,
       stddev_samp(lead_time_days) AS lead_time_variability
FROM {purchases}
GROUP BY ALL
"""

KPI_QUERIES = {
    "inventory_turnover": INVENTORY_TURNOVER,
    "order_fill_rate": ORDER_FILL_RATE,
    "supplier_on_time_pct": SUPPLIER_ON_TIME_PCT,
    "logistics_cost_pct": LOGISTICS_COST_PCT,
    "production_downtime_ratio": PRODUCTION_DOWNTIME_RATIO,
    "lead_time_variability": LEAD_TIME_VARIABILITY,
}
RECORD_TYPES = ("purchases", "shipments", "runs", "stock", "demand")


def build_kpi_sql(
    name: str,
    relations: Mapping[str, str],
    product: str,
    by: Sequence[str] = (),
    whole_means: bool = True,
) -> str:
    """Render a KPI's SQL template. ``relations`` maps each record type to a SQL relation."""
    return KPI_QUERIES[name].format(
        product=product,
        by="".join(f"{column}," for column in by),
        divided_by="DIV" if whole_means else "/",
        **relations,
    )


def compute_kpi(
    name: str,
    product: str = "sku",
    by: Sequence[str] = (),
    whole_means: bool = True,
    **records: DataFrame,
) -> DataFrame:
    """Compute a KPI overall or per ``by`` group. It is null for empty input or a zero divisor.

    Pass the inputs by record type, e.g. ``compute_kpi("supplier_on_time_pct", purchases=df)``.
    Inventory turnover and order fill rate can only be grouped by product. Mean stock and mean lead
    time are truncated to integers to match historical reports, unless ``whole_means`` is false.
    """
    query = build_kpi_sql(
        name,
        {record_type: f"{{{record_type}}}" for record_type in RECORD_TYPES},
        product,
        by,
        whole_means,
    )
    inputs = {
        field: records[field] for _, field, _, _ in Formatter().parse(query) if field
    }
    return next(iter(inputs.values())).sparkSession.sql(query, **inputs)


def compute_product_kpis(
    products: DataFrame, product: str = "sku", **records: DataFrame
) -> DataFrame:
    """Compute all six KPIs for each row of ``products``. A KPI with no input records is null."""
    kpis = [compute_kpi(name, product, by=[product], **records) for name in KPI_QUERIES]
    return merge_columns([products, *kpis], by=[product])
