"""Star schema definition: tables, columns, and primary and foreign key constraints."""

from typing import NamedTuple

# Columns by table. The first column is the primary key.
DIMENSIONS = {
    "dim_product": ("product_key", "sku"),
    "dim_supplier": (
        "supplier_key",
        "supplier_id",
        "supplier_name",
        "location",
        "rating",
    ),
    "dim_date": (
        "date_key",
        "full_date",
        "year",
        "quarter",
        "month",
        "week",
        "day",
        "day_of_week",
    ),
    "dim_warehouse": ("warehouse_key", "warehouse_id"),
    "dim_transport_mode": ("transport_mode_key", "transport_mode"),
}
FACTS = {
    "fact_inventory": (
        "inventory_key",
        "product_key",
        "warehouse_key",
        "supplier_key",
        "current_stock",
        "reorder_level",
    ),
    "fact_production": (
        "production_key",
        "product_key",
        "date_key",
        "output_quantity",
        "downtime_hours",
        "downtime_reason",
    ),
    "fact_purchase": (
        "purchase_fact_key",
        "product_key",
        "supplier_key",
        "order_date_key",
        "promised_date_key",
        "actual_date_key",
        "quantity",
        "purchase_order_id",
    ),
    "fact_sales_forecast": (
        "sales_forecast_key",
        "product_key",
        "date_key",
        "historical_demand",
        "forecasted_demand",
    ),
    "fact_logistics": (
        "logistics_fact_key",
        "purchase_fact_key",
        "transport_mode_key",
        "shipment_cost",
        "transit_delay_days",
        "purchase_order_id",
    ),
}
STAR_TABLES = DIMENSIONS | FACTS
PRIMARY_KEYS = {table: columns[0] for table, columns in STAR_TABLES.items()}

# Maps each fact table foreign key column to the dimension it references.
FOREIGN_KEYS = {
    "product_key": "dim_product",
    "supplier_key": "dim_supplier",
    "warehouse_key": "dim_warehouse",
    "transport_mode_key": "dim_transport_mode",
    "date_key": "dim_date",
    "order_date_key": "dim_date",
    "promised_date_key": "dim_date",
    "actual_date_key": "dim_date",
}


class Constraint(NamedTuple):
    """A primary key constraint, or a foreign key constraint if ``dimension`` is set."""

    table: str
    column: str
    dimension: str | None = None

    @property
    def kind(self) -> str:
        """The constraint type: ``primary`` or ``foreign``."""
        return "foreign" if self.dimension else "primary"


CONSTRAINTS = (
    *(Constraint(table, key) for table, key in PRIMARY_KEYS.items()),
    *(
        Constraint(fact, column, FOREIGN_KEYS[column])
        for fact, columns in FACTS.items()
        for column in columns
        if column in FOREIGN_KEYS
    ),
)


def get_referenced_dimensions(*facts: str) -> list[str]:
    """Return the dimensions referenced by any of the given fact tables."""
    referenced = {
        constraint.dimension for constraint in CONSTRAINTS if constraint.table in facts
    }
    return [dimension for dimension in DIMENSIONS if dimension in referenced]
