"""Linear regression of shipment cost on transport mode, transit delay and order quantity."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.functions.labels import TRANSPORT_MODES
from tallyhouse.operators.combine import merge_columns
from tallyhouse.operators.linear_models import LinearModel, fit_linear, one_hot_encode
from tallyhouse.operators.metrics import regression_metrics, with_actual_range
from tallyhouse.operators.splits import (
    get_test_rows,
    random_split,
    split_sizes,
    get_train_rows,
)
from tallyhouse.star.records import order_id_columns

# Air is the reference category of the one-hot encoding, so it has no feature column.
FEATURES = ("transit_delay_days", "quantity", "mode_rail", "mode_road", "mode_sea")
LABEL = "shipment_cost"


class CostRegression:
    """Cost regression over shipments with a known mode and non-null cost, delay and quantity."""

    def __init__(self, shipments: DataFrame):
        numeric_cols = ["transit_delay_days", "quantity", LABEL]
        valid_shipments = (
            shipments.filter(col("transport_mode").isin(*TRANSPORT_MODES))
            .select(*order_id_columns(shipments), "transport_mode", *numeric_cols)
            .dropna(subset=numeric_cols)
        )
        self._rows = one_hot_encode(
            random_split(valid_shipments), "transport_mode", TRANSPORT_MODES, "mode"
        )

    def split(self) -> DataFrame:
        """Return the features of each valid shipment, with a random 20% marked as test rows."""
        return self._rows.select(
            *order_id_columns(self._rows), *FEATURES, LABEL, "split"
        )

    @cached_property
    def model(self) -> LinearModel:
        """The least-squares model fitted on the training set."""
        return fit_linear(get_train_rows(self._rows), FEATURES, LABEL)

    def summary(self) -> DataFrame:
        """Return one row with the split sizes, test metrics and model coefficients."""
        metrics = (
            self._held_out()
            .agg(*regression_metrics(LABEL, "predicted_cost"))
            .drop("mape_pct")
        )
        terms = {"intercept": self.model.intercept}
        terms |= {
            f"coef_{feature}": value
            for feature, value in self.model.coefficients.items()
        }
        return merge_columns([split_sizes(self._rows), metrics]).withColumns(
            {name: lit(value).cast("double") for name, value in terms.items()}
        )

    def actual_vs_predicted(self) -> DataFrame:
        """Return each test shipment with its predicted cost and the range of actual costs."""
        output_cols = (
            "transport_mode",
            "transit_delay_days",
            "quantity",
            LABEL,
            "predicted_cost",
        )
        return with_actual_range(self._held_out().select(*output_cols).dropna(), LABEL)

    def _held_out(self) -> DataFrame:
        return self.model.score(get_test_rows(self._rows), "predicted_cost")
