"""Fare prediction from the features available at pickup time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.rides import has_route, is_finite
from cabflow.functions.times import local_hour
from cabflow.models.log_linear import LogLinearModel, log_miles
from cabflow.operators.zones import with_route_zones
from cabflow.schemas import DROPOFF_ZONE, PICKUP_TIME, PICKUP_ZONE

MIN_QUOTE = 0.01
MAX_PLAUSIBLE_TOTAL = 500

# Rate codes with their own intercept and distance terms. All others are quoted at the standard rate.
SPECIAL_RATE_CODES = (2, 3, 4, 5, 6)

_INPUT_COLUMNS = (
    "_log_miles",
    "_hour",
    "_within_zone",
    "pu_is_airport",
    "do_is_airport",
    "rate_code_id",
)


def filter_priced_rides(rides: DataFrame) -> DataFrame:
    """Return the rides that have a pickup time, a route and a plausible total."""
    total = F.col("total_amount")
    is_plausible = (total > 0) & (total <= MAX_PLAUSIBLE_TOTAL)
    return rides.filter(F.col(PICKUP_TIME).isNotNull() & has_route() & is_plausible)


def train_fare_model(rides: DataFrame, zones: DataFrame) -> LogLinearModel:
    """Train the fare model on the rides that pass ``filter_priced_rides``."""
    training_df = _with_inputs(filter_priced_rides(rides), zones)
    bounds = (MIN_QUOTE, MAX_PLAUSIBLE_TOTAL)
    return LogLinearModel.fit(
        training_df,
        _INPUT_COLUMNS,
        _feature_expressions(),
        F.col("total_amount"),
        bounds,
    )


def quote_fares(rides: DataFrame, zones: DataFrame, model: LogLinearModel) -> DataFrame:
    """Add ``quoted_amount``, using only pickup time, zones and rate code. Supports streaming."""
    quote = model.predict(_feature_expressions()).alias("quoted_amount")
    return _with_inputs(rides, zones).select(*rides.columns, quote)


def _with_inputs(rides: DataFrame, zones: DataFrame) -> DataFrame:
    axis_deltas = (
        F.col(f"do_{axis}_miles") - F.col(f"pu_{axis}_miles")
        for axis in ("east", "north")
    )
    euclidean_miles = F.hypot(*axis_deltas)
    return with_route_zones(
        rides, zones, ["east_miles", "north_miles", "is_airport"]
    ).withColumns(
        {
            "_log_miles": F.when(
                is_finite(euclidean_miles), log_miles(euclidean_miles)
            ),
            "_hour": local_hour(PICKUP_TIME),
            "_within_zone": F.col(PICKUP_ZONE) == F.col(DROPOFF_ZONE),
        }
    )


def _feature_expressions() -> dict[str, str]:
    distance_features = {
        "log_miles": "_log_miles",
        "log_miles_squared": "_log_miles * _log_miles",
        "distance_unknown": "_log_miles IS NULL",
    }
    features = {
        **distance_features,
        "within_zone": "_within_zone",
        "from_airport": "pu_is_airport",
        "to_airport": "do_is_airport",
        **{f"hour_{hour}": f"_hour = {hour}" for hour in range(24)},
    }
    for code in SPECIAL_RATE_CODES:
        features[f"rate_{code}"] = rate_condition = f"rate_code_id = {code}"
        for name, term in distance_features.items():
            features[f"rate_{code}_{name}"] = f"if({rate_condition}, {term}, NULL)"
    return features
