"""Trip duration prediction from distance and pickup hour, a proxy for traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.rides import (
    MAX_PLAUSIBLE_SECONDS,
    duration_seconds,
    has_plausible_duration,
)
from cabflow.functions.times import is_weekend, local_day, local_hour
from cabflow.models.log_linear import LogLinearModel, log_miles
from cabflow.schemas import PICKUP_TIME

MAX_PLAUSIBLE_MILES = 100

_INPUT_COLUMNS = ("_log_miles", "_period")
_FEATURES = {
    "log_miles": "_log_miles",
    "log_miles_squared": "_log_miles * _log_miles",
    **{f"weekday_hour_{hour}": f"_period = {hour}" for hour in range(24)},
    **{f"weekend_hour_{hour}": f"_period = {24 + hour}" for hour in range(24)},
}


def filter_plausible_rides(rides: DataFrame) -> DataFrame:
    """Return the rides whose duration and distance are both plausible."""
    miles = F.col("trip_distance")
    return rides.filter(
        has_plausible_duration() & (miles > 0) & (miles <= MAX_PLAUSIBLE_MILES)
    )


def train_duration_model(rides: DataFrame) -> LogLinearModel:
    """Train the duration model on the rides that pass ``filter_plausible_rides``."""
    training_df = _with_inputs(filter_plausible_rides(rides))
    bounds = (1, MAX_PLAUSIBLE_SECONDS)
    return LogLinearModel.fit(
        training_df, _INPUT_COLUMNS, _FEATURES, duration_seconds(), bounds
    )


def predict_durations(rides: DataFrame, model: LogLinearModel) -> DataFrame:
    """Add ``predicted_sec``, using only the pickup time and the distance."""
    predicted = model.predict(_FEATURES).alias("predicted_sec")
    return _with_inputs(rides).select(*rides.columns, predicted)


def _with_inputs(rides: DataFrame) -> DataFrame:
    return rides.withColumns(
        {
            "_log_miles": log_miles(F.col("trip_distance")),
            "_period": local_hour(PICKUP_TIME)
            + F.when(is_weekend(local_day(PICKUP_TIME)), 24).otherwise(0),
        }
    )
