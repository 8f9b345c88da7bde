"""Plans that train models on ride history. The holdout set, if any, is the last three days."""

from pyspark.sql import DataFrame, SparkSession

from cabflow.functions.rides import duration_seconds
from cabflow.models import anomalies, destinations, fare_quotes, trip_duration
from cabflow.models.demand_forecast import forecast_demand
from cabflow.models.holdout import in_holdout
from cabflow.models.log_linear import LogLinearModel
from cabflow.models.zone_profiles import cluster_zones
from cabflow.plans.workspace import Workspace
from cabflow.schemas import DROPOFF_ZONE
from cabflow.sources.tables import read_table
from cabflow.streaming.runner import Output


def learn_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a trip duration model, then reload it to score the holdout set."""
    workspace = Workspace(spark, data_dir, "learn_trip_duration")
    rides = workspace.table("rides")
    model_path = workspace.path("model")
    is_holdout = in_holdout(rides)
    trip_duration.train_duration_model(rides.filter(~is_holdout)).save(
        spark, model_path
    )
    holdout = trip_duration.filter_plausible_rides(rides.filter(is_holdout))
    predictions = trip_duration.predict_durations(
        holdout, LogLinearModel.load(spark, model_path)
    )
    return predictions.select(
        "record_id", duration_seconds().alias("actual_sec"), "predicted_sec"
    )


def stream_fare_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a total fare model, then quote fares for a stream of holdout rides."""
    workspace = Workspace(spark, data_dir, "stream_fare_quotes")
    rides = workspace.table("rides")
    zones = workspace.table("taxi_zones")
    model_path = workspace.path("model")
    is_holdout = in_holdout(rides)
    fare_quotes.train_fare_model(rides.filter(~is_holdout), zones).save(
        spark, model_path
    )
    ride_stream = fare_quotes.filter_priced_rides(
        workspace.stream("rides").filter(is_holdout)
    )
    quoted = fare_quotes.quote_fares(
        ride_stream, zones, LogLinearModel.load(spark, model_path)
    )
    quote_sink = workspace.log("quotes")
    quotes = quoted.select("record_id", "total_amount", "quoted_amount")
    workspace.drain([Output("quotes", quotes, "append", quote_sink)])
    return quote_sink.read()


def predict_dropoff_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the top three dropoff zones for each holdout ride at pickup time."""
    rides = read_table(spark, data_dir, "rides")
    is_holdout = in_holdout(rides)
    holdout = destinations.filter_routed_rides(rides.filter(is_holdout))
    predictions = destinations.predict_destinations(rides.filter(~is_holdout), holdout)
    return predictions.select(
        "record_id", DROPOFF_ZONE, *destinations.PREDICTION_COLUMNS
    )


def forecast_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast half-hourly pickups per zone for the last day, using the preceding days."""
    zones = read_table(spark, data_dir, "taxi_zones")
    return forecast_demand(read_table(spark, data_dir, "rides"), zones)


def cluster_zone_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their time-of-day pickup profile."""
    return cluster_zones(read_table(spark, data_dir, "rides"))


def ride_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save ride baselines, then use them to compute an anomaly score for every ride."""
    workspace = Workspace(spark, data_dir, "ride_anomaly_scores")
    rides = workspace.table("rides")
    baselines = workspace.snapshot("norms")
    baselines.write(anomalies.fit_baselines(rides))
    return anomalies.score_rides(rides, baselines.read())
