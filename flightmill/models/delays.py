"""Models that predict a flight's arrival delay and its probability of arriving late.

Both models use only categorical features. Training data is therefore pre-aggregated to one weighted
row per combination, and the optimizer iterates over that summary instead of the flights. Features
are hashed, so null and unseen codes need no special handling.
"""

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmill.execution import checkpoint, persisted
from flightmill.functions.clock import hour_of_day, is_late
from flightmill.functions.rows import all_not_null
from flightmill.schema import DATE_COLUMN

HASHED_FEATURES = 1 << 14
MILES_PER_BAND = 400

# Convergence tolerance on relative loss improvement. Reaching the iteration limit raises an error.
TOLERANCE = 1e-5
MAX_PASSES = 5_000

# Ridge penalties relative to the summed loss, so regularization weakens as the data grows. The
# coefficient of a category seen in only a few dozen flights is shrunk by about half.
DELAY_PENALTY = 200.0
RISK_PENALTY = 10.0


def train_delay_model(flights: DataFrame, model_dir: str) -> None:
    """Train and save a model of the change in delay, in minutes, from departure to arrival."""
    delay_change = F.col("arrival_delay").cast("double") - F.col("departure_delay")
    features = _delay_features()
    summary = (
        flights.filter(all_not_null("departure_delay", "arrival_delay"))
        .withColumns(features)
        .groupBy(*features)
        .agg(F.avg(delay_change).alias("label"), F.count("*").alias("weight"))
    )
    _fit_pipeline(
        LinearRegression(solver="l-bfgs"), summary, list(features), DELAY_PENALTY
    ).save(model_dir)


def predict_delays(flights: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_delay``, using only information available at departure."""
    scored = PipelineModel.load(model_dir).transform(
        flights.withColumns(_delay_features())
    )
    predicted = F.col("departure_delay") + F.col("prediction")
    return scored.select(*flights.columns, predicted.alias("predicted_delay"))


def train_risk_model(flights: DataFrame, model_dir: str) -> None:
    """Train and save a late-arrival classifier on schedule features."""
    features = _risk_features()
    summary = (
        flights.filter(all_not_null("arrival_delay"))
        .withColumns(features)
        .groupBy(*features, is_late("arrival_delay").cast("double").alias("label"))
        .agg(F.count("*").alias("weight"))
    )
    _fit_pipeline(LogisticRegression(), summary, list(features), RISK_PENALTY).save(
        model_dir
    )


def predict_risks(flights: DataFrame, model_dir: str) -> DataFrame:
    """Add ``risk``, the probability of a late arrival, using only schedule features."""
    scored = PipelineModel.load(model_dir).transform(
        flights.withColumns(_risk_features())
    )
    return scored.select(
        *flights.columns, vector_to_array("probability")[1].alias("risk")
    )


def _delay_features() -> dict[str, Column]:
    return {
        "airline": F.col("airline_code"),
        "destination": F.col("destination_airport"),
        "distance_band": F.floor(F.col("distance") / MILES_PER_BAND),
    }


def _risk_features() -> dict[str, Column]:
    return {
        "airline": F.col("airline_code"),
        "origin": F.col("source_airport"),
        "time_of_day": F.floor(hour_of_day("departure_time") / 2),
        "weekday": F.dayofweek(DATE_COLUMN),
    }


def _fit_pipeline(
    estimator: Estimator, summary: DataFrame, feature_cols: list[str], penalty: float
) -> PipelineModel:
    # Two rows without features act as a prior, so fitting succeeds even with one class or no rows.
    prior = summary.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label"), F.lit(1).alias("weight")
    )
    examples = checkpoint(summary.unionByName(prior, allowMissingColumns=True))
    [(flight_count,)] = examples.agg(F.sum("weight")).collect()
    hasher = FeatureHasher(
        inputCols=feature_cols,
        categoricalCols=feature_cols,
        outputCol="features",
        numFeatures=HASHED_FEATURES,
    )
    estimator.setParams(
        weightCol="weight",
        regParam=penalty / flight_count,
        standardization=False,
        tol=TOLERANCE,
        maxIter=MAX_PASSES,
    )
    with persisted(
        hasher.transform(examples).select("features", "label", "weight")
    ) as hashed:
        model = estimator.fit(hashed)
    if model.summary.totalIterations >= MAX_PASSES:
        raise RuntimeError(f"the fit has not converged after {MAX_PASSES} passes")
    return PipelineModel([hasher, model])
