"""Linear models over full-width neighbourhood vectors. Features use only brightness, never position or distance."""

from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, exp, get, greatest, least, lit, sqrt

from voxelmill.functions.expressions import literal_rows
from voxelmill.functions.frames import Frame
from voxelmill.functions.labels import BACKGROUND_START, FOREGROUND, class_name
from voxelmill.learning.moments import sum_moments_by, sample_count, sum_moments
from voxelmill.sinks.plain_table import write_table

# Added to the covariance diagonal so that constant or duplicate features cannot make the matrix singular.
RIDGE_PENALTY = 1e-3

_MODEL_SCHEMA = "frame array<int>, weights array<double>, intercept double"


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per brightness value, followed by one per square root."""

    frame: Frame
    weights: tuple[float, ...]
    intercept: float

    @classmethod
    def constant(cls, frame: Frame, value: float) -> "LinearModel":
        """Create a model that predicts `value` for every input."""
        return cls(frame, (0.0, 0.0) * frame.cell_count, float(value))

    def response(self, input_frame: Frame | None = None) -> Column:
        """Return the linear predictor for the `neighbours` column, which may come from a wider `input_frame`."""
        positions = (input_frame or self.frame).positions_of(self.frame)
        terms = [
            {"position": position, "plain": linear_weight, "root": sqrt_weight}
            for position, linear_weight, sqrt_weight in zip(
                positions, self.weights, self.weights[len(positions) :]
            )
        ]

        def add(acc: Column, term: Column) -> Column:
            brightness = get("neighbours", term["position"])
            return acc + term["plain"] * brightness + term["root"] * sqrt(brightness)

        return aggregate(
            literal_rows(terms, "position int, plain double, root double"),
            lit(self.intercept),
            add,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row Parquet table. Fails if `path` already exists."""
        row = pa.table(
            {
                "frame": [astuple(self.frame)],
                "weights": [self.weights],
                "intercept": [self.intercept],
            }
        )
        write_table(spark.createDataFrame(row, _MODEL_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by `save`."""
        row = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        return cls(Frame(*row.frame), tuple(row.weights), row.intercept)


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / sample_count(moments)
    mean = averages[-1, :-1]
    return mean, averages[:-1, :-1] - np.outer(mean, mean) + RIDGE_PENALTY * np.eye(
        len(mean)
    )


def class_index() -> Column:
    """Encode the label as 0 for background and 1 for foreground."""
    return (col("label") == FOREGROUND).cast("int")


def compute_class_moments(samples: DataFrame, frame: Frame) -> np.ndarray:
    """Compute the moment matrices of the background and foreground samples, in that order."""
    return sum_moments_by(
        samples,
        frame,
        "label",
        lambda labels: pc.equal(labels, FOREGROUND).cast("int8"),
        2,
    )


def fit_classifier(moments: np.ndarray, frame: Frame) -> LinearModel:
    """Fit linear discriminant analysis on `compute_class_moments` output. The response is the foreground log odds.

    Foreground is the minority class, so equal priors are used to balance per-class recall at zero log odds.
    If one class has no training samples, the model always predicts the other.
    """
    has_background, has_foreground = map(sample_count, moments)
    if not (has_background and has_foreground):
        return LinearModel.constant(frame, np.inf if has_foreground else -np.inf)
    (bg_mean, bg_covariance), (fg_mean, fg_covariance) = map(
        _mean_and_covariance, moments
    )
    weights = np.linalg.solve((bg_covariance + fg_covariance) / 2, fg_mean - bg_mean)
    return LinearModel(
        frame, tuple(weights.tolist()), float(-weights @ (fg_mean + bg_mean) / 2)
    )


def score(classifier: LinearModel, samples: DataFrame) -> DataFrame:
    """Add a `score` column, from 0 for background to 1 for foreground, and the resulting `predicted` class."""
    scored = samples.withColumn("score", 1 / (1 + exp(-classifier.response())))
    return scored.withColumn("predicted", class_name(col("score") >= 0.5))


def fit_distance_model(samples: DataFrame, frame: Frame) -> LinearModel:
    """Fit a ridge regression for `target`, an integer distance from 0 to `BACKGROUND_START` inclusive."""
    targets = np.arange(BACKGROUND_START + 1)
    moments = sum_moments(samples, frame, col("target"), len(targets))
    if not sample_count(moments):
        return LinearModel.constant(frame, BACKGROUND_START)
    mean, covariance = _mean_and_covariance(moments.sum(axis=0))
    *mean_products, mean_target = targets @ moments[:, -1] / sample_count(moments)
    weights = np.linalg.solve(covariance, mean_products - mean * mean_target)
    return LinearModel(
        frame, tuple(weights.tolist()), float(mean_target - weights @ mean)
    )


def estimate_distance(model: LinearModel, samples: DataFrame) -> DataFrame:
    """Add the predicted distance as `estimate`, clipped to the target range."""
    return samples.withColumn(
        "estimate", least(greatest(model.response(), lit(0)), lit(BACKGROUND_START))
    )
