"""Brightness quantiles and thresholds.

Brightness has only 256 values, so every report first aggregates voxels into a histogram. Later steps are exact
and process at most 256 rows per group, regardless of its voxel count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from voxelmill.functions.labels import BACKGROUND, FOREGROUND, distance_to_label
from voxelmill.functions.values import integer_divide
from voxelmill.operators.voxels import drop_unknown, in_channel, join_channels
from voxelmill.schema import IMAGE, VOXEL_KEY


def _when_histogram_bin(value: Column) -> Column:
    """Return `value` for histogram bin rows and null otherwise, so other rows can share the same aggregation."""
    return when(col("brightness").isNotNull(), value)


def _percentile(percent: int) -> Column:
    """Aggregate (brightness, count) rows into the nearest-rank percentile for `percent`."""
    histogram = sort_array(
        collect_list(_when_histogram_bin(struct("brightness", "count")))
    )
    rank = greatest(
        integer_divide(F.sum(_when_histogram_bin(col("count"))) * percent + 99, 100),
        lit(1),
    )

    def merge_bin(acc: Column, entry: Column) -> Column:
        value = when(acc["to_go"] > 0, entry["brightness"]).otherwise(acc["value"])
        return struct(
            (acc["to_go"] - entry["count"]).alias("to_go"), value.alias("value")
        )

    initial = struct(rank.alias("to_go"), lit(None).cast("int").alias("value"))
    return aggregate(histogram, initial, merge_bin)["value"]


def _to_decimal(count: Column) -> Column:
    """Cast to decimal, because products of voxel counts can overflow 64 bits."""
    return count.cast("decimal(38, 0)")


def brightness_quantiles(
    voxels: DataFrame, percents: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Compute brightness percentiles for each volume's foreground and background."""
    percentiles = (_percentile(percent).alias(f"p{percent:02}") for percent in percents)
    return (
        drop_unknown(join_channels(voxels))
        .groupBy("volume_id", "label", "brightness")
        .count()
        .groupBy("volume_id", "label")
        .agg(F.sum("count").alias("voxel_count"), *percentiles)
    )


def brightness_by_distance(voxels: DataFrame) -> DataFrame:
    """Compute the mean and lower median brightness at each distance from the tracing, across all volumes."""
    bin_count = _when_histogram_bin(col("count"))
    return (
        join_channels(voxels)
        .groupingSets(
            [("distance", "brightness"), ("distance", "volume_id")],
            "distance",
            "brightness",
            "volume_id",
        )
        .count()
        .groupBy("distance", distance_to_label(col("distance")).alias("label"))
        .agg(
            F.sum(bin_count).alias("voxel_count"),
            F.count("volume_id").alias("volume_count"),
            (F.sum(bin_count * col("brightness")) / F.sum(bin_count)).alias(
                "mean_brightness"
            ),
            _percentile(50).alias("median_brightness"),
        )
    )


def iterative_threshold(voxels: DataFrame) -> DataFrame:
    """Compute an unsupervised brightness threshold for each volume (Ridler and Calvard, 1978).

    Starting from the mean, the method repeatedly moves the threshold to the midpoint of the dark and bright means.
    The update is monotonically non-decreasing, so it converges to the first fixed point in the direction of its
    first step. Evaluating it once per histogram bin therefore replaces the iteration.
    """
    by_volume = Window.partitionBy("volume_id")
    cumulative = by_volume.orderBy("value")
    value, count = col("value"), col("count")
    voxel_count = F.sum(count).over(by_volume)
    total = F.sum(count * value).over(by_volume)
    dark_count = F.sum(count).over(cumulative)
    dark_total = F.sum(count * value).over(cumulative)
    bright_count = voxel_count - dark_count
    bright_total = total - dark_total
    midpoint = integer_divide(
        _to_decimal(dark_total) * bright_count + _to_decimal(bright_total) * dark_count,
        _to_decimal(dark_count) * bright_count * 2,
    )
    bins = (
        voxels.where(in_channel(IMAGE))
        .select(*VOXEL_KEY, "value")
        .distinct()
        .groupBy("volume_id", "value")
        .count()
        .select(
            "volume_id",
            "value",
            coalesce(lead(value).over(cumulative) - 1, value).alias("last_cut"),
            integer_divide(total, voxel_count).alias("start"),
            when(bright_count > 0, midpoint)
            .otherwise(value)
            .cast("int")
            .alias("threshold"),
            voxel_count.alias("voxel_count"),
            bright_count.alias("bright_count"),
        )
    )

    start = col("start")
    threshold = col("threshold")
    is_fixed_point = threshold.between(value, col("last_cut"))
    candidate = struct("threshold", "voxel_count", "bright_count")
    search_upward = bool_or(
        start.between(value, col("last_cut")) & (threshold >= start)
    )
    next_above = F.min(when(is_fixed_point & (threshold >= start), candidate))
    next_below = F.max(when(is_fixed_point & (threshold < start), candidate))
    converged = bins.groupBy("volume_id").agg(
        when(search_upward, next_above).otherwise(next_below).alias("final")
    )
    return converged.select("volume_id", "final.*")


def best_brightness_threshold(voxels: DataFrame) -> DataFrame:
    """Find the lowest threshold that maximises balanced accuracy, for each volume with both classes.

    A voxel is classified as foreground if its brightness is at least the threshold. The only candidates needed
    are 0 and the values just above each observed brightness.
    """
    by_volume = Window.partitionBy("volume_id")
    by_brightness = by_volume.orderBy("brightness")
    at_or_above = by_brightness.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    candidates = (
        drop_unknown(join_channels(voxels))
        .groupBy("volume_id", "brightness")
        .agg(
            *(
                count_if(col("label") == label).alias(label)
                for label in (FOREGROUND, BACKGROUND)
            )
        )
        .select(
            "volume_id",
            (lag("brightness", default=-1).over(by_brightness) + 1).alias("threshold"),
            F.sum(FOREGROUND).over(at_or_above).alias("true_foreground"),
            F.sum(BACKGROUND).over(at_or_above).alias("false_foreground"),
            F.sum(FOREGROUND).over(by_volume).alias("positives"),
            F.sum(BACKGROUND).over(by_volume).alias("negatives"),
        )
    )
    true_positives = col("true_foreground")
    false_positives = col("false_foreground")
    positives = col("positives")
    negatives = col("negatives")
    score = (
        _to_decimal(true_positives) * negatives
        - _to_decimal(false_positives) * positives
    )
    balanced_accuracy = (
        true_positives / positives + (negatives - false_positives) / negatives
    ) / 2
    return (
        candidates.where((positives > 0) & (negatives > 0))
        .withColumn(
            "place", row_number().over(by_volume.orderBy(score.desc(), "threshold"))
        )
        .where(col("place") == 1)
        .select(
            "volume_id",
            "threshold",
            balanced_accuracy.alias("balanced_accuracy"),
            true_positives,
            false_positives,
        )
    )
