"""Impute release years, which are missing for nearly half of the catalog."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    lit,
    percentile_approx,
    when,
    zeroifnull,
)

from playmart.models.evaluation import (
    EvaluationResult,
    mean_absolute_error,
    report_evaluation,
)
from playmart.operators.joins import skew_join
from playmart.operators.ranking import first_per_key
from playmart.scratch import checkpoint_with_metrics
from playmart.sources.landed import landed_before

# Ordered from weakest to strongest predictor: each grouping refines the previous estimate.
_GROUP_COLUMNS = ("artist_name", "artist_id")
# Weight of the previous estimate when blended with a group mean, as a pseudo-count of songs.
_PRIOR_WEIGHT = 0.2


def estimate_years(records: DataFrame, learn_before: date) -> EvaluationResult:
    """Train on songs with a known year landed before `learn_before`, and estimate all the others.

    An artist's songs cluster in time. The estimate starts at the median year and shrinks toward
    the mean of songs with the same artist name, then toward that of songs with the same artist id.
    The error is measured on later songs with a known year and compared with a median baseline.
    """
    valid_records = records.filter("song_id IS NOT NULL")
    songs = first_per_key(
        valid_records,
        ["song_id"],
        ["source_file"],
        ["year", "landed_at", *_GROUP_COLUMNS],
    )
    is_training = isnotnull("known_year") & landed_before(learn_before)
    songs, year_stats = checkpoint_with_metrics(
        songs.withColumn("known_year", when(col("year") > 0, col("year"))),
        median=percentile_approx(when(is_training, col("known_year")), 0.5),
    )
    median = lit(year_stats["median"]).cast("double")
    estimates = songs.filter(~is_training).withColumn("estimated_year", median)
    for group_col in _GROUP_COLUMNS:
        estimates = _shrink_to_group_mean(
            estimates, songs.filter(is_training), group_col
        )
    estimates, metrics = checkpoint_with_metrics(
        estimates.select("song_id", "known_year", "estimated_year"),
        mean_absolute_error=mean_absolute_error("estimated_year", "known_year"),
        median_baseline_error=mean_absolute_error(median, "known_year"),
    )
    return report_evaluation("release years", estimates, metrics)


def _shrink_to_group_mean(
    estimates: DataFrame, training: DataFrame, group_col: str
) -> DataFrame:
    """Shrink each estimate toward its group's mean year, more strongly for larger groups."""
    group_stats = training.groupBy(group_col).agg(
        avg("known_year").alias("mean_year"), count("*").alias("examples")
    )
    estimate = col("estimated_year")
    sample_size = col("examples")
    adjustment = (
        (col("mean_year") - estimate) * sample_size / (sample_size + _PRIOR_WEIGHT)
    )
    return (
        skew_join(estimates, group_stats, [group_col], "left")
        .withColumn("estimated_year", estimate + zeroifnull(adjustment))
        .drop("mean_year", "examples")
    )
