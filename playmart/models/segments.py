"""Segment users by the times of day they listen."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, var_pop

from playmart.functions.clock import utc_hour
from playmart.models.evaluation import EvaluationResult, report_evaluation
from playmart.scratch import checkpoint_with_metrics
from playmart.star.plays import deduplicate_events, filter_plays

# Six-hour buckets, starting at midnight UTC.
DAY_PARTS = ("night", "morning", "afternoon", "evening")


def cluster_listeners(
    events: DataFrame, num_segments: int = 4, seed: int = 1, max_iterations: int = 500
) -> EvaluationResult:
    """Cluster users with k-means on their share of plays in each part of the day.

    Users are weighted equally regardless of play count. The metric is the fraction of variance
    between users explained by the segments. Raises RuntimeError if k-means does not converge.
    """
    day_part = (utc_hour("ts") / 6).cast("int").alias("day_part")
    day_part_flags = {
        name: col("day_part") == index for index, name in enumerate(DAY_PARTS)
    }
    shares, stats = checkpoint_with_metrics(
        deduplicate_events(filter_plays(events, "ts", "user_id"), "user_id", day_part)
        .groupBy("user_id")
        .agg(
            *(
                avg(flag.cast("int")).alias(name)
                for name, flag in day_part_flags.items()
            )
        ),
        scatter=count("*") * sum(map(var_pop, DAY_PARTS)),
    )
    if not stats["scatter"]:
        single_segment = shares.withColumn("segment", lit(0))
        return report_evaluation(
            "listener segments", single_segment, {"explained_variance": None}
        )

    features = shares.withColumn("features", array_to_vector(array(*DAY_PARTS)))
    k_means = KMeans(k=num_segments, seed=seed, maxIter=max_iterations, tol=1e-3)
    model = k_means.setPredictionCol("segment").fit(features)
    if model.summary.numIter >= max_iterations:
        raise RuntimeError(
            f"the segments were still moving after {max_iterations} iterations"
        )
    explained_variance = 1 - model.summary.trainingCost / stats["scatter"]
    predictions = model.transform(features).drop("features")
    return report_evaluation(
        "listener segments", predictions, {"explained_variance": explained_variance}
    )
