"""Fuzzy join on strings that differ by at most one inserted, deleted or substituted code point.

Each string is split into segments. A single edit affects one segment and leaves the prefix and
suffix around it intact. Joining on a hash of that prefix and suffix limits candidates to similar
strings, which are then verified by the Levenshtein distance of the full strings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, levenshtein, lit, xxhash64

from playmart.operators.joins import skew_join

_SEGMENTS = 3


def _with_segment_deletion_hashes(
    df: DataFrame, text_col: str, length_deltas: Sequence[int]
) -> DataFrame:
    """Add a hash of the text around each segment, using the length adjusted by each delta."""
    length = F.length(text_col) + col("_change")
    segment = col("_segment")
    prefix = F.left(text_col, floor(length * segment / _SEGMENTS))
    suffix = F.right(text_col, length - floor(length * (segment + 1) / _SEGMENTS))
    return (
        df.withColumn("_change", explode(lit(list(length_deltas))))
        .withColumn("_segment", explode(lit(list(range(_SEGMENTS)))))
        .withColumn("_remainder", xxhash64(length, segment, prefix, suffix))
        .drop("_change", "_segment")
    )


def join_within_one_edit(
    left: DataFrame,
    left_col: str,
    right: DataFrame,
    right_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Join rows with equal `keys` whose text columns are within an edit distance of 1.

    Adds the distance as `edits`. The result may contain duplicate pairs.
    """
    candidates = skew_join(
        _with_segment_deletion_hashes(left, left_col, (-1, 0, 1)),
        _with_segment_deletion_hashes(right, right_col, (0,)),
        [*keys, "_remainder"],
    )
    edit_distance = levenshtein(left_col, right_col, threshold=1)
    return (
        candidates.drop("_remainder")
        .withColumn("edits", edit_distance)
        .filter("edits >= 0")
    )
