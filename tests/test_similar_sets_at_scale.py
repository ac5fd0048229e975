"""Set similarity search with high-frequency members and large sets."""

from playmart.operators import similar_sets
from tests.compare import collect_sorted


def test_frequent_members_do_not_inflate_candidate_pairs(spark):
    """All sets share half their members, which fully determine about one in sixteen LSH bands."""
    df = spark.range(30_000).selectExpr(
        "id DIV 10 AS owner", "IF(id % 10 < 5, id % 10, id) AS member", "10 AS size"
    )
    assert (
        similar_sets.find_lsh_candidates(df, threshold=0.4, recall=0.98).count() < 3000
    )


def test_oversized_buckets_and_chunked_sets_preserve_all_pairs(spark, monkeypatch):
    df = spark.range(1500).selectExpr(
        "id % 70 AS owner", "pmod(xxhash64(id), 30) AS member"
    )
    monkeypatch.setattr(similar_sets, "ORDINARY_BUCKET", 70)
    expected = collect_sorted(similar_sets.approx_similar_sets(df, 0.4))
    monkeypatch.setattr(similar_sets, "ORDINARY_BUCKET", 1)
    monkeypatch.setattr(similar_sets, "_MEMBERS_PER_PIECE", 4)
    assert collect_sorted(similar_sets.approx_similar_sets(df, 0.4)) == expected
    assert 0.4 in {similarity for *_, similarity in expected}
