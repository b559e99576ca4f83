from tests.support import assert_same_rows, create_df, collect_sorted_rows
from tideway.operators.kmeans import kmeans

POINTS = [("a", [0.0, 0.0]), ("b", [0.0, 2.0]), ("c", [10.0, 0.0]), ("d", [14.0, 0.0])]
EXPECTED = [("a", 0, 1.0), ("b", 0, 1.0), ("c", 1, 4.0), ("d", 1, 4.0)]


def run_kmeans(spark, initial_centroids):
    points = create_df(spark, POINTS, "name string, vector array<double>")
    return collect_sorted_rows(
        kmeans(points, "vector", initial_centroids).drop("vector")
    )


def test_converges_from_poor_initial_centroids(spark):
    assert_same_rows(run_kmeans(spark, [[10.0, 0.0], [14.0, 0.0]]), EXPECTED)


def test_empty_cluster_leaves_no_gap_in_cluster_ids(spark):
    assert_same_rows(
        run_kmeans(spark, [[0.0, 0.0], [99.0, 99.0], [10.0, 0.0]]), EXPECTED
    )
