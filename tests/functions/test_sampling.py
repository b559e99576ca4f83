import pytest

from tests.support import collect_sorted_rows
from tideway.functions.sampling import is_sampled


def test_sample_matches_fraction_and_is_independent_of_partitioning(spark):
    sampled_rows = collect_sorted_rows(
        spark.range(20_000).filter(is_sampled(0.1, "id"))
    )
    reordered_sample_df = spark.range(19_999, -1, -1, 7).filter(is_sampled(0.1, "id"))
    assert len(sampled_rows) == pytest.approx(2000, abs=150)
    assert collect_sorted_rows(reordered_sample_df) == sampled_rows


@pytest.mark.parametrize(("share", "kept"), [(0, 0), (1, 1000)])
def test_boundary_fractions_select_no_rows_or_all_rows(spark, share, kept):
    assert spark.range(1000).filter(is_sampled(share, "id")).count() == kept


def test_rejects_out_of_range_fraction():
    with pytest.raises(ValueError, match="between 0 and 1"):
        is_sampled(10, "id")
