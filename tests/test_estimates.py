"""Tests that approximate aggregations stay within their error bounds."""

from bisect import bisect_left, bisect_right

from cartorio.plans import estimates, estimates_sql, ingest_sql
from tests.support.compare import run_sql, to_sorted_tuples


def test_distinct_counts_are_within_five_percent(spark, any_data_dir):
    approx_rows = to_sorted_tuples(
        estimates.approx_distinct_companies(spark, any_data_dir)
    )
    exact_rows = to_sorted_tuples(
        run_sql(estimates_sql.EXACT_DISTINCT_COMPANIES, any_data_dir)
    )
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        for estimate, count in zip(approx_row[3:], exact_row[3:]):
            assert abs(estimate - count) <= max(0.05 * count, 3)


def test_quantiles_are_input_values_within_rank_tolerance(spark, any_data_dir):
    groups = {}
    for row in run_sql(ingest_sql.CLEANED_COMPANIES, any_data_dir).to_pylist():
        if row["capital_social"] is not None:
            groups.setdefault((row["snapshot"], row["porte_empresa"] or 0), []).append(
                row["capital_social"]
            )
    approx_rows = estimates.approx_capital_quantiles(spark, any_data_dir).collect()
    assert sorted(row[:3] for row in approx_rows) == sorted(
        (*group, len(amounts)) for group, amounts in groups.items()
    )
    for row in approx_rows:
        amounts = sorted(groups[row[:2]])
        assert list(row[3:]) == sorted(row[3:])
        for name, quantile in estimates.QUANTILES.items():
            assert row[name] in amounts
            assert (
                bisect_left(amounts, row[name]) <= (quantile + 0.005) * len(amounts) + 1
            )
            assert (
                bisect_right(amounts, row[name])
                >= (quantile - 0.005) * len(amounts) - 1
            )
