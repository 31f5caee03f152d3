import duckdb
import pytest

from cartorio.llm import queries, queries_sql
from tests.support.compare import assert_rows

REPORTS_AND_SQL = {
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
    queries.benchmark_hits: queries_sql.BENCHMARK_HITS,
}


@pytest.mark.parametrize("report", REPORTS_AND_SQL, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(spark, medium_dir, report):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(REPORTS_AND_SQL[report])
        actual = report(spark, medium_dir)
        assert actual.columns == expected.columns
        assert_rows(actual, expected.fetchall())
