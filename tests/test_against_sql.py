"""Every table-backed query against its DuckDB statement."""

import pytest

from compare import duckdb_over, same_rows
from conftest import data_dir
from fleetlens.plans import check_sql, fleet_tables
from fleetlens.sources.tables import table

ORDERED = {
    "reliability_report", "report_top", "top_afr_sql", "top_models", "top_capacities",
    "head_sample", "tail_sample", "failure_rate_by_model", "directory_sizes",
    "daily_fleet_counts", "manufacturer_ranking", "rank_by_afr", "reliability_report_by_quarter",
    "write_report",
}
NAMES = check_sql.statement_names()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, scale, name):
    d = data_dir(scale)
    got = getattr(fleet_tables, name)(spark, d).collect()
    want = duckdb_over(d).execute(check_sql.statement(name)).fetchall()
    ok, msg = same_rows(got, want, ordered=name in ORDERED)
    assert ok, msg
