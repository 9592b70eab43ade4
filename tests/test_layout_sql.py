"""Rule, page, crop and row steps of the layout path against DuckDB statements."""

from __future__ import annotations

import os

import pytest
from result_comparison import assert_same

from notarium.plans import layout_jobs


@pytest.mark.parametrize("name", [
    "resolve_rules", "apply_rules", "select_pages", "crop_regions", "cluster_rows", "route_tables",
    "assign_columns", "build_grid", "profile_layout",
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_layout_steps_match_duckdb(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(getattr(layout_jobs, name)(spark, data_dir), data_dir, getattr(layout_jobs, name.upper() + "_SQL"))
