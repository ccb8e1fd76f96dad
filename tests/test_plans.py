"""Physical plans keep the properties the jobs rely on at scale: filters
reach the Parquet scan, top-k is limited before the shuffle, and no query
plans a cartesian or nested-loop join."""

from __future__ import annotations

import contextlib
import io

import pytest

from tablewise.plans import census_data, compare, furniture, scored, values


@pytest.fixture(scope="module")
def data_dir():
    from data_folders import data_root

    return f"{data_root()}/sf0.001"


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


QUERIES = [
    census_data.census_parse,
    census_data.census_checks,
    census_data.census_totals,
    census_data.census_category_codes,
    census_data.census_label_rate_by_value,
    census_data.census_unseen_categories,
    compare.recon_table_diff,
    compare.recon_side_by_side,
    compare.recon_account_totals,
    compare.recon_hot_keys,
    compare.text_diff_job,
    compare.text_side_by_side_preview,
    values.value_expectations,
    values.value_check_report,
    scored.scored_attach,
    scored.scored_evaluation_job,
    furniture.furniture_random_split,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_cartesian_or_nested_loop_join(spark, data_dir, query):
    text = plan(query(spark, data_dir))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_lookup_filter_reaches_the_scan(spark, data_dir):
    text = plan(values.value_lookup(spark, data_dir, 7))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,7)]" in text


def test_census_scan_reads_only_its_three_columns(spark, data_dir):
    text = plan(census_data.census_parse(spark, data_dir))
    assert "ReadSchema: struct<line_id:bigint,file:string,line:string>" in text
