"""Test that every query expressible in SQL returns the same rows as its reference SQL statement."""

import pytest

from playmart.definitions import SQL_FILES, statement
from playmart.registry import QUERIES
from playmart.sources.dataset import read_table
from playmart.star import fact
from tests.support import (
    assert_fact_rows_match,
    assert_matches_sql,
    assert_same_rows,
    plans_run,
    run_sql,
)

QUERIES_WITH_SQL = [name for name in QUERIES if name in SQL_FILES]
FACT_LOADS = {
    "songplays_fact": "fact_rows",
    "stream_songplays": "fact_rows",
    "etl_full_run": "fact_rows_from_json",
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_typical_data(spark, data_dir, name):
    with plans_run(spark) as plans:
        assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, statement(name))
    forbidden_operators = ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    assert plans and not [
        operator
        for operator in forbidden_operators
        for plan in plans
        if operator in plan
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases_without_broadcasts(spark, odd_dir, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, statement(name))


def test_plays_scan_pushes_down_filters_and_prunes_columns(spark, data_dir, capsys):
    fact.plays(read_table(spark, data_dir, "staging_events")).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "EqualTo(page,NextSong)" in plan
        and "IsNotNull(user_id)" in plan
        and "LessThan(ts," in plan
    )
    assert "first_name" not in plan


@pytest.mark.parametrize("name", FACT_LOADS)
def test_fact_load_matches_sql_on_typical_data(spark, data_dir, name):
    assert_fact_rows_match(
        QUERIES[name](spark, data_dir), run_sql(data_dir, statement(FACT_LOADS[name]))
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", FACT_LOADS)
def test_fact_load_matches_sql_on_edge_cases_without_broadcasts(spark, odd_dir, name):
    assert_fact_rows_match(
        QUERIES[name](spark, odd_dir), run_sql(odd_dir, statement(FACT_LOADS[name]))
    )


@pytest.mark.parametrize(
    "name", ["songplays_fact", "songplays_append_keyed", "not_null_guard"]
)
def test_fact_load_executes_join_once(spark, data_dir, name):
    with plans_run(spark) as plans:
        QUERIES[name](spark, data_dir)
    (join_plan,) = [
        plan for plan in plans if "HashJoin" in plan and "staging_events" in plan
    ]
    assert "rangepartitioning" not in join_plan


def assert_consolidates(spark, dataset_dir):
    consolidated_df = QUERIES["warehouse_consolidation"](spark, dataset_dir)
    assert_same_rows(
        consolidated_df.drop("songplay_id"),
        run_sql(dataset_dir, statement("consolidated_plays")),
    )
    existing_df = read_table(spark, dataset_dir, "past_songplays")
    assert existing_df.exceptAll(consolidated_df.select(*existing_df.columns)).isEmpty()


def test_consolidation_on_typical_data(spark, data_dir):
    assert_consolidates(spark, data_dir)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_consolidation_on_edge_cases_without_broadcasts(spark, odd_dir):
    assert_consolidates(spark, odd_dir)
