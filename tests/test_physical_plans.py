"""Guard against scalability regressions in the physical plans of the core operators."""

import re

import pytest
from pyspark.sql import DataFrame

from bookwright.queries import audit, book, intake, reconciliation


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def parse_plan_nodes(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "query",
    [
        reconciliation.reconcile_trades,
        reconciliation.classify_events,
        reconciliation.route_outputs,
    ],
)
def test_reconciliation_uses_one_shuffle_and_no_join(
    spark, awkward_dir, plan_of, query
):
    nodes = parse_plan_nodes(plan_of(query(spark, awkward_dir)))
    assert nodes.count("Exchange") == 1
    assert not [node for node in nodes if "Join" in node or "Python" in node]


def test_current_rows_are_partially_aggregated_before_shuffle(
    spark, awkward_dir, plan_of
):
    assert "partial_max(struct(" in plan_of(
        reconciliation.reconcile_trades(spark, awkward_dir)
    )


def test_scans_use_predicate_pushdown_and_column_pruning(
    slicing_spark, awkward_dir, plan_of
):
    plan = plan_of(reconciliation.classify_events(slicing_spark, awkward_dir))
    assert "PushedFilters: [IsNotNull(trade_id), IsNotNull(version)" in plan
    assert not [
        schema
        for schema in re.findall("ReadSchema: .*", plan)
        if "counterparty" in schema
    ]


def test_hot_key_slice_boundaries_are_constant_folded(
    slicing_spark, awkward_dir, plan_of
):
    plan = plan_of(reconciliation.classify_events(slicing_spark, awkward_dir))
    assert re.search(r"hashpartitioning\(trade_id#\d+, _slice#\d+", plan)
    assert "from_json" not in plan and "sort_array" not in plan


def test_json_lines_are_parsed_once(spark, awkward_dir, plan_of):
    plan = plan_of(intake.normalize_trades(spark, awkward_dir))
    assert plan.count("from_json(") == 1
    assert not [node for node in parse_plan_nodes(plan) if "Python" in node]


@pytest.mark.parametrize("query", [book.top_counterparties, audit.audit_review_sample])
def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir, plan_of, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(query(spark, awkward_dir))
    )
