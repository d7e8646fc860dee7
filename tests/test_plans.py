"""Physical plans of the jobs: no pairing of all rows, no row-at-a-time Python, no global window.

Each job's plan is prepared (jobs that write do so; the plan checked is then
the read-back) and its executed form is searched for operators that would
not survive a large cluster: a cartesian product or nested-loop join, a
row-at-a-time Python UDF, or a window with no partition key, which runs in a
single task.
"""

from __future__ import annotations

import re

import pytest

from tally.plans import billing, migration

LAZY_JOBS = {
    "pending_credit": billing.pending_credit,
    "invoice_rounding_gap": billing.invoice_rounding_gap,
    "adjustment_plan": billing.adjustment_plan,
    "plan_without_action": billing.plan_without_action,
    "credit_balance_after_truncation": billing.credit_balance_after_truncation,
    "active_invoice_state": billing.active_invoice_state,
    "fold_adjustments": billing.fold_adjustments,
    "adjustment_reference_order": billing.adjustment_reference_order,
    "invoice_control_totals": billing.invoice_control_totals,
    "adjustment_audit": billing.adjustment_audit,
    "billing_run_summary": billing.billing_run_summary,
    "adjustment_anomaly_flags": billing.adjustment_anomaly_flags,
    "credit_settlement": billing.credit_settlement,
    "cohort_check": billing.cohort_check,
    "orphan_credit_applications": billing.orphan_credit_applications,
    "reason_text_variants": billing.reason_text_variants,
    "multiple_active_invoices": billing.multiple_active_invoices,
    "repeated_invoice_concepts": billing.repeated_invoice_concepts,
    "billing_input_validation": billing.billing_input_validation,
    "event_total_count": migration.event_total_count,
    "monthly_event_counts": migration.monthly_event_counts,
    "event_daily_counts": migration.event_daily_counts,
    "late_arriving_events": migration.late_arriving_events,
    "duplicate_event_rows": migration.duplicate_event_rows,
    "event_id_repeats": migration.event_id_repeats,
    "unroutable_events": migration.unroutable_events,
    "route_events_to_months": migration.route_events_to_months,
    "event_constraint_violations": migration.event_constraint_violations,
    "conform_event_schema": migration.conform_event_schema,
    "event_schedule_orphans": migration.event_schedule_orphans,
    "event_trip_assignment": migration.event_trip_assignment,
    "event_range_read": migration.event_range_read,
    "partition_layout_check": migration.partition_layout_check,
    "target_monthly_counts": migration.target_monthly_counts,
    "reconcile_monthly_counts": migration.reconcile_monthly_counts,
    "migration_row_diff": migration.migration_row_diff,
}

FORBIDDEN = ("CartesianProductExec", "BroadcastNestedLoopJoinExec", "BatchEvalPythonExec")


def executed_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan()


def plan_nodes(node):
    """Every physical operator, looking inside adaptive plans and their query stages."""
    yield node
    kind = node.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        yield from plan_nodes(node.executedPlan())
    elif kind.endswith("QueryStageExec"):
        yield from plan_nodes(node.plan())
    else:
        children = node.children()
        for i in range(children.size()):
            yield from plan_nodes(children.apply(i))


def plan_problems(plan) -> list[str]:
    problems = []
    for node in plan_nodes(plan):
        kind = node.getClass().getSimpleName()
        if kind in FORBIDDEN:
            problems.append(kind)
        if kind == "WindowExec" and node.partitionSpec().isEmpty():
            problems.append("window without partition key")
    return problems


def test_plan_check_sees_a_global_window_and_a_cartesian_product(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    ranked = spark.range(50).withColumn("r", F.row_number().over(Window.orderBy("id")))
    pairs = spark.range(5).crossJoin(spark.range(4).withColumnRenamed("id", "k"))
    assert plan_problems(executed_plan(ranked)) == ["window without partition key"]
    assert plan_problems(executed_plan(pairs)) in (["CartesianProductExec"], ["BroadcastNestedLoopJoinExec"])


@pytest.mark.parametrize("name", sorted(LAZY_JOBS))
def test_plan_has_no_operator_that_serialises_or_pairs_all_rows(spark, data_dir, name):
    plan = executed_plan(LAZY_JOBS[name](spark, str(data_dir / "sf0.001")))
    assert not plan_problems(plan), f"{name}: {plan_problems(plan)}\n{plan.toString()}"


def test_range_read_prunes_partitions_and_pushes_the_time_bound(spark, data_dir):
    df = migration.event_range_read(spark, str(data_dir / "sf0.001"))
    plan = executed_plan(df).toString()
    assert re.search(r"PartitionFilters: \[[^\]]*dia", plan), plan
    assert re.search(r"PushedFilters: \[[^\]]*fecha_insercion", plan), plan


def test_cohort_filter_reaches_the_scan(spark, data_dir):
    plan = executed_plan(billing.pending_credit(spark, str(data_dir / "sf0.001"))).toString()
    assert re.search(r"PushedFilters: \[[^\]]*motivo", plan), plan
