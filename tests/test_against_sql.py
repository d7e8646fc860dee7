"""Each query against SQL that states its result, run in DuckDB over the same tables.

The SQL is written independently of the Spark plans (the sequential
adjustment, for instance, is a recursive CTE applying one step per level), so
agreement on the generated tables - including the copy with NULLs, repeated
rows and repeated keys - checks the set-based jobs against a direct
statement of the rules.
"""

from __future__ import annotations

import pytest
from compare import diff, duck, rows_of_duck, rows_of_spark

from tally.plans import billing, migration
from tally.plans.billing_sql import PLAN_SQL
from tally.plans.migration_sql import (
    DAILY_LOAD_LOG_COUNTS_SQL,
    EVENT_COLUMN_STATISTICS_EXACT_SQL,
    SINGLE_MONTH_BACKFILL_COUNTS_SQL,
)
from tally.plans.oracle_sql import ORACLE_SQL
from tally.sources.tables import BillingTables

STATEMENTS = {**ORACLE_SQL, **PLAN_SQL}

QUERIES = {
    "pending_credit": billing.pending_credit,
    "invoice_rounding_gap": billing.invoice_rounding_gap,
    "adjustment_plan": billing.adjustment_plan,
    "plan_without_action": billing.plan_without_action,
    "truncated_credits": billing.truncated_credits,
    "truncated_credit_readback": billing.truncated_credit_readback,
    "credit_balance_after_truncation": billing.credit_balance_after_truncation,
    "active_invoice_state": billing.active_invoice_state,
    "fold_adjustments": billing.fold_adjustments,
    "adjustment_reference_order": billing.adjustment_reference_order,
    "adjusted_invoice_lines": billing.adjusted_invoice_lines,
    "adjusted_invoice_headers": billing.adjusted_invoice_headers,
    "invoice_control_totals": billing.invoice_control_totals,
    "adjustment_audit": billing.adjustment_audit,
    "billing_rounding_adjustment": billing.billing_rounding_adjustment,
    "billing_rounding_adjustment_skip": billing.billing_rounding_adjustment_skip,
    "billing_run_summary": billing.billing_run_summary,
    "adjustment_anomaly_flags": billing.adjustment_anomaly_flags,
    "adjusted_invoice_balance": billing.adjusted_invoice_balance,
    "billing_ready_cohort": billing.billing_ready_cohort,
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
    "event_backfill": migration.event_backfill,
    "event_backfill_by_event_time": migration.event_backfill_by_event_time,
    "event_month_archive": migration.event_month_archive,
    "event_range_read": migration.event_range_read,
    "partition_layout_check": migration.partition_layout_check,
    "target_monthly_counts": migration.target_monthly_counts,
    "reconcile_monthly_counts": migration.reconcile_monthly_counts,
    "migration_row_diff": migration.migration_row_diff,
    "cut_over_tables": migration.cut_over_tables,
    "vehicle_event_migration": migration.vehicle_event_migration,
    "event_migration_with_quarantine": migration.event_migration_with_quarantine,
    "map_region_target": migration.map_region_target,
}

SCALES = ("odd", "sf0.001")


@pytest.fixture(scope="module")
def connections(spark, data_dir, tmp_path_factory):
    """The tables of each scale, and the plan that later steps start from as a view.

    The plan's own rules are tested on hand-worked rows in ``test_billing_rules``.
    """
    found = {}
    for scale in SCALES:
        root = str(data_dir / scale)
        found[scale] = duck(root)
        stored = str(tmp_path_factory.mktemp(scale) / "plan")
        billing.build_plan(BillingTables.load(spark, root)).detail.write.parquet(stored)
        found[scale].execute(f"CREATE VIEW plan AS SELECT * FROM read_parquet('{stored}/*.parquet')")
    return found


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(n for n in QUERIES if n in STATEMENTS))
def test_query_matches_sql(spark, data_dir, connections, scale, name):
    df = QUERIES[name](spark, str(data_dir / scale))
    names, expected = rows_of_duck(connections[scale], STATEMENTS[name])
    assert df.columns == names
    problem = diff(rows_of_spark(df), expected)
    assert not problem, problem


LOAD_LOG_COUNTS = {
    "daily_load_log": (migration.daily_load_log, DAILY_LOAD_LOG_COUNTS_SQL),
    "single_month_backfill": (migration.single_month_backfill, SINGLE_MONTH_BACKFILL_COUNTS_SQL),
}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(LOAD_LOG_COUNTS))
def test_load_log_counts_match_sql(spark, data_dir, connections, scale, name):
    job, sql = LOAD_LOG_COUNTS[name]
    df = job(spark, str(data_dir / scale))
    assert df.columns == ["dia", "filas", "inicio", "fin"]
    assert df.where("inicio > fin OR inicio IS NULL OR fin IS NULL").isEmpty()
    _, expected = rows_of_duck(connections[scale], sql)
    problem = diff(rows_of_spark(df.select("dia", "filas")), expected)
    assert not problem, problem


@pytest.mark.parametrize("scale", SCALES)
def test_column_statistics_match_sql(spark, data_dir, connections, scale):
    df = migration.event_column_statistics(spark, str(data_dir / scale))
    assert df.columns == ["columna", "filas", "nulos", "distintos", "minimo", "maximo"]
    got = {r["columna"]: r for r in df.collect()}
    cur = connections[scale].execute(EVENT_COLUMN_STATISTICS_EXACT_SQL)
    want = {r[0]: r for r in cur.fetchall()}
    assert set(got) == set(want)
    for name, (_, rows, nulls, distinct, lo, hi) in want.items():
        row = got[name]
        assert (row["filas"], row["nulos"], row["minimo"], row["maximo"]) == (rows, nulls, lo, hi), name
        assert abs(row["distintos"] - distinct) <= 0.05 * distinct, (name, row["distintos"], distinct)


@pytest.mark.parametrize("scale", SCALES)
def test_delay_percentiles_keep_their_error_bound(spark, data_dir, connections, scale):
    df = migration.arrival_delay_percentiles(spark, str(data_dir / scale))
    assert df.columns == ["periodo", "filas", "p50", "p90", "p99"]
    cur = connections[scale].execute(
        "SELECT unnest([strftime(fecha_insercion, '%Y-%m'), strftime(fecha_insercion, '%Y')]) AS p,"
        " date_diff('microsecond', fecha, fecha_insercion) / 1e6 AS s FROM eventos WHERE fecha IS NOT NULL AND fecha_insercion IS NOT NULL"
    )
    delays: dict[str, list[float]] = {}
    for period, seconds in cur.fetchall():
        delays.setdefault(period, []).append(seconds)
    got = {r["periodo"]: r for r in df.collect()}
    assert {p: r["filas"] for p, r in got.items()} == {p: len(d) for p, d in delays.items()}
    for period, found in delays.items():
        for name, percent in (("p50", 50), ("p90", 90), ("p99", 99)):
            value = got[period][name]
            assert value in found
            assert 100 * sum(d <= value for d in found) >= (percent - 0.5) * len(found)
            assert 100 * sum(d >= value for d in found) >= (99.5 - percent) * len(found)
