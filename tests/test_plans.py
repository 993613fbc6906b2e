"""Plan shape: no Python UDFs anywhere, no shuffle in the row-wise detectors."""

from __future__ import annotations

import pytest

from spillway.reports import audit, code, lineage

ROW_WISE = {
    "audit_egress": audit.audit_egress,
    "stamped_audit": audit.stamped_audit,
    "audit_request_summary": audit.audit_request_summary,
    "normalized_types": audit.normalized_types,
    "lineage_egress": lineage.lineage_egress,
    "lineage_egress_strict_direction": lineage.lineage_egress_strict_direction,
    "source_inventory": code.source_inventory,
    "url_rule_pages": code.url_rule_pages,
}

AGGREGATES = {
    "api_usage_daily": audit.api_usage_daily,
    "spike_context_events": audit.spike_context_events,
    "service_action_cube": audit.service_action_cube,
    "approx_distinct_callers": audit.approx_distinct_callers,
    "api_usage_count_quantiles": audit.api_usage_count_quantiles,
    "top_exporters": audit.top_exporters,
    "credential_then_external_read": lineage.credential_then_external_read,
    "external_destination_inventory": lineage.external_destination_inventory,
    "network_destination_summary": lineage.network_destination_summary,
    "principal_anomaly_model": lineage.principal_anomaly_model,
    "code_findings": code.code_findings,
    "code_url_hosts": code.code_url_hosts,
}

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(ROW_WISE))
def test_row_wise_detectors_do_not_shuffle(spark, mid_dir, name):
    plan = plan_of(ROW_WISE[name](spark, mid_dir))
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name", sorted(AGGREGATES))
def test_aggregates_stay_in_the_jvm(spark, mid_dir, name):
    plan = plan_of(AGGREGATES[name](spark, mid_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_usage_aggregates_before_shuffling(spark, mid_dir):
    plan = plan_of(audit.api_usage_daily(spark, mid_dir))
    assert "partial_count" in plan
    assert plan.count("FileScan") == 1


def test_time_bounds_reach_the_scan(spark, mid_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = plan_of(audit.audit_egress(spark, mid_dir))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "event_date" in scan and "event_time" in scan and "In(action_name" in scan
    assert "request_params" in scan and "response" not in scan.split("ReadSchema")[-1]


@pytest.mark.parametrize("report", [audit.first_time_egress_actors, audit.dormant_principal_egress, audit.egress_sessions])
def test_first_call_and_session_aggregates_hash(spark, mid_dir, report):
    plan = plan_of(report(spark, mid_dir))
    assert "HashAggregate" in plan
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan


def test_sessions_share_the_window_shuffle(spark, mid_dir):
    plan = plan_of(audit.egress_sessions(spark, mid_dir))
    assert plan.count("Exchange hashpartitioning") == 2


def test_report_command_writes_a_report(spark, tmp_path, small_dir):
    from spillway.reports.__main__ import available, main

    names = available()
    assert {"audit_egress", "egress_sessions", "code_findings", "monitor_run_all"} <= set(names)
    assert "setup" not in names and "inputs" not in names and "environment_probe" not in names
    out = str(tmp_path / "sessions")
    assert main(["egress_sessions", "--tables", small_dir, "--out", out], spark=spark) == 0
    written = spark.read.parquet(out)
    assert written.count() == audit.egress_sessions(spark, small_dir).count()
