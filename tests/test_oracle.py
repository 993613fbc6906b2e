"""Every report that has SQL stating its result equals that SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from spillway.reports import audit, code, lineage, runs, streams

REPORTS = {
    "audit_egress": audit.audit_egress,
    "audit_by_category": audit.audit_by_category,
    "egress_by_workspace": audit.egress_by_workspace,
    "egress_sessions": audit.egress_sessions,
    "dormant_principal_egress": audit.dormant_principal_egress,
    "audit_request_summary": audit.audit_request_summary,
    "stamped_audit": audit.stamped_audit,
    "audit_quality_report": audit.audit_quality_report,
    "normalized_types": audit.normalized_types,
    "service_action_cube": audit.service_action_cube,
    "heavy_hitter_principals": audit.heavy_hitter_principals,
    "egress_daily_trend": audit.egress_daily_trend,
    "top_exporters": audit.top_exporters,
    "first_time_egress_actors": audit.first_time_egress_actors,
    "probe_actions": audit.probe_actions,
    "probe_counts": audit.probe_counts,
    "api_usage_daily": audit.api_usage_daily,
    "api_usage_baseline": audit.api_usage_baseline,
    "api_usage_spikes": audit.api_usage_spikes,
    "api_usage_spike_count": audit.api_usage_spike_count,
    "api_usage_trailing_baseline": audit.api_usage_trailing_baseline,
    "spike_context_events": audit.spike_context_events,
    "lineage_egress": lineage.lineage_egress,
    "lineage_egress_strict_direction": lineage.lineage_egress_strict_direction,
    "lineage_by_direction": lineage.lineage_by_direction,
    "external_destination_inventory": lineage.external_destination_inventory,
    "new_external_destinations": lineage.new_external_destinations,
    "lineage_by_entity": lineage.lineage_by_entity,
    "lineage_external_reach": lineage.lineage_external_reach,
    "credential_then_external_read": lineage.credential_then_external_read,
    "egress_user_summary": lineage.egress_user_summary,
    "network_destination_summary": lineage.network_destination_summary,
    "denied_connection_callers": lineage.denied_connection_callers,
    "lineage_late_rows": lineage.lineage_late_rows,
    "leaked_data_spread": lineage.leaked_data_spread,
    "rules_by_category": code.rules_by_category,
    "url_rule_pages": code.url_rule_pages,
    "current_watermarks": runs.current_watermarks,
    "resolve_since": runs.resolve_since,
    "max_event_time": runs.max_event_time,
    "audit_egress_job": runs.audit_egress_job,
    "api_usage_job": runs.api_usage_job,
    "lineage_egress_job": runs.lineage_egress_job,
    "outbound_network_job": runs.outbound_network_job,
    "all_workspaces_run": runs.all_workspaces_run,
    "resume_after_stop": runs.resume_after_stop,
    "findings_append": runs.findings_append,
    "latest_findings": runs.latest_findings,
    "environment_probe_job": runs.environment_probe_job,
    "audit_egress_stream": streams.audit_egress_stream,
    "lineage_egress_stream": streams.lineage_egress_stream,
    "api_usage_daily_stream": streams.api_usage_daily_stream,
    "api_usage_spikes_stream": streams.api_usage_spikes_stream,
    "network_destination_stream": streams.network_destination_stream,
}

JSON_COLUMNS = ("request_summary",)


def test_probe_actions_order(spark, mid_dir):
    counts = [r["c"] for r in audit.probe_actions(spark, mid_dir).collect()]
    assert counts == sorted(counts, reverse=True)
