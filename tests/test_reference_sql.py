"""Each exact query against its DuckDB reference SQL on the small and the odd trace tables."""

import os

import pytest

from helpers import assert_same_rows, duck_rows
from tracelens.plans import (
    blocks, capacity, constraints, diagnosis, ingest, integrity, lifecycle, peaks, placement, programs, runs, sample, usage,
    workload,
)

CASES = {
    "cpu_distribution": (capacity.cpu_distribution_job, capacity.CPU_DISTRIBUTION_SQL),
    "cpu_distribution_preview": (capacity.cpu_distribution_preview_job, capacity.CPU_DISTRIBUTION_PREVIEW_SQL),
    "lost_capacity": (capacity.lost_capacity_job, capacity.LOST_CAPACITY_SQL),
    "machine_initial_rows": (capacity.machine_initial_rows_job, capacity.MACHINE_INITIAL_ROWS_SQL),
    "machine_count_by_cpus": (capacity.machine_count_by_cpus_job, capacity.MACHINE_COUNT_BY_CPUS_SQL),
    "capacity_by_platform": (capacity.capacity_by_platform_job, capacity.CAPACITY_BY_PLATFORM_SQL),
    "jobs_by_class": (workload.jobs_by_class_job, workload.JOBS_BY_CLASS_SQL),
    "tasks_by_class": (workload.tasks_by_class_job, workload.TASKS_BY_CLASS_SQL),
    "eviction_rate": (workload.eviction_rate_job, workload.EVICTION_RATE_SQL),
    "failure_rate": (workload.failure_rate_job, workload.FAILURE_RATE_SQL),
    "jobs_by_class_distinct": (workload.jobs_by_class_distinct_job, workload.JOBS_BY_CLASS_DISTINCT_SQL),
    "tasks_by_class_distinct": (workload.tasks_by_class_distinct_job, workload.TASKS_BY_CLASS_DISTINCT_SQL),
    "event_type_mix_by_class": (workload.event_type_mix_by_class_job, workload.EVENT_TYPE_MIX_BY_CLASS_SQL),
    "evictions_by_priority": (workload.evictions_by_priority_job, workload.EVICTIONS_BY_PRIORITY_SQL),
    "user_workload_summary": (workload.user_workload_summary_job, workload.USER_WORKLOAD_SUMMARY_SQL),
    "tasks_per_job_histogram": (workload.tasks_per_job_histogram_job, workload.TASKS_PER_JOB_HISTOGRAM_SQL),
    "top_failing_machines": (workload.top_failing_machines_job, workload.TOP_FAILING_MACHINES_SQL),
    "machine_task_spread": (workload.machine_task_spread_job, workload.MACHINE_TASK_SPREAD_SQL),
    "job_outcomes": (workload.job_outcomes_job, workload.JOB_OUTCOMES_SQL),
    "job_duration_by_class": (workload.job_duration_by_class_job, workload.JOB_DURATION_BY_CLASS_SQL),
    "job_machine_spread_exact": (placement.job_machine_spread_exact_job, placement.JOB_MACHINE_SPREAD_EXACT_SQL),
    "single_machine_jobs_exact": (placement.single_machine_jobs_exact_job, placement.SINGLE_MACHINE_JOBS_EXACT_SQL),
    "request_usage_correlation": (usage.request_usage_correlation_job, usage.REQUEST_USAGE_CORRELATION_SQL),
    "completion_time_by_priority": (usage.completion_time_by_priority_job, usage.COMPLETION_TIME_BY_PRIORITY_SQL),
    "job_usage_summary": (usage.job_usage_summary_job, usage.JOB_USAGE_SUMMARY_SQL),
    "top_cpu_jobs": (usage.top_cpu_jobs_job, usage.TOP_CPU_JOBS_SQL),
    "task_request_vs_usage": (usage.task_request_vs_usage_job, usage.TASK_REQUEST_VS_USAGE_SQL),
    "usage_by_priority": (usage.usage_by_priority_job, usage.USAGE_BY_PRIORITY_SQL),
    "cpi_by_platform": (usage.cpi_by_platform_job, usage.CPI_BY_PLATFORM_SQL),
    "user_resource_usage": (usage.user_resource_usage_job, usage.USER_RESOURCE_USAGE_SQL),
    "usage_quantiles_exact": (usage.usage_quantiles_exact_job, usage.USAGE_QUANTILES_EXACT_SQL),
    "machine_load_windows": (usage.machine_load_windows_job, usage.MACHINE_LOAD_WINDOWS_SQL),
    "machine_overload_windows": (usage.machine_overload_windows_job, usage.MACHINE_OVERLOAD_WINDOWS_SQL),
    "usage_measurement_gaps": (usage.usage_measurement_gaps_job, usage.USAGE_MEASUREMENT_GAPS_SQL),
    "resource_peaks_exact": (peaks.resource_peaks_exact_job, peaks.RESOURCE_PEAKS_EXACT_SQL),
    "peak_evictions_exact": (peaks.peak_evictions_exact_job, peaks.PEAK_EVICTIONS_EXACT_SQL),
    "peak_eviction_matches": (peaks.peak_eviction_matches_job, peaks.PEAK_EVICTION_MATCHES_SQL),
    "machine_peak_evictions": (peaks.machine_peak_evictions_job, peaks.MACHINE_PEAK_EVICTIONS_SQL),
    "machine_current_state": (lifecycle.machine_current_state_job, lifecycle.MACHINE_CURRENT_STATE_SQL),
    "machine_downtime": (lifecycle.machine_downtime_job, lifecycle.MACHINE_DOWNTIME_SQL),
    "cluster_capacity_timeline": (lifecycle.cluster_capacity_timeline_job, lifecycle.CLUSTER_CAPACITY_TIMELINE_SQL),
    "task_final_state": (lifecycle.task_final_state_job, lifecycle.TASK_FINAL_STATE_SQL),
    "task_attempts": (lifecycle.task_attempts_job, lifecycle.TASK_ATTEMPTS_SQL),
    "run_time_by_priority": (lifecycle.run_time_by_priority_job, lifecycle.RUN_TIME_BY_PRIORITY_SQL),
    "pending_time_by_class": (lifecycle.pending_time_by_class_job, lifecycle.PENDING_TIME_BY_CLASS_SQL),
    "machine_attribute_state": (constraints.machine_attribute_state_job, constraints.MACHINE_ATTRIBUTE_STATE_SQL),
    "attribute_coverage": (constraints.attribute_coverage_job, constraints.ATTRIBUTE_COVERAGE_SQL),
    "constraint_eligible_machines": (constraints.constraint_eligible_machines_job,
                                     constraints.CONSTRAINT_ELIGIBLE_MACHINES_SQL),
    "placement_constraint_violations": (constraints.placement_constraint_violations_job,
                                        constraints.PLACEMENT_CONSTRAINT_VIOLATIONS_SQL),
    "ingest_task_events": (ingest.ingest_task_events_job, ingest.INGEST_SQL["task_events"]),
    "ingest_job_events": (ingest.ingest_job_events_job, ingest.INGEST_SQL["job_events"]),
    "ingest_task_usage": (ingest.ingest_task_usage_job, ingest.INGEST_SQL["task_usage"]),
    "ingest_machine_events": (ingest.ingest_machine_events_job, ingest.INGEST_SQL["machine_events"]),
    "ingest_machine_attributes": (ingest.ingest_machine_attributes_job, ingest.INGEST_SQL["machine_attributes"]),
    "ingest_task_constraints": (ingest.ingest_task_constraints_job, ingest.INGEST_SQL["task_constraints"]),
    "ingest_selected_shards": (ingest.ingest_selected_shards_job, ingest.INGEST_SELECTED_SHARDS_SQL),
    "quarantine_lines": (ingest.quarantine_lines_job, ingest.QUARANTINE_LINES_SQL),
    "ingest_audit": (ingest.ingest_audit_job, ingest.INGEST_AUDIT_SQL),
    "trace_ingest": (ingest.trace_ingest_job, ingest.TRACE_INGEST_SQL),
    "task_resubmission_delay": (lifecycle.task_resubmission_delay_job, lifecycle.TASK_RESUBMISSION_DELAY_SQL),
    "machine_utilization_by_hour": (usage.machine_utilization_by_hour_job, usage.MACHINE_UTILIZATION_BY_HOUR_SQL),
    "task_run_ledger": (runs.task_run_ledger_job, runs.TASK_RUN_LEDGER_SQL),
    "wasted_cpu_by_outcome": (runs.wasted_cpu_by_outcome_job, runs.WASTED_CPU_BY_OUTCOME_SQL),
    "machine_peak_allocation": (runs.machine_peak_allocation_job, runs.MACHINE_PEAK_ALLOCATION_SQL),
    "cluster_demand_timeline": (runs.cluster_demand_timeline_job, runs.CLUSTER_DEMAND_TIMELINE_SQL),
    "trace_integrity_audit": (integrity.trace_integrity_audit_job, integrity.TRACE_INTEGRITY_AUDIT_SQL),
    "machine_attribute_history": (constraints.machine_attribute_history_job, constraints.MACHINE_ATTRIBUTE_HISTORY_SQL),
    "constraint_coverage_by_attribute": (constraints.constraint_coverage_by_attribute_job, constraints.CONSTRAINT_COVERAGE_BY_ATTRIBUTE_SQL),
    "job_task_completion_share": (programs.job_task_completion_share_job, programs.JOB_TASK_COMPLETION_SHARE_SQL),
    "recurring_job_profile": (programs.recurring_job_profile_job, programs.RECURRING_JOB_PROFILE_SQL),
    "straggler_tasks": (diagnosis.straggler_tasks_job, diagnosis.STRAGGLER_TASKS_SQL),
    "machine_removal_impact": (diagnosis.machine_removal_impact_job, diagnosis.MACHINE_REMOVAL_IMPACT_SQL),
    "cpi_by_machine_load": (diagnosis.cpi_by_machine_load_job, diagnosis.CPI_BY_MACHINE_LOAD_SQL),
    "trace_job_sample": (sample.trace_job_sample_job, sample.TRACE_JOB_SAMPLE_SQL),
    "lost_capacity_breakdown": (capacity.lost_capacity_breakdown_job, capacity.LOST_CAPACITY_BREAKDOWN_SQL),
    "class_rate_report": (workload.class_rate_report_job, workload.CLASS_RATE_REPORT_SQL),
    "peak_eviction_breakdown": (peaks.peak_eviction_breakdown_job, peaks.PEAK_EVICTION_BREAKDOWN_SQL),
    "join_point_in_interval": (blocks.join_point_in_interval_job, peaks.PEAK_EVICTION_PAIRS_SQL),
    "format_percent": (blocks.format_percent_job, workload.EVICTION_RATE_LABELS_SQL),
    "write_result": (blocks.write_result_job, workload.EVICTION_RATE_SQL),
    "project": (blocks.project_job, blocks.PROJECT_SQL),
    "derive_column": (blocks.derive_column_job, blocks.DERIVE_COLUMN_SQL),
    "rename_alias": (blocks.rename_alias_job, blocks.RENAME_ALIAS_SQL),
    "filter_event_type": (blocks.filter_event_type_job, blocks.FILTER_EVENT_TYPE_SQL),
    "filter_columns_equal": (blocks.filter_columns_equal_job, blocks.FILTER_COLUMNS_EQUAL_SQL),
    "filter_any_threshold": (blocks.filter_any_threshold_job, blocks.FILTER_ANY_THRESHOLD_SQL),
    "filter_groups": (blocks.filter_groups_job, blocks.FILTER_GROUPS_SQL),
    "fill_zero": (blocks.fill_zero_job, blocks.FILL_ZERO_SQL),
    "join_left_counts": (blocks.join_left_counts_job, blocks.JOIN_LEFT_COUNTS_SQL),
    "count_by": (blocks.count_by_job, blocks.COUNT_BY_SQL),
    "count_rows": (blocks.count_rows_job, blocks.COUNT_ROWS_SQL),
    "sum_total": (blocks.sum_total_job, blocks.SUM_TOTAL_SQL),
    "count_distinct_by": (blocks.count_distinct_by_job, blocks.COUNT_DISTINCT_BY_SQL),
    "count_non_null_by": (blocks.count_non_null_by_job, blocks.COUNT_NON_NULL_BY_SQL),
    "mean_by": (blocks.mean_by_job, blocks.MEAN_BY_SQL),
    "pearson_corr": (blocks.pearson_corr_job, blocks.PEARSON_CORR_SQL),
    "distinct_rows": (blocks.distinct_rows_job, blocks.DISTINCT_ROWS_SQL),
    "earliest_per_key": (blocks.earliest_per_key_job, blocks.EARLIEST_PER_KEY_SQL),
    "sort_by": (blocks.sort_by_job, blocks.SORT_BY_SQL),
    "preview_rows": (blocks.preview_rows_job, blocks.PREVIEW_ROWS_SQL),
    "percentage": (blocks.percentage_job, blocks.PERCENTAGE_SQL),
    "duration": (blocks.duration_job, blocks.DURATION_SQL),
}


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    df = job(spark, folder)
    cols, expected = duck_rows(folder, sql)
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected)
