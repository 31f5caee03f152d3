"""Compare each job that has a SQL equivalent against its reference query, run by DuckDB on the same files."""

import pytest

from cartorio.plans import (
    audits,
    audits_sql,
    code_profiles,
    code_profiles_sql,
    directories,
    directories_sql,
    economy,
    economy_sql,
    estimates,
    estimates_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    ownership,
    ownership_sql,
    panel,
    panel_sql,
    record_checks,
    record_checks_sql,
    recovery,
    recovery_sql,
    repair,
    repair_sql,
    runs,
    runs_sql,
    validation,
    validation_sql,
)
from cartorio.streaming import (
    alerts,
    alerts_sql,
    deliveries,
    deliveries_sql,
    fan_out,
    fan_out_sql,
)
from tests.support.compare import assert_matches_sql

JOBS_AND_SQL = {
    ingest.ingest_empresa: ingest_sql.CLEANED_COMPANIES,
    ingest.ingest_estabelecimento: ingest_sql.CLEANED_ESTABLISHMENTS,
    ingest.ingest_simples: ingest_sql.CLEANED_TAX_REGIMES,
    ingest.ingest_socio: ingest_sql.CLEANED_PARTNERS,
    ingest.publish_catalog: ingest_sql.CATALOG_COUNTS,
    ingest.export_state_subsets: ingest_sql.STATE_SUBSET_COUNTS,
    ingest.export_private_companies: ingest_sql.PRIVATE_COMPANIES,
    ingest.export_json_records: ingest_sql.CLEANED_PARTNERS,
    ingest.apply_named_transforms: ingest_sql.TRANSFORMED_COMPANIES,
    ingest.normalize_dates: ingest_sql.NORMALIZED_DATES,
    recovery.pending_files: recovery_sql.PENDING_FILES,
    recovery.plan_restart_stages: recovery_sql.RESTART_STAGES,
    recovery.audit_outputs: recovery_sql.OUTPUT_AUDIT,
    panel.build_panel: panel_sql.PANEL,
    panel.panel_extracts: panel_sql.PANEL_EXTRACTS,
    panel.panel_without_code_tables: panel_sql.PANEL_WITH_BUILT_IN_LABELS,
    panel.export_panel_csv: panel_sql.PANEL,
    panel.append_panel_history: panel_sql.PANEL_GROWTH,
    panel.panel_report: panel_sql.PANEL_DISTRIBUTION,
    panel.top_states: panel_sql.TOP_STATES,
    panel.panel_status_summary: panel_sql.STATUS_SUMMARY,
    panel.validate_panel: panel_sql.PANEL_VIOLATIONS,
    panel.first_error_panel: panel_sql.FIRST_PANEL_ERRORS,
    panel.panel_with_activities: panel_sql.PANEL_WITH_ACTIVITIES,
    validation.validate_empresa: validation_sql.COMPANY_ERRORS,
    validation.validate_estabelecimento: validation_sql.ESTABLISHMENT_ERRORS,
    validation.validate_simples: validation_sql.TAX_REGIME_ERRORS,
    validation.validate_socio: validation_sql.PARTNER_ERRORS,
    validation.validation_summary: validation_sql.SUCCESS_RATES,
    validation.top_validation_errors: validation_sql.TOP_ERRORS,
    validation.validation_samples: validation_sql.SAMPLE_ROWS,
    validation.validate_first_rows: validation_sql.HEAD_SUCCESS_RATES,
    validation.validate_date_rules: validation_sql.DATE_RULE_VIOLATIONS,
    repair.repair_empresa: repair_sql.REPAIRED_COMPANIES,
    repair.repair_estabelecimento: repair_sql.REPAIRED_ESTABLISHMENTS,
    repair.repair_simples: repair_sql.REPAIRED_TAX_REGIMES,
    repair.repair_socio: repair_sql.REPAIRED_PARTNERS,
    repair.repair_report: repair_sql.REPAIR_COUNTS,
    record_checks.first_error_companies: record_checks_sql.FIRST_COMPANY_ERRORS,
    record_checks.first_error_estabelecimento: record_checks_sql.FIRST_ESTABLISHMENT_ERRORS,
    record_checks.first_error_socio: record_checks_sql.FIRST_PARTNER_ERRORS,
    record_checks.check_partner_documents: record_checks_sql.PARTNER_DOCUMENTS,
    record_checks.validate_municipalities: record_checks_sql.MUNICIPALITY_VIOLATIONS,
    record_checks.validate_code_tables: record_checks_sql.CODE_TABLE_VIOLATIONS,
    audits.audit_references: audits_sql.DANGLING_KEYS,
    audits.audit_duplicate_keys: audits_sql.DUPLICATE_KEYS,
    audits.column_profile: audits_sql.COLUMN_PROFILE,
    audits.compact_columns: audits_sql.STORAGE_DECISIONS,
    code_profiles.code_family_counts: code_profiles_sql.CODE_FAMILIES,
    code_profiles.municipality_profile: code_profiles_sql.MUNICIPALITY_PROFILE,
    code_profiles.closure_reasons: code_profiles_sql.CLOSURE_REASONS,
    code_profiles.legal_nature_profile: code_profiles_sql.LEGAL_FORM_PROFILE,
    code_profiles.partner_role_profile: code_profiles_sql.ROLE_PROFILE,
    code_profiles.activity_categories_by_state: code_profiles_sql.CATEGORIES_BY_STATE,
    code_profiles.activity_profile: code_profiles_sql.ACTIVITY_PROFILE,
    code_profiles.code_list_usage: code_profiles_sql.CODE_LIST_USAGE,
    directories.simples_status: directories_sql.TAX_REGIME_STATUSES,
    directories.establishment_directory: directories_sql.ESTABLISHMENT_DIRECTORY,
    directories.partner_directory: directories_sql.PARTNER_DIRECTORY,
    directories.secondary_activities: directories_sql.SECONDARY_ACTIVITIES,
    directories.company_overview: directories_sql.COMPANY_OVERVIEW,
    runs.download_summary: runs_sql.DOWNLOAD_SUMMARY,
    runs.processing_summary: runs_sql.PROCESSING_SUMMARY,
    runs.run_summary: runs_sql.RUN_SUMMARY,
    runs.failure_summary: runs_sql.FAILURE_SUMMARY,
    runs.trailing_failure_counts: runs_sql.TRAILING_COUNTS,
    runs.first_stop_per_run: runs_sql.FIRST_STOPS,
    deliveries.stream_file_status: deliveries_sql.FILE_STATUSES,
    fan_out.stream_fan_out: fan_out_sql.SINK_COUNTS,
    alerts.stream_threshold_alerts: alerts_sql.THRESHOLD_ALERTS,
    alerts.stream_immediate_alerts: alerts_sql.IMMEDIATE_ALERTS,
    alerts.stream_cascade_alerts: alerts_sql.CASCADE_ALERTS,
    history.upsert_establishments: history_sql.CURRENT_ESTABLISHMENTS,
    history.snapshot_changes: history_sql.SNAPSHOT_CHANGES,
    history.company_history: history_sql.COMPANY_VERSIONS,
    history.regime_transitions: history_sql.REGIME_TRANSITIONS,
    economy.openings_and_closures: economy_sql.OPENINGS_AND_CLOSURES,
    economy.cohort_survival: economy_sql.COHORT_SURVIVAL,
    economy.sector_rollup: economy_sql.SECTOR_ROLLUP,
    economy.top_activities_per_municipality: economy_sql.TOP_LOCAL_ACTIVITIES,
    ownership.corporate_groups: ownership_sql.CORPORATE_GROUPS,
    ownership.ultimate_owners: ownership_sql.ULTIMATE_OWNERS,
    ownership.related_companies: ownership_sql.RELATED_COMPANIES,
    estimates.frequent_partners: estimates_sql.FREQUENT_PARTNERS,
}


@pytest.mark.parametrize("job", JOBS_AND_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, any_data_dir, job):
    assert_matches_sql(job(spark, any_data_dir), JOBS_AND_SQL[job], any_data_dir)
