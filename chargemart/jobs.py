"""Registry of batch jobs by name. Each takes a SparkSession and a data directory and returns a DataFrame."""

from chargemart.models import (
    plausibility,
    prediction,
    profiles,
    regression,
    segmentation,
    tariff,
)
from chargemart.plans import (
    catalog,
    core,
    dimensions,
    end_to_end,
    facts,
    history,
    increment,
    layout,
    maintenance,
    recovery,
    staging,
    validation,
    warehouse,
)
from chargemart.quality import constraints, deliveries, reconciliation, staged
from chargemart.reports import (
    accrual,
    dashboard,
    distribution,
    estimates,
    export,
    portfolio,
    premium,
    segments,
)

_ALL_JOBS = (
    staging.preview_staging,
    validation.validate_staged_rows,
    validation.write_reject_log,
    validation.latest_rejects,
    core.load_core_tables,
    maintenance.append_new_people,
    maintenance.issue_missing_policies,
    maintenance.backfill_policy_charges,
    maintenance.cascade_delete_people,
    maintenance.publish_checked_core,
    dimensions.extend_calendar,
    dimensions.extend_category_dimensions,
    dimensions.merge_person_dimension,
    facts.reload_charge_facts,
    warehouse.load_warehouse,
    warehouse.rebuild_warehouse,
    end_to_end.reload_next_delivery,
    increment.load_staged_increment,
    history.keep_person_history,
    recovery.resume_stopped_load,
    layout.cluster_fact_table,
    layout.cluster_people_for_lookup,
    layout.cluster_policies_for_lookup,
    catalog.register_catalog_views,
    catalog.serve_warehouse_across_loads,
    constraints.check_value_constraints,
    constraints.check_required_and_widths,
    constraints.check_unique_keys,
    constraints.check_warehouse_constraints,
    constraints.check_foreign_keys,
    deliveries.delivery_quality_report,
    deliveries.find_resent_files,
    reconciliation.report_load_counts,
    reconciliation.map_staged_rows_to_people,
    reconciliation.trace_person_lineage,
    reconciliation.explain_dropped_policies,
    reconciliation.reconcile_facts_with_core,
    staged.count_rule_failures,
    staged.profile_staged_columns,
    staged.frequent_invalid_values,
    staged.find_identical_records,
    dashboard.headline_kpis,
    dashboard.charge_by_region,
    dashboard.charge_by_demographic,
    dashboard.smoker_comparison,
    dashboard.executive_overview_report,
    dashboard.smoker_impact_report,
    dashboard.slicer_cube,
    dashboard.sliced_kpis,
    dashboard.rank_cost_drivers,
    dashboard.monthly_charge_trend,
    accrual.accrue_earned_charges,
    distribution.segment_charge_percentiles,
    distribution.charge_histogram,
    distribution.charge_outliers,
    distribution.cost_concentration,
    estimates.approx_charge_quantiles,
    estimates.approx_distinct_policyholders,
    estimates.approx_heavy_policyholders,
    export.export_star_view,
    portfolio.policy_status_mix,
    portfolio.policyholder_portfolios,
    portfolio.policy_charge_changes,
    portfolio.preview_segment_restatement,
    premium.adjusted_smoker_premium,
    premium.smoker_premium_intervals,
    premium.bmi_smoker_costs,
    segments.top_segments,
    segments.ranked_segments,
    segments.costliest_policies_per_segment,
    segments.sample_facts_for_audit,
    plausibility.score_implausible_records,
    prediction.predict_annual_charge,
    prediction.predict_smoker_status,
    profiles.cluster_risk_profiles,
    regression.fit_charge_regression,
    regression.charge_correlations,
    segmentation.discover_cost_segments,
    tariff.balance_rating_factors,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
