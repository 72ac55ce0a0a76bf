"""Every report job of the library by name: ``(spark, folder) -> DataFrame``.

The folder holds the Parquet tables (``<folder>/<table>.parquet``). Jobs use the
default parameters of their module (reference date, late-file threshold, ...);
call the module functions directly for other values.
"""

from __future__ import annotations

from tally.plans import (
    articles,
    cities,
    coverage,
    crawl,
    extract_folder,
    files,
    ingest,
    membership,
    population,
    publication,
    quality,
    revisions,
    station_identity,
    station_register,
    stations,
)

JOBS = {
    "coverage_by_flags": coverage.coverage_by_flags_job,
    "coverage_flags_active": coverage.coverage_flags_active_job,
    "coverage_flags_by_state": coverage.coverage_flags_by_state_job,
    "coverage_by_month": coverage.coverage_by_month_job,
    "coverage_by_carrier": coverage.coverage_by_carrier_job,
    "coverage_by_city": coverage.coverage_by_city_job,
    "coverage_by_modality": coverage.coverage_by_modality_job,
    "coverage_by_state_active_persons": coverage.coverage_by_state_active_persons_job,
    "coverage_by_band": coverage.coverage_by_band_job,
    "coverage_cumulative": coverage.coverage_cumulative_job,
    "coverage_cumulative_skip_bad_dates": coverage.coverage_cumulative_skip_bad_dates_job,
    "merge_partial_counts": coverage.merge_partial_counts_job,
    "coverage_band_by_month": coverage.coverage_band_by_month_job,
    "coverage_from_extract_folder": extract_folder.coverage_from_extract_folder_job,
    "beneficiary_ingest": ingest.beneficiary_ingest_job,
    "beneficiary_quarantine": ingest.beneficiary_quarantine_job,
    "beneficiary_upsert": ingest.beneficiary_upsert_job,
    "file_inventory": files.file_inventory_job,
    "late_files": files.late_files_job,
    "suspicious_extracts": files.suspicious_extracts_job,
    "duplicate_lines": files.duplicate_lines_job,
    "null_counts_by_column": quality.null_counts_by_column_job,
    "column_profile": quality.column_profile_job,
    "sex_value_audit": quality.sex_value_audit_job,
    "state_value_audit": quality.state_value_audit_job,
    "birth_date_audit": quality.birth_date_audit_job,
    "age_formula_disagreements": quality.age_formula_disagreements_job,
    "carrier_orphans": quality.carrier_orphans_job,
    "city_state_mismatch": quality.city_state_mismatch_job,
    "person_attribute_conflicts": quality.person_attribute_conflicts_job,
    "quality_summary": quality.quality_summary_job,
    "distinct_beneficiaries_by_state": population.distinct_beneficiaries_by_state_job,
    "approx_distinct_beneficiaries": population.approx_distinct_beneficiaries_job,
    "age_quantiles_by_region": population.age_quantiles_by_region_job,
    "carrier_share_by_state": population.carrier_share_by_state_job,
    "monthly_region_trend": population.monthly_region_trend_job,
    "beneficiary_churn": population.beneficiary_churn_job,
    "age_pyramid": population.age_pyramid_job,
    "active_persons_by_carrier_month": population.active_persons_by_carrier_month_job,
    "membership_spells": membership.membership_spells_job,
    "carrier_switches": membership.carrier_switches_job,
    "concurrent_coverage": membership.concurrent_coverage_job,
    "publishable_coverage": publication.publishable_coverage_job,
    "coverage_revisions": revisions.coverage_revisions_job,
    "incremental_coverage": revisions.incremental_coverage_job,
    "joining_cohort_retention": membership.joining_cohort_retention_job,
    "person_master": membership.person_master_job,
    "crawl_root_resolution": crawl.crawl_root_resolution_job,
    "latest_station_pages": crawl.latest_station_pages_job,
    "page_counts": crawl.page_counts_job,
    "facet_catalog": crawl.facet_catalog_job,
    "city_catalog": crawl.city_catalog_job,
    "crawl_request_frontier": crawl.crawl_request_frontier_job,
    "missing_page_requests": crawl.missing_page_requests_job,
    "listing_page_requests": crawl.listing_page_requests_job,
    "page_parse_failures": crawl.page_parse_failures_job,
    "failed_fetches": crawl.failed_fetches_job,
    "crawl_run_summary": crawl.crawl_run_summary_job,
    "stations_by_state": stations.stations_by_state_job,
    "stations_top_cities": stations.stations_top_cities_job,
    "stations_by_brand": stations.stations_by_brand_job,
    "station_reports": stations.station_reports_job,
    "city_station_counts": stations.city_station_counts_job,
    "stations_by_region": stations.stations_by_region_job,
    "top_cities_per_state": stations.top_cities_per_state_job,
    "brand_share": stations.brand_share_job,
    "state_city_consistency": stations.state_city_consistency_job,
    "brand_state_consistency": stations.brand_state_consistency_job,
    "catalog_changes_between_runs": stations.catalog_changes_between_runs_job,
    "state_count_changes": stations.state_count_changes_job,
    "stations_per_thousand_beneficiaries": stations.stations_per_thousand_beneficiaries_job,
    "station_identity": station_identity.station_identity_job,
    "station_register": station_register.station_register_job,
    "pages_with_comments": articles.pages_with_comments_job,
    "city_label_match": cities.city_label_match_job,
    "duplicate_city_names": cities.duplicate_city_names_job,
}
