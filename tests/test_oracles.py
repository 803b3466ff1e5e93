"""Jobs with an exact expected result, compared with DuckDB SQL over the same tables at sf0.01."""

from __future__ import annotations

import pytest

from examlake.plans import analytics, estimates, items, profile, records, revisions
from tests.oracle import assert_same

CASES = [
    (profile.state_profile_history_job, profile.STATE_PROFILE_HISTORY_SQL),
    (records.delivery_value_drift_job, records.DELIVERY_VALUE_DRIFT_SQL),
    (items.wrong_booklet_check_job, items.WRONG_BOOKLET_CHECK_SQL),
    (profile.state_year_profile_job, profile.STATE_YEAR_PROFILE_SQL),
    (records.delivery_file_summary_job, records.DELIVERY_FILE_SUMMARY_SQL),
    (records.dedup_latest_records_job, records.DEDUP_LATEST_RECORDS_SQL),
    (records.exact_duplicate_removal_job, records.EXACT_DUPLICATE_REMOVAL_SQL),
    (records.registration_conflicts_job, records.REGISTRATION_CONFLICTS_SQL),
    (records.late_arrival_report_job, records.LATE_ARRIVAL_REPORT_SQL),
    (records.validate_records_job, records.VALIDATE_RECORDS_SQL),
    (records.essay_total_consistency_job, records.ESSAY_TOTAL_CONSISTENCY_SQL),
    (records.orphan_reference_report_job, records.ORPHAN_REFERENCE_REPORT_SQL),
    (records.municipality_name_reconciliation_job, records.MUNICIPALITY_NAME_RECONCILIATION_SQL),
    (revisions.latest_revision_per_key_job, revisions.LATEST_REVISION_PER_KEY_SQL),
    (revisions.apply_score_revisions_job, revisions.APPLY_SCORE_REVISIONS_SQL),
    (revisions.score_history_versions_job, revisions.SCORE_HISTORY_VERSIONS_SQL),
    (revisions.corrected_state_profile_job, revisions.CORRECTED_STATE_PROFILE_SQL),
    (revisions.revision_rejections_job, revisions.REVISION_REJECTIONS_SQL),
    (analytics.score_histogram_job, analytics.SCORE_HISTOGRAM_SQL),
    (analytics.candidate_percentile_rank_job, analytics.CANDIDATE_PERCENTILE_RANK_SQL),
    (analytics.score_zscore_job, analytics.SCORE_ZSCORE_SQL),
    (analytics.score_correlation_job, analytics.SCORE_CORRELATION_SQL),
    (analytics.sex_gap_by_state_job, analytics.SEX_GAP_BY_STATE_SQL),
    (analytics.income_band_rollup_job, analytics.INCOME_BAND_ROLLUP_SQL),
    (analytics.profile_cube_job, analytics.PROFILE_CUBE_SQL),
    (analytics.presence_rates_job, analytics.PRESENCE_RATES_SQL),
    (analytics.essay_status_summary_job, analytics.ESSAY_STATUS_SUMMARY_SQL),
    (analytics.essay_component_means_job, analytics.ESSAY_COMPONENT_MEANS_SQL),
    (analytics.year_over_year_trends_job, analytics.YEAR_OVER_YEAR_TRENDS_SQL),
    (analytics.score_quantiles_exact_job, analytics.SCORE_QUANTILES_EXACT_SQL),
    (analytics.municipality_profile_job, analytics.MUNICIPALITY_PROFILE_SQL),
    (analytics.region_profile_job, analytics.REGION_PROFILE_SQL),
    (analytics.top_municipalities_job, analytics.TOP_MUNICIPALITIES_SQL),
    (analytics.school_ranking_job, analytics.SCHOOL_RANKING_SQL),
    (analytics.top_schools_per_state_job, analytics.TOP_SCHOOLS_PER_STATE_SQL),
    (analytics.school_outliers_job, analytics.SCHOOL_OUTLIERS_SQL),
    (analytics.school_type_gap_job, analytics.SCHOOL_TYPE_GAP_SQL),
    (analytics.rural_urban_gap_job, analytics.RURAL_URBAN_GAP_SQL),
    (items.objective_answer_scoring_job, items.OBJECTIVE_ANSWER_SCORING_SQL),
    (items.item_difficulty_job, items.ITEM_DIFFICULTY_SQL),
    (items.item_discrimination_job, items.ITEM_DISCRIMINATION_SQL),
    (items.answer_option_distribution_job, items.ANSWER_OPTION_DISTRIBUTION_SQL),
    (items.booklet_equivalence_job, items.BOOKLET_EQUIVALENCE_SQL),
    (items.booklet_item_linking_job, items.BOOKLET_ITEM_LINKING_SQL),
    (items.item_bias_by_sex_job, items.ITEM_BIAS_BY_SEX_SQL),
    (items.identical_answer_groups_job, items.IDENTICAL_ANSWER_GROUPS_SQL),
    (estimates.heavy_municipalities_approx_job, estimates.HEAVY_MUNICIPALITIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)
