"""State-level summaries and row-wise extracts against DuckDB, at sf0.01 and on odd rows."""

from __future__ import annotations

import pytest

from examlake.plans import columns, profile
from tests.oracle import assert_same

CASES = [
    (profile.state_profile_job, profile.STATE_PROFILE_SQL),
    (profile.state_age_band_mean_job, profile.STATE_AGE_BAND_MEAN_SQL),
    (profile.state_sex_counts_job, profile.STATE_SEX_COUNTS_SQL),
    (profile.state_score_means_job, profile.STATE_SCORE_MEANS_SQL),
    (profile.join_multiway_job, profile.STATE_PROFILE_SQL),
    (profile.masked_extract_job, profile.MASKED_EXTRACT_SQL),
    (profile.masked_extract_no_raw_id_job, profile.MASKED_EXTRACT_NO_RAW_ID_SQL),
    (columns.parquet_scan_job, columns.PARQUET_SCAN_SQL),
    (columns.derive_columns_job, columns.DERIVE_COLUMNS_SQL),
    (columns.project_columns_job, columns.PROJECT_COLUMNS_SQL),
    (columns.filter_equals_job, columns.FILTER_EQUALS_SQL),
    (columns.join_inner_job, columns.JOIN_INNER_SQL),
    (columns.group_mean_job, columns.GROUP_MEAN_SQL),
    (columns.group_count_job, columns.GROUP_COUNT_SQL),
    (columns.cast_string_job, columns.CAST_STRING_SQL),
    (columns.substring_slice_job, columns.SUBSTRING_SLICE_SQL),
    (columns.concat_literals_job, columns.CONCAT_LITERALS_SQL),
    (columns.mask_identifier_job, columns.MASK_IDENTIFIER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)
