"""Every job with a SQL statement of its result returns the same rows as DuckDB."""

import pytest

from sparecast import jobs
from sparecast.plans import accuracy, history, launches, monthly, panel
from tests.compare import assert_same_rows

CASES = {
    "daily_demand": (jobs.daily_demand, history.DAILY_DEMAND_SQL),
    "monthly_totals": (jobs.monthly_totals, history.MONTHLY_TOTALS_SQL),
    "dense_daily_demand": (jobs.dense_daily_demand, history.DENSE_DAILY_DEMAND_SQL),
    "regularized_daily": (jobs.regularized_daily, history.REGULARIZED_DAILY_SQL),
    "split_summary": (jobs.split_summary, history.SPLIT_SUMMARY_SQL),
    "baseline_clipped_daily": (jobs.baseline_clipped_daily, history.BASELINE_CLIPPED_DAILY_SQL),
    "forecast_caps": (jobs.forecast_caps, history.FORECAST_CAPS_SQL),
    "history_row_count": (jobs.history_row_count, history.HISTORY_ROW_COUNT_SQL),
    "forecast_part_list": (jobs.forecast_part_list, history.FORECAST_PART_LIST_SQL),
    "series_profile": (jobs.series_profile, history.SERIES_PROFILE_SQL),
    "history_preview": (jobs.history_preview, history.HISTORY_PREVIEW_SQL),
    "invalid_history_rows": (jobs.invalid_history_rows, history.INVALID_HISTORY_ROWS_SQL),
    "ingest_demand_history": (jobs.ingest_demand_history, history.CLEAN_HISTORY_SQL),
    "history_for_parts": (jobs.history_for_parts, history.HISTORY_FOR_PARTS_SQL),
    "trimmed_monthly_series": (jobs.trimmed_monthly_series, monthly.TRIMMED_MONTHLY_SERIES_SQL),
    "monthly_feature_table": (jobs.monthly_feature_table, monthly.MONTHLY_FEATURE_TABLE_SQL),
    "category_codes": (jobs.category_codes, monthly.CATEGORY_CODES_SQL),
    "volume_class_stats": (jobs.volume_class_stats, monthly.VOLUME_CLASS_STATS_SQL),
    "substitute_stats": (jobs.substitute_stats, monthly.SUBSTITUTE_STATS_SQL),
    "slow_moving_frequency_classes": (jobs.slow_moving_frequency_classes, monthly.SLOW_MOVING_FREQUENCY_CLASSES_SQL),
    "segment_members": (jobs.segment_members, monthly.SEGMENT_MEMBERS_SQL),
    "monthly_part_count": (jobs.monthly_part_count, monthly.MONTHLY_PART_COUNT_SQL),
    "series_length_profile": (jobs.series_length_profile, monthly.SERIES_LENGTH_PROFILE_SQL),
    "fast_part_series": (jobs.fast_part_series, monthly.FAST_PART_SERIES_SQL),
    "horizons_long": (jobs.horizons_long, accuracy.HORIZONS_LONG_SQL),
    "aligned_horizons": (jobs.aligned_horizons, accuracy.ALIGNED_HORIZONS_SQL),
    "scored_pairs_imputed": (jobs.scored_pairs_imputed, accuracy.SCORED_PAIRS_IMPUTED_SQL),
    "scored_pairs_observed": (jobs.scored_pairs_observed, accuracy.SCORED_PAIRS_OBSERVED_SQL),
    "accuracy_imputed": (jobs.accuracy_imputed, accuracy.ACCURACY_IMPUTED_SQL),
    "accuracy_observed": (jobs.accuracy_observed, accuracy.ACCURACY_OBSERVED_SQL),
    "accuracy_by_location": (jobs.accuracy_by_location, accuracy.ACCURACY_BY_LOCATION_SQL),
    "accuracy_by_cohort": (jobs.accuracy_by_cohort, accuracy.ACCURACY_BY_COHORT_SQL),
    "recovered_launch_actuals": (jobs.recovered_launch_actuals, launches.RECOVERED_ACTUALS_SQL),
    "fraction_split": (jobs.fraction_split, panel.FRACTION_SPLIT_SQL),
    "minmax_scaled_panel": (jobs.minmax_scaled_panel, panel.MINMAX_SCALED_PANEL_SQL),
    "sequence_samples": (jobs.sequence_samples, panel.SEQUENCE_SAMPLES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)
