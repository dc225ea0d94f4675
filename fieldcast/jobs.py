"""Every job by name, for the command line."""

from __future__ import annotations

from fieldcast.plans import (drift, explore, features, forecast, history, ingest, models, quality, seasons, tables,
                             trials)
from fieldcast.streaming import jobs as streams

JOBS = {
    fn.__name__: fn
    for fn in [
        ingest.ingest_weather_series, ingest.weather_rejects, ingest.ingest_traits, ingest.trait_rejects,
        ingest.ingest_yields,
        quality.panel_shape, quality.record_coverage, quality.redelivered_records, quality.weather_quality_report,
        quality.genotype_cluster_lookup, quality.unknown_genotypes, quality.unseen_scoring_categories,
        tables.flatten_weather, tables.daily_calendar, tables.complete_daily_rows, tables.prepare_training_table,
        tables.prepare_training_table_wide, tables.prepare_scoring_table, tables.attach_yield,
        tables.first_daily_rows, tables.daily_trait_rows, tables.single_record_weather, tables.export_trait_csv,
        explore.season_means, explore.season_means_with_yield, explore.state_season_summary,
        explore.location_year_season_means, explore.weekly_means, explore.mean_yield_by_year,
        explore.state_maturity_mean_yield, explore.maturity_mean_yield_all_states, explore.state_year_mean_yield,
        explore.cluster_mean_yield, explore.state_yield_points, explore.state_location_lists,
        explore.state_maturity_lists, explore.maturity_state_crosstab, explore.yield_box_by_state,
        explore.yield_box_by_maturity_in_state, explore.yield_outliers_by_state,
        explore.yield_outliers_by_maturity_in_state, explore.approx_yield_box_by_state,
        explore.approx_yield_box_by_maturity, explore.season_correlation_matrix, explore.daily_correlation_matrix,
        explore.weekly_weather_yield_correlation,
        features.record_shuffle_order, features.record_split, features.count_split, features.state_label_codes,
        features.feature_scaler_ranges, features.minmax_scaled_features, features.model_input_frame,
        features.scoring_input_frame, features.minmax_inverse_round_trip, features.baseline_holdout_metrics,
        features.supervised_frame, features.lag_lead_frame, features.supervised_frame_global,
        features.packed_sequences,
        models.daily_yield_model, models.training_loss_history, models.record_yield_prediction,
        models.train_sequence_regressor, models.windowed_sequence_model,
        models.train_and_score, models.all_feature_model, models.trait_yield_model, models.season_weather_model,
        models.scoring_record_yield_prediction, trials.check_relative_yield, trials.genotype_stability,
        trials.environment_means, trials.weekly_weather_anomalies, trials.adjusted_genotype_yields,
        trials.maturity_location_fit, history.record_history, seasons.fill_weather_gaps,
        seasons.season_heat_and_drought, forecast.forecast_next_season, forecast.in_season_forecast,
        forecast.yield_ranges, drift.scoring_drift,
        streams.stream_weather_ingest, streams.stream_trait_upsert, streams.stream_yield_upsert,
        streams.stream_season_means, streams.stream_daily_table, streams.stream_yield_scoring,
    ]
}

# The job a bare command runs: the unlabelled daily scoring table.
DEFAULT_JOB = "prepare_scoring_table"
