"""Registry of jobs that can be run by name. Each takes a SparkSession and a data directory."""

from rainmorrow.plans.evaluation import (
    classification,
    comparisons,
    predictions,
    rainfall,
)
from rainmorrow.plans.features import filling, matrix, sampling
from rainmorrow.plans.history import audits, late_reports, preparation, storage
from rainmorrow.plans.scoring import (
    backfill,
    monitoring,
    recalibration,
    requests,
    uploads,
)
from rainmorrow.plans.training import challenge, experiments, networks, whole_model
from rainmorrow.streaming import forecasting, learning
from rainmorrow.streaming import monitoring as stream_monitoring

_ALL_JOBS = (
    storage.sort_history,
    storage.export_history_csv,
    audits.missing_value_profile,
    audits.implausible_readings,
    audits.station_calendar_gaps,
    audits.repeated_station_days,
    late_reports.merge_late_observations,
    preparation.filter_study_stations,
    preparation.next_rainfall_target,
    preparation.prepare_training_rows,
    preparation.preparation_funnel,
    preparation.target_agreement_audit,
    sampling.class_balance_plan,
    sampling.stratified_split,
    sampling.split_leakage_audit,
    sampling.minority_neighbours,
    sampling.approx_minority_neighbours,
    sampling.oversample_minority,
    filling.station_month_rain_summary,
    matrix.encode_features,
    matrix.fit_scaler,
    matrix.standardize_features,
    matrix.build_training_matrix,
    matrix.balance_training_matrix,
    matrix.feature_correlations,
    filling.fit_median_tiers,
    filling.fit_mode_tiers,
    filling.approx_median_tiers,
    filling.impute_numeric_cascade,
    filling.impute_categorical_cascade,
    filling.fill_error_by_tier,
    whole_model.train_and_save_models,
    whole_model.train_then_score,
    challenge.challenge_saved_model,
    networks.train_rainfall_regressor,
    networks.train_rain_classifier,
    networks.training_history,
    networks.resume_stopped_training,
    networks.finetune_saved_networks,
    experiments.compare_oversampling,
    experiments.backtest_by_year,
    experiments.transfer_to_unlisted_stations,
    experiments.search_network_settings,
    requests.score_requests_batch,
    requests.preprocess_requests,
    requests.explain_forecasts,
    recalibration.recalibrate_forecasts,
    monitoring.unscorable_requests,
    monitoring.fill_tier_usage,
    monitoring.feature_drift,
    monitoring.forecast_disagreement,
    monitoring.verify_forecasts,
    uploads.score_uploaded_files,
    uploads.parse_uploaded_csv,
    uploads.validate_uploads,
    backfill.rescore_after_model_change,
    classification.classifier_metrics,
    classification.roc_curve_auc,
    classification.tune_threshold,
    classification.station_thresholds,
    classification.calibration_table,
    classification.approx_auc_by_station,
    comparisons.station_month_scorecard,
    comparisons.error_by_filled_readings,
    comparisons.compare_model_versions,
    comparisons.feature_importance,
    predictions.predict_history,
    rainfall.regression_metrics,
    rainfall.approx_error_quantiles,
    rainfall.skill_against_baselines,
    forecasting.stream_score_requests,
    forecasting.stream_current_forecasts,
    forecasting.stream_score_uploads,
    learning.stream_next_rainfall_target,
    learning.stream_refresh_fills,
    learning.stream_update_classifier,
    stream_monitoring.stream_input_monitor,
    stream_monitoring.stream_verify_forecasts,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
