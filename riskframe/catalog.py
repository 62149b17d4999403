"""Job catalog by topic. Each job takes a session and a table directory and returns a DataFrame."""

from riskframe.plans import (
    cleaning,
    deployment,
    evaluation,
    experiments,
    exploration,
    fairness,
    features,
    file_scoring,
    ingest,
    monitoring,
    outcomes,
    preparation,
    pricing,
    profiling,
    quality,
    reasons,
    requests,
    retraining,
    scoring,
    stages,
    training,
    updates,
)
from riskframe.streaming import intake, loan_updates, serving

TOPICS = {
    "End to end": (
        stages.run_all_stages,
        retraining.weekly_retrain,
        retraining.retrain_on_arrivals,
        retraining.record_training_runs,
        serving.serve_trained_champion,
    ),
    "Taking data in": (
        ingest.raw_arrival_check,
        ingest.ingest_loan_csv,
        ingest.clean_ingested_loans,
        updates.merge_loan_updates,
        updates.status_transitions,
        updates.incremental_column_profile,
    ),
    "Profiling": (
        profiling.table_overview,
        profiling.missing_report,
        profiling.column_drop_decisions,
        profiling.parse_failure_report,
        profiling.category_value_counts,
        profiling.leakage_screen,
        profiling.approx_quantiles,
        profiling.approx_distinct_counts,
        profiling.approx_frequent_values,
    ),
    "Cleaning and features": (
        cleaning.clean_loans,
        cleaning.cleaning_funnel,
        cleaning.fill_values,
        cleaning.remaining_gaps,
        cleaning.outlier_fences,
        cleaning.approx_outlier_filter,
        features.engineer_features,
        features.income_tercile_edges,
        features.features_fitted_on_train,
    ),
    "Exploration": (
        exploration.eda_report,
        exploration.class_balance_weights,
        exploration.outcome_by_emp_length,
        exploration.outcome_by_income_and_rate,
        exploration.top_default_states,
        exploration.loans_per_year,
        exploration.box_stats_by_status,
        exploration.amount_rate_histograms,
        exploration.amount_rate_density,
        exploration.correlation_matrix,
        exploration.describe_features,
        exploration.target_correlation,
    ),
    "Training": (
        preparation.stratified_split,
        preparation.split_member_overlap,
        preparation.fit_preprocessor,
        preparation.encode_features,
        training.train_models,
        training.train_logistic,
        training.train_random_forest,
        training.train_boosted_trees,
        training.logistic_coefficients,
        experiments.out_of_time_validation,
        experiments.feature_group_ablation,
        experiments.tune_class_weight,
    ),
    "Evaluation": (
        evaluation.evaluate_models,
        evaluation.holdout_predictions,
        quality.model_comparison,
        quality.confusion_matrices,
        quality.classification_report,
        quality.roc_curve_points,
        quality.approx_roc_auc,
        quality.metric_history,
        quality.champion_margin_test,
        quality.cost_threshold_choice,
        quality.risk_tiers,
        quality.recalibrate_scores,
        quality.auc_within_grade,
        fairness.disparate_impact,
        fairness.protected_class_bias_review,
    ),
    "Scoring": (
        scoring.application_features,
        scoring.score_with_trained_champion,
        file_scoring.score_dropped_csv,
        requests.validate_requests,
        requests.score_request_batches,
        requests.rule_violation_counts,
        reasons.decline_reasons,
        pricing.risk_based_pricing,
    ),
    "Deployment and monitoring": (
        deployment.publish_scorecard,
        deployment.model_info,
        deployment.rollback_model,
        deployment.score_as_deployed,
        monitoring.unseen_categories,
        monitoring.feature_drift,
        monitoring.training_scoring_skew,
        outcomes.realized_performance,
        outcomes.open_book_risk,
    ),
    "Streams": (
        intake.score_request_stream,
        intake.stream_request_health,
        intake.stream_score_monitor,
        loan_updates.append_updates_stream,
        loan_updates.stream_outcome_by_grade,
    ),
}

JOBS = {job.__name__: job for jobs in TOPICS.values() for job in jobs}
