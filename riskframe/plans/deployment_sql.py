"""DuckDB SQL reference queries for the deployment jobs."""

from riskframe.plans.quality_sql import MODEL_COMPARISON_SQL
from riskframe.plans.scoring_sql import FILE_SETTINGS, SCORING_CTES, SERVING_RUN

_SELECT_FEATURE_NAMES = "SELECT coalesce(list(DISTINCT feature ORDER BY feature), [])"

MODEL_INFO_SQL = f"""
SELECT model_name, run_id,
    coalesce(max(model_name) FILTER (is_champion) OVER (), 'unknown') AS best_model,
    accuracy, "precision", recall, f1_score, roc_auc,
    (len(numeric_features) + len(categorical_features))::INTEGER AS feature_count,
    numeric_features, categorical_features
FROM (
    SELECT *, ({_SELECT_FEATURE_NAMES} FROM numeric_terms WHERE run_id = {SERVING_RUN}) AS numeric_features,
        ({_SELECT_FEATURE_NAMES} FROM category_terms WHERE run_id = {SERVING_RUN}) AS categorical_features
    FROM ({MODEL_COMPARISON_SQL}) WHERE run_id = {SERVING_RUN})"""

_PREVIOUS_RUN = f"""(
    SELECT arg_max(run_id, deploy_id) FROM deployments WHERE run_id <> {SERVING_RUN})"""

ROLLBACK_MODEL_SQL = f"""
WITH asked AS (
    SELECT *, app_id AS key, unnest([{SERVING_RUN}, {_PREVIOUS_RUN}]) AS run_id, {FILE_SETTINGS}
    FROM applications),
{SCORING_CTES}
SELECT key AS app_id, b.run_id AS from_run, a.run_id AS to_run,
    b.probability_of_default AS probability_before, a.probability_of_default AS probability_after,
    b.prediction AS prediction_before, a.prediction AS prediction_after,
    a.prediction <> b.prediction AS changed
FROM scores AS b JOIN scores AS a USING (key)
WHERE b.run_id = {SERVING_RUN} AND a.run_id <> b.run_id"""

SCORE_AS_DEPLOYED_SQL = f"""
WITH asked AS MATERIALIZED (
    SELECT *, app_id AS key, submitted_at::DATE AS run_date, NULL::DOUBLE AS no_delinquency,
        (SELECT run_id FROM deployments WHERE deployed_at <= submitted_at
            ORDER BY deployed_at DESC, deploy_id DESC LIMIT 1) AS run_id
    FROM (SELECT DISTINCT * FROM applications)),
{SCORING_CTES}
SELECT app_id, asked.run_id, prediction, probability_of_default
FROM asked LEFT JOIN scores USING (key)"""
