"""DuckDB reference queries for the holdout evaluation jobs."""

from riskframe.functions.sql import render_each, normalize, ratio_or_zero, roc_auc

SCORES_SQL = """
SELECT DISTINCT run_id, model_name, loan_id, actual AS label, probability AS score
FROM holdout_scores WHERE isfinite(probability) AND probability BETWEEN 0 AND 1"""

_LABELLED = f"{SCORES_SQL} AND actual IN (0, 1)"
_MODEL = "run_id, model_name"
_CONFUSION = f"""
SELECT {_MODEL},
    count(*) FILTER (label = 0 AND score < 0.5) AS tn, count(*) FILTER (label = 0) - tn AS fp,
    count(*) FILTER (label = 1 AND score < 0.5) AS fn, count(*) FILTER (label = 1) - fn AS tp
FROM ({_LABELLED}) GROUP BY {_MODEL}"""

MODEL_COMPARISON_SQL = f"""
SELECT {_MODEL}, n, (tn + tp) / n AS accuracy, {ratio_or_zero("tp", "tp + fp")} AS "precision",
    {ratio_or_zero("tp", "tp + fn")} AS recall,
    {ratio_or_zero("2 * tp", "2 * tp + fp + fn")} AS f1_score, roc_auc,
    row_number() OVER (PARTITION BY run_id ORDER BY roc_auc DESC NULLS LAST, model_name)::INTEGER
        AS model_rank,
    model_rank = 1 AND roc_auc IS NOT NULL AS is_champion
FROM ({_CONFUSION}) JOIN ({roc_auc(_LABELLED, _MODEL)}) USING ({_MODEL})"""

CONFUSION_MATRICES_SQL = f"""
SELECT {_MODEL}, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
    unnest([tn, fp, fn, tp]) AS loans
FROM ({_CONFUSION})"""

CLASSIFICATION_REPORT_SQL = f"""
WITH classes AS (
    SELECT *, {ratio_or_zero("hits", "guesses")} AS p, {ratio_or_zero("hits", "support")} AS r,
        {ratio_or_zero("2 * hits", "guesses + support")} AS f
    FROM (
        SELECT {_MODEL}, unnest(['0', '1']) AS line, unnest([tn, tp]) AS hits,
            unnest([tn + fn, tp + fp]) AS guesses, unnest([tn + fp, tp + fn]) AS support
        FROM ({_CONFUSION})))
SELECT {_MODEL}, line, p AS "precision", r AS recall, f AS f1_score, support FROM classes
UNION ALL
SELECT {_MODEL}, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY {_MODEL}
UNION ALL
SELECT {_MODEL}, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
FROM classes GROUP BY {_MODEL}
UNION ALL
SELECT {_MODEL}, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support),
    weighted_avg(f, support), sum(support)::BIGINT
FROM classes GROUP BY {_MODEL}"""

# Cumulative counts at or above each threshold, after an initial point with no predicted positives.
_THRESHOLDS = f"""
SELECT *, sum(neg) OVER falling::BIGINT AS fp, sum(pos) OVER falling::BIGINT AS tp,
    sum(neg) OVER model AS negatives, sum(pos) OVER model::BIGINT AS positives,
    row_number() OVER falling <= 2 OR lead([neg, pos]) OVER falling IS DISTINCT FROM [neg, pos]
        AS is_corner
FROM (
    SELECT {_MODEL}, score AS threshold, sum(1 - label) AS neg, sum(label) AS pos
    FROM ({_LABELLED}) GROUP BY ALL
    UNION ALL SELECT DISTINCT {_MODEL}, NULL, 0, 0 FROM ({_LABELLED}))
WINDOW model AS (PARTITION BY {_MODEL}),
    falling AS (PARTITION BY {_MODEL} ORDER BY threshold DESC NULLS FIRST)"""

ROC_CURVE_POINTS_SQL = f"""
SELECT {_MODEL}, row_number() OVER (PARTITION BY {_MODEL} ORDER BY fp + tp) - 1 AS point_no,
    threshold, fp, tp, fp / nullif(negatives, 0) AS fpr, tp / nullif(positives, 0) AS tpr
FROM ({_THRESHOLDS}) WHERE is_corner"""

COST_THRESHOLD_CHOICE_SQL = f"""
SELECT {_MODEL}, miss_cost, threshold, t.fp, positives - t.tp AS fn,
    miss_cost * (positives - t.tp) + t.fp AS cost, miss_cost * half.fn + half.fp AS cost_at_half
FROM (SELECT *, unnest([2, 5, 10]) AS miss_cost FROM ({_THRESHOLDS})) AS t
JOIN ({_CONFUSION}) AS half USING ({_MODEL})
QUALIFY row_number() OVER (PARTITION BY {_MODEL}, miss_cost ORDER BY cost, t.fp + t.tp) = 1"""

METRIC_HISTORY_SQL = f"""
SELECT {_MODEL}, positives / n AS default_rate, roc_auc, lag(run_id) OVER runs AS previous_run,
    roc_auc - lag(roc_auc) OVER runs AS auc_change,
    max(roc_auc) OVER (runs ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before,
    coalesce(best_before - roc_auc > 0.02, false) AS decayed
FROM ({roc_auc(_LABELLED, _MODEL)}) WHERE roc_auc IS NOT NULL
WINDOW runs AS (PARTITION BY model_name ORDER BY run_id)"""

RISK_TIERS_SQL = f"""
SELECT {_MODEL}, tier, count(*) AS loans, sum(label)::BIGINT AS defaults,
    min(score) AS min_probability, max(score) AS max_probability, avg(score) AS mean_probability,
    avg(label) AS default_rate,
    sum(sum(label)) OVER (PARTITION BY {_MODEL} ORDER BY tier DESC)
        / nullif(sum(sum(label)) OVER (PARTITION BY {_MODEL}), 0) AS captured
FROM (
    SELECT *, (1 + 10 * (rank() OVER (model ORDER BY score) - 1) // count(*) OVER model)::INTEGER
        AS tier
    FROM ({_LABELLED}) WINDOW model AS (PARTITION BY {_MODEL}))
GROUP BY {_MODEL}, tier"""

AUC_WITHIN_GRADE_SQL = roc_auc(
    f"""
    SELECT {_MODEL}, label, score, coalesce(nullif({normalize("grade")}, ''), 'unknown') AS grade
    FROM ({_LABELLED}) LEFT JOIN (SELECT DISTINCT id, grade FROM loans) ON id = loan_id""",
    f"{_MODEL}, grade",
)

_PAIR = "run_id, model_a, model_b"
_PLACEMENT = f"""
    if(label = 1,
        (sum(1 - label) OVER (pair ORDER BY @) - sum(1 - label) OVER (PARTITION BY {_PAIR}, @) / 2)
            / nullif(sum(1 - label) OVER pair, 0),
        (sum(label) OVER (pair ORDER BY @ DESC) - sum(label) OVER (PARTITION BY {_PAIR}, @) / 2)
            / nullif(sum(label) OVER pair, 0)) AS placed_@"""
CHAMPION_MARGIN_TEST_SQL = f"""
WITH scores AS MATERIALIZED ({_LABELLED}),
paired AS (
    SELECT run_id, x.model_name AS model_a, y.model_name AS model_b, label,
        x.score AS a, y.score AS b
    FROM scores AS x JOIN scores AS y USING (run_id, loan_id, label)
    WHERE x.model_name < y.model_name),
placed AS (SELECT *, {render_each(_PLACEMENT, "ab")} FROM paired WINDOW pair AS (PARTITION BY {_PAIR}))
SELECT {_PAIR}, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
    avg(placed_a) FILTER (label = 1) AS auc_a, avg(placed_b) FILTER (label = 1) AS auc_b,
    sqrt(var_samp(placed_a - placed_b) FILTER (label = 1) / positives
        + var_samp(placed_a - placed_b) FILTER (label = 0) / negatives) AS std_error,
    abs(auc_a - auc_b) > 1.96 * std_error AS significant
FROM placed GROUP BY {_PAIR} HAVING positives > 1 AND negatives > 1"""
