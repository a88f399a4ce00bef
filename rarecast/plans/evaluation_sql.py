"""DuckDB reference SQL for the exact evaluation queries."""

from rarecast.plans.inputs_sql import (
    CASES_CTE,
    render_per_name,
    finite_or_null,
    risk_level_sql,
    ratio,
)
from rarecast.schema import NUMERIC_INPUTS

CONFUSION_COUNTS = """
    count(*) FILTER (stroke = 0 AND prediction = 0) AS tn, count(*) FILTER (stroke = 0 AND prediction = 1) AS fp,
    count(*) FILTER (stroke = 1 AND prediction = 0) AS fn, count(*) FILTER (stroke = 1 AND prediction = 1) AS tp"""
PRECISION_AND_RECALL = (
    f"{ratio('tp', 'tp + fp')} AS precision, {ratio('tp', 'tp + fn')} AS recall"
)

_F1 = f"{ratio('2 * tp', '2 * tp + fp + fn')} AS f1"
_EVALUATED_CTE = (
    "judged AS (FROM scored_cases WHERE stroke IN (0, 1) AND prediction IN (0, 1))"
)
_VALID_SCORES_CTE = f"{CASES_CTE}, used AS (SELECT algorithm, stroke, score FROM cases WHERE stroke IN (0, 1) AND score IS NOT NULL)"

CONFUSION_MATRIX = f"""
WITH {_EVALUATED_CTE}
SELECT algorithm, cell.stroke, cell.prediction,
       count(*) FILTER (judged.stroke = cell.stroke AND judged.prediction = cell.prediction) AS n_rows
FROM judged, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cell(stroke, prediction) GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""
WITH {_EVALUATED_CTE},
one_against_rest AS (
    SELECT algorithm, class, (stroke = class)::INTEGER AS stroke, (prediction = class)::INTEGER AS prediction
    FROM judged, (VALUES (0), (1)) AS classes(class)
),
classes AS (
    SELECT algorithm, class, {CONFUSION_COUNTS}, {PRECISION_AND_RECALL}, {_F1}, tp + fn AS support
    FROM one_against_rest GROUP BY 1, 2
)
SELECT algorithm, class::VARCHAR AS entry, precision, recall, f1, support FROM classes
UNION ALL
SELECT algorithm, 'accuracy', NULL, NULL, sum(tp) / sum(support), sum(support)::BIGINT FROM classes GROUP BY 1
UNION ALL
SELECT algorithm, 'macro', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM classes GROUP BY 1
UNION ALL
SELECT algorithm, 'weighted', {render_per_name('sum({0} * support) / sum(support)', ['precision', 'recall', 'f1'])},
       sum(support)::BIGINT
FROM classes GROUP BY 1
"""

LEADERBOARD = f"""
WITH {_EVALUATED_CTE},
shared AS (
    FROM (SELECT DISTINCT case_id, algorithm, stroke, prediction FROM judged)
    QUALIFY count(*) OVER (PARTITION BY case_id) = (SELECT count(DISTINCT algorithm) FROM judged)
),
measures AS (
    SELECT algorithm, n_cases, (tn + tp) / n_cases AS accuracy, {PRECISION_AND_RECALL}, {_F1},
           (f1 * (tp + fn) + {ratio('2 * tn', '2 * tn + fp + fn')} * (tn + fp)) / n_cases AS weighted_f1
    FROM (SELECT algorithm, count(*) AS n_cases, {CONFUSION_COUNTS} FROM shared GROUP BY 1)
)
SELECT *, {render_per_name('rank() OVER (ORDER BY {0} DESC)::INTEGER AS {0}_rank', ['accuracy', 'recall'])} FROM measures
"""

ROC_AUC = f"""
WITH {_VALID_SCORES_CTE},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY algorithm ORDER BY score)
              + (count(*) OVER (PARTITION BY algorithm, score) - 1) / 2 AS mid_rank
    FROM used
)
SELECT algorithm, count(*) FILTER (stroke = 1) AS n_positive, count(*) FILTER (stroke = 0) AS n_negative,
       (sum(mid_rank * stroke) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM (SELECT DISTINCT algorithm FROM cases) LEFT JOIN ranked USING (algorithm) GROUP BY 1
"""

ROC_POINTS = f"""
WITH {_VALID_SCORES_CTE}
SELECT DISTINCT algorithm, score AS threshold,
       (sum(stroke) OVER above)::BIGINT AS tp, (sum(1 - stroke) OVER above)::BIGINT AS fp,
       tp / sum(stroke) OVER whole AS tpr, fp / sum(1 - stroke) OVER whole AS fpr, tp / (tp + fp) AS precision
FROM used WHERE algorithm IN (SELECT algorithm FROM used GROUP BY 1 HAVING count(DISTINCT stroke) = 2)
WINDOW whole AS (PARTITION BY algorithm), above AS (PARTITION BY algorithm ORDER BY score DESC)
"""

THRESHOLD_METRICS = f"""
WITH {_VALID_SCORES_CTE},
decided AS (
    SELECT *, percent::INTEGER AS threshold_percent, (score > percent::DOUBLE / 100)::INTEGER AS prediction
    FROM used, range(101) AS thresholds(percent)
)
SELECT *, row_number() OVER (PARTITION BY algorithm ORDER BY f1 DESC, threshold_percent) = 1 AS is_best
FROM (SELECT algorithm, threshold_percent, {CONFUSION_COUNTS}, {PRECISION_AND_RECALL}, {_F1} FROM decided GROUP BY 1, 2)
"""

GENDER_GAPS = f"""
WITH {_EVALUATED_CTE},
rates AS (
    SELECT algorithm, gender, count(*) AS n_cases, sum(stroke)::BIGINT AS n_positive,
           avg(prediction) AS flagged_rate, avg(prediction) FILTER (stroke = 1) AS recall,
           avg(prediction) FILTER (stroke = 0) AS false_positive_rate
    FROM (SELECT DISTINCT ON (case_id, algorithm) * FROM judged)
    WHERE gender IN ('Male', 'Female', 'Other') GROUP BY 1, 2
)
SELECT *, max(recall) OVER (PARTITION BY algorithm) - recall AS recall_gap FROM rates
"""

# Requires a preceding ``cases`` CTE with ``algorithm`` and ``score`` columns.
BINNED_CASES_CTE = """
ranges AS (
    SELECT algorithm, if(min(score) < max(score), 0, if(min(score) = 0, 0.001, abs(min(score)) * 0.001)) AS margin,
           min(score) - margin AS low, max(score) + margin AS high
    FROM cases WHERE score IS NOT NULL GROUP BY 1
),
binned AS (
    SELECT algorithm, len([i FOR i IN range(1, 10) IF score - (low + i * (high - low) / 10) > 1e-13]) AS bin
    FROM cases JOIN ranges USING (algorithm) WHERE score IS NOT NULL
)
SELECT algorithm, i::INTEGER AS bin_no,
       low + i * (high - low) / 10 AS low_edge, low + (i + 1) * (high - low) / 10 AS high_edge,
       (SELECT count(*) FROM binned WHERE binned.algorithm = ranges.algorithm AND bin = i) AS n_rows
FROM ranges, range(10) AS bins(i)
"""

SCORE_BINS = f"WITH {CASES_CTE}, {BINNED_CASES_CTE}"

RISK_BAND_OUTCOMES = f"""
WITH {CASES_CTE}
SELECT algorithm, {risk_level_sql('score')} AS risk_level, count(*) AS n_rows,
       count(*) FILTER (stroke IN (0, 1)) AS n_labelled, count(*) FILTER (stroke = 1) AS n_positive,
       avg(score) AS mean_risk, n_positive / nullif(n_labelled, 0) AS observed_rate
FROM cases GROUP BY 1, 2
"""

SOFT_VOTES = f"""
WITH {CASES_CTE}
SELECT case_id, count(score)::INTEGER AS n_models, avg(score) AS risk, min(score) AS min_score,
       max(score) AS max_score, (round(risk, 9) > 0.5)::INTEGER AS prediction
FROM (SELECT DISTINCT ON (case_id, algorithm) case_id, score FROM cases) GROUP BY 1
"""

EXPORTED_ROWS = f"""
WITH {CASES_CTE}
SELECT algorithm, {render_per_name(finite_or_null('{0}') + ' AS {0}', NUMERIC_INPUTS)}, prediction, score AS probability, stroke
FROM cases
"""
