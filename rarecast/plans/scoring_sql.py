"""DuckDB reference SQL for the scoring queries."""

from rarecast.plans.evaluation_sql import (
    BINNED_CASES_CTE,
    CONFUSION_COUNTS,
    PRECISION_AND_RECALL,
)
from rarecast.plans.inputs_sql import (
    RESPONSES_CTE,
    CLEAN_ATTRIBUTES,
    CURRENT_MODEL_CTE,
    REQUESTS_CTE,
    render_per_name,
    finite_or_null,
    in_domain,
    risk_level_sql,
    render_per_field,
    score_sql,
)
from rarecast.schema import INPUT_FIELDS, INPUTS, Field

_CLEAN_CTE = f"clean AS (SELECT id, {CLEAN_ATTRIBUTES} FROM screenings)"


def _impute_bmi_sql(fill_value_sql: str) -> str:
    return f"(SELECT * REPLACE (coalesce(bmi, ({fill_value_sql})) AS bmi) FROM clean)"


def _apply_default_sql(field: Field) -> str:
    expr = (
        field.name
        if field.default is None
        else f"coalesce({field.name}, {field.default!r})"
    )
    return f"{expr if field.is_text else finite_or_null(expr)} AS {field.name}"


def _name_if_invalid_sql(field: Field) -> str:
    return f"if({in_domain(field)}, NULL, '{field.name}')"


SCORED_SCREENINGS = f"""
WITH {CURRENT_MODEL_CTE}, {_CLEAN_CTE}, filled AS {_impute_bmi_sql('SELECT bmi_fill FROM current_model')}
SELECT id, bmi, margin, risk, prediction, {risk_level_sql('risk')} AS risk_level FROM {score_sql('filled')}
"""

HIGHEST_RISKS = f"""
WITH {CURRENT_MODEL_CTE}, {_CLEAN_CTE}, filled AS {_impute_bmi_sql('SELECT avg(bmi) FROM clean')}
SELECT (row_number() OVER (ORDER BY round(risk, 9) DESC NULLS LAST, id))::INTEGER AS risk_rank,
       id, age, avg_glucose_level, bmi, risk, {risk_level_sql('risk')} AS risk_level, prediction, stroke
FROM {score_sql('filled')} QUALIFY risk_rank <= 30
"""

RISK_BINS = f"""
SELECT * EXCLUDE (algorithm) FROM (
    WITH {CURRENT_MODEL_CTE}, {_CLEAN_CTE}, filled AS {_impute_bmi_sql('SELECT avg(bmi) FROM clean')},
    cases AS MATERIALIZED (SELECT 'current' AS algorithm, risk AS score FROM {score_sql('filled')}), {BINNED_CASES_CTE}
)
"""

FIRST_SCREENINGS = f"""
WITH {_CLEAN_CTE}
SELECT (row_number() OVER (ORDER BY id))::INTEGER AS row_no, id, age, avg_glucose_level, bmi, stroke
FROM clean QUALIFY row_no <= 500
"""

VALIDATED_SCREENINGS = f"""
WITH checked AS (
    SELECT *, concat_ws(',', {render_per_field(_name_if_invalid_sql, INPUT_FIELDS)}) AS bad
    FROM (SELECT id, {render_per_field(_apply_default_sql, INPUT_FIELDS)} FROM screenings)
)
SELECT * EXCLUDE (bad), bad = '' AS is_valid, bad AS bad_inputs FROM checked
"""

BAND_MIGRATION = f"""
WITH {CURRENT_MODEL_CTE}, {_CLEAN_CTE},
old_model AS (FROM (FROM saved_models ORDER BY model_version DESC LIMIT 2) ORDER BY model_version LIMIT 1),
for_old AS {_impute_bmi_sql('SELECT bmi_fill FROM old_model')},
for_new AS {_impute_bmi_sql('SELECT bmi_fill FROM current_model')}
SELECT {risk_level_sql('earlier.risk')} AS old_level, {risk_level_sql('later.risk')} AS new_level, count(*) AS n_rows,
       avg(earlier.risk) AS mean_old_risk, avg(later.risk) AS mean_new_risk
FROM {score_sql('for_old', 'old_model')} AS earlier JOIN {score_sql('for_new')} AS later USING (id) GROUP BY 1, 2
"""

REQUEST_RESULTS = f"""
WITH {RESPONSES_CTE}
SELECT request_id, if(id IS NULL, 'rejected', 'scored') AS status, prediction, risk, {render_per_name('{0}', INPUTS)}
FROM requests LEFT JOIN answers USING (request_id)
"""

REJECT_REASONS = f"""
WITH {REQUESTS_CTE}
SELECT request_id, field, reason FROM judged WHERE reason IS NOT NULL
UNION ALL SELECT request_id, 'body', 'malformed' FROM requests WHERE NOT is_object
"""

DEFAULT_USAGE = f"""
WITH {REQUESTS_CTE}
SELECT caller_id, field, count(*) AS n_valid, count(*) FILTER (defaulted) AS n_defaulted,
       n_defaulted / n_valid AS defaulted_share
FROM valid JOIN judged USING (request_id) WHERE field NOT IN ('age', 'avg_glucose_level') GROUP BY 1, 2
"""

REJECT_RATES = f"""
WITH {REQUESTS_CTE}
SELECT caller_id, (SELECT count(*) FROM score_requests log WHERE log.caller_id = requests.caller_id) AS n_rows,
       count(*) AS n_requests, count(id) AS n_valid, count(*) FILTER (NOT is_object) AS n_malformed,
       n_requests - n_valid - n_malformed AS n_bad_inputs, (n_requests - n_valid) / n_requests AS reject_rate
FROM requests LEFT JOIN (SELECT id FROM valid) ON id = request_id GROUP BY caller_id
"""

RESPONSE_METRICS = f"""
WITH {RESPONSES_CTE}
SELECT caller_id, count(*) - count(stroke) AS n_unknown, {CONFUSION_COUNTS}, {PRECISION_AND_RECALL}
FROM answers LEFT JOIN (SELECT id AS patient_id, stroke FROM screenings WHERE stroke IN (0, 1)) USING (patient_id)
GROUP BY 1
"""
