"""DuckDB reference SQL for the final tables of the streaming queries, computed over the full input."""

from rarecast.plans.inputs_sql import (
    RESPONSES_CTE,
    DELIVERIES_CTE,
    IS_COMPLETE,
    risk_level_sql,
)

LOAD_REPORT = f"""
WITH {DELIVERIES_CTE}
SELECT file_name, count(*) AS n_lines, count(*) FILTER (is_header) AS n_headers, count(id) AS n_records,
       n_lines - n_headers - n_records AS n_malformed, n_records - count(id) FILTER ({IS_COMPLETE}) AS n_incomplete,
       count(id) FILTER (stroke = 1) AS n_positive
FROM lines LEFT JOIN records USING (line_id, file_name) GROUP BY 1
"""

RESPONSES = f"WITH {RESPONSES_CTE} SELECT request_id, caller_id, patient_id, prediction, risk FROM answers"

DAILY_BANDS = f"""
WITH {RESPONSES_CTE}
SELECT caller_id, make_timestamp(epoch_us(requested_at))::DATE AS request_day, {risk_level_sql('risk')} AS risk_level,
       count(*) AS n_requests, avg(risk) AS mean_risk
FROM answers GROUP BY 1, 2, 3
"""

TOP_RISKS = f"""
WITH {RESPONSES_CTE}
SELECT caller_id,
       (row_number() OVER (PARTITION BY caller_id ORDER BY round(risk, 9) DESC, request_id))::INT AS risk_rank,
       request_id, age, avg_glucose_level, bmi, risk, {risk_level_sql('risk')} AS risk_level
FROM answers QUALIFY risk_rank <= 30
"""

LATEST_RISKS = f"""
WITH {RESPONSES_CTE}
SELECT patient_id, request_id, caller_id, risk, prediction, {risk_level_sql('risk')} AS risk_level
FROM answers WHERE patient_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY requested_at DESC, request_id DESC) = 1
"""
