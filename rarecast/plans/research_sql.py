"""DuckDB reference SQL for the research queries that need no p-values or model fitting."""

from rarecast.plans.inputs_sql import (
    ENCODED_CTE,
    LABELLED_CTE,
    in_domain,
    unpivot_sql,
    render_per_field,
)
from rarecast.schema import ATTRIBUTES, GROUPING_FIELDS, INPUT_FIELDS, NUMERIC_INPUTS

_IN_DOMAIN_VALUES = render_per_field(
    lambda field: f"if({in_domain(field)}, {field.name}, NULL) AS {field.name}",
    INPUT_FIELDS,
)
_IN_DOMAIN_CTE = (
    f"{LABELLED_CTE}, allowed AS (SELECT id, stroke, {_IN_DOMAIN_VALUES} FROM labelled)"
)

CORRELATIONS = f"""
WITH {ENCODED_CTE}, cells AS {unpivot_sql('coded', ATTRIBUTES, 'DOUBLE')},
pairs AS (
    SELECT x.column_name AS column_a, y.column_name AS column_b, x.value AS a, y.value AS b
    FROM cells x JOIN cells y USING (id)
)
SELECT column_a, column_b, count(a) AS n_rows,
       if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS correlation
FROM (FROM unnest({list(ATTRIBUTES)}) AS x(column_a), unnest({list(ATTRIBUTES)}) AS y(column_b))
LEFT JOIN pairs USING (column_a, column_b) GROUP BY 1, 2
"""

SUBGROUP_RATES = f"""
WITH {_IN_DOMAIN_CTE},
counts AS (
    SELECT column_name, value AS category, count(*) AS n_rows, sum(stroke)::BIGINT AS n_positive
    FROM {unpivot_sql('allowed', [field.name for field in GROUPING_FIELDS], 'VARCHAR')}
    WHERE value IS NOT NULL GROUP BY 1, 2
)
SELECT *, n_positive / n_rows AS rate,
       rate / (SELECT nullif(sum(n_positive), 0) / sum(n_rows) FROM counts other
               WHERE other.column_name = own.column_name AND other.category <> own.category) AS relative_risk
FROM counts own
"""

FEATURE_AUC = f"""
WITH {_IN_DOMAIN_CTE},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY column_name ORDER BY value)
              + (count(*) OVER (PARTITION BY column_name, value) - 1) / 2 AS mid_rank
    FROM {unpivot_sql('allowed', NUMERIC_INPUTS, 'DOUBLE')} WHERE value IS NOT NULL
)
SELECT column_name, count(*) FILTER (stroke = 1) AS n_positive, count(*) FILTER (stroke = 0) AS n_negative,
       (sum(mid_rank * stroke) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM unnest({list(NUMERIC_INPUTS)}) AS inputs(column_name) LEFT JOIN ranked USING (column_name) GROUP BY 1
"""
