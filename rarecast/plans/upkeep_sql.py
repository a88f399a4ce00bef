"""DuckDB reference SQL for the drift query."""

from rarecast.plans.inputs_sql import (
    ENCODED_INPUTS,
    REQUESTS_CTE,
    in_domain,
    unpivot_sql,
    render_per_field,
)
from rarecast.schema import INPUT_FIELDS, INPUTS, CONTINUOUS_INPUTS, Field


def _bin_count_sql(field: Field) -> str:
    return f"('{field.name}', {10 if field.name in CONTINUOUS_INPUTS else len(field.categories) or 2})"


_POPULATION_SUBQUERY = f"""(
    SELECT NULL::DATE AS day, {ENCODED_INPUTS} FROM patients WHERE {render_per_field(in_domain, INPUT_FIELDS, ' AND ')}
    UNION ALL SELECT make_timestamp(epoch_us(requested_at))::DATE, {ENCODED_INPUTS} FROM valid
)"""

DAILY_PSI = f"""
WITH {REQUESTS_CTE},
people AS MATERIALIZED {_POPULATION_SUBQUERY},
found AS {unpivot_sql('people', INPUTS, 'DOUBLE', 'day')},
ordered AS (SELECT column_name, list(value ORDER BY value) AS sorted FROM found WHERE day IS NULL GROUP BY 1),
deciles AS (SELECT column_name, [sorted[(j * len(sorted) + 9) // 10] FOR j IN range(1, 10)] AS cuts FROM ordered),
counts AS (
    SELECT day, column_name, if(column_name IN {CONTINUOUS_INPUTS}, len([cut FOR cut IN cuts IF cut < value]), value) AS bin,
           count(*) AS n
    FROM found JOIN deciles USING (column_name) GROUP BY ALL
),
grid AS (
    SELECT day, column_name, n_rows, n_bins, unnest(range(n_bins)) AS bin
    FROM (SELECT day, column_name, sum(n)::BIGINT AS n_rows FROM counts GROUP BY ALL)
    JOIN (VALUES {render_per_field(_bin_count_sql, INPUT_FIELDS)}) AS sizes(column_name, n_bins) USING (column_name)
),
shares AS (
    SELECT g.*, (coalesce(n, 0) + 0.5::DOUBLE) / (n_rows + n_bins / 2) AS share
    FROM grid g LEFT JOIN counts c
    ON c.day IS NOT DISTINCT FROM g.day AND c.column_name = g.column_name AND c.bin = g.bin
)
SELECT a.day AS request_day, column_name AS feature, a.n_rows AS n_requests,
       sum((a.share - b.share) * ln(a.share / b.share)) AS psi
FROM shares a JOIN shares b USING (column_name, bin) WHERE a.day IS NOT NULL AND b.day IS NULL GROUP BY ALL
"""
