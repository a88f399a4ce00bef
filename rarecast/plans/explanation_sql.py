"""DuckDB reference SQL for the feature importance report."""

from rarecast.plans.inputs_sql import CURRENT_MODEL_CTE, ratio
from rarecast.schema import INPUTS

RANKED_IMPORTANCES = f"""
WITH {CURRENT_MODEL_CTE},
splits AS (
    SELECT slots[slot + 1].feature AS feature, gain * n_rows AS worth
    FROM (SELECT slots, unnest(nodes, recursive := true) FROM current_model) WHERE slot IS NOT NULL
),
shares AS (
    SELECT feature, {ratio('sum(worth)', '(SELECT sum(worth) FROM splits)')} AS importance
    FROM (SELECT unnest({list(INPUTS)}) AS feature) LEFT JOIN splits USING (feature) GROUP BY 1
)
SELECT *, (row_number() OVER (ORDER BY importance DESC, feature))::INTEGER AS importance_rank FROM shares
"""
