"""DuckDB reference SQL for the sampling queries that use no randomness."""

from rarecast.plans.inputs_sql import LABELLED_CTE

FOLDS = f"""
WITH {LABELLED_CTE}
SELECT id, stroke,
       (10 * (row_number() OVER (PARTITION BY stroke ORDER BY id) - 1)
        // count(*) OVER (PARTITION BY stroke))::INTEGER AS fold
FROM labelled
"""

CLASS_WEIGHTS = f"""
WITH {LABELLED_CTE}
SELECT id, stroke,
       count(*) OVER () / (count(DISTINCT stroke) OVER () * count(*) OVER (PARTITION BY stroke)) AS weight
FROM labelled
"""
