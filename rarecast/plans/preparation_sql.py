"""DuckDB reference SQL for the preparation queries."""

from rarecast.plans.inputs_sql import (
    ENCODED_INPUTS,
    COMPLETE_CTE,
    FEATURE_MATRIX_CTE,
    render_per_name,
    finite_or_null,
    unpivot_sql,
)
from rarecast.plans.profiling_sql import numeric_summary_sql
from rarecast.schema import INPUTS, REQUIRED_NUMERIC_INPUTS, NUMERIC_INPUTS, TEXT_INPUTS

COMPLETE_PATIENTS = f"WITH {COMPLETE_CTE} SELECT * FROM complete"

IMPUTED_BMI = f"""
WITH learned AS (SELECT avg({finite_or_null('bmi')}) AS mean FROM patients),
people AS ({render_per_name("SELECT '{0}' AS source, id, bmi FROM {0}", ['patients', 'screenings'], ' UNION ALL ')})
SELECT source, id, coalesce({finite_or_null('people.bmi')}, mean) AS bmi,
       {finite_or_null('people.bmi')} IS NULL AND mean IS NOT NULL AS was_filled
FROM people, learned
"""

CATEGORY_CODES = f"SELECT id, {render_per_name('{0}::INTEGER AS {0}', TEXT_INPUTS)} FROM (SELECT id, {ENCODED_INPUTS} FROM patients)"

SCALED_MATRIX = f"WITH {FEATURE_MATRIX_CTE} SELECT * FROM matrix"

SCALED_SUMMARY = f"WITH {FEATURE_MATRIX_CTE} {numeric_summary_sql('matrix', INPUTS)}"

_VOCABULARY_CTE = f"""
vocabulary AS (
    SELECT column_name, value,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS place,
           row_number() OVER (ORDER BY list_position({list(TEXT_INPUTS)}, column_name), count(*) DESC, value) - 1
               AS slot
    FROM {unpivot_sql('fitted', TEXT_INPUTS, 'VARCHAR')} WHERE value IS NOT NULL GROUP BY column_name, value
)"""

_INDEX = """coalesce((SELECT place FROM vocabulary WHERE column_name = '{0}' AND value = {0}),
                     (SELECT count(*) FROM vocabulary WHERE column_name = '{0}'))::INTEGER AS {0}_idx"""

CATEGORY_INDEXES = f"""
WITH fitted AS (FROM patients), {_VOCABULARY_CTE}
SELECT id, {render_per_name(_INDEX, TEXT_INPUTS)} FROM screenings
"""


def _feature_slots_sql(source: str) -> str:
    return f"""(
    SELECT id, slot::INTEGER AS slot, column_name AS feature, value AS category, 1::DOUBLE AS slot_value
    FROM {unpivot_sql(source, TEXT_INPUTS, 'VARCHAR')} JOIN vocabulary USING (column_name, value)
    UNION ALL
    SELECT id, ((SELECT count(*) FROM vocabulary) + list_position({list(NUMERIC_INPUTS)}, column_name) - 1)::INT,
           column_name, NULL, value
    FROM {unpivot_sql(source, NUMERIC_INPUTS, 'DOUBLE')} WHERE value <> 0)"""


ONE_HOT_SLOTS = f"""
WITH fitted AS (FROM patients), {_VOCABULARY_CTE},
applied AS (FROM screenings WHERE {render_per_name('isfinite({0})', NUMERIC_INPUTS, ' AND ')})
SELECT * FROM {_feature_slots_sql('applied')}
"""

_IS_USABLE = render_per_name("isfinite({0})", REQUIRED_NUMERIC_INPUTS, " AND ")
_MEAN_BMI = f"(SELECT avg({finite_or_null('bmi')}) FROM patients WHERE {_IS_USABLE})"
_IMPUTED_COLUMNS = f"* REPLACE (coalesce({finite_or_null('bmi')}, {_MEAN_BMI}) AS bmi)"

SCALED_SLOTS = f"""
WITH fitted AS (SELECT {_IMPUTED_COLUMNS} FROM patients WHERE {_IS_USABLE}), {_VOCABULARY_CTE},
applied AS (SELECT {_IMPUTED_COLUMNS} FROM screenings WHERE {_IS_USABLE}),
sparse AS {_feature_slots_sql('fitted')},
deviations AS (
    SELECT slot, stddev_samp(coalesce(slot_value, 0)) AS std
    FROM (SELECT id, slot FROM fitted, (SELECT DISTINCT slot FROM sparse)) LEFT JOIN sparse USING (id, slot)
    GROUP BY slot
)
SELECT id, slot, slot_value / std AS slot_value FROM {_feature_slots_sql('applied')} JOIN deviations USING (slot) WHERE std > 0
"""
