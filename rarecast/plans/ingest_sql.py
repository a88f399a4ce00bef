"""DuckDB reference SQL for the ingest queries."""

from rarecast.plans.inputs_sql import (
    CLEAN_ATTRIBUTES,
    DELIVERIES_CTE,
    unpivot_sql,
    number,
    render_per_field,
    cast_field,
)
from rarecast.schema import ATTRIBUTE_FIELDS, Field
from rarecast.sources.deliveries import COLUMNS

TYPED_RECORDS = f"WITH {DELIVERIES_CTE} SELECT * EXCLUDE (line_id) FROM records"

INFERRED_TYPES = f"""
WITH {DELIVERIES_CTE}
SELECT file_name, column_name,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]{{1,18}}')) THEN 'bigint'
            WHEN count({number('value')}) = count(value) THEN 'double' ELSE 'string' END AS inferred_type,
       count(value) AS n_values
FROM {unpivot_sql('texts', COLUMNS, 'VARCHAR', 'file_name')} GROUP BY ALL
"""


def _cast_counts_sql(field: Field) -> str:
    is_failure = f"{field.name} IS NOT NULL AND {cast_field(field)} IS NULL"
    return f"""
    SELECT '{field.name}' AS column_name, count(*) - count({field.name}) AS n_marked,
           count({cast_field(field)}) AS n_parsed, count(*) FILTER ({is_failure}) AS n_failed,
           (SELECT {field.name} FROM texts WHERE {is_failure} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
               AS top_failure
    FROM texts"""


CAST_FAILURES = f"""
WITH {DELIVERIES_CTE}
{render_per_field(_cast_counts_sql, [field for field in ATTRIBUTE_FIELDS if not field.is_text], ' UNION ALL ')}
"""

UNIONED_SOURCES = f"""
WITH {DELIVERIES_CTE}
SELECT 'parquet' AS source, id, {CLEAN_ATTRIBUTES} FROM screenings
UNION ALL SELECT 'csv', id, {CLEAN_ATTRIBUTES} FROM records
"""

MERGED_PATIENTS = f"""
WITH {DELIVERIES_CTE}
SELECT id, 'kept' AS merge_action, {CLEAN_ATTRIBUTES} FROM patients ANTI JOIN records USING (id)
UNION ALL
SELECT id, if(id IN (SELECT id FROM patients), 'updated', 'inserted'), {CLEAN_ATTRIBUTES}
FROM records QUALIFY line_id = max(line_id) OVER (PARTITION BY id)
"""
