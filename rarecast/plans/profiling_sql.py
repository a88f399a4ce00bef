"""DuckDB reference SQL for the exact profiling queries."""

from rarecast.plans.inputs_sql import (
    CLEAN_ATTRIBUTES,
    COMPLETE_CTE,
    DELIVERIES_CTE,
    IS_COMPLETE,
    render_per_name,
    finite_or_null,
    unpivot_sql,
)
from rarecast.schema import (
    ATTRIBUTE_FIELDS,
    DISCRETE_ATTRIBUTES,
    CONTINUOUS_INPUTS,
    NUMERIC_ATTRIBUTES,
    TEXT_INPUTS,
)

_QUARTILES = "quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3"


def _missing_counts_sql(source: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{field.name}' AS column_name, {position} AS column_no, '{field.dtype}' AS data_type,
                   count(*) AS n_rows, count({field.name}) AS n_present, n_rows - n_present AS n_missing,
                   100 * n_missing / nullif(n_rows, 0) AS missing_percent
            FROM (SELECT {CLEAN_ATTRIBUTES} FROM {source})"""
        for position, field in enumerate(ATTRIBUTE_FIELDS, 1)
    )


def numeric_summary_sql(
    source: str, columns: tuple[str, ...] = NUMERIC_ATTRIBUTES
) -> str:
    template = f"""
        SELECT '{{0}}' AS column_name, count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS std,
               min(value) AS min_value, {_QUARTILES}, max(value) AS max_value
        FROM (SELECT {finite_or_null('{0}::DOUBLE')} AS value FROM {source})"""
    return render_per_name(template, columns, " UNION ALL ")


def _text_summary_sql(source: str) -> str:
    template = f"""
        SELECT '{{0}}' AS column_name, coalesce(sum(n), 0)::BIGINT AS n_values, count(*) AS n_distinct,
               first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_count
        FROM (SELECT {{0}} AS value, count(*) AS n FROM {source} WHERE {{0}} IS NOT NULL GROUP BY 1)"""
    return render_per_name(template, TEXT_INPUTS, " UNION ALL ")


def _stage_profile_sql(stage: str) -> str:
    summaries = (
        (
            "n_present AS present, n_missing AS missing, missing_percent",
            _missing_counts_sql(stage),
        ),
        ('n_distinct AS "distinct", top_count', _text_summary_sql(stage)),
        (
            "mean, std, min_value AS min, q1, median, q3, max_value AS max",
            numeric_summary_sql(stage),
        ),
    )
    return " UNION ALL ".join(
        f"""SELECT '{stage}' AS stage, column_name, statistic, result::DOUBLE AS result
            FROM (SELECT column_name, {columns} FROM ({summary_sql}))
            UNPIVOT INCLUDE NULLS (result FOR statistic IN (COLUMNS(* EXCLUDE (column_name))))"""
        for columns, summary_sql in summaries
    )


MISSING_VALUES = _missing_counts_sql("patients")
NUMERIC_SUMMARY = numeric_summary_sql("patients")
TEXT_SUMMARY = _text_summary_sql("patients")

STAGE_PROFILES = f"""
WITH {DELIVERIES_CTE}, raw AS MATERIALIZED (FROM records), complete AS (FROM raw WHERE {IS_COMPLETE})
{_stage_profile_sql('raw')} UNION ALL {_stage_profile_sql('complete')}
"""

VALUE_PROPORTIONS = f"""
WITH {COMPLETE_CTE}
SELECT column_name, value AS category, count(*) AS n_rows, n_rows / (SELECT count(*) FROM complete) AS share
FROM {unpivot_sql('complete', DISCRETE_ATTRIBUTES, 'VARCHAR')} GROUP BY 1, 2
"""

CLASS_SIZES = f"""
WITH sizes AS (
    SELECT stroke, count(id) AS n_rows
    FROM (VALUES (0), (1)) AS classes(stroke) LEFT JOIN patients USING (stroke) GROUP BY 1
)
SELECT stroke, n_rows, 100 * n_rows / nullif(sum(n_rows) OVER (), 0) AS class_percent,
       row_number() OVER (ORDER BY n_rows, stroke DESC) = 1 AS is_minority,
       max(n_rows) OVER () // nullif(min(n_rows) OVER (), 0) AS imbalance_ratio
FROM sizes
"""

FIRST_SEEN_VALUES = f"""
WITH {COMPLETE_CTE}
SELECT column_name, value AS category,
       (row_number() OVER (PARTITION BY column_name ORDER BY min(id)) - 1)::INTEGER AS value_no,
       min(id) AS first_id
FROM {unpivot_sql('complete', TEXT_INPUTS, 'VARCHAR')} GROUP BY 1, 2
"""

BOX_PLOT_STATS = f"""
WITH {COMPLETE_CTE}, measured AS {unpivot_sql('complete', CONTINUOUS_INPUTS, 'DOUBLE')},
boxes AS (SELECT column_name, {_QUARTILES} FROM measured GROUP BY 1),
fenced AS (
    SELECT *, q1 - 1.5 * (q3 - q1) - value > 1e-9 AS is_low, value - q3 - 1.5 * (q3 - q1) > 1e-9 AS is_high
    FROM measured JOIN boxes USING (column_name)
)
SELECT column_name, q1, median, q3,
       min(value) FILTER (NOT is_low AND NOT is_high) AS low_whisker,
       max(value) FILTER (NOT is_low AND NOT is_high) AS high_whisker,
       count(*) FILTER (is_low) AS n_low_outliers, count(*) FILTER (is_high) AS n_high_outliers
FROM fenced GROUP BY ALL
"""

CLASS_HISTOGRAMS = f"""
WITH {COMPLETE_CTE},
measured AS (
    SELECT *, min(value) OVER (PARTITION BY column_name) AS low, max(value) OVER (PARTITION BY column_name) AS high
    FROM {unpivot_sql('complete', CONTINUOUS_INPUTS, 'DOUBLE')} WHERE stroke IN (0, 1)
),
binned AS (
    SELECT *, len([i FOR i IN range(1, 10) IF value - (low + i * (high - low) / 10) > 1e-9])::INTEGER AS bin_no
    FROM measured
)
SELECT column_name, bin_no, stroke, count(*) AS n_rows, min(value) AS min_value, max(value) AS max_value,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name, bin_no) AS class_share
FROM binned GROUP BY 1, 2, 3
"""
