"""Shared fragments for the DuckDB reference SQL: predicates, input parsing and scoring."""

from collections.abc import Callable, Iterable

from rarecast.schema import (
    ATTRIBUTE_FIELDS,
    ATTRIBUTES,
    INPUT_FIELDS,
    INPUTS,
    CONTINUOUS_INPUTS,
    NUMERIC_INPUTS,
    TEXT_INPUTS,
    Field,
)
from rarecast.sources.deliveries import COLUMNS, HEADER_LINE


def render_per_name(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render ``template`` with each name in place of ``{0}`` and join the results."""
    return separator.join(template.format(name) for name in names)


def render_per_field(
    render: Callable[[Field], str], fields: Iterable[Field], separator: str = ", "
) -> str:
    return separator.join(map(render, fields))


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def in_domain(field: Field, value: str | None = None) -> str:
    value = value or field.name
    if field.is_text:
        return f"{value} IN {field.categories}"
    if field.dtype == "int":
        return f"{value} IN (0, 1)"
    # isfinite is required: DuckDB may optimize away a range check using Parquet statistics, which exclude NaN.
    return f"(isfinite({value}) AND {value} BETWEEN {field.low} AND {field.high})"


def encode_field(field: Field) -> str:
    return (
        f"list_position({list(field.categories)}, {field.name}) - 1"
        if field.is_text
        else field.name
    )


def number(text: str) -> str:
    is_numeric = rf"regexp_full_match({text}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
    return f"CASE WHEN {is_numeric} THEN {finite_or_null(f'try_cast({text} AS DOUBLE)')} END"


def cast_field(field: Field) -> str:
    if field.is_text:
        return field.name
    value = number(field.name)
    return (
        value
        if field.dtype == "double"
        else f"CASE WHEN {value} % 1 = 0 THEN try_cast({value} AS INTEGER) END"
    )


def ratio(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def risk_level_sql(risk: str) -> str:
    return f"""CASE WHEN {risk} IS NULL THEN 'Unknown' WHEN {risk} > 0.8 THEN 'High'
                    WHEN {risk} > 0.5 THEN 'Medium' ELSE 'Low' END"""


def unpivot_sql(
    source: str, columns: Iterable[str], dtype: str, id_columns: str = "id, stroke"
) -> str:
    """Build a subquery that unpivots ``columns`` of ``source`` to (``id_columns``, column_name, value) rows."""
    select_template = f"SELECT {id_columns}, '{{0}}' AS column_name, {{0}}::{dtype} AS value FROM {source}"
    return f"({render_per_name(select_template, columns, ' UNION ALL ')})"


def score_sql(source: str, model: str = "current_model") -> str:
    """Build a subquery that adds margin, risk and prediction to ``source``, which must have a unique ``id``."""
    text_value = f"CASE s.feature {render_per_name('WHEN {0!r} THEN p.{0}', TEXT_INPUTS, ' ')} END"
    numeric_value = f"CASE s.feature {render_per_name('WHEN {0!r} THEN p.{0}', NUMERIC_INPUTS, ' ')} END"
    return f"""(
    WITH RECURSIVE
    nodes AS (SELECT unnest(nodes, recursive := true) FROM {model}),
    slots AS (SELECT generate_subscripts(slots, 1) - 1 AS slot, unnest(slots, recursive := true) FROM {model}),
    trees AS (SELECT generate_subscripts(tree_weights, 1) - 1 AS tree, unnest(tree_weights) AS w FROM {model}),
    walk AS (
        SELECT id, tree, 0 AS node FROM {source}, trees WHERE {render_per_name('isfinite({0})', NUMERIC_INPUTS, ' AND ')}
        UNION ALL
        SELECT id, tree,
               if(if(s.category IS NULL, {numeric_value}, if({text_value} = s.category, 1, 0)) / s.std <= n.threshold,
                  n.left_node, n.right_node)
        FROM walk JOIN nodes n USING (tree, node) JOIN slots s USING (slot) JOIN {source} p USING (id)
    ),
    margins AS (
        SELECT id, sum(w * leaf_value ORDER BY tree) AS margin
        FROM walk JOIN nodes USING (tree, node) JOIN trees USING (tree) WHERE slot IS NULL GROUP BY id
    )
    SELECT *, 1 / (1 + exp(-2 * margin)) AS risk, (risk > 0.5)::INTEGER AS prediction
    FROM {source} LEFT JOIN margins USING (id))"""


CLEAN_ATTRIBUTES = ", ".join(
    f"{finite_or_null(name)} AS {name}" if name in CONTINUOUS_INPUTS else name
    for name in ATTRIBUTES
)
IS_COMPLETE = " AND ".join(
    f"isfinite({name})" if name in CONTINUOUS_INPUTS else f"{name} IS NOT NULL"
    for name in ATTRIBUTES
)
ENCODED_INPUTS = render_per_field(
    lambda field: f"{encode_field(field)} AS {field.name}", INPUT_FIELDS
)
_HAS_ALLOWED_INPUTS = render_per_field(in_domain, INPUT_FIELDS, " AND ")

LABELLED_CTE = "labelled AS (SELECT * FROM patients WHERE stroke IN (0, 1))"
COMPLETE_CTE = f"complete AS (SELECT * FROM patients WHERE {IS_COMPLETE})"
ENCODED_CTE = f"coded AS (SELECT id, {ENCODED_INPUTS}, stroke FROM patients WHERE {_HAS_ALLOWED_INPUTS} AND stroke IN (0, 1))"
CURRENT_MODEL_CTE = (
    "current_model AS (SELECT * FROM saved_models ORDER BY model_version DESC LIMIT 1)"
)
CASES_CTE = f"cases AS (SELECT *, {finite_or_null('probability[2]')} AS score FROM scored_cases)"

_SCALED_INPUTS = render_per_name(
    ratio("{0} - low_{0}", "high_{0} - low_{0}") + " AS {0}", INPUTS
)

# Defines ``matrix`` and ``screened``: the patients valid for training and screenings valid for scoring, min-max scaled.
FEATURE_MATRIX_CTE = f"""{ENCODED_CTE},
extremes AS (SELECT {render_per_name('min({0}) AS low_{0}, max({0}) AS high_{0}', INPUTS)} FROM coded),
matrix AS (SELECT id, {_SCALED_INPUTS}, stroke FROM coded, extremes),
screened AS (
    SELECT id, {_SCALED_INPUTS}, stroke
    FROM (SELECT id, {ENCODED_INPUTS}, stroke FROM screenings WHERE {_HAS_ALLOWED_INPUTS}), extremes
)"""

_RAW_FIELDS = ", ".join(
    f"nullif(nullif(fields[{index}], ''), 'N/A') AS {name}"
    for index, name in enumerate(COLUMNS, 1)
)

# Defines ``lines`` (flagged with ``is_record``), ``texts`` (raw string fields) and ``records`` (typed fields).
DELIVERIES_CTE = f"""
lines AS (
    SELECT line_id, file_name, line = '{HEADER_LINE}' AS is_header,
           [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields,
           len(fields) = 12 AND regexp_full_match(fields[1], '[0-9]{{1,18}}') AS is_record
    FROM patient_csv
),
texts AS (SELECT line_id, file_name, {_RAW_FIELDS} FROM lines WHERE is_record),
records AS (
    SELECT line_id, file_name, try_cast(id AS BIGINT) AS id,
           {render_per_field(lambda field: f'{cast_field(field)} AS {field.name}', ATTRIBUTE_FIELDS)}
    FROM texts
)"""


def _validate_field_sql(field: Field) -> str:
    value = "text" if field.is_text else "number"
    default = "NULL" if field.default is None else repr(field.default)
    return f"""
    SELECT request_id, '{field.name}' AS field, key IS NULL AS defaulted,
           if(key IS NULL, {default}, {value})::VARCHAR AS value,
           CASE WHEN key IS NULL THEN if({default} IS NULL, 'absent', NULL)
                WHEN type = 'NULL' THEN 'null_value'
                WHEN {value} IS NULL THEN '{'out_of_domain' if field.is_text else 'not_number'}'
                WHEN NOT {in_domain(field, value)} THEN 'out_of_domain' END AS reason
    FROM objects LEFT JOIN (FROM members WHERE key = '{field.external_name}') USING (request_id)"""


def _pivot_field_sql(field: Field) -> str:
    return f"try_cast(max(value) FILTER (field = '{field.name}') AS {field.dtype}) AS {field.name}"


# Defines ``requests`` (flagged with ``is_object``), ``judged`` (per-field validation results) and ``valid`` requests.
REQUESTS_CTE = f"""
requests AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object
    FROM score_requests
),
objects AS MATERIALIZED (SELECT request_id, body FROM requests WHERE is_object),
members AS MATERIALIZED (
    SELECT request_id, key, type, if(type = 'VARCHAR', value ->> '$', NULL) AS text,
           CASE WHEN type = 'VARCHAR' THEN {number("(value ->> '$')")}
                WHEN type = 'BOOLEAN' THEN if((value ->> '$') = 'true', 1, 0)
                ELSE try_cast(value ->> '$' AS DOUBLE) END AS number
    FROM objects, json_each(body) AS member
    QUALIFY row_number() OVER (PARTITION BY request_id, key ORDER BY member.id DESC) = 1
),
judged AS MATERIALIZED ({render_per_field(_validate_field_sql, INPUT_FIELDS, ' UNION ALL ')}),
valid AS MATERIALIZED (
    SELECT request_id AS id, request_id, caller_id, patient_id, requested_at,
           {render_per_field(_pivot_field_sql, INPUT_FIELDS)}
    FROM judged JOIN requests USING (request_id) GROUP BY ALL HAVING count(reason) = 0
)"""

# Also defines ``answers``: the valid requests, scored by the current model.
RESPONSES_CTE = f"{REQUESTS_CTE}, {CURRENT_MODEL_CTE}, answers AS {score_sql('valid')}"
