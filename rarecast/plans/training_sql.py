"""DuckDB reference SQL for the nearest-neighbour queries, using brute-force pairwise distances."""

from rarecast.plans.inputs_sql import FEATURE_MATRIX_CTE, render_per_name
from rarecast.schema import INPUTS


def _knn_vote_sql(source: str) -> str:
    return f"""(
    SELECT id, nearest, list_sum([voter.stroke FOR voter IN nearest])::INTEGER AS positive_votes,
           (2 * positive_votes > len(nearest))::INTEGER AS prediction
    FROM (
        SELECT id, min_by(struct_pack(patient, distance, stroke), (round(distance, 9), patient), 5) AS nearest
        FROM (SELECT a.id, b.id AS patient, b.stroke,
                     sqrt({render_per_name('(a.{0} - b.{0}) * (a.{0} - b.{0})', INPUTS, ' + ')}) AS distance
              FROM {source} a, matrix b)
        GROUP BY id))"""


SCREENING_VOTES = f"""
WITH {FEATURE_MATRIX_CTE}
SELECT id, nearest[1].patient AS nearest_id, nearest[-1].distance AS last_distance, positive_votes, prediction
FROM {_knn_vote_sql('screened')}
"""

PATIENT_VOTES = f"""
WITH {FEATURE_MATRIX_CTE}
SELECT id, stroke, positive_votes, prediction, avg((prediction = stroke)::INTEGER) OVER () AS training_accuracy
FROM {_knn_vote_sql('matrix')} JOIN matrix USING (id)
"""
