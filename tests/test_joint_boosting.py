from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from rarecast.models import joint_boosting
from tests.support import make_patient, table


def make_synthetic_patients(spark, n_rows=3000):
    """Generate synthetic patients with some nulls. One third has a higher stroke rate, higher BMI and a work type absent from the rest."""
    rng, patients = np.random.default_rng(0), []
    for patient_id in range(n_rows):
        age = float(rng.integers(20, 90))
        is_smoker = rng.random() < 0.3
        is_high_risk = patient_id % 3 == 0
        features = {
            "age": age,
            "bmi": (
                None
                if rng.random() < 0.1
                else round(rng.normal(27 + 4 * is_high_risk, 4), 1)
            ),
            "smoking_status": "smokes" if is_smoker else None,
            "work_type": (
                "Miner"
                if patient_id % 15 == 0
                else str(rng.choice(["Private", "Govt_job", "Self-employed"]))
            ),
        }
        patients.append(
            make_patient(
                patient_id,
                **features,
                stroke=int(
                    rng.random() < age / 400 + 0.2 * is_smoker + 0.2 * is_high_risk
                )
            )
        )
    return table(spark, "patients", patients)


def test_unique_columns_avoids_collisions_on_integer_overflow():
    codes = np.array(list(product([0, 2**32 - 1], repeat=5)) * 2, np.uint32).T
    unique_columns, inverse_indices = joint_boosting._unique_columns(codes)
    assert unique_columns.shape == (5, 32)
    assert (unique_columns[:, inverse_indices] == codes).all()
