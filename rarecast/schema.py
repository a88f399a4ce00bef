"""Patient record schema: column names, types, allowed values, defaults and roles."""

import sys
from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition and its allowed values.

    Strings must be one of ``categories``; numbers must be between ``low`` and ``high``, inclusive.
    ``default`` is used when a request omits the field. Fields without a default are required.
    """

    name: str
    dtype: str
    categories: tuple[str, ...] = ()
    low: float = 0
    high: float = sys.float_info.max
    default: str | int | float | None = None
    spelling: str | None = None

    @property
    def is_text(self) -> bool:
        return self.dtype == "string"

    @property
    def external_name(self) -> str:
        """The name used in CSV headers and JSON requests."""
        return self.spelling or self.name


KEY = "id"
LABEL = "stroke"

# The model inputs in feature order, with their allowed values and request defaults.
# Each category is encoded as its index.
GENDER = Field("gender", "string", ("Male", "Female", "Other"), default="Male")
INPUT_FIELDS = (
    GENDER,
    Field("age", "double", high=120),
    Field("hypertension", "int", high=1, default=0),
    Field("heart_disease", "int", high=1, default=0),
    Field("ever_married", "string", ("Yes", "No"), default="No"),
    Field(
        "work_type",
        "string",
        ("Private", "Self-employed", "Govt_job", "children", "Never_worked"),
        default="Private",
    ),
    Field(
        "residence_type",
        "string",
        ("Urban", "Rural"),
        default="Urban",
        spelling="Residence_type",
    ),
    Field("avg_glucose_level", "double"),
    Field("bmi", "double", default=25.0),
    Field(
        "smoking_status",
        "string",
        ("formerly smoked", "never smoked", "smokes", "Unknown"),
        default="Unknown",
    ),
)
LABEL_FIELD = Field(LABEL, "int", high=1)
ATTRIBUTE_FIELDS = (*INPUT_FIELDS, LABEL_FIELD)
GROUPING_FIELDS = tuple(field for field in INPUT_FIELDS if field.dtype != "double")

INPUTS = tuple(field.name for field in INPUT_FIELDS)
ATTRIBUTES = (*INPUTS, LABEL)
TEXT_INPUTS = tuple(field.name for field in INPUT_FIELDS if field.is_text)
NUMERIC_INPUTS = tuple(field.name for field in INPUT_FIELDS if not field.is_text)
NUMERIC_ATTRIBUTES = (*NUMERIC_INPUTS, LABEL)
CONTINUOUS_INPUTS = tuple(
    field.name for field in INPUT_FIELDS if field.dtype == "double"
)
DISCRETE_ATTRIBUTES = tuple(
    name for name in ATTRIBUTES if name not in CONTINUOUS_INPUTS
)

# The boosted tree model imputes missing values for one numeric input and requires all the others.
IMPUTED_INPUT = "bmi"
REQUIRED_NUMERIC_INPUTS = tuple(
    name for name in NUMERIC_INPUTS if name != IMPUTED_INPUT
)
