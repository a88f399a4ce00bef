"""A boosted-tree model and its preprocessing, stored as one row of a model table and scored in native Spark SQL."""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, desc, expr, forall, transform, when

from rarecast.functions.risk import predict_label, sigmoid
from rarecast.functions.values import is_finite
from rarecast.operators.cleaning import fill_missing
from rarecast.runtime import create_small_dataframe
from rarecast.schema import IMPUTED_INPUT, NUMERIC_INPUTS
from rarecast.sources.sinks import read_output, write_table
from rarecast.sources.tables import SCHEMAS

_MAX_CHAINED_TERMS = 32


class FeatureSlot(NamedTuple):
    """A numeric feature, or the one-hot indicator for one ``category`` of a categorical feature, divided by ``std``."""

    feature: str
    category: str | None
    std: float

    def value(self) -> Column:
        if self.category is None:
            return col(self.feature) / self.std
        return when(col(self.feature) == self.category, 1 / self.std).otherwise(0.0)


class Node(NamedTuple):
    """A tree node: a leaf if ``slot`` is None, otherwise a split that sends values <= ``threshold`` to the left."""

    tree: int
    node: int
    slot: int | None
    threshold: float | None
    left_node: int | None
    right_node: int | None
    leaf_value: float | None
    gain: float | None
    n_rows: int


@dataclass(frozen=True)
class BoostedModel:
    """The fitted state needed for scoring: the BMI imputation value, the feature layout and the trees."""

    version: int
    bmi_fill: float
    slots: tuple[FeatureSlot, ...]
    tree_weights: tuple[float, ...]
    nodes: tuple[Node, ...]

    @classmethod
    def from_row(cls, row: Row) -> "BoostedModel":
        slots = tuple(FeatureSlot(**slot.asDict()) for slot in row.slots)
        nodes = tuple(Node(**node.asDict()) for node in row.nodes)
        return cls(
            row.model_version, row.bmi_fill, slots, tuple(row.tree_weights), nodes
        )

    @classmethod
    def load_newest(
        cls, spark: SparkSession, path: str, count: int
    ) -> list["BoostedModel"]:
        """Load up to ``count`` of the latest models from the table at ``path``, in descending version order."""
        rows = get_latest_models(
            read_output(spark, path, SCHEMAS["saved_models"]), count
        ).collect()
        if not rows:
            raise ValueError(f"There is no model in {path}.")
        return [cls.from_row(row) for row in rows]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedModel":
        """Load the model with the highest version from the table at ``path``."""
        return cls.load_newest(spark, path, 1)[0]

    def to_table(self, spark: SparkSession) -> DataFrame:
        row = (self.version, self.bmi_fill, self.slots, self.tree_weights, self.nodes)
        return create_small_dataframe(spark, [row], SCHEMAS["saved_models"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a model table containing only this model, overwriting any existing table."""
        write_table(self.to_table(spark), path)

    def root(self, tree_id: int) -> Node:
        return self._by_number[tree_id, 0]

    def children(self, split: Node) -> tuple[Node, Node]:
        return (
            self._by_number[split.tree, split.left_node],
            self._by_number[split.tree, split.right_node],
        )

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute missing BMI with the value saved at training time."""
        return fill_missing(df, IMPUTED_INPUT, self.bmi_fill)

    def predict(self, df: DataFrame) -> DataFrame:
        """Impute missing BMI, then score the rows."""
        return self.score(self.fill(df))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``margin``, ``risk`` and ``prediction``; all are null if a numeric feature is missing.

        The trees compile to one SQL expression, so batch and streaming scoring need no shuffle or Python UDF.
        """
        used_slots = sorted({node.slot for node in self.nodes} - {None})
        slot_cols = {
            f"_slot_{slot_idx}": self.slots[slot_idx].value() for slot_idx in used_slots
        }
        tree_exprs = [
            self._as_sql(self.root(tree_id), weight)
            for tree_id, weight in enumerate(self.tree_weights)
        ]
        # Higher-order functions keep both projections out of whole-stage code generation, which would put slots
        # and trees into one method that is too large for the JIT compiler and runs several times slower.
        finite_flags = transform(array(*NUMERIC_INPUTS), is_finite)
        margin = when(
            forall("_present", lambda flag: flag), expr(_sum_as_sql(tree_exprs))
        )
        return (
            df.withColumns({**slot_cols, "_present": finite_flags})
            .withColumn("margin", margin)
            .drop(*slot_cols, "_present")
            .withColumn("risk", sigmoid(2 * col("margin")))
            .withColumn("prediction", predict_label(col("risk")))
        )

    @cached_property
    def _by_number(self) -> dict[tuple[int, int], Node]:
        return {(node.tree, node.node): node for node in self.nodes}

    def _as_sql(self, node: Node, weight: float) -> str:
        if node.slot is None:
            return f"{weight * node.leaf_value!r}D"
        left, right = (self._as_sql(child, weight) for child in self.children(node))
        return f"if(_slot_{node.slot} <= {node.threshold!r}D, {left}, {right})"


def score_with_models(df: DataFrame, **models: BoostedModel) -> DataFrame:
    """Add a risk column per model, named by its keyword, in one scan. Each model imputes BMI with its own value."""
    result_df = df.withColumn("_unfilled", col(IMPUTED_INPUT))
    for name, model in models.items():
        scored_df = model.predict(result_df).select(
            *result_df.columns, col("risk").alias(name)
        )
        result_df = scored_df.withColumn(IMPUTED_INPUT, col("_unfilled"))
    return result_df.drop("_unfilled")


def get_latest_models(models_df: DataFrame, count: int = 1) -> DataFrame:
    """Return the ``count`` rows of a model table with the highest versions."""
    return models_df.orderBy(desc("model_version")).limit(count)


def _sum_as_sql(terms: list[str]) -> str:
    """Build a SQL sum, halving long lists recursively because one long chain would overflow the JVM stack."""
    if len(terms) <= _MAX_CHAINED_TERMS:
        return " + ".join(terms) or "0D"
    mid = len(terms) // 2
    return f"({_sum_as_sql(terms[:mid])}) + ({_sum_as_sql(terms[mid:])})"
