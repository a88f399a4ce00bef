"""Handle class imbalance with class weights, resampling or synthetic samples.

All operators expect labelled rows, whose label is 0 or 1.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    sequence,
    when,
)

from rarecast.errors import SingleClassError
from rarecast.functions.draws import poisson_from_uniform, uniform
from rarecast.operators.neighbours import nearest_neighbours
from rarecast.operators.ordering import add_row_positions
from rarecast.runtime import checkpoint

# Above this many expected copies per row, replication is split across multiple tasks.
COPIES_PER_RUN = 10_000


class ClassSizes(NamedTuple):
    """Row counts for class 0 and class 1."""

    negative: int
    positive: int

    @classmethod
    def of(cls, df: DataFrame, label: str) -> "ClassSizes":
        return cls(
            *df.agg(count_if(col(label) == 0), count_if(col(label) == 1)).first()
        )

    @property
    def minority(self) -> int:
        """The minority class label, or 1 on a tie."""
        return int(self.positive <= self.negative)

    @property
    def ratio(self) -> int:
        """The majority-to-minority imbalance ratio, rounded down."""
        self.require_both()
        return max(self) // min(self)

    def require_both(self) -> None:
        if not all(self):
            raise SingleClassError(*self)


def balanced_weights(labelled_df: DataFrame, label: str) -> DataFrame:
    """Add a ``weight`` column that sums to the row count and gives each observed class equal total weight."""
    sizes = ClassSizes.of(labelled_df, label)
    n_classes = sum(size > 0 for size in sizes)
    weight_0, weight_1 = (
        sum(sizes) / (n_classes * size) if size else 0.0 for size in sizes
    )
    return labelled_df.withColumn(
        "weight", when(col(label) == 1, weight_1).otherwise(weight_0)
    )


def filter_by_class(df: DataFrame, label: str, value: int) -> DataFrame:
    """Return the rows of one class. Rows with a null label are always excluded."""
    return df.filter(col(label) == value)


def sample_with_replacement(
    df: DataFrame, key: str | None, fraction: float, seed: int = 42
) -> DataFrame:
    """Sample each row a Poisson-distributed number of times with mean ``fraction``. ``copy_no`` numbers the copies.

    Without a unique ``key``, rows are first numbered by sorting on all columns. This requires a shuffle, but
    ensures duplicate rows are sampled independently.
    """
    keyed_df = df if key else add_row_positions(df, [], df.columns)
    n_copies = poisson_from_uniform(
        uniform(seed, "sample", key or "position"), fraction
    )
    return _replicate_rows(keyed_df, n_copies, fraction).select(*df.columns, "copy_no")


def oversample_minority(
    labelled_df: DataFrame, key: str | None, label: str, seed: int = 42
) -> DataFrame:
    """Keep the majority class and resample the minority class to roughly the same size. Adds ``copy_no``."""
    sizes = ClassSizes.of(labelled_df, label)
    return _replicate_rows(
        add_oversampling_weights(labelled_df, key, label, sizes, seed),
        col("copies"),
        sizes.ratio,
    ).drop("copies")


def add_oversampling_weights(
    labelled_df: DataFrame,
    key: str | None,
    label: str,
    sizes: ClassSizes,
    seed: int = 42,
) -> DataFrame:
    """Add each row's oversampling count as ``copies``, for estimators that accept sample weights.

    With a unique ``key`` this is one scan with no shuffle. Otherwise, the minority rows are numbered first.
    """
    minority_copies = poisson_from_uniform(
        uniform(seed, "sample", key or "position"), sizes.ratio
    )
    keyed_df = labelled_df
    if key is None:
        minority_df = add_row_positions(
            filter_by_class(labelled_df, label, sizes.minority), [], labelled_df.columns
        )
        keyed_df = filter_by_class(labelled_df, label, 1 - sizes.minority).unionByName(
            minority_df, allowMissingColumns=True
        )
    n_copies = when(col(label) == sizes.minority, minority_copies).otherwise(1)
    return keyed_df.select(*labelled_df.columns, n_copies.alias("copies"))


def generate_smote_samples(
    examples: DataFrame,
    continuous_columns: Sequence[str],
    n_neighbours: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Generate enough synthetic minority rows to roughly balance the classes (SMOTE; Chawla et al., 2002).

    ``examples`` must have ``id``, ``features`` and ``label``. Each new row is interpolated at a random fraction
    ``gap`` from ``base_id`` to ``neighbour_id``, one of the base row's nearest minority neighbours. Columns outside
    ``continuous_columns`` are copied from the base row, because categorical values cannot be interpolated.
    """
    sizes = ClassSizes.of(examples, "label")
    n_copies = sizes.ratio - 1 if min(sizes) > 1 else 0
    minority_df = checkpoint(filter_by_class(examples, "label", sizes.minority))
    neighbours_df = nearest_neighbours(
        minority_df, minority_df, n_neighbours + 1, carry=continuous_columns
    )
    neighbours_without_self = F.slice(
        F.filter("neighbours", lambda neighbour: neighbour["id"] != col("id")),
        1,
        n_neighbours,
    )
    replicated_df = _replicate_rows(
        neighbours_df.withColumn("neighbours", neighbours_without_self),
        lit(n_copies),
        n_copies,
    )

    neighbour_index = floor(
        uniform(seed, "partner", "id", "copy_no") * F.size("neighbours")
    ).cast("int")
    paired_df = replicated_df.withColumns(
        {
            "partner": get("neighbours", neighbour_index),
            "gap": uniform(seed, "gap", "id", "copy_no"),
        }
    )
    interpolated = {
        name: col(name) + col("gap") * (col("partner")[name] - col(name))
        for name in continuous_columns
    }
    return paired_df.withColumns(interpolated).select(
        col("id").alias("base_id"),
        "copy_no",
        col("partner.id").alias("neighbour_id"),
        "gap",
        *examples.drop("id", "features").columns,
    )


def _replicate_rows(
    df: DataFrame, n_copies: Column, expected_copies: float
) -> DataFrame:
    """Replicate each row ``n_copies`` times, with ``copy_no`` starting at 1."""
    counted_df = df.withColumn("_copies", n_copies)
    first, last = lit(1), col("_copies")
    if expected_copies > COPIES_PER_RUN:
        chunk_starts = explode(
            when(last > 0, sequence(first, last, lit(COPIES_PER_RUN)))
        )
        counted_df = counted_df.withColumn("_start", chunk_starts).repartition(
            df.sparkSession.sparkContext.defaultParallelism
        )
        first = col("_start")
        last = least(last, col("_start") + (COPIES_PER_RUN - 1))
    return counted_df.select(
        *df.columns, explode(when(last > 0, sequence(first, last))).alias("copy_no")
    )
