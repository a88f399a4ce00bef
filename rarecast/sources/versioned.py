"""Parquet tables updated in numbered, atomic steps.

Each step is a separate output and is committed once a write attempt produces a ``_SUCCESS`` marker.
Readers therefore never see partial writes, and writing a step is idempotent.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rarecast.operators.stacking import union_all
from rarecast.sources import files
from rarecast.sources.sinks import VERSION_GLOB, resolve_current_version, write_table

_STEP_PREFIX = "step-"


@dataclass(frozen=True)
class SteppedTable:
    """A table of numbered steps under ``path``. Read all steps for append-only data, or the last for a snapshot."""

    spark: SparkSession
    path: str

    def steps(self) -> list[int]:
        """Return the committed step numbers in ascending order."""
        committed_dirs = files.list_committed_dirs(
            self.spark, f"{self.path}/{_STEP_PREFIX}*/{VERSION_GLOB}"
        )
        return sorted(
            {
                int(version_dir.split("/")[-2].removeprefix(_STEP_PREFIX))
                for version_dir in committed_dirs
            }
        )

    def write(self, step: int, df: DataFrame) -> None:
        """Write ``df`` as the given step, unless that step is already committed."""
        if not files.list_committed_dirs(
            self.spark, f"{self._folder(step)}/{VERSION_GLOB}"
        ):
            write_table(df, self._folder(step))

    def read(self, steps: Sequence[int] | None = None) -> DataFrame:
        """Read the given steps, or all committed steps by default."""
        steps = self.steps() if steps is None else steps
        if not steps:
            raise FileNotFoundError(f"Nothing has been written to {self.path} yet.")
        return self.spark.read.parquet(
            *[resolve_current_version(self.spark, self._folder(step)) for step in steps]
        )

    def _folder(self, step: int) -> str:
        return f"{self.path}/{_STEP_PREFIX}{step:08d}"


class UpsertTable:
    """A keyed, merge-on-read table that applies upserts in numbered steps.

    ``merge_fn`` reduces the rows for each key, for example to the latest record or a sum. It must give the same
    result whether rows are merged all at once or incrementally. Each step then stores only its own changes, and
    the table is compacted into a snapshot every ``snapshot_interval`` steps. Snapshots are listed only when the
    table is opened, so the cost of a step does not grow with the number of earlier steps.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        snapshot_interval: int = 16,
    ):
        self._spark, self._path = spark, path
        self._combine = merge_fn
        self._snapshot_every = snapshot_interval
        self._snapshots = SteppedTable(spark, f"{path}/snapshots")
        self._latest = max(self._snapshots.steps(), default=None)

    def upsert(self, step: int, df: DataFrame) -> None:
        """Upsert ``df`` as the given step. Step numbers must increase; steps already applied are ignored."""
        if self._latest is None:
            self._write_snapshot(step, df)
            return
        applied_steps = [self._latest, *self._changes().steps()]
        if step <= applied_steps[-1]:
            return
        if len(applied_steps) < self._snapshot_every:
            self._changes().write(step, self._combine(df))
        else:
            self._write_snapshot(step, union_all([df, *self._stored()]))

    def read(self) -> DataFrame:
        """Read the table as of the last committed step."""
        stored_dfs = self._stored()
        return (
            self._combine(union_all(stored_dfs))
            if len(stored_dfs) > 1
            else stored_dfs[0]
        )

    def _write_snapshot(self, step: int, df: DataFrame) -> None:
        self._snapshots.write(step, self._combine(df))
        self._latest = step

    def _changes(self) -> SteppedTable:
        return SteppedTable(
            self._spark, f"{self._path}/changes/since-{self._latest:08d}"
        )

    def _stored(self) -> list[DataFrame]:
        """Return the latest snapshot and any changes committed after it."""
        snapshot_df = self._snapshots.read(
            [] if self._latest is None else [self._latest]
        )
        return (
            [snapshot_df, self._changes().read()]
            if self._changes().steps()
            else [snapshot_df]
        )
