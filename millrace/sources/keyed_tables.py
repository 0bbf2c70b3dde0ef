"""A merge-on-read table with one current row per key, where upsert cost is roughly proportional to the batch size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.ranking import latest_per_key
from millrace.operators.upsert import upsert
from millrace.sources.snapshots import Snapshots, format_snapshot_name
from millrace.workspace import measure


@dataclass(frozen=True)
class KeyedTable:
    """Stores each batch of changes as a snapshot and reads the latest row per key, ordered by ``recency``.

    Each merge compacts preceding snapshots as long as they are at most twice its accumulated size, and names the
    result after the last and first batch it covers. Snapshot sizes therefore decrease geometrically, so both the number
    of snapshots to read and write amplification grow only logarithmically with table size.
    """

    spark: SparkSession
    root: str
    keys: Sequence[str]
    recency: Sequence[str]

    def merge(self, batch_df: DataFrame, snapshot_id: str | None = None) -> None:
        """Upsert a batch under a numeric ``snapshot_id`` (default: the next). Skip IDs at or below the latest one."""
        active_names = self._live()
        latest_stored_id = (
            int(active_names[-1].partition("_")[0]) if active_names else -1
        )
        end_id = start_id = snapshot_id or format_snapshot_name(latest_stored_id + 1)
        if int(end_id) <= latest_stored_id:
            return
        changes = measure(latest_per_key(batch_df, self.keys, self.recency))
        merged_df, row_count = changes.frame, changes.rows
        while (
            active_names
            and (
                prev_count := (
                    prev_df := self._snapshots.read(active_names[-1:])
                ).count()
            )
            <= 2 * row_count
        ):
            merged_df = merged_df.unionByName(prev_df)
            row_count = row_count + prev_count
            start_id = active_names.pop().partition("_")[2]
        merged_df = (
            merged_df
            if start_id == end_id
            else latest_per_key(merged_df, self.keys, self.recency)
        )
        self._snapshots.write(f"{end_id}_{start_id}", merged_df)

    def current(self) -> DataFrame:
        """Return the current row per key. Rows in the largest snapshot with no later updates are not shuffled."""
        active_names = self._live()
        base_df = self._snapshots.read(active_names[:1])
        return (
            upsert(
                base_df, self._snapshots.read(active_names[1:]), self.keys, self.recency
            )
            if active_names[1:]
            else base_df
        )

    @property
    def _snapshots(self) -> Snapshots:
        return Snapshots(self.spark, self.root)

    def _live(self) -> list[str]:
        """Return the names of snapshots not superseded by compaction, oldest first."""
        active_names: list[str] = []
        for name in reversed(self._snapshots.names()):
            if (
                not active_names
                or name.partition("_")[0] < active_names[0].partition("_")[2]
            ):
                active_names.insert(0, name)
        return active_names
