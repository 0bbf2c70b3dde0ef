"""Upsert a batch of rows into a table, keeping the latest record for each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.operators.joins import join_lookup
from millrace.operators.ranking import latest_per_key
from millrace.workspace import checkpoint, measure


def upsert(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Insert new keys from ``source`` into ``target`` and update existing ones.

    Only ``order_by`` determines the latest record, so batches can be replayed or arrive out of order. When the source
    keys are small enough to broadcast, unmatched ``target`` rows pass through without a shuffle.
    """
    updates = latest_per_key(source, keys, order_by)
    if target is None:
        return updates
    updates = checkpoint(updates)
    update_keys = measure(updates.select(*keys))
    if not update_keys.fits_broadcast:
        return latest_per_key(target.unionByName(updates), keys, order_by)
    candidates = join_lookup(target, update_keys, keys, "semi").unionByName(updates)
    return join_lookup(target, update_keys, keys, "anti").unionByName(
        latest_per_key(candidates, keys, order_by)
    )
