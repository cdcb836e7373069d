"""Streaming user updates that handle late, out-of-order and duplicate requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.operators.updates import get_latest_changes, update_with_touch
from rollbook.sources.table import Table
from rollbook.streaming.runner import run_stateful_batches


def keep_users_current(requests: DataFrame, users: Table, checkpoint_dir: str) -> None:
    """Merge new update requests into ``users`` with one atomic write per batch.

    The streaming state holds the latest change per user and column, so an older request that arrives
    late does not overwrite it. ``updated_at`` is set to the time the user's latest request was received.
    """

    def merge_batch(changes_df: DataFrame, batch_label: str) -> None:
        users.merge(
            update_with_touch(users.read(), changes_df, "id", touched_at="received_at"),
            batch_label,
        )

    run_stateful_batches(
        get_latest_changes(requests), merge_batch, checkpoint_dir, "update"
    )
