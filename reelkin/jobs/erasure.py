"""Process erasure requests by deleting users from the stored state and the model's underlying counts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from reelkin.jobs.incremental import IncrementalTrainer
from reelkin.sources.users import UserStore
from reelkin.workspace import materialize_lookup_table, scratch_space


class ErasureResult(NamedTuple):
    """The published ``links``, and the paths of old table versions that need manual deletion (``left_behind``)."""

    links: DataFrame
    left_behind: list[str]


def erase_users(
    requests: DataFrame,
    batch_name: str,
    trainer: IncrementalTrainer,
    user_store: UserStore,
) -> ErasureResult:
    """Erase every ``user_id`` in a batch of requests, and publish the neighbours as if trained without those users.

    Null, unknown and already erased ids have no effect. After a failure, retry with the same ``batch_name`` before
    processing any other batch. Stop serving first, since each table supports only a single writer.

    Old versions written by ``trainer`` and ``user_store`` are purged. This library never deletes data from earlier
    runs, so those versions are reported instead, and the erasure is complete only once they are deleted.
    """
    with scratch_space(user_store.spark):
        user_ids = materialize_lookup_table(
            requests.select("user_id").dropna().distinct()
        )
        user_store.overwrite(
            user_store.read().join(user_ids, "user_id", "left_anti"), "erasure"
        )
        links = trainer.remove(user_ids, batch_name)
    return ErasureResult(
        links,
        [
            path
            for table in (user_store, *trainer.co_ratings.tables)
            for path in table.purge()
        ],
    )
