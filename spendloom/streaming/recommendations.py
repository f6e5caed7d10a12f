"""Track the state of each recommendation from a stream of snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendloom.operators import recommendations
from spendloom.operators.pruning import collect_distinct_dates
from spendloom.plans.warehouse import Warehouse
from spendloom.streaming import runner


def _upsert(warehouse: Warehouse, batch: DataFrame, _: str) -> None:
    """Merge a batch into the state table. Uses only min and max, so it is idempotent and order-independent."""
    table = warehouse.recommendation_state
    updates_df = recommendations.snapshots_to_states(batch)
    table.finish_update()
    matched_df = table.read().join(updates_df, "name", "left_semi")
    if affected_dates := collect_distinct_dates(
        matched_df.unionByName(updates_df), "last_seen"
    ):
        table.update(
            lambda existing_df: recommendations.merge_states(
                existing_df.unionByName(updates_df)
            ),
            last_seen=affected_dates,
        )


def stream_recommendation_state(
    warehouse: Warehouse,
    snapshots: DataFrame,
    continuous: runner.ContinuousMode | None = None,
) -> StreamingQuery:
    """Upsert incoming snapshots into ``recommendation_state``, one row per recommendation name.

    The table is partitioned by ``last_seen``, which avoids rewriting recommendations that no longer appear.
    """
    return runner.start(snapshots, warehouse, "recommendations", _upsert, continuous)


def read_recommendation_states(warehouse: Warehouse) -> DataFrame:
    """Read the stored states, flagging the recommendations that are present in the latest snapshot."""
    return recommendations.with_current_flag(warehouse.recommendation_state.read())
