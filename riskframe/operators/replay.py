"""Replay registry commands in order, so each approval is checked against the champion after all earlier commands.

Groups are independent, but order matters within a group, and group sizes can be heavily skewed. Commands are therefore
range-partitioned by group and time, which splits a long history into consecutive chunks (the ``stretch`` column). The
chunks are replayed in parallel from an estimated initial state. Each estimate is then corrected from the preceding
chunks, and chunks whose initial state changed are replayed again, until the result matches a sequential replay.

Only commands that can change a champion are processed row by row. A window function forward-fills the champion for the
rest. Each pass finalizes at least one more chunk per group, and because unconditional commands overwrite earlier state,
the replay usually converges in two or three passes. The driver only collects a state of at most 50 versions per chunk.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.operators.aggregates import aggregate, union_by_name
from riskframe.operators.approvals import (
    CONTESTED,
    APPROVAL_STATUS_SQL,
    precheck_decisions,
    final_outcome_sql,
)
from riskframe.operators.partitioning import lookup
from riskframe.operators.registry import (
    APPROVED,
    CHAMPION_MARGIN,
    LOOKBACK_VERSIONS,
    get_latest_versions,
    with_metrics,
)
from riskframe.session import compute_task_count
from riskframe.sources.local import create_local_dataframe
from riskframe.sources.storage import materialize

_SORT_KEYS = ("group_id", "decided_at", "decision_id")
_COMMANDS_PER_CHUNK = (500, 1_000_000)
_CAN_CHANGE_CHAMPION = (
    f"rank_no IS NOT NULL AND (outcome = '{CONTESTED}' OR approves IS NOT NULL)"
)

_CHANGES_SCHEMA = "stretch INT, rank_no INT, model_id BIGINT, auprc DOUBLE"
_CHAMPION_HISTORY_SCHEMA = "stretch INT, group_id BIGINT, step BIGINT, champion_model_id BIGINT, champion_auprc DOUBLE"

# A group's candidate versions, keyed by recency rank: (model_id, average precision) if approved, else _NO_MODEL.
ModelEntry = tuple[int | None, float | None]
GroupState = dict[int, ModelEntry]
_NO_MODEL = (None, None)

# (chunk id, group id)
ChunkKey = tuple[int, int]


class _Command(NamedTuple):
    stretch: int
    group_id: int
    step: int
    model_id: int
    rank_no: int
    auprc: float
    approves: bool | None


def _replay_commands(
    commands: pa.Table, openings: Mapping[ChunkKey, GroupState], margin: float
) -> Iterator[tuple[_Command, ModelEntry, ModelEntry]]:
    """Yield each command that takes effect, with the resulting entry at its rank and the resulting champion.

    ``openings`` maps each chunk key to the group's initial state in that chunk.
    """
    sorted_commands = commands.sort_by("step")
    chunk_key = None
    approved = {}
    for command in map(
        _Command._make,
        zip(*(sorted_commands[name].to_pylist() for name in _Command._fields)),
    ):
        if chunk_key != (chunk_key := (command.stretch, command.group_id)):
            approved = dict(openings.get(chunk_key, {}))
        if command.approves is None and approved:
            champion_id, champion_auprc = approved[min(approved)]
            if (
                champion_id != command.model_id
                and command.auprc - champion_auprc < margin
            ):
                continue
        if command.approves is False:
            approved.pop(command.rank_no, None)
        else:
            approved[command.rank_no] = (command.model_id, command.auprc)
        yield command, approved.get(command.rank_no, _NO_MODEL), (
            approved[min(approved)] if approved else _NO_MODEL
        )


def _to_arrow_table(rows: Sequence[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def _build_timeline(
    decisions_df: DataFrame, versions_df: DataFrame, stretches: int | None
) -> DataFrame:
    """Return all commands with their chunk id (``stretch``) and sequence number (``step``).

    Approvals already in the registry snapshot have no timestamp or decision id, so they sort first.
    """
    candidates_df = get_latest_versions(versions_df, LOOKBACK_VERSIONS).where(
        "status = 'Completed'"
    )
    snapshot_approvals_df = with_metrics(
        candidates_df.where(f"approval = '{APPROVED}'"), ["avg_precision"]
    ).selectExpr(
        "group_id", "model_id", "rank_no", "avg_precision", "'approved' AS outcome"
    )
    prechecked_df = materialize(
        precheck_decisions(decisions_df, versions_df).drop("approver", "reason")
    )
    ranked_decisions_df = lookup(
        prechecked_df,
        candidates_df.select("model_id", "rank_no"),
        ["model_id"],
        salt_by=["decision_id"],
    )
    commands_df = union_by_name(
        [ranked_decisions_df, snapshot_approvals_df]
    ).selectExpr(
        *_SORT_KEYS,
        "model_id",
        "rank_no",
        "coalesce(avg_precision, 0D) AS auprc",
        "outcome",
        f"{APPROVAL_STATUS_SQL} = '{APPROVED}' AS approves",
    )
    materialized_df = materialize(commands_df)
    stretches = stretches or compute_task_count(
        materialized_df.sparkSession, materialized_df.count(), *_COMMANDS_PER_CHUNK
    )
    sorted_df = materialized_df.repartitionByRange(
        stretches, *_SORT_KEYS
    ).sortWithinPartitions(*_SORT_KEYS)
    # Materialize so chunks and their order are stable across passes and retries, and a pass can skip converged chunks.
    return materialize(
        sorted_df.withColumns(
            {"stretch": F.spark_partition_id(), "step": F.monotonically_increasing_id()}
        )
    )


def _closing_changes(
    timeline: DataFrame,
    places: Sequence[ChunkKey],
    openings: Mapping[ChunkKey, GroupState],
    margin: float,
) -> dict[int, GroupState]:
    """Replay the chunk keys in ``places`` and return the final entry of each changed rank, keyed by chunk id."""
    spark = timeline.sparkSession
    schema = to_arrow_schema(StructType.fromDDL(_CHANGES_SCHEMA))

    def compute_chunk_changes(commands: pa.Table) -> pa.Table:
        updates = _replay_commands(commands, openings, margin)
        final_entries = {
            (command.stretch, command.rank_no): entry for command, entry, _ in updates
        }
        return _to_arrow_table(
            [(*key, *entry) for key, entry in final_entries.items()], schema
        )

    changes = {chunk_id: {} for chunk_id, _ in places}
    chunk_keys_df = F.broadcast(
        create_local_dataframe(spark, places, "stretch INT, group_id BIGINT")
    )
    stale_chunks_df = timeline.where(F.col("stretch").isin(list(changes)))
    commands_df = stale_chunks_df.where(_CAN_CHANGE_CHAMPION).join(
        chunk_keys_df, chunk_keys_df.columns
    )
    for chunk_id, rank_no, *entry in (
        commands_df.groupBy("stretch")
        .applyInArrow(compute_chunk_changes, _CHANGES_SCHEMA)
        .collect()
    ):
        changes[chunk_id][rank_no] = tuple(entry)
    return changes


def _compute_initial_states(
    timeline: DataFrame, margin: float
) -> dict[ChunkKey, GroupState]:
    """Compute a group's initial state in each chunk that continues its history from the previous chunk."""
    with_group_df = timeline.where("group_id IS NOT NULL")
    chunk_ranges = sorted(
        aggregate(
            with_group_df,
            ["stretch"],
            "min(group_id) AS first",
            "max(group_id) AS last",
        ).collect()
    )
    successors = {
        (previous.stretch, previous.last): (current.stretch, current.first)
        for previous, current in pairwise(chunk_ranges)
        if previous.last == current.first
    }
    initial_states, changes, stale_keys = {}, {}, list(successors)
    while stale_keys:
        changes |= _closing_changes(timeline, stale_keys, initial_states, margin)
        previous_states, initial_states = initial_states, {}
        for chunk_key, next_key in successors.items():
            final_state = initial_states.get(chunk_key, {}) | changes[chunk_key[0]]
            initial_states[next_key] = {
                rank_no: entry
                for rank_no, entry in final_state.items()
                if entry != _NO_MODEL
            }
        stale_keys = [
            key
            for key in successors
            if initial_states.get(key, {}) != previous_states.get(key, {})
        ]
    return initial_states


def _build_champion_history(
    timeline: DataFrame, openings: Mapping[ChunkKey, GroupState], margin: float
) -> DataFrame:
    """Return the champion at the start of each chunk and after each command that took effect."""
    schema = to_arrow_schema(StructType.fromDDL(_CHAMPION_HISTORY_SCHEMA))

    def compute_chunk_champions(commands: pa.Table) -> pa.Table:
        updates = _replay_commands(commands, openings, margin)
        return _to_arrow_table(
            [(*command[:3], *champion) for command, _, champion in updates], schema
        )

    initial_champions = [
        (*chunk_key, -1, *state[min(state)])
        for chunk_key, state in openings.items()
        if state
    ]
    commands_by_chunk = (
        timeline.where(_CAN_CHANGE_CHAMPION)
        .select(*_Command._fields)
        .groupBy("stretch")
    )
    champions_df = commands_by_chunk.applyInArrow(
        compute_chunk_champions, _CHAMPION_HISTORY_SCHEMA
    )
    return champions_df.union(
        create_local_dataframe(
            timeline.sparkSession, initial_champions, _CHAMPION_HISTORY_SCHEMA
        )
    )


def replay_decisions(
    decisions_df: DataFrame,
    versions_df: DataFrame,
    margin: float = CHAMPION_MARGIN,
    stretches: int | None = None,
) -> DataFrame:
    """Replay decisions in time and id order, returning each one's ``champion_before`` and ``outcome``.

    ``stretches`` sets the number of chunks, which by default is derived from the number of commands.
    """
    timeline = _build_timeline(decisions_df, versions_df, stretches)
    champion_history_df = _build_champion_history(
        timeline, _compute_initial_states(timeline, margin), margin
    ).selectExpr(
        "stretch",
        "group_id",
        "step",
        "struct(champion_model_id, champion_auprc) AS reign",
    )
    window_spec = "PARTITION BY stretch, group_id ORDER BY step, reign IS NOT NULL ROWS UNBOUNDED PRECEDING"
    return (
        union_by_name([timeline, champion_history_df])
        .selectExpr(
            "decision_id",
            "model_id",
            "auprc",
            "outcome",
            f"last(reign, true) OVER ({window_spec}) AS reign",
        )
        .where("decision_id IS NOT NULL")
        .selectExpr("*", "auprc AS avg_precision", "reign.*")
        .selectExpr(
            "decision_id",
            "champion_model_id AS champion_before",
            f"{final_outcome_sql(margin)} AS outcome",
        )
    )
