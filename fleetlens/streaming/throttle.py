"""Per-key rate limiting of a table or a stream, evaluated in event-time order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from fleetlens.functions.columns import floor_div, is_true, fill_null
from fleetlens.functions.times import MINUTE, epoch_micros, micros
from fleetlens.operators.rows import keep_last_per_key
from fleetlens.operators.skew import join_skewed
from fleetlens.session import checkpoint
from fleetlens.sinks.output import JobOutput
from fleetlens.sinks.tables import Manifest, VersionedTable
from fleetlens.streaming import quotas
from fleetlens.streaming.keyed_table import HashPartitioner, TimePartitioner, KeyedTable
from fleetlens.streaming.runner import run_batches

cloudpickle.register_pickle_by_value(quotas)

_TIME_SLICE_MICROS = micros(MINUTE)
_TIMES_PER_ROW = 10_000
_STATE_SCHEMA = "quota_state array<bigint>"


def _extend_schema(schema: StructType, columns_ddl: str) -> StructType:
    return StructType([*schema, *StructType.fromDDL(columns_ddl)])


@dataclass(frozen=True)
class Throttle:
    """Rate limiter that applies ``quota`` per ``keys``, ordering hits by ``time``, then ``hit_id``.

    Fixed-window quotas are evaluated by ranking in the JVM. For other quotas, each key's hits are
    split at idle gaps into independent sessions (the ``stretch`` column), and a session with too
    few hits to exhaust the quota is allowed without further evaluation. The remaining sessions
    are "contested", and only their ids and timestamps are sent to Python. Each one-minute slice is
    reduced, in parallel, to the timestamps that can affect the quota; one task per session scans
    those to compute each slice's initial state; and the slices are then evaluated in parallel.
    """

    quota: quotas.Quota | quotas.FixedWindow
    keys: Sequence[Column | str]
    time: str
    hit_id: str

    def decide(self, hits: DataFrame) -> DataFrame:
        """Add an ``allowed`` column to a batch of deduplicated hits."""
        if isinstance(self.quota, quotas.FixedWindow):
            return self._rank(hits)
        return self._step(hits, seeds=None).drop("quota_state")

    def run(
        self, hits: DataFrame, output: JobOutput, partition_span: timedelta
    ) -> KeyedTable:
        """Rate-limit a stream into the ``decisions`` table, with the same result as :meth:`decide`.

        A late hit causes subsequent decisions to be recomputed. Each micro-batch reads only the
        partitions from shortly before its earliest hit onward.
        """
        is_fixed_window = isinstance(self.quota, quotas.FixedWindow)
        schema = _extend_schema(
            hits.schema,
            "allowed boolean" + ("" if is_fixed_window else f", {_STATE_SCHEMA}"),
        )
        partitioner = TimePartitioner(self.time, partition_span)
        decision_table = KeyedTable(
            output.table("decisions"),
            schema,
            [self.hit_id],
            partitioner,
            hidden=["quota_state"],
        )
        if is_fixed_window:
            process_batch = partial(self._rank_again, decision_table)
        elif self.quota.reach().memory is None:
            state_schema = self._closing_states(
                decision_table.revisions(()), partitioner
            ).schema
            state_table = KeyedTable(
                output.table("quotas"),
                state_schema,
                ["key", "period"],
                HashPartitioner("key"),
            )
            process_batch = partial(
                self._resume_from_closing_states, decision_table, state_table
            )
        else:
            process_batch = partial(self._resume_from_recent_hits, decision_table)
        run_batches(hits, process_batch, output)
        return decision_table

    def _key(self) -> Column:
        return struct(*self.keys).alias("key")

    def _slot(self, length: int) -> Column:
        """Return a struct of a hit's key and its epoch-aligned bucket of ``length`` microseconds."""
        return struct(
            self._key(), floor_div(epoch_micros(self.time), length).alias("number")
        )

    def _rank(self, hits: DataFrame) -> DataFrame:
        """Apply a fixed-window quota by comparing each hit with the last one its window allows.

        For the ranking, each task shuffles only the hits that fall within the limit.
        """
        windowed_hits = hits.withColumn("_window", self._slot(self.quota.window))
        sort_key = struct(self.time, self.hit_id)
        row_number = F.row_number().over(
            Window.partitionBy("_window").orderBy(self.time, self.hit_id)
        )
        last_allowed = (
            windowed_hits.select(
                "_window", sort_key.alias("_last"), row_number.alias("number")
            )
            .where(col("number") == self.quota.limit)
            .drop("number")
        )
        is_allowed = fill_null(sort_key <= col("_last"), self.quota.limit > 0)
        joined = join_skewed(windowed_hits, last_allowed, ["_window"], "left")
        return joined.select(*hits.columns, is_allowed.alias("allowed"))

    def _stored_near(
        self, decision_table: KeyedTable, batch: DataFrame, lookback: int
    ) -> DataFrame:
        """Read all partitions starting ``lookback`` microseconds before the batch's earliest hit."""
        earliest_micros = batch.select(F.min(epoch_micros(self.time))).first()[0]
        if earliest_micros is None:
            return decision_table.revisions(())
        first_partition = (earliest_micros - lookback) // micros(
            decision_table.partitioning.span
        )
        return decision_table.revisions(
            part for part in decision_table.parts() if part >= first_partition
        )

    def _rank_again(
        self, decision_table: KeyedTable, batch: DataFrame, batch_id: int
    ) -> None:
        window = self._slot(self.quota.window).alias("_window")
        stored = self._stored_near(decision_table, batch, self.quota.window).select(
            "*", window
        )
        same_window_hits = join_skewed(
            stored, batch.select(window).distinct(), ["_window"], "left_semi"
        )
        hits = checkpoint(
            batch.unionByName(same_window_hits.select(*batch.columns)).distinct()
        )
        decision_table.merge(self._rank(hits), batch_id)

    def _resume_from_recent_hits(
        self, decision_table: KeyedTable, batch: DataFrame, batch_id: int
    ) -> None:
        """Process a batch, looking back far enough to cover uncontested sessions, which store no state."""
        _, _, state_ttl, guaranteed_hits = self.quota.reach()
        decision_table.merge(
            self._revise(
                decision_table,
                batch,
                (guaranteed_hits + 1) * (state_ttl + _TIME_SLICE_MICROS),
            ),
            batch_id,
        )

    def _closing_states(
        self, decisions: DataFrame, partitioner: TimePartitioner
    ) -> DataFrame:
        period = partitioner.number().alias("period")
        states = decisions.select(self._key(), period, self.time, "quota_state")
        return keep_last_per_key(states, ["key", "period"], [self.time])

    def _resume_from_closing_states(
        self,
        decision_table: KeyedTable,
        state_table: KeyedTable,
        batch: DataFrame,
        batch_id: int,
    ) -> None:
        """Process a batch for a non-expiring quota, using the last state per key and partition."""
        previous_states = state_table.look_up(batch.select(self._key()))
        decisions = checkpoint(
            self._revise(decision_table, batch, None, previous_states)
        )
        state_table.merge(
            self._closing_states(decisions, decision_table.partitioning), batch_id
        )
        decision_table.merge(decisions, batch_id)

    def _revise(
        self,
        decision_table: KeyedTable,
        batch: DataFrame,
        lookback: int | None,
        previous_states: DataFrame | None = None,
    ) -> DataFrame:
        """Evaluate a batch, replaying each key's hits since its last state saved before the batch."""
        event_micros = epoch_micros(self.time)
        first_minute = (
            F.min(floor_div(event_micros, _TIME_SLICE_MICROS)) * _TIME_SLICE_MICROS
        )
        affected_keys = batch.groupBy(self._key()).agg(first_minute.alias("start"))
        stored = self._stored_near(
            decision_table, batch, (lookback or 0) + _TIME_SLICE_MICROS
        )
        history = join_skewed(stored.select("*", self._key()), affected_keys, ["key"])
        if lookback is not None:
            history = history.where(event_micros >= col("start") - lookback)
        states = history = checkpoint(decision_table.current(history))
        if previous_states is not None:
            affected_states = previous_states.join(affected_keys, "key")
            states = states.unionByName(affected_states, allowMissingColumns=True)
        seeds = (
            states.where((event_micros < col("start")) & col("quota_state").isNotNull())
            .groupBy("key")
            .agg(
                max_by("quota_state", event_micros).alias("seed"),
                F.max(event_micros).alias("settled"),
            )
        )
        hits_to_replay = join_skewed(history, seeds, ["key"], "left").where(
            fill_null(event_micros > col("settled"), True)
        )
        hits = checkpoint(
            batch.unionByName(hits_to_replay.select(*batch.columns)).distinct()
        )
        return self._step(hits, seeds.drop("settled"))

    def _step(self, hits: DataFrame, seeds: DataFrame | None) -> DataFrame:
        """Add ``allowed`` and, for contested hits, the ``quota_state`` at the end of their slice."""
        sliced_hits = hits.select(
            self.hit_id,
            epoch_micros(self.time).alias("_at"),
            self._slot(_TIME_SLICE_MICROS).alias("_slice"),
        )
        contested_hits = checkpoint(
            join_skewed(
                sliced_hits, self._contested_slices(sliced_hits, seeds), ["_slice"]
            )
        )
        slice_window = Window.partitionBy("_slice").orderBy("_at", self.hit_id)
        hits_with_state = (
            contested_hits.select(*sliced_hits.columns)
            .join(self._slice_states(contested_hits, slice_window), "_slice")
            .withColumn(
                "_before", when(F.row_number().over(slice_window) == 1, col("_before"))
            )
            .sortWithinPartitions("_slice", "_at", self.hit_id)
            .drop("_slice")
        )
        decisions = hits_with_state.mapInArrow(
            partial(quotas.decide_hits, self.quota),
            _extend_schema(hits_with_state.schema, "allowed boolean"),
        )
        return hits.join(decisions, self.hit_id, "left").select(
            *hits.columns, fill_null("allowed", True).alias("allowed"), "quota_state"
        )

    def _contested_slices(
        self, sliced_hits: DataFrame, seeds: DataFrame | None
    ) -> DataFrame:
        """Return each contested slice with its session (``stretch``) and initial state (``seed``)."""
        _, _, state_ttl, guaranteed_hits = self.quota.reach()
        slices = sliced_hits.groupBy("_slice").agg(
            count("*").alias("hits"),
            F.min("_at").alias("first"),
            F.max("_at").alias("last"),
        )
        slices = slices.withColumn("key", col("_slice.key"))
        if seeds is None:
            slices = slices.withColumn("seed", lit(None).cast("array<bigint>"))
        else:
            slices = slices.join(seeds, "key", "left")
            # In streaming mode, every state of a non-expiring quota must be persisted.
            guaranteed_hits = 0 if state_ttl is None else guaranteed_hits
        key_window = Window.partitionBy("key").orderBy("first")
        is_new_session = col("first") - lag("last").over(key_window) >= lit(
            state_ttl
        ).cast("bigint")
        return (
            slices.withColumn("is_fresh", is_new_session)
            .withColumn("gaps", count_if("is_fresh").over(key_window))
            .withColumn("hits", F.sum("hits").over(Window.partitionBy("key", "gaps")))
            .withColumn("seed", when(col("gaps") == 0, col("seed")))
            .where((col("hits") > guaranteed_hits) | col("seed").isNotNull())
            .select("_slice", struct("key", "gaps").alias("stretch"), "seed")
        )

    def _slice_states(
        self, contested_hits: DataFrame, slice_window: WindowSpec
    ) -> DataFrame:
        granularity, burst, _, _ = self.quota.reach()
        time_bucket = floor_div("_at", granularity)
        is_interior = lag(time_bucket, burst).over(slice_window) == lead(
            time_bucket, burst
        ).over(slice_window)
        slices = (
            contested_hits.withColumn("_is_inner", is_true(is_interior))
            .where(~col("_is_inner"))
            .withColumn(
                "piece", floor_div(F.row_number().over(slice_window), _TIMES_PER_ROW)
            )
            .groupBy("_slice", "piece", "stretch", "seed")
            .agg(sort_array(collect_list("_at")).alias("times"))
        )
        schema = _extend_schema(
            slices.select("_slice", "piece").schema,
            f"_before array<bigint>, {_STATE_SCHEMA}",
        )
        return (
            slices.repartition("stretch")
            .sortWithinPartitions("_slice", "piece")
            .mapInArrow(partial(quotas.walk_slices, self.quota), schema)
            .groupBy("_slice")
            .agg(
                min_by("_before", "piece").alias("_before"),
                max_by("quota_state", "piece").alias("quota_state"),
            )
        )


def publish_allowed(
    decision_table: KeyedTable, target_table: VersionedTable
) -> DataFrame:
    """Write the allowed hits to ``target_table``, overwriting only the changed partitions."""
    source_table = decision_table.versions
    changed_partitions = source_table.changed_parts(
        since=target_table.next_version() if any(target_table.newest_first()) else 0
    )
    if changed_partitions:
        allowed_hits = (
            source_table.read(parts=changed_partitions).where("allowed").drop("allowed")
        )
        partitioned_hits = allowed_hits.withColumn(
            "part", decision_table.partitioning.number()
        )
        target_table.extend(
            partitioned_hits,
            source_table.next_version() - 1,
            "part",
            changed_partitions,
            Manifest(hidden=["part"]),
        )
    return (
        target_table.read()
        if decision_table.parts()
        else decision_table.read().drop("allowed")
    )
