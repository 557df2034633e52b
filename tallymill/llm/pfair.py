"""An exact earliest-deadline-first (EDF) schedule, computed in parallel.

Slots are partitioned into ranges. A first pass simulates each range with no initial backlog. The
actual backlog at each boundary is derived arithmetically from those results, and a second pass
schedules each range from that state. The schedule does not depend on the partition boundaries.
"""

import heapq
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate, islice, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallymill.session import ship_package, small_table

_LAST_SLOT = (1 << 63) - 1
_BATCH_ROWS = 10_000
_COLUMNS = ["member", "block", "release", "deadline", "slot", "missing"]
_SCHEMA = (
    "member long, block long, release long, deadline long, slot long, missing boolean"
)


class Cohort(NamedTuple):
    """Sources with the same integer ``share`` and number of ``blocks``, served round-robin."""

    share: int
    blocks: int
    sources: int = 1

    @property
    def turns(self) -> int:
        """The number of turns: one per block, plus a sentinel that marks the cohort exhausted."""
        return self.sources * self.blocks + 1


class Schedule:
    """An EDF schedule of cohort turns. Deadline ties go to the cohort listed first."""

    def __init__(self, cohorts: Sequence[Cohort]):
        self.cohorts = cohorts
        self.period = sum(cohort.share * cohort.sources for cohort in cohorts)

    def table(self, spark: SparkSession, turns_per_task: int) -> DataFrame:
        """Return the ``release``, ``deadline`` and ``slot`` for each ``member`` and ``block``.

        Members are the sources, numbered from 0 in cohort order. The sentinel turn of an exhausted
        cohort is flagged as ``missing``.
        """
        ship_package(spark)
        boundaries = self._cuts(turns_per_task)
        member_offsets = list(
            accumulate((cohort.sources for cohort in self.cohorts), initial=0)
        )

        def simulate_ranges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for part in (part for batch in batches for part in batch["id"].to_pylist()):
                served = self._released(boundaries[part])
                for cohort_id, turn, _ in self.serve(
                    served, boundaries[part], boundaries[part + 1]
                ):
                    served[cohort_id] = turn + 1
                yield pa.record_batch({"part": [part], "served": [served]})

        def iter_rows(part: int, served: Sequence[int]) -> Iterator[tuple]:
            for cohort_id, turn, slot in self.serve(
                served, boundaries[part], boundaries[part + 1]
            ):
                cohort = self.cohorts[cohort_id]
                block, source_index = divmod(turn, cohort.sources)
                window = self._release(cohort_id, turn), min(
                    self._deadline(cohort_id, turn), _LAST_SLOT
                )
                yield member_offsets[
                    cohort_id
                ] + source_index, block, *window, slot, block == cohort.blocks

        def schedule_ranges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for b in batches
                for state in b.to_pylist()
                for row in iter_rows(**state)
            )
            while batch_rows := list(islice(rows, _BATCH_ROWS)):
                yield pa.record_batch(list(map(pa.array, zip(*batch_rows))), _COLUMNS)

        start_states = [[0] * len(self.cohorts)]
        n_tasks = len(boundaries) - 1
        if n_tasks > 1:
            parts_df = spark.range(0, n_tasks - 1, 1, n_tasks - 1)
            first_pass = parts_df.mapInArrow(
                simulate_ranges, "part long, served array<long>"
            ).toArrow()
            for bounds, served in zip(
                pairwise(boundaries), first_pass.sort_by("part")["served"]
            ):
                start_states.append(
                    self._advance(start_states[-1], *bounds, served.as_py())
                )
        ranges_df = small_table(
            spark, enumerate(start_states), "part int, served array<long>"
        )
        return ranges_df.repartitionById(n_tasks, "part").mapInArrow(
            schedule_ranges, _SCHEMA
        )

    def serve(
        self, served: Sequence[int], start: int, stop: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(cohort_id, turn, slot)`` over a range, given the turns ``served`` before it."""
        pending = [
            (self._release(cohort_id, turn), cohort_id, turn)
            for cohort_id, turn in enumerate(served)
            if turn < self.cohorts[cohort_id].turns
        ]
        heapq.heapify(pending)
        ready, slot = [], start
        while slot < stop and (pending or ready):
            while pending and pending[0][0] <= slot:
                _, cohort_id, turn = heapq.heappop(pending)
                heapq.heappush(
                    ready, (self._deadline(cohort_id, turn), cohort_id, turn)
                )
            if not ready:
                slot = pending[0][0]
                continue
            _, cohort_id, turn = heapq.heappop(ready)
            yield cohort_id, turn, slot
            if turn + 1 < self.cohorts[cohort_id].turns:
                heapq.heappush(
                    pending, (self._release(cohort_id, turn + 1), cohort_id, turn + 1)
                )
            slot += 1

    def _release(self, cohort_id: int, turn: int) -> int:
        share, _, n_sources = self.cohorts[cohort_id]
        return turn // n_sources * self.period // share

    def _deadline(self, cohort_id: int, turn: int) -> int:
        share, _, n_sources = self.cohorts[cohort_id]
        return -(-(turn // n_sources + 1) * self.period // share)

    def _released(self, slot: int) -> list[int]:
        """Return the number of turns released before ``slot`` for each cohort."""
        return [
            min(-(-slot * c.share // self.period) * c.sources, c.turns)
            for c in self.cohorts
        ]

    def _cuts(self, turns_per_task: int) -> list[int]:
        """Return boundaries for ranges of about ``turns_per_task`` turns, ignoring idle slots."""

        def estimate_turns(slot: int) -> int:
            return sum(
                min(slot * c.share * c.sources // self.period, c.turns)
                for c in self.cohorts
            )

        deadlines = (
            self._deadline(i, cohort.turns - 1) for i, cohort in enumerate(self.cohorts)
        )
        end = min(max(deadlines, default=1), _LAST_SLOT)
        targets = range(turns_per_task, estimate_turns(end), turns_per_task)
        return sorted(
            {
                0,
                end,
                *(
                    bisect_left(range(end), target, key=estimate_turns)
                    for target in targets
                ),
            }
        )

    def _advance(
        self,
        served: Sequence[int],
        start: int,
        stop: int,
        first_pass_served: Sequence[int],
    ) -> list[int]:
        """Derive the served counts at ``stop`` from those at ``start`` and the first pass.

        Only turns in a cohort's latest block can still be pending. At or above any priority, the
        backlog is the larger of the first-pass backlog and the excess of turns over the range's
        slots.
        """
        counts = self._released(stop)
        latest_block_turns = [
            count - max(n_served, (count - 1) // cohort.sources * cohort.sources)
            for count, n_served, cohort in zip(counts, served, self.cohorts)
        ]
        excess = sum(counts) - sum(served) - sum(latest_block_turns) - (stop - start)
        first_pass_backlog = backlog = 0
        for cohort_id in sorted(
            range(len(counts)), key=lambda i: self._deadline(i, counts[i] - 1)
        ):
            excess += latest_block_turns[cohort_id]
            first_pass_backlog += counts[cohort_id] - first_pass_served[cohort_id]
            counts[cohort_id] -= max(excess, first_pass_backlog) - backlog
            backlog = max(excess, first_pass_backlog)
        return counts
