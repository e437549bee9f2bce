"""Size-balanced sharding using longest-processing-time (LPT) scheduling.

Groups of co-located rows are assigned, largest first, to the least-loaded shard using a min-heap (Graham,
1969). A single heap would force the whole corpus through one task, so scheduling has two levels. The few groups
large enough to cause skew are assigned first, on one heap. The rest are hash-partitioned into *lanes*, and each
lane uses its own heap to fill its share of the remaining capacity.

A lane can balance only a few dozen shards. Beyond that, lanes are grouped into *banks*, and each bank is
allocated shards according to its measured load. This gives the same parallelism for 100,000 shards as for 10.
"""

import heapq
import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from tallyward.functions.expressions import named_columns
from tallyward.operators.ranking import with_running_totals
from tallyward.operators.relational import broadcast_if_small
from tallyward.sources.scratch import materialize

ROW_OVERHEAD_BYTES = 8
DEFAULT_GROUPS_PER_LANE = 50_000

_ASSIGNMENT_SCHEMA = "group_key binary, shard int"
_SLOT_ORDER = ["group_key", "doc_id", "text_crc32"]
# A group in a lane is at most 1 / _GRAIN of the lane's load per shard, so every lane can balance its heap.
_GRAIN = 8
_MAX_LARGE_GROUPS = 500_000
_SHARDS_PER_BANK = 32


class ShardLoadHeap:
    """A min-heap of shard loads. Ties are broken in cyclic shard order, starting at ``rotation``."""

    def __init__(self, loads: Sequence[int], rotation: int = 0) -> None:
        self._heap = sorted(
            (load, (shard - rotation) % len(loads), shard)
            for shard, load in enumerate(loads)
        )

    def place(self, size: int) -> int:
        """Add a group to the least-loaded shard, and return that shard."""
        load, tiebreaker, shard = self._heap[0]
        heapq.heapreplace(self._heap, (load + size, tiebreaker, shard))
        return shard

    def loads(self) -> list[int]:
        """Return the current loads in shard order."""
        return [load for load, _, _ in sorted(self._heap, key=lambda entry: entry[2])]


class LaneLayout(NamedTuple):
    """The number of ``banks`` and of lanes per bank (``depth``). Lanes in a bank fill the same shards."""

    banks: int
    depth: int


def plan_lanes(
    num_groups: int, num_shards: int, groups_per_lane: int = DEFAULT_GROUPS_PER_LANE
) -> LaneLayout:
    """Plan about one lane per ``groups_per_lane`` groups. Beyond 1,000 lanes, they may grow in size instead of number."""
    target_lanes = max(math.ceil(num_groups / groups_per_lane), 1)
    num_banks = min(target_lanes, math.ceil(num_shards / _SHARDS_PER_BANK))
    return LaneLayout(
        num_banks,
        min(
            math.ceil(target_lanes / num_banks),
            math.ceil(_MAX_LARGE_GROUPS / (num_shards * _GRAIN)),
        ),
    )


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    group_by: str = "text",
    groups_per_lane: int = DEFAULT_GROUPS_PER_LANE,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each input row.

    A row's size is the UTF-8 byte length of its text plus 8; null text is treated as empty. Rows with the same
    value of the SQL expression ``group_by`` share a shard and take consecutive slots ordered by ``doc_id``. Slots
    are zero-based and contiguous, and duplicate rows each get their own. Equal-sized groups are assigned in
    digest order. A group larger than the average shard size gets a dedicated shard.
    """
    rows = materialize(documents.select(*_sharding_columns(group_by)))
    assigned = rows.join(
        materialize(_assign_groups_to_shards(rows, num_shards, groups_per_lane)),
        "group_key",
    )
    numbered = with_running_totals(assigned, _SLOT_ORDER, ["shard"], slots="1")
    return numbered.select(
        "doc_id", "size", "text_crc32", "shard", *named_columns(slot="slots_so_far - 1")
    )


def write_shards(
    documents: DataFrame,
    output_dir: str,
    num_shards: int,
    group_by: str = "text",
    groups_per_lane: int = DEFAULT_GROUPS_PER_LANE,
) -> None:
    """Write full rows as Parquet to ``shard=<number>`` partitions in a new directory, following :func:`assign_shards`.

    Several tasks may write one large shard; reading its files in name order yields the rows in slot order.
    Empty shards have no directory, and an input column named ``shard`` is replaced. The input is scanned
    more than once, so it should be materialized.
    """
    rows = documents.select(
        *_sharding_columns(group_by), *named_columns(document="struct(*)")
    )
    assigned = rows.join(
        broadcast_if_small(_assign_groups_to_shards(rows, num_shards, groups_per_lane)),
        "group_key",
    )
    columns = [
        col("document")[name].alias(name) for name in documents.drop("shard").columns
    ]
    assigned.orderBy("shard", *_SLOT_ORDER).select(*columns, "shard").write.parquet(
        output_dir, partitionBy="shard"
    )


def _sharding_columns(group_by: str) -> list[Column]:
    text_expr = "coalesce(string(text), '')"
    return named_columns(
        doc_id="bigint(doc_id)",
        size=f"octet_length({text_expr}) + {ROW_OVERHEAD_BYTES}L",
        text_crc32=f"crc32({text_expr})",
        group_key=f"unhex(md5(coalesce(string({group_by}), '')))",
    )


def _assign_groups_to_shards(
    rows: DataFrame, num_shards: int, groups_per_lane: int
) -> DataFrame:
    """Return the ``shard`` assigned to each ``group_key``."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    groups = materialize(
        rows.groupBy("group_key").agg(*named_columns(load="sum(size)"))
    )
    num_groups, total_load = groups.agg(
        F.count("*"), coalesce(F.sum("load"), lit(0))
    ).first()
    num_banks, lanes_per_bank = plan_lanes(num_groups, num_shards, groups_per_lane)
    # Fewer than lanes_per_bank * num_shards * _GRAIN groups can exceed this threshold, so collecting them is safe.
    is_large = col("load") > total_load // (lanes_per_bank * num_shards * _GRAIN)
    largest_first = [desc("load"), "group_key"]

    heap = ShardLoadHeap([0] * num_shards)
    large_assignments = [
        (key, heap.place(load))
        for key, load in groups.filter(is_large).orderBy(*largest_first).collect()
    ]
    small_groups = groups.filter(~is_large).select(
        "*",
        *named_columns(lane=f"pmod(xxhash64(group_key), {num_banks * lanes_per_bank})"),
    )
    bank_loads = dict(
        small_groups.groupBy(col("lane") % num_banks).agg(F.sum("load")).collect()
    )
    bank_capacities = _allocate_shard_capacity(
        heap.loads(), [bank_loads.get(bank, 0) for bank in range(num_banks)]
    )

    def schedule_lanes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, ShardLoadHeap] = {}
        bank_shards = [list(capacities) for capacities in bank_capacities]
        for batch in batches:
            shard_ids = []
            for lane, load in zip(batch["lane"].to_pylist(), batch["load"].to_pylist()):
                index_in_bank, bank = divmod(lane, num_banks)
                if lane not in heaps:
                    heaps[lane] = ShardLoadHeap(
                        [
                            -capacity // lanes_per_bank
                            for capacity in bank_capacities[bank].values()
                        ],
                        rotation=index_in_bank,
                    )
                shard_ids.append(bank_shards[bank][heaps[lane].place(load)])
            yield pa.record_batch(
                {
                    "group_key": batch["group_key"],
                    "shard": pa.array(shard_ids, pa.int32()),
                }
            )

    partitioned = small_groups.repartition(
        num_banks * lanes_per_bank, "lane"
    ).sortWithinPartitions(*largest_first)
    return partitioned.mapInArrow(schedule_lanes, _ASSIGNMENT_SCHEMA).unionByName(
        rows.sparkSession.createDataFrame(large_assignments, _ASSIGNMENT_SCHEMA)
    )


def _allocate_shard_capacity(
    shard_loads: Sequence[int], bank_loads: Sequence[int]
) -> list[dict[int, int]]:
    """Return a mapping of shard to allocated capacity for each bank.

    Water-filling the least-loaded shards with the total bank load gives a target load, and a shard's capacity is
    its headroom below that target. The capacities are concatenated, and each bank takes the next contiguous range.
    """
    total_load = max(sum(bank_loads), 1)
    target_load = min(
        (total_load + existing_load + count - 1) // count
        for count, existing_load in enumerate(accumulate(sorted(shard_loads)), 1)
    )
    shard_bounds = list(
        accumulate((max(target_load - load, 0) for load in shard_loads), initial=0)
    )
    bank_bounds = (
        cumulative_load * shard_bounds[-1] // total_load
        for cumulative_load in accumulate(bank_loads, initial=0)
    )
    return [
        {
            shard: min(end, shard_bounds[shard + 1]) - max(start, shard_bounds[shard])
            for shard in range(
                bisect_right(shard_bounds, start) - 1, bisect_left(shard_bounds, end)
            )
            if shard_loads[shard] < target_load
        }
        for start, end in pairwise(bank_bounds)
    ]
