"""Plan byte transfers between shards as a minimum-cost flow problem.

Bytes flow from the old shards to the new capacities. Keeping bytes in place is free, while moves are routed through a
hub node: either the shard's zone hub or a costlier cross-zone hub. Hubs keep the network linear in the shard count.
"""

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

_SOURCE, _SINK = "source", "sink"


class Transfer(NamedTuple):
    source: int
    target: int
    n_bytes: int


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    zones: Mapping[int, str] | None = None,
    cross_zone_cost: int = 2,
) -> list[Transfer]:
    """Return the cheapest transfers that fit shards of the given ``sizes`` into ``capacities``, indexed by shard ID.

    Moving a byte costs 1 within a zone and ``cross_zone_cost`` between zones. Regardless of zones, the plan moves the
    minimum number of bytes: the amount by which the shards exceed their capacities.
    """
    total_bytes = sum(sizes.values())
    zones = zones or {}
    if (
        total_bytes > sum(capacities)
        or any(capacity < 0 for capacity in capacities)
        or cross_zone_cost < 1
    ):
        raise ValueError(
            f"The capacities must hold {total_bytes} bytes, and no move can be free."
        )

    network = _MinCostFlowNetwork()
    senders = defaultdict(list)
    receivers = defaultdict(list)
    for shard, size in sorted(sizes.items()):
        network.connect(_SOURCE, ("old", shard), size, 0)
        network.connect(("old", shard), ("new", shard), size, 0)
        for hub, cost in [
            (("zone", zones.get(shard)), 1),
            ("between zones", cross_zone_cost),
        ]:
            senders[hub].append(
                (shard, network.connect(("old", shard), hub, size, cost))
            )
    for shard, capacity in enumerate(capacities):
        network.connect(("new", shard), _SINK, capacity, 0)
        for hub in [("zone", zones.get(shard)), "between zones"]:
            receivers[hub].append(
                (shard, network.connect(hub, ("new", shard), capacity, 0))
            )
    network.saturate()

    transfers = []
    for hub, arcs in senders.items():
        pending_targets = deque(
            [shard, arc.back.room] for shard, arc in receivers[hub] if arc.back.room
        )
        for source, arc in arcs:
            remaining_bytes = arc.back.room
            while remaining_bytes:
                transfers.append(
                    Transfer(
                        source,
                        pending_targets[0][0],
                        n_bytes := min(remaining_bytes, pending_targets[0][1]),
                    )
                )
                remaining_bytes -= n_bytes
                pending_targets[0][1] -= n_bytes
                if not pending_targets[0][1]:
                    pending_targets.popleft()
    return sorted(transfers)


@dataclass(eq=False)
class _Arc:
    """An arc with residual capacity ``room``. Its current flow is the residual capacity of the reverse arc ``back``."""

    head: Hashable
    room: int
    cost: int
    back: "_Arc | None" = None


class _MinCostFlowNetwork:
    """Min-cost flow solver using successive shortest paths. Each phase saturates all paths of the same length."""

    def __init__(self):
        self._arcs: dict[Hashable, list[_Arc]] = defaultdict(list)

    def connect(self, tail: Hashable, head: Hashable, capacity: int, cost: int) -> _Arc:
        arc = _Arc(head, capacity, cost)
        arc.back = _Arc(tail, 0, -cost, arc)
        self._arcs[tail].append(arc)
        self._arcs[head].append(arc.back)
        return arc

    def saturate(self) -> None:
        while _SINK in (distances := self._distances()):
            admissible_arcs = {
                node: deque(
                    arc
                    for arc in self._arcs[node]
                    if distances.get(arc.head) == (cost + arc.cost, hops + 1)
                )
                for node, (cost, hops) in distances.items()
            }
            while self._push(_SOURCE, float("inf"), admissible_arcs):
                pass

    def _distances(self) -> dict[Hashable, tuple[int, int]]:
        """Return the minimum (cost, hops) from the source to each reachable node in the residual network."""
        distances = {_SOURCE: (0, 0)}
        queue = deque([_SOURCE])
        while queue:
            cost, hops = distances[node := queue.popleft()]
            for arc in self._arcs[node]:
                if arc.room and (cost + arc.cost, hops + 1) < distances.get(
                    arc.head, (float("inf"), 0)
                ):
                    distances[arc.head] = (cost + arc.cost, hops + 1)
                    queue.append(arc.head)
        return distances

    def _push(
        self,
        node: Hashable,
        flow_limit: float,
        admissible_arcs: Mapping[Hashable, deque],
    ) -> int:
        """Push up to ``flow_limit`` along one augmenting path to the sink, pruning saturated and dead-end arcs."""
        if node == _SINK:
            return flow_limit
        while admissible_arcs[node]:
            arc = admissible_arcs[node][0]
            if arc.room and (
                flow := self._push(arc.head, min(flow_limit, arc.room), admissible_arcs)
            ):
                arc.room -= flow
                arc.back.room += flow
                return flow
            admissible_arcs[node].popleft()
        return 0
