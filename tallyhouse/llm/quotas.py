"""Allocate a token budget across sources and fill each source's quota from its documents."""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
MembershipPattern = tuple[Source, ...]

# Number of times the marginal token cost increases per pass over a pattern's tokens.
COST_STEPS = 16


def capped_targets(
    weights: Mapping[Source, float], caps: Mapping[Source, int], budget: float
) -> dict[Source, float]:
    """Allocate `budget` by weight, redistributing any excess over a source's cap to the others."""
    targets = dict.fromkeys(caps, 0.0)
    shares = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    budget_left = Fraction(budget)
    weight_left = sum(shares.values())
    for source in sorted(shares, key=lambda source: caps[source] / shares[source]):
        target = min(caps[source], budget_left * shares[source] / weight_left)
        targets[source] = float(target)
        budget_left = budget_left - target
        weight_left = weight_left - shares[source]
    return targets


def route_tokens(
    supply: Mapping[MembershipPattern, int],
    quotas: Mapping[Source, int],
    max_repeats: int,
) -> dict[tuple[MembershipPattern, Source], int]:
    """Compute a min-cost max-flow of tokens from membership patterns to source quotas.

    Each pattern supplies its tokens up to `max_repeats` times, over edges whose cost increases
    with usage. All other edges have zero cost, so successive shortest paths reduces to enabling
    the supply edges in ascending cost order and augmenting along any residual path to an unmet
    quota.
    """
    network, used = _FlowNetwork(quotas), Counter()
    patterns = sorted(supply, key=len)
    for step in range(1, max_repeats * COST_STEPS + 1):
        active_patterns = []
        for pattern in patterns:
            capacity = supply[pattern] * step // COST_STEPS - used[pattern]
            while capacity and (pushed := network.push(pattern, capacity)):
                used[pattern] += pushed
                capacity -= pushed
            if not capacity:
                active_patterns.append(pattern)
        patterns = active_patterns
    return network.flows()


class _FlowNetwork:
    """Tracks the current token flow from patterns to sources."""

    def __init__(self, quotas: Mapping[Source, int]):
        self._unmet = Counter(quotas)
        self._inflow: dict[Source, Counter[MembershipPattern]] = defaultdict(Counter)
        self._dead_ends: set[Source] = set()

    def flows(self) -> dict[tuple[MembershipPattern, Source], int]:
        return {
            (pattern, source): tokens
            for source, inflow in self._inflow.items()
            for pattern, tokens in (+inflow).items()
        }

    def push(self, start: MembershipPattern, limit: int) -> int:
        """Push up to `limit` tokens along one augmenting path, possibly rerouting existing flow."""
        path = self._find_path(start)
        if not path:
            return 0
        target = path[-1][1]
        reverse_edges = [
            (pattern, source) for (_, source), (pattern, _) in zip(path, path[1:])
        ]
        residual_capacities = (
            self._inflow[source][pattern] for pattern, source in reverse_edges
        )
        tokens = min(limit, self._unmet[target], *residual_capacities)
        self._unmet[target] -= tokens
        for edges, delta in ((path, tokens), (reverse_edges, -tokens)):
            for pattern, source in edges:
                self._inflow[source][pattern] += delta
        return tokens

    def _find_path(
        self, start: MembershipPattern
    ) -> list[tuple[MembershipPattern, Source]]:
        visited: set[Source] = set()
        queue = deque([(start, [])])
        while queue:
            pattern, path = queue.popleft()
            unvisited = [
                s for s in pattern if s not in visited and s not in self._dead_ends
            ]
            for source in unvisited:
                if self._unmet[source]:
                    return [*path, (pattern, source)]
            visited.update(unvisited)
            for source in unvisited:
                next_path = [*path, (pattern, source)]
                queue.extend(
                    (next_pattern, next_path) for next_pattern in +self._inflow[source]
                )
        self._dead_ends |= visited
        return []
