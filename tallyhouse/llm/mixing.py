"""Mix sources to target weights, where a document may belong to several sources."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    array_sort,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    regexp_count,
    to_json,
    when,
    zeroifnull,
)

from tallyhouse.errors import TallyhouseError
from tallyhouse.llm import tasks
from tallyhouse.llm.quotas import (
    MembershipPattern,
    Source,
    capped_targets,
    route_tokens,
)
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.ordering import add_running_totals
from tallyhouse.runtime.scratch import materialize

MAX_REPEATS = 3
# The flow problem is solved on the driver, with one row per combination of sources.
MAX_PATTERNS = 500_000

_BLOCK_ROWS = 100_000
# Token window for completing a partial pass, as a multiple of the longest document's size.
_LOOKAHEAD = 8

WeightFunction = Callable[[list[Source]], Mapping[Source, float]]


@dataclass(frozen=True)
class MixResult:
    """The input `docs` with a `copies` column, and the input rows `repeated` that many times.

    `sources` has the columns `source`, `source_size`, `target` and `routed`. `routed` falls short
    of `target` only if sources compete for documents that have reached the repeat limit. `routes`
    holds the tokens allocated from each combination of sources to each of its members.
    """

    docs: DataFrame
    repeated: DataFrame
    sources: DataFrame
    routes: dict[tuple[MembershipPattern, Source], int]


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def mix_sources(
    docs: DataFrame,
    size: Column,
    sources: Column,
    weights: Mapping[Source, float] | WeightFunction,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> MixResult:
    """Compute each document's copy count so that its `sources` (an array) meet their targets.

    Targets split `share` of the total size by `weights`, capped at `max_repeats` times a source's
    size. `weights` may be a function of all sources, sorted with nulls last. Documents with the
    same sources get the same copy count, plus one for a seeded sample; documents are never split.
    The result is deterministic and within half a document of each combination's token quota.

    Null is treated as a regular source. Rows without sources or a positive size are never sampled.
    Rows with the same `doc_id`, size and sources all count, and are sampled as a single unit.
    An existing `copies` column is replaced and all other columns are preserved.
    """
    spark = docs.sparkSession
    size = greatest(size.cast("long"), lit(0))
    pattern = to_json(array_sort(array_distinct(sources.cast("array<string>"))))
    pattern = coalesce(pattern, lit("[]"))
    key = tasks.digest(lit(seed), "doc_id", size, pattern)
    units = docs.select(key.alias("key"), pattern.alias("pattern"), size.alias("size"))
    units = materialize(units.groupBy(units.columns).agg(F.sum("size").alias("tokens")))

    pattern_stats = units.groupBy("pattern").agg(
        F.sum("tokens"), F.max("size"), count("*")
    )
    patterns = pattern_stats.toDF("pattern", "tokens", "longest", "rows").limit(
        MAX_PATTERNS + 1
    )
    patterns = patterns.toArrow().sort_by("pattern")
    if len(patterns) > MAX_PATTERNS:
        raise TallyhouseError(
            f"over {MAX_PATTERNS} combinations of sources; use coarser sources"
        )
    supply = {
        tuple(json.loads(row["pattern"])): row["tokens"] for row in patterns.to_pylist()
    }
    source_table, routes = _plan_allocation(supply, weights, share, max_repeats)

    allocated = Counter()
    for (members, _), tokens in routes.items():
        allocated[members] += tokens
    passes = [
        divmod(allocated[members], max(tokens, 1)) for members, tokens in supply.items()
    ]
    plan = patterns.select(["pattern", "longest"]).append_column(
        "supply", patterns["tokens"]
    )
    for name, values in zip(
        ("passes", "rest"), np.array(passes, np.int64).reshape(-1, 2).T
    ):
        plan = plan.append_column(name, pa.array(values))
    planned_units = units.join(
        broadcast_if_small(spark.createDataFrame(plan), len(plan)), "pattern"
    )
    num_blocks = tasks.block_count(
        spark, max(patterns["rows"].to_pylist(), default=0), _BLOCK_ROWS
    )
    copies_col = tasks.unused_column_name(docs, "times")
    copy_counts = tasks.materialize_and_clean_up(
        spark, lambda: _assign_copy_counts(planned_units, num_blocks, len(plan))
    )
    joined = tasks.left_join_lookup(docs, key, copy_counts.toDF("key", copies_col))
    with_copies = joined.withColumn("copies", zeroifnull(copies_col)).drop(copies_col)
    repeated = joined.withColumn(
        copies_col, explode(array_repeat(copies_col, copies_col))
    ).drop(copies_col)
    return MixResult(with_copies, repeated, spark.createDataFrame(source_table), routes)


def _plan_allocation(
    supply: Mapping[MembershipPattern, int],
    weights: Mapping[Source, float] | WeightFunction,
    share: float,
    max_repeats: int,
) -> tuple[pa.Table, dict[tuple[MembershipPattern, Source], int]]:
    sizes, routed = Counter(), Counter()
    for members, tokens in supply.items():
        sizes.update(dict.fromkeys(members, tokens))
    names = sorted(sizes, key=lambda source: (source is None, source))
    targets = capped_targets(
        weights(names) if callable(weights) else weights,
        {source: max_repeats * sizes[source] for source in names},
        share * sum(tokens for members, tokens in supply.items() if members),
    )
    routes = route_tokens(
        supply, {name: round(targets[name]) for name in names}, max_repeats
    )
    for (_, source), tokens in routes.items():
        routed[source] += tokens
    columns = {
        "source": pa.array(names, pa.string()),
        "source_size": pa.array([sizes[name] for name in names], pa.int64()),
        "target": pa.array([targets[name] for name in names], pa.float64()),
        "routed": pa.array([routed[name] for name in names], pa.int64()),
    }
    return pa.table(columns), routes


def _assign_copy_counts(
    planned_units: DataFrame, num_blocks: int, num_patterns: int
) -> DataFrame:
    """Assign `copies` per `key`: one per full pass, plus one until the `rest` quota is filled."""
    nonempty = planned_units.filter(col("tokens") > 0).withColumn(
        "lot", tasks.lot(0, "key")
    )
    block = floor(col("lot") * num_blocks)
    with_totals = add_running_totals(
        nonempty, ["pattern"], block, ["lot", "key"], {"end": col("tokens")}
    )
    with_totals = _skip_first_overflow(materialize(with_totals), num_patterns)
    within_quota = (col("end") <= col("rest")) & ~col("is_misfit")
    in_lookahead = ~within_quota & (
        col("start") <= col("rest") + _LOOKAHEAD * col("longest")
    )
    copies = (col("passes") + within_quota.cast("int")).cast("int").alias("copies")
    candidates = with_totals.filter(in_lookahead).groupBy("pattern")
    assigned = with_totals.filter(~in_lookahead).select("key", copies)
    return assigned.union(
        candidates.applyInArrow(_fill_remaining_quota, "key binary, copies int")
    )


def _skip_first_overflow(with_totals: DataFrame, num_patterns: int) -> DataFrame:
    """Exclude the first key that exceeds the quota from later running totals, and add `start`.

    That key may represent many duplicate rows, leaving a gap too large for a single task to fill.
    """
    end = col("end")
    tokens = col("tokens")
    quota = col("rest")
    is_after_overflow = end - tokens > quota
    flagged = with_totals.withColumn("is_misfit", (end > quota) & ~is_after_overflow)
    overflows = flagged.filter("is_misfit").select(
        "pattern", tokens.alias("passed_over")
    )
    adjusted_end = when(is_after_overflow, end - col("passed_over")).otherwise(end)
    joined = flagged.join(broadcast_if_small(overflows, num_patterns), "pattern")
    return joined.withColumns({"end": adjusted_end, "start": adjusted_end - tokens})


def _fill_remaining_quota(candidates: pa.Table) -> pa.Table:
    """Fill the quota greedily, then add the shortest skipped document if it reduces the error."""
    candidates = candidates.sort_by(
        [("is_misfit", "ascending"), ("start", "ascending")]
    )
    sizes = candidates["tokens"].to_numpy()
    first = candidates[:1].to_pylist()[0]
    used_tokens = (
        first["supply"] - first["tokens"] if first["is_misfit"] else first["start"]
    )
    remaining = first["rest"] - used_tokens
    selected = np.zeros(len(sizes), bool)
    for row, size in enumerate(sizes):
        if size <= remaining:
            selected[row], remaining = True, remaining - size
    shortest = np.where(selected, np.inf, sizes).argmin()
    selected[shortest] = sizes[shortest] < 2 * remaining
    copies = (candidates["passes"].to_numpy() + selected).astype(np.int32)
    return pa.table({"key": candidates["key"], "copies": copies})
