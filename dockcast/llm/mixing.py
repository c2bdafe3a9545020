"""Temperature mixing: smooth the sources' token shares and sample a corpus with the new weights."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    try_divide,
    xxhash64,
)

from dockcast.llm.frames import pack_passthrough_columns, salted_left_join
from dockcast.llm.tasks import stored

_RESULT_COLUMNS = ("epoch", "position", "weight", "exponent")
_BISECTION_STEPS = 50
_STRETCH_BITS = 7


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for the mixed corpus.

    ``budget`` is the output token count as a multiple of the input's. ``target_entropy`` is the target entropy of the
    weights as a fraction of the uniform entropy. No source is read more than ``max_epochs`` times, and this limit
    takes precedence over the entropy target. Each source is hash-partitioned into ``n_blocks``; choose it so that one
    task can sort a block.
    """

    budget: float = 0.9
    target_entropy: float = 0.97
    max_epochs: float = 2.0
    n_blocks: int = 2**14
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "The budget must be positive, and no larger than max_epochs"
            )
        if not 0 <= self.target_entropy <= 1 or self.n_blocks < 1:
            raise ValueError(
                "The target entropy must lie between 0 and 1, and there must be a block"
            )


def solve_exponent(
    sizes: np.ndarray, n_sources: np.ndarray, config: MixtureConfig
) -> float:
    """Solve for the exponent between 0 (uniform) and 1 (proportional), given the number of sources of each size.

    Returns the largest exponent that meets the target entropy, raised if necessary to the smallest one that satisfies
    the epoch limit. Entropy and epoch count both decrease as the exponent grows, so each bound is found by bisection.
    """
    shares = sizes / (sizes @ n_sources)

    def compute_weights(exponent: float) -> np.ndarray:
        return shares**exponent / (shares**exponent @ n_sources)

    def meets_target_entropy(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent))) @ n_sources
        )
        return entropy >= config.target_entropy * np.log(n_sources.sum()) - 1e-12

    def is_within_epoch_limit(exponent: float) -> bool:
        return (
            config.budget * (compute_weights(exponent) / shares).max()
            <= config.max_epochs
        )

    return max(
        _bisect_boundary(meets_target_entropy, 0.0, 1.0),
        _bisect_boundary(is_within_epoch_limit, 1.0, 0.0),
    )


def _bisect_boundary(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Find the point closest to ``target`` that satisfies a monotone predicate known to be true at ``feasible``."""
    if predicate(target):
        return target
    for _ in range(_BISECTION_STEPS):
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


def mix_sources(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Return one row per document occurrence in the mixed corpus. Reads ``doc_id``, ``source`` and ``n_tokens``.

    A source's ``weight`` is its token share raised to the ``exponent``, normalised; that fraction of the budget is its
    quota. Each ``epoch`` reads the source's blocks in a new seeded permutation, until the quota is met to within half
    a document. Occurrence counts within a source therefore differ by at most one. Sorting by ``position``, from 0 to 1,
    interleaves the sources according to their weights.

    Null is treated as a regular source. Documents with a zero or null token count are dropped, as they add nothing to
    a quota. Null ids and duplicate rows count as separate documents, and ties are broken by row content, so the
    result does not depend on partitioning. Other columns pass through, unless they share a name with a result column.
    Documents are never truncated, and empty input gives empty output.
    """
    row_hash = xxhash64(lit(config.seed), col("carried").cast("string"))
    rows = stored(
        docs.filter(col("n_tokens") > 0)
        .select(
            pack_passthrough_columns(docs, *_RESULT_COLUMNS),
            _source_key(),
            col("n_tokens").cast("long").alias("size"),
        )
        .withColumn("draw", row_hash)
        .withColumn("block", pmod("draw", lit(config.n_blocks)))
    )
    blocks = stored(
        rows.groupBy("source_key", "block").agg(F.sum("size").alias("block_size"))
    )
    block_window = (
        Window.partitionBy("source_key", "block")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    doc_midpoint = F.sum("size").over(block_window) - col("size") / 2
    return (
        rows.withColumn("middle", doc_midpoint)
        .join(_build_block_schedule(blocks, config), ["source_key", "block"])
        .withColumn("position", (col("block_start") + col("middle")) / col("quota"))
        .filter("position < 1")
        .select("carried.*", *_RESULT_COLUMNS)
    )


def _source_key() -> Column:
    """Encode the source as a non-null join key."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "source_key"
    )


def _build_block_schedule(blocks: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each (block, epoch) pair that starts within its source's quota, with its starting token offset."""
    sources = stored(
        blocks.groupBy("source_key").agg(F.sum("block_size").alias("source_size"))
    )
    # Safe to collect: T tokens allow at most sqrt(2T) distinct sizes, regardless of the number of sources.
    size_histogram = (
        sources.groupBy("source_size").count().toArrow().sort_by("source_size")
    )
    sizes, n_sources = (
        column.to_numpy().astype(float) for column in size_histogram.columns
    )
    exponent = solve_exponent(sizes, n_sources, config) if len(sizes) else 1.0
    weight = try_divide(
        F.pow("source_size", lit(exponent)), lit(float(sizes**exponent @ n_sources))
    )
    block_epochs = stored(
        salted_left_join(blocks, sources, "source_key", "block")
        .withColumns({"weight": weight, "exponent": lit(exponent)})
        .withColumn("quota", col("weight") * float(config.budget * (sizes @ n_sources)))
        .withColumn(
            "epoch", explode(expr("sequence(0, int(ceil(quota / source_size)) - 1)"))
        )
        .withColumn("turn", xxhash64(lit(config.seed), "source_key", "epoch", "block"))
        .withColumn("stretch", shiftright("turn", 64 - _STRETCH_BITS))
    )

    # Compute the prefix sum per hash range, so that no window partition holds all blocks of a large source.
    range_keys = ["source_key", "epoch", "stretch"]
    size = col("block_size")
    range_offset = (
        F.sum(size).over(Window.partitionBy("source_key", "epoch").orderBy("stretch"))
        - size
    )
    offset_in_range = (
        F.sum(size).over(Window.partitionBy(range_keys).orderBy("turn", "block")) - size
    )
    range_sizes = block_epochs.groupBy(range_keys).agg(F.sum(size).alias("block_size"))
    return (
        block_epochs.join(
            range_sizes.select(*range_keys, range_offset.alias("stretch_start")),
            range_keys,
        )
        .withColumn(
            "block_start",
            col("epoch") * col("source_size") + col("stretch_start") + offset_in_range,
        )
        .filter("block_start < quota")
        .select(
            "source_key", "block", "block_start", "quota", "epoch", "weight", "exponent"
        )
    )
