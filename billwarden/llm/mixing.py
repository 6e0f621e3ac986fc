"""Temperature-based source mixing within a token budget, using DataFrame operations only.

A source with a fraction ``p`` of the tokens gets a weight proportional to ``p ** exponent``:
exponent 1 preserves the corpus distribution, and 0 weights all sources equally. To sample by these
weights, each source is hash-partitioned into blocks. Every epoch reads the blocks in a new random
order until the source's budget is exhausted, so no document is repeated before every other document
in its source has been sampled once.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnull,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from billwarden.llm.documents import (
    WORD_PATTERN,
    pack_doc_struct,
    document_key,
    text_or_empty,
    unpack_doc_struct,
)
from billwarden.scaling.windows import OrderedGroups, running_sum
from billwarden.sources.storage import materialize_with_stats

# Each job evaluates every midpoint reachable in six bisection steps, so five jobs cover 30 steps.
_BISECTION_STEPS_PER_JOB = 6
_BISECTION_JOBS = 5
_ROUNDING_TOLERANCE = 1e-12
# Any source outside this many largest sources holds less than 0.1% of all blocks.
_MAX_BROADCAST_SOURCES = 1000


@dataclass(frozen=True)
class MixTarget:
    """Targets and constraints for a source mix.

    ``entropy`` is the entropy of the weights as a fraction of that of uniform weights.
    ``max_epochs`` caps how often a source is repeated, and takes precedence if the two conflict.
    ``budget`` is the size of the mix as a multiple of the corpus token count.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget: float = 1.0

    def __post_init__(self) -> None:
        if not 0 <= self.entropy <= 1:
            raise ValueError("entropy must be from 0 to 1")
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError("the budget must be positive, and fit into max_epochs")


def compute_source_weights(source_sizes: DataFrame, target: MixTarget) -> DataFrame:
    """Add ``exponent``, ``weight`` and token ``budget`` to a table of ``tokens`` per source.

    Picks the highest exponent that meets the target entropy, bounded below by the epoch limit.
    Sources with no tokens are dropped. Sources are never collected to the driver, so there can be
    any number of them.
    """
    source_sizes = source_sizes.where("tokens > 0")
    num_sources, total_tokens = source_sizes.agg(count("*"), F.sum("tokens")).first()
    target_entropy = target.entropy * math.log(max(num_sources, 1))

    def is_too_low(candidate: Row) -> bool:
        meets_entropy = candidate.entropy >= target_entropy - _ROUNDING_TOLERANCE
        epochs = target.budget * total_tokens * candidate.most_weight_per_token
        return meets_entropy or epochs > target.max_epochs + _ROUNDING_TOLERANCE

    exponent = _bisect_exponent(source_sizes, is_too_low) if num_sources else 1.0
    raw_weight = F.pow("tokens", lit(exponent))
    weight = raw_weight / lit(source_sizes.agg(F.sum(raw_weight)).first()[0])
    budget = F.round(weight * target.budget * (total_tokens or 0)).cast("bigint")
    return source_sizes.withColumns(
        {"exponent": lit(exponent), "weight": weight, "budget": budget}
    )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    token_count_col: str | None = None,
    block_tokens: int = 1 << 16,
    seed: int = 0,
) -> DataFrame:
    """Sample documents into a mix, returning one row for each time a document is sampled.

    The output has the document's columns plus the following, which overwrite columns of the same
    name: ``n_tokens``, ``source_weight``, the zero-based ``epoch``, the ``token_offset`` in the
    source's stream, and ``mix_position``, a sort key from 0 to 1 that interleaves the sources. A
    document is sampled if it starts within its source's budget, so the budget is exceeded by less
    than one document.

    ``token_count_col`` names a column of token counts and defaults to the word count of ``text``.
    Null or empty texts and null or negative counts are treated as zero tokens. These documents are
    still sampled unless their entire source has no tokens. A null ``source`` is treated as its own
    source. Duplicate rows count separately.
    """
    token_count = (
        col(token_count_col)
        if token_count_col
        else regexp_count(text_or_empty(), lit(WORD_PATTERN))
    )
    packed_df = pack_doc_struct(
        docs,
        source=col("source"),
        n_tokens=greatest(token_count.cast("bigint"), lit(0)),
        draw=xxhash64(lit(seed), document_key()),
    )
    metadata_df = materialize_with_stats(packed_df.drop("doc"))
    # Count an extra token per document so that empty documents cannot create oversized blocks.
    source_sizes = metadata_df.groupBy("source").agg(
        F.sum("n_tokens").alias("tokens"),
        ceil(F.sum(col("n_tokens") + 1) / block_tokens).alias("blocks"),
    )
    source_sizes = materialize_with_stats(source_sizes)
    weights = compute_source_weights(source_sizes, target)
    block_epochs = _expand_block_epochs(
        _assign_blocks(metadata_df, source_sizes), weights, seed
    )

    block_window = Window.partitionBy("block").orderBy("draw", "n_tokens")
    cumulative_tokens = F.sum("n_tokens").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    blocked_df = _assign_blocks(packed_df, source_sizes).withColumn(
        "inset", cumulative_tokens - col("n_tokens")
    )
    offset = col("start") + col("inset")
    # An empty document at the very end of a complete epoch still belongs to that epoch.
    in_budget = col("whole_epoch") | (offset < col("budget"))
    return unpack_doc_struct(
        blocked_df.join(block_epochs, "block").where(in_budget),
        n_tokens=col("n_tokens"),
        source_weight=col("weight"),
        epoch=col("epoch"),
        token_offset=offset,
        mix_position=offset / col("budget"),
    )


def _bisect_exponent(
    source_sizes: DataFrame, is_too_low: Callable[[Row], bool]
) -> float:
    """Binary search [0, 1] for the exponent at which ``is_too_low`` becomes false."""
    low, high, num_intervals = 0.0, 1.0, 2**_BISECTION_STEPS_PER_JOB
    for _ in range(_BISECTION_JOBS):
        candidates = _evaluate_exponents(
            source_sizes,
            [low + (high - low) * i / num_intervals for i in range(num_intervals + 1)],
        )
        if is_too_low(candidates[-1]) or not is_too_low(candidates[0]):
            return high if is_too_low(candidates[-1]) else low
        while len(candidates) > 2:
            mid = len(candidates) // 2
            candidates = (
                candidates[mid:]
                if is_too_low(candidates[mid])
                else candidates[: mid + 1]
            )
        low, high = (candidate.exponent for candidate in candidates)
    return high


def _evaluate_exponents(source_sizes: DataFrame, exponents: list[float]) -> list[Row]:
    """Compute the weights' ``entropy`` and ``most_weight_per_token`` for each exponent."""
    raw_weight = F.pow("tokens", "exponent")
    candidates_df = source_sizes.select(
        "tokens", explode(lit(exponents)).alias("exponent")
    )
    metrics_df = candidates_df.groupBy("exponent").agg(
        (
            log(F.sum(raw_weight))
            - F.sum(raw_weight * log(raw_weight)) / F.sum(raw_weight)
        ).alias("entropy"),
        (F.max(raw_weight / col("tokens")) / F.sum(raw_weight)).alias(
            "most_weight_per_token"
        ),
    )
    return sorted(metrics_df.collect())


def _skew_join_sources(df: DataFrame, sources_df: DataFrame, salt: Column) -> DataFrame:
    """Inner join to a table with one row per ``source``, avoiding hot keys.

    The largest sources are matched by a broadcast join. Their rows need no match in the second
    join, which handles the remaining sources, so their keys are salted with ``salt`` to avoid skew.
    """

    def build_join_key(salt_value: Column) -> Column:
        return struct("source", salt_value.cast("bigint").alias("part"))

    unsalted_key = build_join_key(lit(0))
    source_stats = struct(*sources_df.drop("source").columns)
    all_sources = sources_df.select(
        unsalted_key.alias("key"), source_stats.alias("figures")
    )
    largest_sources = all_sources.orderBy(desc("figures.blocks"), "key").limit(
        _MAX_BROADCAST_SOURCES
    )
    largest_sources = broadcast(largest_sources.toDF("large_key", "large_figures"))
    salted_key = build_join_key(when(isnull("large_key"), 0).otherwise(salt))
    return (
        df.join(largest_sources, unsalted_key == col("large_key"), "left")
        .join(all_sources, salted_key == col("key"), "left")
        .withColumn("figures", coalesce("large_figures", "figures"))
        .where("figures IS NOT NULL")
        .select(*df.columns, "figures.*")
    )


def _assign_blocks(df: DataFrame, source_sizes: DataFrame) -> DataFrame:
    """Assign each row a ``block``. Larger sources get more blocks, so no block is a hot key."""
    joined_df = _skew_join_sources(
        df, source_sizes.select("source", "blocks"), col("draw")
    )
    block = struct("source", pmod("draw", "blocks").alias("number"))
    return joined_df.withColumn("block", block).drop("source", "blocks")


def _expand_block_epochs(
    blocked_df: DataFrame, weights: DataFrame, seed: int
) -> DataFrame:
    """Return one row per ``block`` and ``epoch`` that reads it, with its ``start`` token offset."""
    blocks = blocked_df.groupBy("block").agg(F.sum("n_tokens").alias("size"))
    blocks = materialize_with_stats(blocks.withColumn("source", col("block.source")))
    num_epochs = ceil(col("budget") / col("tokens")).cast("int")
    permuted_df = (
        _skew_join_sources(blocks, weights.where("budget > 0"), col("block.number"))
        .withColumn("epoch", explode(sequence(lit(0), num_epochs - 1)))
        .withColumn("turn", xxhash64(lit(seed), "epoch", "block"))
    )
    source_streams = OrderedGroups.of(
        permuted_df, ["source"], ["epoch", "turn", "block"]
    )
    block_epochs = source_streams.scan(reached=running_sum("size")).rows()
    return materialize_with_stats(
        block_epochs.select(
            "block",
            "epoch",
            "weight",
            "budget",
            (col("reached") - col("size")).alias("start"),
            ((col("epoch") + 1) * col("tokens") <= col("budget")).alias("whole_epoch"),
        ).where("whole_epoch OR start < budget")
    )
