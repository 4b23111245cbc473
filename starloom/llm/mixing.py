"""Temperature-based source mixing for training data, using only DataFrame functions.

A source with share ``p`` of the tokens gets a weight proportional to ``p ** exponent``. Exponent 1
keeps the original proportions. Lowering it towards 0 raises the entropy of the weights and
upsamples small sources more heavily.

Each source's token quota is split into full epochs and a remainder. Its documents are hashed into
blocks, and each epoch uses a different permutation of the blocks. The last epoch is cut off at the
first document that exceeds the quota, so the sampling plan needs only one row per source and the
texts are never sorted. A source with ``n`` documents has ``sqrt(n)`` blocks, which limits both
cumulative sums (across blocks and within the cutoff block) to about ``sqrt(n)`` rows.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from starloom.sources.scratch import materialize

# One Spark job evaluates every midpoint that the next few bisection steps could need.
_BISECTION_STEPS_PER_JOB = 4
_BISECTION_JOBS = 5


class _MixMetrics(NamedTuple):
    """Normalized weight entropy and maximum epochs per source for a given exponent."""

    entropy: float
    repeats: float


def mix_sources(
    documents: DataFrame,
    token_budget: int | None = None,
    target_entropy: float = 0.95,
    max_repeats: float = 4.0,
    token_column: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample a training mix by ``source``, returning one row per use of a document.

    Uses the largest exponent whose weights reach ``target_entropy``, expressed as a fraction of the
    entropy of uniform weights. The ``max_repeats`` limit on epochs per source takes precedence.
    Each source stays within its quota and falls short of it by less than one document.

    Adds ``n_tokens``, ``weight`` (per source), ``exponent``, ``epoch`` (0-based), ``block`` and
    ``position`` (0 to 1). Ordering by position interleaves the sources' blocks evenly.

    A null source is its own group. Null and empty texts have no tokens and are never sampled; long
    texts are not truncated. Ids may be null. Duplicate rows each count towards the quota and are
    included or excluded together.

    Args:
        token_budget: Target number of tokens. Defaults to the corpus size and must not exceed
            ``max_repeats`` times the corpus size.
        token_column: Column of token counts. Defaults to counting whitespace-separated words.
    """
    token_count = (
        col(token_column) if token_column else regexp_count("text", lit(r"\S+"))
    )
    counted_df = documents.withColumn("n_tokens", token_count.cast("long"))
    sizes_df = materialize(
        counted_df.select(
            xxhash64("source").alias("source_hash"),
            xxhash64(lit(seed), "doc_id", "text").alias("draw"),
            "n_tokens",
        )
    ).filter(col("n_tokens") > 0)
    quotas_df = _compute_quotas(sizes_df, token_budget, target_entropy, max_repeats)
    return _sample_documents(
        counted_df, materialize(_with_epoch_cutoffs(quotas_df, sizes_df, seed)), seed
    )


def _compute_quotas(
    sizes_df: DataFrame, budget: int | None, target_entropy: float, max_repeats: float
) -> DataFrame:
    """Compute each source's ``weight``, ``blocks``, full ``epochs`` and ``remaining`` tokens."""
    sources_df = materialize(
        sizes_df.groupBy("source_hash").agg(
            F.sum("n_tokens").alias("tokens"), ceil(sqrt(count("*"))).alias("blocks")
        )
    )
    num_sources, total_tokens, min_tokens = sources_df.agg(
        count("*"), F.sum("tokens"), F.min("tokens")
    ).first()
    budget = (total_tokens or 0) if budget is None else budget
    if num_sources and not 0 <= budget <= max_repeats * total_tokens:
        raise ValueError(
            f"{total_tokens} tokens cannot fill {budget} within {max_repeats} repeats"
        )

    def compute_metrics(exponents: Sequence[float]) -> list[_MixMetrics]:
        return [
            _MixMetrics(
                entropy=(
                    math.log(weight_sum) - exponent * weighted_log_sum / weight_sum
                )
                / math.log(num_sources),
                repeats=budget * min_tokens ** (exponent - 1) / weight_sum,
            )
            for exponent, weight_sum, weighted_log_sum in _compute_tempered_sums(
                sources_df, exponents
            )
        ]

    exponent = 1.0
    if num_sources > 1 and compute_metrics([exponent])[0].entropy < target_entropy:
        exponent, _ = _bisect(
            compute_metrics, lambda metrics: metrics.entropy >= target_entropy
        )
        if compute_metrics([exponent])[0].repeats > max_repeats:
            _, exponent = _bisect(
                compute_metrics, lambda metrics: metrics.repeats > max_repeats
            )

    weight_sum = (
        _compute_tempered_sums(sources_df, [exponent])[0][1] if num_sources else 1.0
    )
    quota = F.round(col("weight") * budget).cast("long")
    return (
        sources_df.withColumn("weight", F.pow("tokens", exponent) / weight_sum)
        .withColumns({"quota": quota, "exponent": lit(exponent)})
        .withColumns(
            {"epochs": expr("quota DIV tokens"), "remaining": expr("quota % tokens")}
        )
    )


def _compute_tempered_sums(
    sources_df: DataFrame, exponents: Sequence[float]
) -> list[tuple[float, ...]]:
    """Return ``(e, sum(t ** e), sum(t ** e * ln t))`` over source token counts, sorted by ``e``."""
    raw_weight = F.pow("tokens", "exponent")
    return sorted(
        sources_df.select("tokens", explode(lit(list(exponents))).alias("exponent"))
        .groupBy("exponent")
        .agg(F.sum(raw_weight), F.sum(raw_weight * log("tokens")))
        .collect()
    )


def _bisect(
    compute_metrics: Callable[[Sequence[float]], list[_MixMetrics]],
    predicate: Callable[[_MixMetrics], bool],
) -> tuple[float, float]:
    """Bisect [0, 1] and return bounds on the exponent at which ``predicate`` becomes false."""
    low, high = 0.0, 1.0
    num_intervals = 2**_BISECTION_STEPS_PER_JOB
    for _ in range(_BISECTION_JOBS):
        grid = [
            low + (high - low) * i / num_intervals for i in range(num_intervals + 1)
        ]
        metrics = compute_metrics(grid)
        left, right = 0, num_intervals
        while right - left > 1:
            middle = (left + right) // 2
            left, right = (
                (middle, right) if predicate(metrics[middle]) else (left, middle)
            )
        low, high = grid[left], grid[right]
    return low, high


def _with_epoch_cutoffs(
    quotas_df: DataFrame, sizes_df: DataFrame, seed: int
) -> DataFrame:
    """Add the ``turn`` and ``draw`` of the first document excluded from a source's last epoch."""
    block_key = _block_sort_key(
        seed, col("source_hash"), col("epochs"), pmod("draw", "blocks")
    )
    keyed_df = sizes_df.join(quotas_df, "source_hash").withColumn("turn", block_key)
    cutoff_blocks_df = materialize(_find_first_over_budget(keyed_df, ["turn"]))
    candidates_df = keyed_df.drop("remaining").join(
        cutoff_blocks_df, ["source_hash", "turn"]
    )
    return quotas_df.join(
        _find_first_over_budget(candidates_df, ["turn", "draw"]).drop("remaining"),
        "source_hash",
    )


def _find_first_over_budget(df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Return each source's first group to exceed ``remaining``, with the budget left before it."""
    # Group by a struct: grouping directly by source would reuse the upstream join's partitioning
    # and prevent Spark from splitting a skewed source in that join.
    group_key = struct("source_hash", "remaining", *sort_columns).alias("step")
    totals_df = (
        df.groupBy(group_key)
        .agg(F.sum("n_tokens").alias("size"))
        .select("step.*", "size")
    )
    preceding_tokens = F.sum("size").over(
        Window.partitionBy("source_hash").orderBy(*sort_columns)
    ) - col("size")
    return (
        totals_df.withColumn("remaining", col("remaining") - preceding_tokens)
        .filter((col("remaining") >= 0) & (col("remaining") < col("size")))
        .drop("size")
    )


def _block_sort_key(
    seed: int, source_hash: Column, epoch: Column, block: Column
) -> Column:
    """Return a block's sort key in the given epoch's permutation."""
    return xxhash64(lit(seed), source_hash, epoch, block)


def _sample_documents(documents: DataFrame, plan_df: DataFrame, seed: int) -> DataFrame:
    """Emit each document once for every epoch that includes it."""

    def to_unit_interval(sort_key: Column) -> Column:
        return sort_key / 2.0**64 + 0.5

    source_hash = col("plan.source_hash")
    epochs = col("plan.epochs")
    doc_hash = xxhash64(lit(seed), "document.doc_id", "document.text")
    block = pmod(doc_hash, "plan.blocks")
    doc_sort_key = struct(
        _block_sort_key(seed, source_hash, epochs, block).alias("turn"),
        doc_hash.alias("draw"),
    )
    num_copies = epochs + (doc_sort_key < struct("plan.turn", "plan.draw")).cast("long")
    epoch_ids = when(
        (col("n_tokens") > 0) & (num_copies > 0), sequence(lit(0), num_copies - 1)
    )
    progress = col("epoch") + to_unit_interval(
        _block_sort_key(seed, source_hash, col("epoch"), block)
    )
    return (
        documents.drop("weight", "exponent", "epoch", "block", "position")
        .alias("document")
        .join(plan_df.alias("plan"), xxhash64("document.source") == source_hash)
        .withColumn("epoch", explode(epoch_ids))
        .select(
            "document.*",
            "weight",
            "exponent",
            "epoch",
            block.alias("block"),
            (progress / (epochs + to_unit_interval(col("plan.turn")))).alias(
                "position"
            ),
        )
    )
