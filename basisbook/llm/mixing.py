"""Mix the sources of a corpus according to target weights.

Each source gets a token budget, which is filled with complete epochs first. The remainder is sampled
without replacement using the method of Efraimidis and Spirakis ("Weighted random sampling with a
reservoir", 2006): every document gets an exponential key divided by its quality weight, and the
smallest keys are selected until their sizes sum to the remainder. Only Spark built-ins are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    try_mod,
    when,
    xxhash64,
)

from basisbook.functions import ColumnOrName, as_column
from basisbook.functions.frames import lookup_join
from basisbook.llm.common.frames import (
    pack_columns,
    save,
    checkpoint_with_count,
    checkpoint_with_metric,
    with_exclusive_prefix_sum,
    unpack_columns,
)

_INFINITY = float("inf")


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    size: ColumnOrName,
    quality: ColumnOrName,
    *,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    source_column: str = "source",
    identity: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Compute how many `copies` of each document to include in the mix.

    `weights` holds a `weight` per `source`. `budget` defaults to the corpus size and is split across
    sources by weight. Each target is capped at `max_epochs` times the source size, and the excess is
    redistributed by weight. Documents are never split, so a source can miss its target by up to half
    a document. Adds `size`, `source_size`, `target` and `copies`. Sampling is seeded only by `seed`
    and the `identity` columns, so it is deterministic across runs.

    All rows are preserved, and empty input yields empty output. A null source is treated as its own
    source, and sources without a positive weight get no budget. Null or negative sizes count as 0,
    and those documents are never selected. Documents without a positive quality are sampled last.
    Duplicate rows each count toward the size, but share a key and are sampled together. Other columns
    pass through, unless an output column of the same name overwrites them.
    """
    if max_epochs < 1 or (budget or 0) < 0:
        raise ValueError(
            "A mix needs at least one epoch and a budget that is not negative"
        )
    packed = pack_columns(
        documents,
        source=_source_sort_key(source_column),
        size=greatest(as_column(size).cast("long"), lit(0)),
        draw=_weighted_sampling_key(as_column(quality).cast("double"), seed, identity),
    )
    draws = save(packed.groupBy("source", "draw").agg(F.sum("size").alias("size")))
    source_targets = _compute_source_targets(draws, weights, budget, max_epochs)

    remainders = source_targets.select(
        "source", try_mod("target", "source_size").alias("rest")
    )
    ranked = with_exclusive_prefix_sum(
        draws.filter(col("size") > 0), ["source"], "draw", col("size")
    )
    cutoffs = (
        lookup_join(ranked, remainders, ["source"], spread_by=["draw"])
        .filter(col("before") + col("size") / 2 <= col("rest"))
        .groupBy("source")
        .agg(F.max("draw").alias("last_draw"))
    )
    sampling_plans, num_sources = checkpoint_with_count(
        source_targets.join(cutoffs, "source", "left")
    )

    joined = lookup_join(
        packed,
        sampling_plans,
        ["source"],
        spread_by=["draw"],
        dimension_rows=num_sources,
    )
    is_sampled = coalesce(col("draw") <= col("last_draw"), lit(False))
    copies = floor(try_divide("target", "source_size")) + is_sampled.cast("int")
    copies = when(col("size") > 0, copies).otherwise(0).cast("int")
    return unpack_columns(
        joined, struct("size", "source_size", "target", copies.alias("copies"))
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row of the `mix_sources` output `copies` times, adding a 1-based `epoch`."""
    selected = pack_columns(mixed, copies="copies").filter(col("copies") > 0)
    exploded = selected.withColumn("epoch", explode(sequence(lit(1), "copies")))
    return unpack_columns(exploded, struct("epoch"))


def assign_cyclic_weights(
    documents: DataFrame, pattern: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern` in code point order, nulls last."""
    source = col(source_column).cast("string").alias("source")
    sources = save(
        documents.select(source)
        .distinct()
        .withColumn("key", _source_sort_key("source"))
    )
    pattern_index = (col("before") % len(pattern)).cast("int")
    weight = lit([float(weight) for weight in pattern])[pattern_index]
    return with_exclusive_prefix_sum(sources, [], "key", lit(1)).select(
        "source", weight.alias("weight")
    )


def prose_ratio(text: ColumnOrName) -> Column:
    """Return the fraction of characters that are letters or whitespace, as a simple quality weight."""
    return 1 - try_divide(regexp_count(text, lit(r"[^\p{L}\s]")), length(text))


def _source_sort_key(source_column: str) -> Column:
    """Build a non-null key that sorts in source order, with nulls last."""
    return coalesce(concat(lit("+"), col(source_column).cast("string")), lit("null"))


def _weighted_sampling_key(
    quality: Column, seed: int, identity: Sequence[str]
) -> Column:
    """Build a struct of the exponential key divided by `quality`, and its hash as a tiebreaker."""
    row_hash = xxhash64(lit(seed), *identity)
    uniform = (shiftrightunsigned(row_hash, 12) + 0.5) / (1 << 52)
    key = when(_is_valid_weight(quality), -log(uniform) / quality).otherwise(_INFINITY)
    return struct(key.alias("key"), row_hash.alias("bits"))


def _is_valid_weight(value: Column) -> Column:
    return (value > 0) & (value < _INFINITY)


def _compute_source_targets(
    draws: DataFrame, weights: DataFrame, budget: int | None, max_epochs: int
) -> DataFrame:
    """Compute each source's `source_size` and `target`.

    Uses water-filling: every source gets the same number of tokens per unit of weight, up to its
    cap. That rate is raised until no additional source reaches its cap.
    """
    weight = col("weight")
    cap = (col("source_size") * max_epochs).cast("double")
    valid_weights = (
        weights.filter(_is_valid_weight(weight))
        .groupBy(_source_sort_key("source").alias("source"))
        .agg(F.max(weight.cast("double")).alias("weight"))
    )
    sizes = draws.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sizes.join(valid_weights, "source", "left").fillna({"weight": 0.0})
    sources, corpus_size = checkpoint_with_metric(sources, F.sum("source_size"))
    budget = corpus_size if budget is None else budget

    rate, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= weight * rate
        num_capped, capped_tokens, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            target = least(cap, weight * rate)
            return sources.select("source", "source_size", target.alias("target"))
        rate = max(rate, (budget - (capped_tokens or 0)) / uncapped_weight)
        prev_num_capped = num_capped
