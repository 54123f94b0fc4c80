"""Mix sources to target weights, measured in words, using only built-in Spark functions.

1. Each source gets a target, capped at a maximum number of epochs. Any excess is redistributed to the other sources.
2. Each epoch reshuffles a source's documents and splits them into blocks of roughly equal size. The target determines
   the source's exact block quota, and the last block is truncated at the document boundary nearest to the target.
3. A binary tree over the output shards splits the quotas by multivariate hypergeometric sampling, equivalent to a
   global shuffle of all blocks. Blocks are spread evenly across the shards, and the quotas are met exactly.
4. Each shard takes its own range of blocks from each source, and documents are shuffled within the shard.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log1p,
    regexp_count,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from tickyard.llm.documents import (
    WORD_PATTERN,
    doc_id,
    document_key,
    hash_to_unit_interval,
    sanitize_text,
)
from tickyard.operators.lookup import join_lookup
from tickyard.session import materialize_as_parquet

# Each tree node stores the quotas of all sources in a single row, so the number of sources is capped.
MAX_SOURCES = 10_000
_BLOCKS_PER_SHARD = 256
_MAX_BLOCK_WORDS = 1 << 24
# Shuffle each shard in random partitions of about this many blocks, so no single task processes a whole shard.
_BLOCKS_PER_PART = 8
# Hypergeometric tail mass beyond this many standard deviations is negligible at double precision.
_TAIL_DEVIATIONS = 10

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixResult:
    """The mixed ``rows``, the input document ``sizes``, and the per-source ``targets`` with sizes and weights."""

    rows: DataFrame
    sizes: DataFrame
    targets: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    shards: int = 24,
    seed: int = 0,
) -> MixResult:
    """Sample whole documents totalling ``share`` times the corpus word count, each at most ``max_epochs`` times.

    ``weights`` maps sources to weights; unlisted sources get 0. A sequence is cycled over the sources in code point
    order. The output has all input columns plus ``epoch``, ``mix_shard`` and ``mix_order``, which replace input
    columns with the same names. Each source is within half a document of its target.

    A null source is treated as its own source and sorts last. Null texts and texts without words have size 0 and are
    sampled normally, but a source with no words contributes no rows. Rows with the same id (or no id and the same
    text) are sampled together. If every source reaches its cap, the mix is smaller than requested. The result is
    deterministic for a given seed.
    """
    if shards < 1 or max_epochs < 1 or share < 0:
        raise ValueError(
            "A mix needs at least one shard and one epoch, and a share that isn't negative."
        )
    source = col("source").cast("string")
    size = regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("long").alias("size")
    sizes = materialize_as_parquet(
        docs.select(doc_id(), document_key(), source, size), "sizes"
    )
    targets = materialize_as_parquet(
        compute_source_targets(sizes, weights, share, max_epochs), "targets"
    )
    word_budget = targets.agg(F.sum(floor("target"))).first()[0] or 0
    words_per_block = min(
        max(word_budget // (shards * _BLOCKS_PER_SHARD), 1), _MAX_BLOCK_WORDS
    )
    quotas = materialize_as_parquet(
        _compute_block_quotas(sizes, targets, words_per_block, seed), "quotas"
    )
    blocks = split_quotas(quotas, shards, seed).select(
        "source",
        "mix_shard",
        explode(sequence("first", col("first") + col("quota") - 1)).alias("block"),
    )

    keyed_docs = docs.drop("epoch", "mix_shard", "mix_order").select(
        struct("*").alias("row"), document_key(), source
    )
    sampled = (
        join_lookup(keyed_docs, quotas, ["source"])
        .withColumn("epoch", explode(sequence(lit(0), "last_epoch")))
        .withColumn("place", _shuffle_position("epoch", seed))
        .filter("epoch < last_epoch OR place <= cut")
        .withColumn(
            "block", col("epoch") * col("blocks") + floor(col("place") * col("blocks"))
        )
    )
    sharded = join_lookup(
        sampled, materialize_as_parquet(blocks, "blocks"), ["source", "block"]
    ).select(
        "row.*",
        "epoch",
        "mix_shard",
        hash_to_unit_interval("place", "mix_shard").alias("mix_order"),
    )
    partitions_per_shard = (
        word_budget // (words_per_block * shards * _BLOCKS_PER_PART) + 1
    )
    shuffled = sharded.repartition(
        "mix_shard", floor(col("mix_order") * partitions_per_shard)
    )
    return MixResult(
        shuffled.sortWithinPartitions("mix_shard", "mix_order"), sizes, targets
    )


def _shuffle_position(epoch_col: str, seed: int) -> Column:
    """Return a document's position in [0, 1) within its source's permutation for the epoch."""
    return hash_to_unit_interval("key", col(epoch_col).cast("int"), lit(seed))


def compute_source_targets(
    sizes: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Allocate words by weight up to each source's cap; return ``source``, ``source_size``, ``weight``, ``target``."""
    if (
        len(weights) == 0
        or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
    ):
        raise ValueError("There must be a weight, and none may be negative.")
    sources = materialize_as_parquet(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
    )
    num_sources, total_words = sources.agg(F.count("*"), F.sum("source_size")).first()
    if num_sources > MAX_SOURCES:
        raise ValueError(
            f"A mix takes at most {MAX_SOURCES} sources. Group the small ones first."
        )
    weighted = sources.withColumns(
        {
            "weight": _source_weight(weights),
            "limit": col("source_size") * float(max_epochs),
        }
    )
    # Sources reach their caps in this order. The words per unit of weight are exact for the first uncapped source
    # and underestimated for all others, so take the maximum.
    cap_window = Window.orderBy(
        try_divide("limit", "weight").asc_nulls_last(), "source"
    )
    allocated_words = F.sum("limit").over(cap_window) - col("limit")
    remaining_weight = F.sum("weight").over(
        cap_window.rowsBetween(0, Window.unboundedFollowing)
    )
    levels = weighted.withColumn(
        "level",
        try_divide(share * (total_words or 0) - allocated_words, remaining_weight),
    )
    level = coalesce(F.max("level").over(Window.partitionBy()), lit(0.0))
    return levels.select(
        "source",
        "source_size",
        "weight",
        least("limit", level * col("weight")).alias("target"),
    )


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        map_args = [
            lit(arg)
            for name, weight in weights.items()
            if name is not None
            for arg in (name, float(weight))
        ]
        mapped = try_element_at(
            create_map(*map_args).cast("map<string, double>"), "source"
        )
        return when(isnull("source"), float(weights.get(None, 0))).otherwise(
            coalesce(mapped, lit(0.0))
        )
    rank = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[rank % len(weights)]


def _compute_block_quotas(
    sizes: DataFrame, targets: DataFrame, words_per_block: int, seed: int
) -> DataFrame:
    """Return each source's ``blocks`` per epoch, ``last_epoch``, cutoff in that epoch (``cut``) and block ``quota``."""
    full_epochs = floor(col("target") / col("source_size"))
    plans = targets.filter("target > 0").select(
        "source",
        ceil(col("source_size") / words_per_block).alias("blocks"),
        full_epochs.cast("int").alias("last_epoch"),
        (col("target") - full_epochs * col("source_size")).alias("wanted"),
    )
    candidates = join_lookup(sizes.filter("size > 0"), plans, ["source"]).withColumn(
        "place", _shuffle_position("last_epoch", seed)
    )
    candidates = candidates.withColumn("block", floor(col("place") * col("blocks")))
    candidates = candidates.withColumn("stripe", floor(col("block") / sqrt("blocks")))

    def compute_remaining_words(df: DataFrame, group_col: str) -> DataFrame:
        """Return the word count per source and ``group_col``, and the words still needed before each group."""
        totals = df.groupBy("source", "wanted", group_col).agg(
            F.sum("size").alias("words")
        )
        preceding_words = F.sum("words").over(
            Window.partitionBy("source").orderBy(group_col)
        ) - col("words")
        return totals.withColumn("wanted", col("wanted") - preceding_words)

    # Narrow the cutoff to a stripe of blocks, then a block, then a document, so no task aggregates a whole source.
    for granularity in ("stripe", "block"):
        boundary = (
            compute_remaining_words(candidates, granularity)
            .filter("wanted > 0 AND wanted <= words")
            .drop("words")
        )
        boundary = materialize_as_parquet(boundary, f"last-{granularity}s")
        candidates = join_lookup(
            candidates.drop("wanted"), boundary, ["source", granularity]
        )
    boundary_docs = compute_remaining_words(candidates, "place")
    last_included = (
        boundary_docs.filter("wanted >= words / 2")
        .groupBy("source")
        .agg(F.max("place").alias("place"))
    )
    cutoffs = join_lookup(
        boundary.select("source", "block"),
        materialize_as_parquet(last_included, "cuts"),
        ["source"],
        "left",
    )
    last_epoch_blocks = coalesce(col("block") + isnotnull("place").cast("int"), lit(0))
    return join_lookup(plans, cutoffs, ["source"], "left").select(
        "source",
        "blocks",
        "last_epoch",
        coalesce("place", lit(1.0)).alias("cut"),
        (col("last_epoch") * col("blocks") + last_epoch_blocks).alias("quota"),
    )


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split each source's block quota across shards: ``mix_shard`` gets ``quota`` blocks, starting at ``first``."""
    shares = sort_array(
        collect_list(struct("source", lit(0).cast("long").alias("first"), "quota"))
    )
    nodes = quotas.agg(shares.alias("shares"), F.sum("quota").alias("total")).select(
        lit(0).alias("low"), lit(shards).alias("high"), "total", "shares"
    )
    for _ in range((shards - 1).bit_length()):
        nodes = _split_nodes(nodes, shards, seed)
    return nodes.select(col("low").alias("mix_shard"), inline("shares")).filter(
        "quota > 0"
    )


def _split_nodes(nodes: DataFrame, shards: int, seed: int) -> DataFrame:
    """Bisect each node's shard range and split its shares using one multivariate hypergeometric sample."""

    def count_blocks_up_to(end_col: str) -> Column:
        return expr(f"total * {end_col} DIV {shards} - total * low DIV {shards}")

    def make_state(drawn: Column, population: Column, draws: Column) -> Column:
        return struct(
            drawn.alias("drawn"), population.alias("balls"), draws.alias("draws")
        )

    def sample_share(acc: Column, share: Column) -> Column:
        remaining = acc["balls"] - share["quota"]
        sample_seed = xxhash64(lit(seed), "low", "high", F.size(acc["drawn"]))
        count = array(
            _sample_hypergeometric(share["quota"], remaining, acc["draws"], sample_seed)
        )
        return transform(
            count,
            lambda n: make_state(
                array_append(acc["drawn"], n), remaining, acc["draws"] - n
            ),
        )[0]

    def make_child(low_col: str, high_col: str, split_fn) -> Column:
        shares = zip_with("shares", "left", split_fn).alias("shares")
        return struct(
            col(low_col).alias("low"), col(high_col).alias("high"), "total", shares
        )

    def take_left(share: Column, count: Column) -> Column:
        return share.withField("quota", count)

    def take_right(share: Column, count: Column) -> Column:
        return share.withField("first", share["first"] + count).withField(
            "quota", share["quota"] - count
        )

    initial_state = make_state(
        array().cast("array<long>"),
        count_blocks_up_to("high"),
        count_blocks_up_to("middle"),
    )
    return (
        nodes.withColumn("middle", expr("CAST((low + high + 1) DIV 2 AS INT)"))
        .withColumn("left", aggregate("shares", initial_state, sample_share)["drawn"])
        .select(
            inline(
                array(
                    make_child("low", "middle", take_left),
                    make_child("middle", "high", take_right),
                )
            )
        )
        .filter("low < high")
    )


def _sample_hypergeometric(
    n_good: Column, n_bad: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement, using the Gumbel-max trick."""
    mean = floor(draws.cast("double") * n_good / greatest(n_good + n_bad, lit(1)))
    radius = _TAIL_DEVIATIONS * (floor(sqrt(mean)) + 4)
    low = greatest(draws - n_bad, mean - radius, lit(0))
    high = least(n_good, draws, mean + radius)

    def make_state(log_mass: Column, score: Column, count: Column) -> Column:
        return struct(
            score.alias("score"), count.alias("count"), log_mass.alias("log_mass")
        )

    def update_best(acc: Column, count: Column) -> Column:
        pmf_ratio = (
            (n_good - count).cast("double")
            * (draws - count)
            / ((count + 1.0) * (n_bad - draws + count + 1))
        )
        next_log_mass = acc["log_mass"] + log(pmf_ratio)
        score = acc["log_mass"] - log(-log1p(-hash_to_unit_interval(seed, count)))
        return greatest(
            make_state(next_log_mass, acc["score"], acc["count"]),
            make_state(next_log_mass, score, count),
        )

    return aggregate(
        sequence(low, high), make_state(lit(0.0), lit(float("-inf")), low), update_best
    )["count"]
