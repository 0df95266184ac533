"""Mix sources to target weights with pivotal sampling (dependent rounding), using only DataFrame functions.

If a source's target is 1.3 times its size, each document gets one copy, plus a second with probability 0.3.
Sampling those copies independently would miss the target. The pivotal method (Deville and Tillé 1998) pairs two
undecided documents and randomly transfers expected word count between them, without bias, until one is rounded up
or down. The other carries the residual up a reduction tree, so the total is preserved at every level.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.columns import (
    ASCII_SPACES,
    row_key,
    text_or_empty,
    unique_column_name,
)
from millrace.plans.lookup import hash_salt, join_stored_lookup
from millrace.plans.ordered import make_range_block_assigner, with_position
from millrace.session import write_scratch_table


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence assigned
    round-robin to the sources in name order, nulls last. The word budget is ``total`` times the corpus word count,
    split by weight. Each source is capped at ``max_copies`` times its own word count, and any excess is
    redistributed to the others by weight. Each node of the reduction tree processes about ``fan_in`` documents.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1.0,)
    total: float = 1.0
    max_copies: int = 2
    seed: int = 0
    fan_in: int = 256

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(weights) < 0
            or self.total < 0
            or self.max_copies < 1
            or self.fan_in < 2
        ):
            raise ValueError(f"not a mix that can be made: {self}")


def _source_key() -> Column:
    """Encode ``source`` as a non-null string key that sorts by source name, nulls last."""
    return F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))


def _unit_key() -> Column:
    """Return the sampling unit key. Rows with the same id, text and source form one unit."""
    return F.concat_ws(":", F.hex(F.xxhash64(_source_key())), row_key())


def _with_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        keys = ["1" if source is None else f"0{source}" for source in config.weights]
        weights = F.map_from_arrays(
            F.lit(keys), F.lit([float(weight) for weight in config.weights.values()])
        )
        return sources.withColumn(
            "weight", F.coalesce(F.try_element_at(weights, "source_key"), F.lit(0.0))
        )
    block_assigner = make_range_block_assigner(sources, ["source_key"])
    ranked = with_position(
        sources.withColumn("corpus", F.lit(0)),
        ["corpus"],
        ["source_key"],
        block_assigner,
    )
    cycle = F.lit([float(weight) for weight in config.weights])
    return ranked.withColumn(
        "weight", cycle[F.col("position") % len(config.weights)]
    ).drop("corpus", "position")


def _compute_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``source_key``, ``n_docs``, ``source_size`` and ``target`` for each source.

    Uses water-filling: the words per unit of weight increase until no more sources reach their cap. Each iteration
    runs one aggregation.
    """
    sources = sizes.groupBy("source_key").agg(
        F.count("*").alias("n_docs"), F.sum("size").alias("source_size")
    )
    sources = write_scratch_table(_with_weights(write_scratch_table(sources), config))
    cap = F.col("source_size") * float(config.max_copies)
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= cap
        corpus_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_level := (config.total * corpus_words - capped_words)
                / uncapped_weight
            )
            <= level
        ):
            break
        level = next_level
    target = F.least(F.col("weight") * level, cap)
    return sources.select("source_key", "n_docs", "source_size", target.alias("target"))


def _pivotal_sampling_step(state: Column, rival: Column) -> Column:
    """Apply one pivotal sampling step to the current undecided unit and the next unit, ``rival``.

    ``state`` contains the undecided unit (``holder``) and the units selected for an extra copy so far (``won``).
    A unit's ``mass`` is its expected word count from that copy, between 0 and its ``words``. The holder's mass moves
    to the maximum or minimum that the pair's total allows, with probabilities that preserve its expected value.
    """
    holder = state.holder
    total_mass = state.holder.mass + rival.mass
    max_mass = F.least(holder.words, total_mass)
    min_mass = F.greatest(total_mass - rival.words, F.lit(0.0))
    holder_gains_mass = rival.coin * (max_mass - min_mass) < holder.mass - min_mass

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        recipient_rounded_up = F.struct(
            donor.withField("mass", total_mass - recipient.words).alias("holder"),
            F.array_append(state.won, recipient.unit).alias("won"),
        )
        donor_rounded_down = F.struct(
            recipient.withField("mass", total_mass).alias("holder"),
            state.won.alias("won"),
        )
        return F.when(total_mass >= recipient.words, recipient_rounded_up).otherwise(
            donor_rounded_down
        )

    return F.when(holder_gains_mass, transfer_mass(holder, rival)).otherwise(
        transfer_mass(rival, holder)
    )


def _reduce_level(residuals: DataFrame, level: int, config: MixConfig) -> DataFrame:
    """Reduce one tree level by hashing each source's residuals into nodes and running pivotal sampling in each."""
    unit_hash = F.xxhash64(F.lit(config.seed), F.lit(level), "unit")
    uniform_draw = F.shiftrightunsigned(F.xxhash64(unit_hash), 11) / 2**53
    entries = F.sort_array(
        F.collect_list(F.struct("words", "unit", "mass", uniform_draw.alias("coin"))),
        asc=False,
    )
    nodes = (
        residuals.withColumn("n_nodes", F.ceil(F.col("n_nodes") / config.fan_in))
        .groupBy("source_key", "n_nodes", F.pmod(unit_hash, "n_nodes").alias("node"))
        .agg(entries.alias("entries"))
    )
    # Pair the largest units first, so the remaining residual tends to be small.
    initial_state = F.struct(
        F.col("entries")[0].alias("holder"),
        F.array().cast("array<string>").alias("won"),
    )
    final_state = F.aggregate(
        F.slice("entries", 2, F.size("entries")), initial_state, _pivotal_sampling_step
    )
    return nodes.select("source_key", "n_nodes", F.inline(F.array(final_state)))


def _select_extra_copies(residuals: DataFrame, config: MixConfig) -> DataFrame:
    """Select the units that get an extra copy. Each source's final residual is rounded to the nearest whole copy."""
    selected_dfs = []
    for level in count():
        nodes = write_scratch_table(_reduce_level(residuals, level, config))
        selected_dfs.append(nodes.select(F.explode("won").alias("unit")))
        selected_dfs.append(
            nodes.filter("n_nodes = 1 AND 2 * holder.mass >= holder.words").select(
                "holder.unit"
            )
        )
        residuals = nodes.filter("n_nodes > 1").select(
            "source_key", "n_nodes", "holder.*"
        )
        if residuals.isEmpty():
            return reduce(DataFrame.union, selected_dfs)


def _compute_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    n_words = F.regexp_count(text_or_empty(), F.lit(f"[^{ASCII_SPACES}]+")).cast(
        "bigint"
    )
    sizes = docs.select(
        _unit_key().alias("unit"),
        "doc_id",
        _source_key().alias("source_key"),
        n_words.alias("size"),
    )
    units = write_scratch_table(
        sizes.groupBy(sizes.columns).agg(F.count("*").alias("n_rows"))
    )
    targets = _compute_targets(
        units.withColumn("size", F.col("size") * F.col("n_rows")), config
    )
    units = join_stored_lookup(
        units, targets, ["source_key"], hash_salt("unit")
    ).withColumn("rate", F.expr("if(size > 0, target / source_size, 0)"))
    residuals = units.filter("rate > floor(rate)").selectExpr(
        "source_key",
        "n_docs AS n_nodes",
        "unit",
        "double(size * n_rows) AS words",
        "size * n_rows * (rate - floor(rate)) AS mass",
    )
    extra_copies = _select_extra_copies(residuals, config).withColumn("extra", F.lit(1))
    return units.join(extra_copies, "unit", "left").withColumn(
        "copies", F.expr("int(floor(rate)) + coalesce(extra, 0)")
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``copies`` for each row.

    Sizes are word counts. ``taken`` is ``copies`` times ``size``, and its sum per source is within half a document
    of ``target``. Null is treated as its own source. Documents with no words get zero copies. Rows with the same
    id, text and source are sampled as one document and get the same number of copies. Results are deterministic
    regardless of partitioning.
    """
    rows = _compute_copy_counts(docs, config).withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "n_rows"))
    )
    return rows.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "if(source_key = '1', NULL, substring(source_key, 2)) AS source",
        "copies",
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate rows according to ``plan_mix``, numbering copies from 1 in ``copy_no`` (overwritten if present)."""
    unit_col = unique_column_name(docs, "unit")
    copies_col = unique_column_name(docs, "copies")
    copy_counts = (
        _compute_copy_counts(docs, config)
        .filter("copies > 0")
        .select("unit", "copies")
        .toDF(unit_col, copies_col)
    )
    sampled_docs = docs.withColumn(unit_col, _unit_key()).join(copy_counts, unit_col)
    return sampled_docs.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(unit_col, copies_col)
