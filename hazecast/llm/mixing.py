"""Weighted source mixing: compute how many copies of each document to sample into a training set."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm.balancing import fit_entropy_balancing
from hazecast.llm.staging import stage, unused_column_name, enrich_from_lookup
from hazecast.llm.text import word_count

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

# Relative error allowed on a source's target before one document's rounding is flipped to correct it.
_TOLERANCE = 1e-4


def log_length(size: Column) -> list[Column]:
    return [F.log1p(size)]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix.

    ``weights`` is either a mapping from source to weight (0 if absent) or a function that returns weights for the list
    of all sources, sorted by code point with null last. The total word budget is ``scale`` times the corpus word count.
    Each document is sampled at most ``max_copies`` times, and any shortfall is redistributed to the other sources.
    The mix preserves the word-weighted means of ``covariates``, which are expressions over the document columns and
    the given size, so by default reweighting doesn't shift document lengths. A few statistics per source are collected
    to the driver, for at most ``max_sources`` sources.
    """

    weights: Weights
    scale: float = 1.0
    max_copies: int = 3
    covariates: Callable[[Column], list[Column]] = log_length
    seed: int = 0
    max_sources: int = 1_000_000


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    Columns: ``doc_id``, ``size`` (in words), ``source_size``, ``target``, ``taken``, ``source``, ``rate``, ``copies``.

    Sampling rates are fitted by entropy balancing and rounded up or down deterministically by a hash of the document.
    Each source's sampled word count is within half a document of its target, and usually within a few words.

    Null is treated as a separate source. Null or empty text has size 0, and a source with no words gets no copies.
    Rows with the same id and text are rounded together as one large document. Empty input returns no rows.
    """
    inputs_df, assign_copies = _fit_sampler(documents, config)
    return assign_copies(inputs_df, "item").select(
        "doc_id",
        "item.size",
        "item.source_size",
        "item.target",
        (F.col("item.copies") * F.col("item.size")).alias("taken"),
        "item.source",
        "item.rate",
        "item.copies",
    )


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row by its ``plan_mix`` copy count, keeping the input columns. Text is not shuffled."""
    _, assign_copies = _fit_sampler(documents, config)
    item_col = unused_column_name(documents, "item")
    planned = assign_copies(
        _with_sampling_inputs(documents, config, item_col), item_col
    )
    return planned.withColumn(
        item_col, F.explode(F.array_repeat(F.lit(0), F.col(item_col)["copies"]))
    ).drop(item_col)


def compute_capped_targets(
    sizes: np.ndarray, weights: np.ndarray, total: float, max_copies: float
) -> np.ndarray:
    """Allocate ``total`` by weight, capping each target at ``max_copies`` times its size and redistributing excess."""
    caps = max_copies * sizes.astype(float)
    is_capped = np.zeros(len(sizes), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum()
        targets = np.where(
            is_capped,
            caps,
            (total - caps[is_capped].sum()) * weights / (uncapped_weight or 1.0),
        )
        if not (targets > caps).any():
            return targets
        is_capped |= targets > caps


def _with_sampling_inputs(
    documents: DataFrame, config: MixConfig, item_col: str
) -> DataFrame:
    """Add a struct of the inputs that determine a row's copy count. ``luck`` is the logit of a uniform draw."""
    covariates = [
        F.nanvl(value.cast("double"), F.lit(None))
        for value in config.covariates(F.col(item_col))
    ]
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(config.seed)), 12) + 0.5
    ) / 2.0**52
    item = F.struct(
        F.col("source").cast("string").alias("source"),
        F.col(item_col).alias("size"),
        F.array(*covariates).cast("array<double>").alias("covariates"),
        (-F.log(1 / uniform - 1)).alias("luck"),
    )
    return documents.withColumn(item_col, word_count("text")).withColumn(item_col, item)


def _fit_sampler(
    documents: DataFrame, config: MixConfig
) -> tuple[DataFrame, Callable[[DataFrame, str], DataFrame]]:
    """Return each row's id and sampling inputs, and a function that assigns rates and copy counts to such inputs."""
    temp_col = unused_column_name(documents, "item")
    inputs_df = stage(
        _with_sampling_inputs(documents, config, temp_col).select(
            "doc_id", F.col(temp_col).alias("item")
        ),
        "mix-items",
    ).frame
    source_table = _build_source_table(inputs_df, config)
    items = inputs_df.select("item.*", F.struct("item.source").alias("key"))

    sizes = source_table["source_size"].to_numpy()
    targets = source_table["target"].to_numpy()
    grouped = items.join(_build_source_lookup(documents, source_table), "key")
    model = fit_entropy_balancing(
        grouped, sizes, targets, len(config.covariates(F.lit(0))), config.max_copies
    )
    sources = _build_source_lookup(
        documents, source_table.append_column("level", [model.levels])
    )

    def compute_rate(level: Column, covariates: Column) -> Column:
        return F.round(model.rate(level, covariates), 8)

    rates_df = items.join(sources, "key").withColumn(
        "rate", compute_rate(F.col("level"), F.col("covariates"))
    )
    # Broadcast at most ``max_sources`` rows. A shuffle join would send an entire source to one partition.
    source_plan = F.broadcast(
        stage(
            sources.join(_plan_rounding(rates_df), "group", "left"), "mix-sources"
        ).frame
    )

    def assign_copies(df: DataFrame, item_col: str) -> DataFrame:
        item = F.col(item_col)

        def build_columns(source: Column) -> dict[str, Column]:
            rate = compute_rate(source["level"], item["covariates"])
            priority = _pareto_priority(rate, item["luck"])
            below_cutoff = priority < F.coalesce(source["cutoff"], F.lit(math.inf))
            rounded_up = below_cutoff != priority.eqNullSafe(source["turned"])
            copies = (F.floor(rate) + F.when(rounded_up, 1).otherwise(0)).cast("int")
            existing = {field: item[field] for field in ("source", "size")}
            added = {
                "source_size": source["source_size"],
                "target": source["target"],
                "rate": rate,
                "copies": copies,
            }
            return {
                item_col: F.struct(
                    *(value.alias(field) for field, value in (existing | added).items())
                )
            }

        return enrich_from_lookup(
            df, F.struct(item["source"].alias("source")), source_plan, build_columns
        )

    return inputs_df, assign_copies


def _build_source_table(df: DataFrame, config: MixConfig) -> pa.Table:
    totals = df.groupBy("item.source").agg(
        F.sum("item.size").alias("source_size"), F.count("*").alias("documents")
    )
    table = totals.limit(config.max_sources + 1).toArrow().sort_by("source")
    if len(table) > config.max_sources:
        raise ValueError(f"There are more than {config.max_sources} sources.")
    names = table["source"].to_pylist()
    sizes = table["source_size"].to_numpy()
    weights = (
        config.weights(names)
        if callable(config.weights)
        else [config.weights.get(name, 0) for name in names]
    )
    if not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("Weights must be finite and not negative.")
    targets = compute_capped_targets(
        sizes, np.array(weights, float), config.scale * sizes.sum(), config.max_copies
    )
    return table.append_column("target", [targets]).append_column(
        "group", [np.arange(len(table))]
    )


def _build_source_lookup(documents: DataFrame, source_table: pa.Table) -> DataFrame:
    """Build a broadcast lookup of at most ``max_sources`` rows. The struct makes the join key null-safe."""
    keyed = documents.sparkSession.createDataFrame(source_table).withColumn(
        "key", F.struct("source")
    )
    return F.broadcast(keyed.drop("source"))


def _pareto_priority(rate: Column, random_logit: Column) -> Column:
    """Return the Pareto sampling priority (Rosén, 1997).

    Lower priorities are rounded up first. Integer rates get a null priority and are never rounded up.
    """
    fraction = rate - F.floor(rate)
    return F.when(fraction > 0, random_logit - F.log(fraction / (1 - fraction)))


def _plan_rounding(rates_df: DataFrame) -> DataFrame:
    """Return each group's ``cutoff``, below which priorities round up, and one priority to flip (``turned``).

    The flipped document is the one whose size best corrects the residual left by a long document at the cutoff.
    """
    ranked = rates_df.withColumn(
        "priority", _pareto_priority(F.col("rate"), F.col("luck"))
    )
    cutoffs = stage(_find_cutoffs(ranked), "mix-cutoffs").frame
    residual = F.col("gap")
    candidates = ranked.join(F.broadcast(cutoffs), "group").filter(
        F.abs(residual) > _TOLERANCE * F.col("target")
    )
    word_delta = F.sum(
        F.when(F.col("priority") < F.col("cutoff"), -F.col("size")).otherwise(
            F.col("size")
        )
    )
    flips = (
        candidates.dropna(subset="priority")
        .groupBy("group", "gap", "priority")
        .agg(word_delta.alias("change"))
    )
    error = F.abs(residual - F.col("change"))
    best = (
        flips.filter(error < F.abs(residual))
        .groupBy("group")
        .agg(F.min_by("priority", F.struct(error, "priority")))
    )
    return cutoffs.join(best.toDF("group", "turned"), "group", "left")


def _find_cutoffs(ranked: DataFrame) -> DataFrame:
    """Find the cutoff that best meets each group's target, and the residual ``gap``.

    Word counts are aggregated into priority buckets, and only the bucket that crosses the target is sorted. The number
    of buckets and the documents per bucket are both about the square root of the source's document count. Groups in
    which every document is rounded up have no cutoff.
    """
    resolution = F.ceil(F.sqrt("documents") / 8)
    bucketed = ranked.withColumn(
        "band_end", (F.floor(F.col("priority") * resolution) + 1) / resolution
    )

    words = F.sum("size").alias("words")
    window = Window.partitionBy("group")
    guaranteed_words = F.sum(F.col("size") * F.floor("rate")).alias("sure")
    buckets = bucketed.groupBy("group", "target", "band_end").agg(
        words, guaranteed_words
    )
    prior_words = F.sum("words").over(
        window.orderBy(F.asc_nulls_last("band_end"))
    ) - F.col("words")
    buckets = buckets.withColumn(
        "lacking",
        F.greatest(F.col("target") - F.sum("sure").over(window), F.lit(0.0))
        - prior_words,
    )
    boundary = buckets.filter(
        (F.col("lacking") >= 0) & (F.col("lacking") < F.col("words"))
    )

    boundary_rows = bucketed.join(
        F.broadcast(boundary.select("group", "band_end", "lacking")),
        ["group", "band_end"],
    )
    priority_totals = boundary_rows.groupBy(
        "group", "band_end", "lacking", "priority"
    ).agg(words)
    exceeds_target = F.sum("words").over(window.orderBy("priority")) - F.col(
        "words"
    ) / 2 > F.col("lacking")
    cutoff = F.min(
        F.when(F.col("too_many"), F.col("priority")).otherwise(F.col("band_end"))
    )
    residual = F.col("lacking") - F.sum(
        F.when(F.col("too_many"), 0).otherwise(F.col("words"))
    )
    flagged = priority_totals.withColumn("too_many", exceeds_target)
    return (
        flagged.groupBy("group", "lacking")
        .agg(cutoff.alias("cutoff"), residual.alias("gap"))
        .drop("lacking")
    )
