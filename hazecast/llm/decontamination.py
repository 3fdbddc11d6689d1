"""Benchmark decontamination: detect exact and edited copies using rare n-gram seeds and local alignment."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazecast.llm.alignment import MATCH, align
from hazecast.llm.bloom import BloomFilter
from hazecast.llm.staging import (
    DOCUMENT_KEY_TYPE,
    BroadcastValue,
    Staged,
    document_key,
    skew_safe_join,
    stage,
    unused_column_name,
    enrich_from_lookup,
)
from hazecast.llm.text import (
    ODD_MULTIPLIER,
    iter_chunks,
    to_code_points,
    folding_table,
    list_array,
    map_batches,
    map_chunks,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    mix64,
)

# Kana and ideographs are written without spaces, so each character is tokenized as one word.
_CJK_CODE_POINT_RANGE = (0x3040, 0x9FFF)
_LETTER_WEIGHTS = mix64(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_PAIRS_PER_STEP = 64
_COUNT_TABLES_PER_MERGE = 64


@dataclass(frozen=True)
class OverlapRules:
    """Seed selection settings and match thresholds for overlap detection.

    A seed is an n-gram of ``seed_words`` words from a benchmark item. It is rare if its probability under the corpus
    unigram frequencies is at most ``max_seed_chance``, or if it is the rarest in some window of ``run_words`` words,
    so excerpts made of common words are also detected. Rare seeds are kept regardless of how many items share them.
    Items are aligned in overlapping segments of ``segment_words`` words. Each segment also keeps its ``min_seeds``
    rarest seeds and the ``min_seeds`` seeds shared with the fewest other segments.

    An alignment is a match if it scores at least as high as ``run_words`` identical words, or if it reaches
    ``min_similarity`` of the segment's maximum score with at least ``min_matches`` matching words. Segments shorter
    than ``min_matches`` must match in full.
    """

    seed_words: int = 3
    max_seed_chance: float = 1e-8
    min_seeds: int = 4
    segment_words: int = 96
    run_words: int = 13
    min_similarity: float = 0.5
    min_matches: int = 8


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Return the best match for each overlapping pair of document and benchmark item (``item_id``, ``text``).

    The output has ``doc_id``, ``item_id``, ``similarity``, ``score``, ``matches``, and the matched word range in the
    document, ``first_word`` up to ``end_word``. Words are case-insensitive runs of letters and digits. The full text
    is searched, but the scan emits only the passages around seed hits.

    Null or empty texts and items shorter than a seed never match. Duplicate documents and items are reported once,
    and null ids are preserved.
    """
    return _find_best_overlaps(documents, benchmark, rules).select(
        "key.doc_id", "item_id", "best.*"
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Add ``contaminated``, the most similar ``item_id`` (lowest on ties) and its ``similarity`` (0 if no match)."""
    closest = F.min(
        F.struct((-F.col("best.similarity")).alias("distance"), "item_id")
    ).alias("closest")
    contaminated = stage(
        _find_best_overlaps(documents, benchmark, rules).groupBy("key").agg(closest),
        "contaminated",
    )

    def build_columns(row: Column) -> dict[str, Column]:
        similarity = F.coalesce(-row["closest"]["distance"], F.lit(0.0))
        return {
            "contaminated": row.isNotNull(),
            "item_id": row["closest"]["item_id"],
            "similarity": similarity,
        }

    return enrich_from_lookup(documents, document_key(), contaminated, build_columns)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Drop the documents matched by ``find_overlaps``, preserving the input schema."""
    contaminated = stage(
        _find_best_overlaps(documents, benchmark, rules).select("key").distinct(),
        "contaminated",
    )
    clean_col = unused_column_name(documents, "clean")
    return (
        enrich_from_lookup(
            documents,
            document_key(),
            contaminated,
            lambda row: {clean_col: row.isNull()},
        )
        .filter(clean_col)
        .drop(clean_col)
    )


def _find_best_overlaps(
    documents: DataFrame, benchmark: DataFrame, rules: OverlapRules
) -> DataFrame:
    texts = documents.select(document_key().alias("key"), "text")
    items = stage(_segment_benchmark(benchmark, rules), "benchmark-segments")
    segments = items.frame.drop("item_id").distinct()
    seeds = stage(_select_rare_seeds(segments, texts, rules), "benchmark-seeds")
    passages = stage(
        _extract_passages(texts, BloomFilter.of(seeds, "seed"), rules).distinct(),
        "passages",
    ).frame

    pairs = _find_candidate_pairs(passages, seeds).join(
        passages.drop("seeds"), ["key", "offset"]
    )
    pairs = skew_safe_join(pairs, items, "segment", spread_by="key").select(
        "key", "item_id", "offset", "passage", "words"
    )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _PAIRS_PER_STEP):
                chunk = batch.slice(start, _PAIRS_PER_STEP)
                passthrough = {
                    name: chunk[name] for name in ("key", "item_id", "offset")
                }
                alignments = align(chunk["words"], chunk["passage"])._asdict()
                yield pa.record_batch(
                    passthrough
                    | alignments
                    | {"length": chunk["words"].value_lengths()}
                )

    schema = "item_id long, offset long, score long, matches long, start long, end long, length int"
    aligned = map_batches(pairs, align_partition, f"key {DOCUMENT_KEY_TYPE}, {schema}")
    similarity = F.col("score") / (MATCH * F.col("length"))
    has_min_matches = F.col("matches") >= F.least("length", F.lit(rules.min_matches))
    is_overlap = (F.col("score") >= MATCH * rules.run_words) | (
        (similarity >= rules.min_similarity) & has_min_matches
    )
    overlap = F.struct(
        similarity.alias("similarity"),
        "score",
        "matches",
        (F.col("offset") + F.col("start")).alias("first_word"),
        (F.col("offset") + F.col("end")).alias("end_word"),
    )
    return (
        aligned.filter(is_overlap)
        .groupBy("key", "item_id")
        .agg(F.max(overlap).alias("best"))
    )


def _find_candidate_pairs(passages: DataFrame, seeds: Staged) -> DataFrame:
    """Pair each passage (``key``, ``offset``) with every ``segment`` it shares a seed with.

    Seeds that occur in the same set of segments form a family. Hits are deduplicated per passage and family before
    the final join, so a span shared by many items fans out to one row per item rather than one per item and seed.
    """
    families = stage(
        seeds.frame.groupBy("seed").agg(F.bit_xor("segment").alias("family")),
        "seed-families",
    )
    members = (
        skew_safe_join(seeds.frame, families, "seed", spread_by="segment")
        .drop("seed")
        .distinct()
    )
    probes = passages.select("key", "offset", F.explode("seeds").alias("seed"))
    hits = (
        skew_safe_join(probes, families, "seed", spread_by="key")
        .drop("seed")
        .distinct()
    )
    return (
        skew_safe_join(
            hits, stage(members, "family-members"), "family", spread_by="key"
        )
        .drop("family")
        .distinct()
    )


def _segment_benchmark(benchmark: DataFrame, rules: OverlapRules) -> DataFrame:
    """Split items into overlapping segments with ``words``, the ``seeds`` starting at them, and a ``segment`` hash."""
    folding = folding_table("LMN")
    stride = max(1, rules.segment_words - rules.run_words + 1)

    def segment_chunk(chunk: pa.RecordBatch) -> dict:
        words, offsets = _hash_words(chunk["text"], folding)
        lengths = np.minimum(np.diff(offsets), rules.segment_words)
        last_starts = np.diff(offsets) - lengths
        counts = np.where(lengths >= rules.seed_words, 1 - (-last_starts // stride), 0)
        item_idx = offsets_to_parent_indices(lengths_to_offsets(counts))
        starts = offsets[item_idx] + np.minimum(
            stride * concat_ranges(np.zeros_like(counts), counts), last_starts[item_idx]
        )
        return {
            "item_id": chunk["item_id"].take(item_idx),
            "words": _extract_slices(words, starts, lengths[item_idx]),
            "seeds": _extract_slices(
                _hash_seeds(words, rules.seed_words),
                starts,
                lengths[item_idx] - rules.seed_words + 1,
            ),
        }

    items = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    segments = map_chunks(
        items, segment_chunk, "item_id long, words array<long>, seeds array<long>"
    )
    return segments.withColumn("segment", F.xxhash64("words"))


def _select_rare_seeds(
    segments: DataFrame, texts: DataFrame, rules: OverlapRules
) -> DataFrame:
    """Select rare seeds by word frequency rather than seed frequency, so heavily duplicated items stay detectable."""
    words = segments.select(
        "segment", "seeds", F.posexplode("words").alias("position", "word")
    )
    words = stage(
        words.withColumn("seed", F.get("seeds", "position")).drop("seeds"),
        "benchmark-words",
    )
    counts = stage(_count_words(texts, BloomFilter.of(words, "word")), "word-counts")
    total_words = counts.frame.agg(F.max("count")).first()[0] or 0

    log_prob = F.log1p(F.coalesce("count", F.lit(0))) - math.log1p(total_words)
    seed_window = _segment_window().rowsBetween(0, rules.seed_words - 1)
    with_counts = skew_safe_join(
        words.frame, counts, "word", spread_by="segment", how="left"
    )
    seeds = with_counts.select(
        "segment",
        "position",
        "seed",
        F.sum(log_prob).over(seed_window).alias("log_chance"),
    )
    segment_counts = (
        words.frame.dropna()
        .groupBy("seed")
        .agg(F.count_distinct("segment").alias("owners"))
    )
    shared_seeds = stage(segment_counts.filter(F.col("owners") > 1), "shared-seeds")

    by_rarity = Window.partitionBy("segment").orderBy("log_chance", "seed")
    by_specificity = Window.partitionBy("segment").orderBy(
        F.asc_nulls_first("owners"), "log_chance", "seed"
    )
    scored = skew_safe_join(
        seeds.dropna(), shared_seeds, "seed", spread_by="segment", how="left"
    )
    ranked = scored.withColumns(
        {
            "rank": F.dense_rank().over(by_rarity),
            "own_rank": F.dense_rank().over(by_specificity),
        }
    )
    ranked = _with_winnowing_flag(
        ranked, max(1, rules.run_words - rules.seed_words + 1)
    )
    is_rare = F.col("leads_run") | (
        F.col("log_chance") <= math.log(rules.max_seed_chance)
    )
    return (
        ranked.filter(is_rare | (F.least("rank", "own_rank") <= rules.min_seeds))
        .select("seed", "segment")
        .distinct()
    )


def _with_winnowing_flag(ranked: DataFrame, window_size: int) -> DataFrame:
    """Add ``leads_run``: whether a seed has the minimum ``rank`` in some window of ``window_size`` seeds."""
    ahead = _segment_window().rowsBetween(0, window_size - 1)
    behind = _segment_window().rowsBetween(1 - window_size, 0)
    minima = ranked.withColumn(
        "best_ahead",
        F.when(F.count("*").over(ahead) == window_size, F.min("rank").over(ahead)),
    )
    return minima.withColumn(
        "leads_run", F.col("rank") == F.max("best_ahead").over(behind)
    )


def _segment_window() -> WindowSpec:
    return Window.partitionBy("segment").orderBy("position")


def _count_words(texts: DataFrame, word_filter: BloomFilter) -> DataFrame:
    """Count occurrences of each word that passes ``word_filter``. The null ``word`` row holds the corpus total."""
    folding = folding_table("LMN")
    broadcast = BroadcastValue(texts.sparkSession, word_filter)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, total = [], 0
        for chunk in iter_chunks(batches):
            words, _ = _hash_words(chunk["text"], folding)
            tables.append(
                pa.table(
                    list(np.unique_counts(words[broadcast.value.passing(words)])),
                    ["word", "count"],
                )
            )
            total += len(words)
            if len(tables) == _COUNT_TABLES_PER_MERGE:
                tables = [_merge_word_counts(tables)]
        yield from _merge_word_counts(
            [*tables, pa.table({"word": pa.nulls(1, pa.int64()), "count": [total]})]
        ).to_batches()

    partial_counts = map_batches(
        texts.select("text"), count_partition, "word long, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _merge_word_counts(tables: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(tables)
        .group_by("word", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return pa.table({"word": sums["word"], "count": sums["count_sum"]})


def _extract_passages(
    texts: DataFrame, seed_filter: BloomFilter, rules: OverlapRules
) -> DataFrame:
    """Extract the candidate ``seeds`` in each block of text, with enough context to align a match with insertions."""
    folding = folding_table("LMN")
    broadcast = BroadcastValue(texts.sparkSession, seed_filter)
    context_size = rules.segment_words * 3 // 2

    def extract_from_chunk(chunk: pa.RecordBatch) -> dict:
        words, offsets = _hash_words(chunk["text"], folding)
        seeds = _hash_seeds(words, rules.seed_words)
        hits = broadcast.value.passing(seeds)
        hits = hits[
            hits + rules.seed_words <= offsets[np.searchsorted(offsets, hits, "right")]
        ]
        text_idx = np.searchsorted(offsets, hits, "right") - 1
        block_starts = hits - (hits - offsets[text_idx]) % context_size
        bounds = np.flatnonzero(np.diff(block_starts, prepend=-1, append=-2))
        text_idx = text_idx[bounds[:-1]]
        starts = np.maximum(hits[bounds[:-1]] - context_size, offsets[text_idx])
        ends = np.minimum(hits[bounds[1:] - 1] + context_size, offsets[text_idx + 1])
        return {
            "key": chunk["key"].take(text_idx),
            "offset": starts - offsets[text_idx],
            "passage": _extract_slices(words, starts, ends - starts),
            "seeds": list_array(seeds[hits], bounds),
        }

    return map_chunks(
        texts,
        extract_from_chunk,
        f"key {DOCUMENT_KEY_TYPE}, offset long, passage array<long>, seeds array<long>",
    )


def _hash_words(texts: pa.Array, folding: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return a flat array of word hashes with each text's offsets into it."""
    code_points, text_offsets = to_code_points(texts)
    letters = folding.take(code_points, mode="clip")
    in_word = letters != 0
    is_joinable = in_word & (
        (letters < _CJK_CODE_POINT_RANGE[0]) | (letters > _CJK_CODE_POINT_RANGE[1])
    )
    same_word = is_joinable[:-1] & is_joinable[1:]
    starts = np.flatnonzero(in_word[1:] & ~same_word)
    ends = np.flatnonzero(in_word[:-1] & ~same_word)
    positions = concat_ranges(np.zeros_like(starts), ends - starts) & 255
    sums = np.add.reduceat(
        letters[in_word] * _LETTER_WEIGHTS.take(positions),
        lengths_to_offsets(ends - starts)[:-1],
    )
    return mix64(sums).view(np.int64), np.searchsorted(starts, text_offsets)


def _hash_seeds(words: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for offset in range(length):
        hashes = hashes * ODD_MULTIPLIER + words[offset : offset + len(hashes)].view(
            np.uint64
        )
    return hashes.view(np.int64)


def _extract_slices(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return list_array(
        values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )
