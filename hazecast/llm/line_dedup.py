"""Exact and fuzzy (edit distance) line deduplication across a corpus, implemented entirely in Spark SQL."""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm.bisection import common_prefix_length
from hazecast.llm.staging import (
    Staged,
    document_key,
    skew_safe_join,
    stage,
    unused_column_name,
    enrich_from_lookup,
)

# Spark locates a character by scanning from the start of the string, so each variant's cost is linear in block size.
_BLOCK_CHARS = 16
# Characters or words consumed from [line, earlier line] by a substitution, an insertion and a deletion.
_EDIT_STEPS = [[1, 1], [1, 0], [0, 1]]


def drop_repeated_lines(
    documents: DataFrame, max_edits: int = 1, long_line_words: int | None = None
) -> DataFrame:
    """Remove lines from ``text`` that are within ``max_edits`` of an earlier line, and add line counts.

    Lines are split on '\\n' and ordered by ``doc_id``, then by position. An edit inserts, deletes or substitutes one
    character. An earlier line still matches even if it is itself removed, so only the earliest similar line is kept.
    ``n_lines`` is the number of non-blank input lines, and ``n_removed_lines`` is the number removed.

    If ``long_line_words`` is set, lines with at least that many words are also duplicates when they differ by at most
    one inserted, deleted or substituted word. Words are delimited by ASCII whitespace.

    Exact duplicates are reduced to their first occurrence by digest. The remaining lines are joined on their deletion
    neighbourhood hashes, and each match is verified by edit distance. A line of n characters has about n ** max_edits
    variants, so none are generated for lines that provably have no near duplicate. Long lines are never truncated.

    Blank lines are always kept. Null text stays null, and text with every line removed becomes empty. Null ids sort
    last, and ties on id are broken by a hash of the text. Rows with the same id and text get the same result.
    """
    distinct_lines = stage(
        _get_first_occurrences(documents, max_edits, long_line_words), "distinct-lines"
    ).frame
    retained = distinct_lines.select("place")
    if max_edits or long_line_words is not None:
        candidates = stage(_find_candidate_lines(distinct_lines), "suspects")
        candidate_lines = stage(
            _get_lines_at_positions(documents, candidates.frame), "suspect-lines"
        )
        near_duplicates = _find_near_duplicate_lines(
            candidate_lines, candidates, max_edits, long_line_words
        )
        retained = retained.join(
            stage(near_duplicates, "edited-lines").join_side(), "place", "left_anti"
        )

    lines_col = unused_column_name(documents, "lines")
    blanks_col = unused_column_name(documents, "blanks")
    indices_col = unused_column_name(documents, "numbers")
    empty = F.array().cast("array<int>")
    # Nearly every document retains a line, so staging this lookup would not reduce the amount of text shuffled.
    lookup = _group_by_document(retained).hint("shuffle_hash")
    df = enrich_from_lookup(
        documents,
        document_key(),
        lookup,
        lambda row: {indices_col: F.coalesce(row["numbers"], empty)},
    )
    df = df.withColumn(lines_col, F.split("text", "\n")).withColumn(
        blanks_col,
        F.array_compact(
            F.transform(lines_col, lambda line, index: F.when(_is_blank(line), index))
        ),
    )
    output_lines = F.transform(
        F.sort_array(F.concat(indices_col, blanks_col)),
        lambda index: F.col(lines_col)[index],
    )
    n_lines = F.coalesce(
        F.array_size(lines_col) - F.array_size(blanks_col), F.lit(0)
    ).cast("long")
    counts = {
        "n_lines": n_lines,
        "n_removed_lines": n_lines - F.array_size(indices_col),
    }
    return df.withColumns({"text": F.array_join(output_lines, "\n")} | counts).drop(
        lines_col, blanks_col, indices_col
    )


def _is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def _split_words(line: str) -> Column:
    return F.regexp_extract_all(line, F.lit(r"\S+"), 0)


def _normalize_whitespace(line: Column) -> Column:
    """Collapse whitespace to single spaces and trim. Most lines are already single-spaced and skip the regex."""
    needs_collapsing = reduce(
        or_, (line.contains(space) for space in ("  ", *"\t\v\f\r"))
    )
    return F.trim(
        F.when(needs_collapsing, F.regexp_replace(line, r"\s+", " ")).otherwise(line)
    )


def _get_first_occurrences(
    documents: DataFrame, max_edits: int, long_line_words: int | None
) -> DataFrame:
    """Return the first position (``place``) and the segment hashes of each distinct line.

    No text is shuffled, and duplicates within a task are combined map-side.
    """
    keyed = documents.select(document_key().alias("key"), "text")
    lines = keyed.select(
        "key", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    hashed = lines.filter(~_is_blank(F.col("line"))).select(
        F.unhex(F.md5("line")).alias("digest"),
        F.struct("key", "number").alias("place"),
        "line",
        F.length("line").alias("length"),
        F.col("line").cast("binary").alias("bytes"),
    )
    # Bytes can be sliced without scanning the line, and hash to the same value as the text they encode.
    byte_hashes, text_hashes = (
        _segment_hashes(F.col(name), F.col("length"), max_edits)
        for name in ("bytes", "line")
    )
    char_segments = F.when(
        F.col("length") == F.octet_length("bytes"), byte_hashes
    ).otherwise(text_hashes)
    word_segments = F.lit(None).cast("array<long>")
    if long_line_words is not None:
        hashed = _with_word_halves(hashed)
        word_segments = F.when(
            F.col("n_words") >= long_line_words, _word_segment_hashes()
        )
    occurrence = F.struct(
        "place",
        char_segments.alias("char_segments"),
        word_segments.alias("word_segments"),
    )
    # The single-element explode forces evaluation here. Otherwise the aggregation would sort the text before hashing.
    projected = hashed.select(
        "digest", F.explode(F.array(occurrence)).alias("occurrence")
    )
    return (
        projected.groupBy("digest")
        .agg(F.min("occurrence").alias("first"))
        .select("first.*")
    )


def _segment_hashes(line: Column, length: Column, max_edits: int) -> Column:
    """Return blocking keys such that any two lines within ``max_edits`` share at least one (Li et al., 2011).

    If the shorter line is split into ``max_edits + 1`` segments, at least one segment is unchanged, and the edits
    before and after it bound its shift in the longer line.
    """
    hashes = []
    for length_diff in range(max_edits + 1):
        shorter_length = length - length_diff
        bounds = [
            F.floor(shorter_length * part / (max_edits + 1)).cast("int")
            for part in range(max_edits + 2)
        ]
        for part in range(max_edits + 1):
            edits_after = max_edits - part
            for shift in range(
                max(-part, length_diff - edits_after),
                min(part, length_diff + edits_after) + 1,
            ):
                segment = F.substring(
                    line, bounds[part] + shift + 1, bounds[part + 1] - bounds[part]
                )
                hashes.append(F.xxhash64(shorter_length, F.lit(part), segment))
    return F.array_distinct(F.array(*hashes))


def _with_word_halves(lines: DataFrame) -> DataFrame:
    """Add ``n_words`` and the halves ``head`` and ``tail`` without tokenizing. Any middle word goes in ``tail``."""
    lines = lines.withColumn("spaced", _normalize_whitespace(F.col("line")))
    n_spaces = F.octet_length("spaced") - F.octet_length(
        F.replace("spaced", F.lit(" "))
    )
    lines = lines.withColumn("n_words", n_spaces + 1)
    lines = lines.withColumn(
        "head", F.expr("substring_index(spaced, ' ', int(n_words DIV 2))")
    )
    after_head = F.substr(F.col("spaced").cast("binary"), F.octet_length("head") + 1)
    return lines.withColumn("tail", F.ltrim(after_head.cast("string")))


def _word_segment_hashes() -> Column:
    """Return blocking keys for one word edit: hashes of the line's halves, with and without its middle word."""
    n_words = F.col("n_words")
    head = F.col("head").cast("binary")
    tail = F.col("tail").cast("binary")
    last_len, first_len = (
        F.octet_length(F.substring_index(half, " ", n))
        for half, n in (("head", -1), ("tail", 1))
    )
    short_head = F.when(
        n_words % 2 == 0, F.substring(head, 1, F.octet_length("head") - last_len - 1)
    ).otherwise(head)
    short_tail = F.when(n_words % 2 == 1, F.substr(tail, first_len + 2)).otherwise(tail)
    segments = [
        (n_words, 0, head),
        (n_words, 1, tail),
        (n_words - 1, 0, short_head),
        (n_words - 1, 1, short_tail),
    ]
    return F.array(
        *(
            F.xxhash64(F.lit("words"), length, F.lit(part), half)
            for length, part, half in segments
        )
    )


def _find_candidate_lines(distinct_df: DataFrame) -> DataFrame:
    """Return the ``place`` of each near-duplicate candidate, with ``by_words`` flagging word-level matches."""
    char_keys = distinct_df.select(
        "place",
        F.lit(False).alias("by_words"),
        F.explode("char_segments").alias("segment"),
    )
    word_keys = distinct_df.select(
        "place",
        F.lit(True).alias("by_words"),
        F.explode("word_segments").alias("segment"),
    )
    return (
        _filter_duplicate_keys(char_keys.union(word_keys), "segment")
        .drop("segment")
        .distinct()
    )


def _filter_duplicate_keys(
    rows: DataFrame, key_col: str, counted: str = "true"
) -> DataFrame:
    """Keep rows whose key occurs in multiple rows matching ``counted``. Counting shuffles only the key column."""
    duplicate_keys = (
        rows.filter(counted)
        .groupBy(key_col)
        .count()
        .filter(F.col("count") > 1)
        .select(key_col)
    )
    return skew_safe_join(
        rows, stage(duplicate_keys, f"shared-{key_col}s"), key_col, spread_by="place"
    )


def _group_by_document(positions: DataFrame) -> DataFrame:
    return positions.groupBy(F.col("place.key").alias("key")).agg(
        F.collect_set("place.number").alias("numbers")
    )


def _get_lines_at_positions(documents: DataFrame, positions: DataFrame) -> DataFrame:
    line_numbers = stage(_group_by_document(positions), "line-numbers")
    candidates, _ = line_numbers.sift(
        documents.select(document_key().alias("key"), "text"), "key", among="key"
    )
    matched_docs = candidates.join(line_numbers.join_side(), "key")
    matched_docs = matched_docs.select(
        "key", "numbers", F.explode(F.array(F.split("text", "\n"))).alias("lines")
    )
    exploded = matched_docs.select("key", "lines", F.explode("numbers").alias("number"))
    return exploded.select(
        F.struct("key", "number").alias("place"), F.get("lines", "number").alias("line")
    ).distinct()


def _find_near_duplicate_lines(
    lines: Staged, candidates: Staged, max_edits: int, long_line_words: int | None
) -> DataFrame:
    """Return the positions of lines within ``max_edits`` (or one word, if long) of a different, earlier line.

    Every line indexed under a key (``offers``) is within the edit threshold of every line that probes it (``asks``).
    Each probe is therefore compared only with the earliest indexed line, which avoids an all-pairs join per variant.
    """
    char_lines, word_lines = (
        lines.frame.join(candidates.join_side().filter(condition), "place", "left_semi")
        for condition in (~F.col("by_words"), F.col("by_words"))
    )
    variants = reduce(
        DataFrame.unionByName,
        [
            *_char_deletion_neighbourhoods(char_lines, max_edits),
            *_word_deletion_neighbourhoods(word_lines),
        ],
    )
    # Deletions in a run of identical words or characters all yield one variant. Count it once to avoid self-matches.
    shared = stage(
        _filter_duplicate_keys(variants, "variant", counted="NOT repeated"),
        "line-variants",
    ).frame
    index_keys = shared.select("place", F.explode("offers").alias("match"))
    earliest = stage(
        index_keys.groupBy("match").agg(F.min("place").alias("earlier")),
        "earliest-offers",
    )
    matches = skew_safe_join(
        shared.select("place", F.explode("asks").alias("match")),
        earliest,
        "match",
        spread_by="place",
    )
    pairs = (
        matches.filter(F.col("earlier") < F.col("place"))
        .select("place", "earlier")
        .distinct()
    )

    line_pairs = skew_safe_join(
        pairs,
        lines.renamed(place="earlier", line="earlier_line"),
        "earlier",
        spread_by="place",
    )
    line_pairs = line_pairs.join(lines.join_side(), "place")
    duplicates = _filter_by_edit_distance(line_pairs, max_edits).select("place")
    if long_line_words is not None:
        duplicates = duplicates.union(
            _filter_within_one_word_edit(line_pairs, long_line_words).select("place")
        )
    return duplicates.distinct()


def _filter_by_edit_distance(pairs: DataFrame, max_edits: int) -> DataFrame:
    """Return at least one row for each pair whose ``line`` and ``earlier_line`` are within ``max_edits``.

    Each iteration strips the common prefix and tries every edit operation at the first mismatch. Spark's
    ``levenshtein`` takes quadratic time even with a threshold, so one pair of very long lines would stall its task.
    """
    line_cols = ("line", "earlier_line")
    for _ in range(max_edits):
        pairs = pairs.withColumn(
            "differs_at", common_prefix_length(*map(F.col, line_cols)) + 1
        )
        pairs = pairs.withColumn("step", F.explode(F.lit(_EDIT_STEPS)))
        suffixes = {
            name: F.substr(name, F.col("differs_at") + F.col("step")[i])
            for i, name in enumerate(line_cols)
        }
        pairs = pairs.withColumns(suffixes)
    return pairs.filter(F.col("line") == F.col("earlier_line"))


def _filter_within_one_word_edit(pairs: DataFrame, long_line_words: int) -> DataFrame:
    """Keep pairs of long lines that are equal after a single edit at the first mismatched word."""
    # The single-element explode stops the filter from re-splitting the lines for each of its terms.
    word_arrays = F.struct(
        _split_words("line").alias("own"), _split_words("earlier_line").alias("other")
    )
    pairs = pairs.select("place", F.inline(F.array(word_arrays)))
    differs_at = F.greatest(
        F.array_position(
            F.zip_with("own", "other", lambda a, b: a.eqNullSafe(b)), False
        ),
        F.lit(1),
    )
    pairs = pairs.withColumn("differs_at", differs_at.cast("int"))

    def get_suffix(words_col: str, offset: Column) -> Column:
        return F.slice(words_col, F.col("differs_at") + offset, F.array_size(words_col))

    both_long = F.least(F.array_size("own"), F.array_size("other")) >= long_line_words
    is_match = F.exists(
        F.lit(_EDIT_STEPS),
        lambda step: get_suffix("own", step[0]) == get_suffix("other", step[1]),
    )
    return pairs.filter(both_long & is_match)


def _word_deletion_neighbourhoods(lines: DataFrame) -> Iterator[DataFrame]:
    """Yield variant hashes and join keys for zero and one word deletions.

    A variant's hash is the XOR of its (index, word) hashes. A deletion decrements the index of every later word.
    """

    def hash_word(word: Column, index: Column) -> Column:
        return F.xxhash64(F.lit("word"), index, word)

    lines = lines.select("place", _split_words("line").alias("words"))
    line_hash = F.aggregate(
        F.transform("words", hash_word),
        F.lit(0).cast("long"),
        lambda acc, x: acc.bitwiseXOR(x),
    )
    yield _with_join_keys(
        lines.withColumn("variant", F.explode(F.array(line_hash))), [], 1
    )

    # Repartition before exploding: whole lines shuffle less data than words that each carry a position.
    words = lines.repartition("place").select(
        "place", F.posexplode("words").alias("gap", "word")
    )
    words = words.select(
        "place",
        "gap",
        hash_word(F.col("word"), F.col("gap")).alias("own"),
        hash_word(F.col("word"), F.col("gap") - 1).alias("moved"),
    )
    original_hash = F.col("own")
    shifted_hash = F.col("moved")
    window = Window.partitionBy("place").orderBy("gap")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_xor = F.bit_xor(original_hash.bitwiseXOR(shifted_hash)).over(running_window)
    variant = (
        F.bit_xor(shifted_hash)
        .over(full_window)
        .bitwiseXOR(prefix_xor)
        .bitwiseXOR(original_hash)
    )
    is_repeated = F.lag(original_hash).over(window).eqNullSafe(shifted_hash)
    yield _with_join_keys(
        words.withColumns({"variant": variant, "repeated": is_repeated}), ["gap"], 1
    )


def _char_deletion_neighbourhoods(
    lines: DataFrame, max_edits: int
) -> Iterator[DataFrame]:
    """Yield variant hashes and join keys for each number of character deletions, applied from left to right."""
    gap_cols: list[str] = []
    for n_deletions in range(1, max_edits + 1):
        blocks = _compute_block_hashes(lines, gap_cols)
        if not gap_cols:
            yield _with_join_keys(
                blocks.filter(F.col("block") == 0).withColumnRenamed(
                    "whole", "variant"
                ),
                [],
                max_edits,
            )
        gap_col = f"gap_{n_deletions}"
        min_gap = F.col(gap_cols[-1]) if gap_cols else F.lit(0)
        gap_cols = [*gap_cols, gap_col]

        chars = blocks.withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.length("own") - 1))
        )
        spliced = F.concat(
            F.left("own", "offset"),
            F.substring("shifted", F.col("offset") + 1, _BLOCK_CHARS),
        )
        variant = F.col("rest").bitwiseXOR(_block_hash(spliced))
        chars = chars.withColumns(
            {
                gap_col: F.col("block") * _BLOCK_CHARS + F.col("offset"),
                "variant": variant,
            }
        )
        previous_char, deleted_char = (
            F.substring(name, F.col("offset") + 1, 1) for name in ("delayed", "own")
        )
        chars = chars.withColumn(
            "repeated", (F.col(gap_col) > min_gap) & (previous_char == deleted_char)
        )
        yield _with_join_keys(
            chars.filter(F.col(gap_col) >= min_gap), gap_cols, max_edits
        )

        lines = lines.filter(min_gap < F.length("line"))
        lines = lines.withColumn(
            gap_col, F.explode(F.sequence(min_gap, F.length("line") - 1))
        )
        lines = lines.withColumn(
            "line", F.overlay("line", F.lit(""), F.col(gap_col) + 1, 1)
        )


def _compute_block_hashes(lines: DataFrame, gap_cols: list[str]) -> DataFrame:
    """Precompute the per-block values needed to hash each single-deletion variant in constant time.

    A string's hash is the XOR of its block hashes. A variant uses the original blocks (``own``) before the deletion,
    and the blocks ``shifted`` by one character after it. ``rest`` is the hash of all blocks except the one containing
    the deletion. ``delayed`` holds the preceding character for each position in the block.
    """
    pattern = F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}")
    orig, shifted = (
        F.regexp_extract_all(F.substr("line", F.lit(start)), pattern, 0)
        for start in (1, 2)
    )
    pairs = F.zip_with(
        orig,
        shifted,
        lambda a, b: F.struct(
            a.alias("own"), F.coalesce(b, F.lit("")).alias("shifted")
        ),
    )
    blocks = lines.select(
        "place", *gap_cols, F.posexplode(pairs).alias("block", "pair")
    )
    blocks = blocks.select("place", *gap_cols, "block", "pair.*")

    window = Window.partitionBy("place", *gap_cols).orderBy("block")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    original_hash = _block_hash(F.col("own"))
    shifted_hash = _block_hash(F.col("shifted"))
    prefix_xor = F.coalesce(
        F.bit_xor(original_hash.bitwiseXOR(shifted_hash)).over(preceding_window),
        F.lit(0),
    )
    # Keep this non-nullable, or a join on the variants would recompute each one for its null filter.
    rest = (
        F.coalesce(F.bit_xor(shifted_hash).over(full_window), F.lit(0))
        .bitwiseXOR(shifted_hash)
        .bitwiseXOR(prefix_xor)
    )
    lagged = F.concat(F.lag(F.right("own", F.lit(1)), default="\n").over(window), "own")
    return blocks.withColumns(
        {
            "whole": F.bit_xor(original_hash).over(full_window),
            "rest": rest,
            "delayed": lagged,
        }
    )


def _block_hash(text: Column) -> Column:
    """Hash ``text`` with its block index. Empty text hashes to 0, so an empty block is equivalent to no block."""
    return F.xxhash64("block", text).bitwiseXOR(F.xxhash64("block", F.lit("")))


def _with_join_keys(df: DataFrame, gap_cols: list[str], max_edits: int) -> DataFrame:
    """Return each variant with its index keys (``offers``), probe keys (``asks``) and ``repeated`` flag.

    Two deletions at the same position (gap) of a shared variant are one substitution (Bocek et al., 2007). A key
    therefore combines the variant, the indexed line's deletion count, and enough common gaps to stay within
    ``max_edits``. ``repeated`` marks a variant that the previous deletion position also produces.
    """

    def build_keys(n_deletions: int, n_common: int) -> list[Column]:
        return [
            F.xxhash64("variant", F.lit(n_deletions), *subset)
            for subset in combinations(gap_cols, n_common)
        ]

    index_keys = [
        key
        for n_common in range(len(gap_cols) + 1)
        for key in build_keys(len(gap_cols), n_common)
    ]
    probe_keys = [
        key
        for n in range(max_edits + 1)
        for key in build_keys(n, max(0, len(gap_cols) + n - max_edits))
    ]
    is_repeated = F.col("repeated") if gap_cols else F.lit(False).alias("repeated")
    return df.select(
        "place",
        "variant",
        is_repeated,
        F.array(*index_keys).alias("offers"),
        F.array(*probe_keys).alias("asks"),
    )
