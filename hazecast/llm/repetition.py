"""Repetition quality filters based on the fraction of a text in duplicate word n-grams and lines."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.text import (
    ODD_MULTIPLIER,
    dictionary_encode_slices,
    non_whitespace_mask,
    map_chunks,
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_true_runs,
    mix64,
    to_utf8_bytes,
)

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_BASE_WINDOW = 3


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds for the repetition rules. Line and n-gram defaults are from Rae et al. (2021), table A1."""

    min_words: int = 50
    repeat_words_percent: int = 50
    dup_lines: float = 0.30
    dup_line_chars: float = 0.20
    dup_ngram_chars: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )


def repetition_report(
    documents: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Compute repetition metrics over each full text and check them against ``limits``, without a shuffle.

    Words are delimited by ASCII whitespace. The result contains ``doc_id`` and:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``), ``n_lines`` (non-blank),
      ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words covered by any occurrence of a
      repeated 3-gram);
    - ``dup_line_share`` and ``dup_<n>gram_share``: the fraction of word characters in a line or n-gram that
      duplicates an earlier one. A character covered by several n-grams is counted once;
    - ``base_failed`` (too few words or too many repeated words), ``failed_rules``, and ``kept`` (no rule failed).

    Returns one row per input row, regardless of id. Null or empty texts have all-zero metrics and fail as too short.
    """
    ngram_sizes = sorted(limits.dup_ngram_chars)
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    metric_columns = [
        *count_columns,
        "n_lines",
        "dup_line",
        *(f"dup_{n}gram" for n in ngram_sizes),
    ]

    def compute_metrics(chunk: pa.RecordBatch) -> dict:
        metrics = _compute_repetition_metrics(chunk["text"], ngram_sizes)
        return {"doc_id": chunk["doc_id"]} | {
            name: metrics[name] for name in metric_columns
        }

    schema = ", ".join(f"{name} long" for name in ["doc_id", *metric_columns])
    metrics_df = map_chunks(
        documents.select(F.col("doc_id").cast("long"), "text"), compute_metrics, schema
    )

    share_limits = {"dup_line": limits.dup_line_chars} | {
        f"dup_{n}gram": limits.dup_ngram_chars[n] for n in ngram_sizes
    }
    shares = {
        name: F.col(name) / F.greatest("word_chars", F.lit(1)) for name in share_limits
    }
    too_short = F.col("n_words") < limits.min_words
    too_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > limits.repeat_words_percent * F.col("n_words")
    rules = {
        "n_words": too_short,
        "n_repeat_words": too_repetitive,
        "n_dup_lines": F.col("n_dup_lines") > limits.dup_lines * F.col("n_lines"),
    } | {f"{name}_share": shares[name] > limit for name, limit in share_limits.items()}
    failed_rules = F.array_compact(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    )
    return metrics_df.select(
        "doc_id",
        *count_columns,
        (too_short | too_repetitive).alias("base_failed"),
        (F.size(failed_rules) == 0).alias("kept"),
        failed_rules.alias("failed_rules"),
        "n_lines",
        *(share.alias(f"{name}_share") for name, share in shares.items()),
    )


def _compute_repetition_metrics(
    texts: pa.Array, ngram_sizes: list[int]
) -> dict[str, np.ndarray]:
    data, text_offsets = to_utf8_bytes(texts)
    word_mask = non_whitespace_mask(data)
    starts, ends = find_true_runs(word_mask)
    word_offsets = np.searchsorted(starts, text_offsets)
    word_to_text = offsets_to_parent_indices(word_offsets)
    continuation_to_word = np.searchsorted(
        ends, np.flatnonzero(data >> 6 == 0b10), "right"
    )
    word_chars = (
        ends - starts - np.bincount(continuation_to_word, minlength=len(starts))
    )
    char_offsets = lengths_to_offsets(word_chars)

    def sum_by_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, minlength=len(texts)).astype(np.int64)

    line_offsets = np.append(0, np.flatnonzero(data == 0x0A) + 1)
    line_to_text = offsets_to_parent_indices(
        np.searchsorted(line_offsets, text_offsets)
    )
    line_chars = np.diff(char_offsets[np.searchsorted(starts, line_offsets)])
    _, is_duplicate_line = _duplicate_masks(
        _factorize_within_texts(data, line_offsets, line_to_text)
    )
    is_duplicate_line &= line_chars > 0
    metrics = {
        "n_words": np.diff(word_offsets),
        "word_chars": np.diff(char_offsets[word_offsets]),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(_IS_SYMBOL[data]), text_offsets)
        ),
        "n_lines": sum_by_text(line_to_text[line_chars > 0]),
        "n_dup_lines": sum_by_text(line_to_text[is_duplicate_line]),
        "dup_line": sum_by_text(
            line_to_text[is_duplicate_line], line_chars[is_duplicate_line]
        ),
    }

    word_hashes = mix64(
        _factorize_within_texts(
            data[word_mask], lengths_to_offsets(ends - starts), word_to_text
        )
    )
    for n, repeat_starts, dup_starts in _find_repeated_ngrams(
        word_hashes, word_offsets[word_to_text + 1], max([_BASE_WINDOW, *ngram_sizes])
    ):
        if n == _BASE_WINDOW:
            metrics["n_repeat_words"] = sum_by_text(
                word_to_text[repeat_starts],
                _non_overlapping_ends(repeat_starts, n) - repeat_starts,
            )
        if n in ngram_sizes:
            metrics[f"dup_{n}gram"] = sum_by_text(
                word_to_text[dup_starts],
                char_offsets[_non_overlapping_ends(dup_starts, n)]
                - char_offsets[dup_starts],
            )
    return metrics


def _factorize_within_texts(
    data: np.ndarray, offsets: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Assign each slice an integer code. Codes match if and only if the slices are equal and in the same text."""
    return (
        text_indices << 32 | dictionary_encode_slices(data, offsets).indices.to_numpy()
    ).astype(np.uint64)


def _find_repeated_ngrams(
    word_hashes: np.ndarray, text_ends: np.ndarray, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each size ``n``, the start positions of all repeated n-grams, and the same excluding first occurrences.

    The rolling hash is extended by one word per size. Unique n-grams are pruned, as their extensions cannot repeat.
    """
    starts = np.arange(len(word_hashes))
    hashes = np.zeros(len(word_hashes), np.uint64)
    for n in range(1, max_n + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * ODD_MULTIPLIER + word_hashes[starts + n - 1]
        is_repeated, seen_before = _duplicate_masks(hashes)
        yield n, starts[is_repeated], starts[seen_before]
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]


def _duplicate_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of repeated values, and only the occurrences after the first."""
    # Arrow assigns dictionary indices in order of first appearance.
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return (
        np.bincount(codes)[codes] > 1,
        np.diff(np.maximum.accumulate(codes), prepend=-1) == 0,
    )


def _non_overlapping_ends(starts: np.ndarray, n: int) -> np.ndarray:
    """Return the end of each n-gram, clipped to the start of the next. ``starts`` must be in ascending order."""
    return np.minimum(starts + n, np.append(starts[1:], starts[-1:] + n))
