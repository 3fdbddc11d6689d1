"""Near-duplicate detection using SimHash (Charikar, 2002) over word shingles."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hazecast.llm.components import find_component_roots
from hazecast.llm.hamming_trie import find_hamming_edges
from hazecast.llm.staging import (
    DOCUMENT_KEY_TYPE,
    document_key,
    skew_safe_join,
    stage,
    unused_column_name,
    enrich_from_lookup,
)
from hazecast.llm.text import (
    non_whitespace_mask,
    map_chunks,
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_true_runs,
    to_utf8_bytes,
)

_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_BYTE_VOTES = 2.0 * (np.arange(256)[:, None] >> np.arange(8) & 1) - 1


def simhash_groups(
    documents: DataFrame, shingle_words: int = 3, max_bits: int = 3, seed: int = 42
) -> DataFrame:
    """Return each document's hex ``fingerprint`` and ``component_id`` (its connected component's smallest ``doc_id``).

    A-Z are lowercased and words are split on ASCII whitespace. A fingerprint bit is set if it is set in the XXH64 of
    more than half of the space-joined shingles, including repeats. Fingerprints are connected if their Hamming
    distance is at most ``max_bits``.

    A text shorter than ``shingle_words`` is treated as one shingle. Null or blank texts have fingerprint zero and are
    matched like any other. Returns one row per input row; sharing an id does not connect rows. Null ids sort last.
    """
    return _assign_group_representatives(
        documents, shingle_words, max_bits, seed
    ).select(
        "key.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_bits: int = 3, seed: int = 42
) -> DataFrame:
    """Deduplicate each group from ``simhash_groups`` to one row with the smallest id, preserving all columns."""
    member_counts = (
        _assign_group_representatives(documents, shingle_words, max_bits, seed)
        .filter("has_company")
        .groupBy("key", "leader")
        .count()
    )
    is_representative = F.col("key") == F.col("leader")
    duplicates = stage(
        member_counts.filter(~is_representative | (F.col("count") > 1)).select(
            "key", is_representative.alias("repeated")
        ),
        "surplus",
    )

    repeated_col = unused_column_name(documents, "repeated")
    flagged = enrich_from_lookup(
        documents,
        document_key(),
        duplicates,
        lambda row: {repeated_col: row["repeated"]},
    )
    deduplicated = flagged.filter(F.isnull(repeated_col))
    if not duplicates.frame.filter("repeated").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.filter(F.col(repeated_col)).dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.drop(repeated_col)


def _assign_group_representatives(
    documents: DataFrame, shingle_words: int, max_bits: int, seed: int
) -> DataFrame:
    """Return each row's key and fingerprint, its group's smallest key, and whether the group has multiple rows."""

    def fingerprint_chunk(chunk: pa.RecordBatch) -> dict:
        return {
            "key": chunk["key"],
            "fingerprint": compute_fingerprints(chunk["text"], shingle_words, seed),
        }

    texts = documents.select(document_key().alias("key"), "text")
    fingerprints = stage(
        map_chunks(
            texts, fingerprint_chunk, f"key {DOCUMENT_KEY_TYPE}, fingerprint long"
        ),
        "fingerprints",
    ).frame
    # Deduplicate identical fingerprints before any join.
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("key").alias("first"), F.count("*").alias("rows")
    )
    distinct_fingerprints = stage(distinct_fingerprints, "distinct-fingerprints").frame
    roots = find_component_roots(
        find_hamming_edges(distinct_fingerprints, max_bits)
    ).renamed(node="fingerprint")

    def with_component_root(df: DataFrame, spread_by: str) -> DataFrame:
        joined = skew_safe_join(df, roots, "fingerprint", spread_by, "left")
        return joined.withColumn("root", F.coalesce("root", "fingerprint"))

    groups = (
        with_component_root(distinct_fingerprints, "first")
        .groupBy("root")
        .agg(F.min("first").alias("leader"), F.sum("rows").alias("rows"))
    )
    representatives = stage(groups.filter(F.col("rows") > 1).drop("rows"), "leaders")
    return skew_safe_join(
        with_component_root(fingerprints, "key"), representatives, "root", "key", "left"
    ).select(
        "key",
        "fingerprint",
        F.coalesce("leader", "key").alias("leader"),
        F.isnotnull("leader").alias("has_company"),
    )


def compute_fingerprints(texts: pa.Array, shingle_words: int, seed: int) -> np.ndarray:
    """Compute SimHash fingerprints for a batch of texts as signed 64-bit integers."""
    data, text_offsets = to_utf8_bytes(texts)
    keep_mask = non_whitespace_mask(data)
    starts, ends = find_true_runs(keep_mask)
    # Keep exactly one space after each word so that every shingle is a contiguous slice.
    keep_mask[ends] = True
    normalized = data[keep_mask].tobytes().translate(_TO_SPACES).lower()
    word_starts = lengths_to_offsets(ends - starts + 1)

    word_offsets = np.searchsorted(starts, text_offsets)
    word_to_text = offsets_to_parent_indices(word_offsets)
    shingle_starts = np.arange(len(starts))
    shingle_ends = np.minimum(
        shingle_starts + shingle_words, word_offsets[word_to_text + 1]
    )
    is_shingle = (shingle_ends - shingle_starts == shingle_words) | (
        shingle_starts == word_offsets[word_to_text]
    )
    shingle_slices = map(
        slice,
        word_starts[shingle_starts[is_shingle]].tolist(),
        (word_starts[shingle_ends[is_shingle]] - 1).tolist(),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(normalized.__getitem__, shingle_slices), repeat(seed)),
        "<u8",
    )

    bin_offsets = 256 * word_to_text[is_shingle]
    byte_histograms = (
        np.bincount(bin_offsets + byte, minlength=256 * len(texts))
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    votes = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_VOTES for histogram in byte_histograms]
    )
    return np.packbits(votes > 0, axis=1, bitorder="little").view("<i8").ravel()
