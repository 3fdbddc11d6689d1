"""Language identification using character n-gram TF-IDF features, trained on the corpus's own labels."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm.ftrl import Ftrl, SparseRows, fit_temperature, log_softmax
from hazecast.llm.staging import BroadcastValue, Staged, stage
from hazecast.llm.text import (
    iter_chunks,
    to_code_points,
    folding_table,
    limit_arrow_batch_size,
    list_array,
    map_batches,
    map_chunks,
)

UNDETERMINED = "und"

_FEATURE_BITS = 18
_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BATCH_EXAMPLES = 8
_SHARD_EXAMPLES = 1000
_CALIBRATION_MODULUS = 5


@dataclass(frozen=True)
class Vectorizer:
    """Converts full texts to L2-normalized TF-IDF vectors with sublinear term frequency scaling."""

    folding: np.ndarray
    idf: np.ndarray

    def __call__(self, texts: pa.Array) -> SparseRows:
        counts = _count_ngrams(texts, self.folding)
        values = (1 + np.log(counts.values, dtype=np.float32)) * self.idf.take(
            counts.features
        )
        norms = np.sqrt(counts.sums(values * values)).astype(np.float32)
        return counts._replace(
            values=values / np.repeat(norms, np.diff(counts.offsets))
        )


@dataclass(frozen=True)
class LanguageModel:
    """Linear language classifier. Uses 1 MB per language, regardless of corpus size."""

    languages: tuple[str, ...]
    vectorizer: Vectorizer
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, texts: pa.Array) -> pa.StructArray:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            probs = np.exp(
                log_softmax(
                    self.vectorizer(texts).logits(self.weights) / self.temperature
                )
            )[has_letters]
            predictions[has_letters] = np.array(self.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[has_letters] = probs.max(axis=1).round(6)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), scores], ["lang_pred", "score"]
        )


def fit_language_model(
    documents: DataFrame,
    max_examples: int = 8000,
    epochs: int = 3,
    optimizer: Ftrl = Ftrl(),
    max_languages: int = 256,
) -> LanguageModel:
    """Train a language classifier on documents with non-null ``text`` and ``lang``. No other column is read.

    Document frequencies are computed over all labelled documents. The classifier uses at most ``max_examples`` distinct
    full texts, sampled by hash and balanced across languages where possible; a fifth of each language's sample is held
    out for temperature scaling. Each epoch trains on shards of about 1,000 examples and averages their states, so the
    model doesn't depend on the cluster configuration. With no examples, the model has no languages. Raises
    ``ValueError`` if there are more than ``max_languages`` distinct labels.
    """
    labelled = documents.select("text", F.col("lang").cast("string")).dropna()
    languages, examples = _sample_examples(labelled, max_examples, max_languages)
    vectorizer = _fit_vectorizer(labelled)

    state = np.zeros((2, len(languages), _FEATURES), np.float32)
    is_holdout = F.col("rank") % _CALIBRATION_MODULUS == 0
    shard = F.floor(F.col("rank") / _CALIBRATION_MODULUS) % max(
        1, math.ceil(examples.rows / _SHARD_EXAMPLES)
    )
    training = examples.frame.filter(~is_holdout).withColumn("shard", shard)
    for epoch in range(epochs if languages else 0):
        sort_keys = ("shard", F.xxhash64("rank", F.lit(epoch)), "label")
        shuffled = training.repartition("shard").sortWithinPartitions(*sort_keys)
        state = _train_epoch(shuffled, vectorizer, optimizer, state)
    model = LanguageModel(languages, vectorizer, optimizer.weights(state))
    return (
        _calibrate_model(model, examples.frame.filter(is_holdout))
        if languages
        else model
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability, ``score``, using only the full ``text`` and no shuffle.

    Returns 'und' with score 0 if the text is null or has no letters, or if the model has no languages. Ties are broken
    by language sort order. Text in an unseen script gets roughly uniform probabilities.
    """
    prediction = _build_prediction_column(documents, model)
    return documents.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the documents whose ``identify_languages`` score exceeds ``min_score``, preserving the input schema."""
    return documents.filter(
        _build_prediction_column(documents, model)["score"] > min_score
    )


def _build_prediction_column(documents: DataFrame, model: LanguageModel) -> Column:
    limit_arrow_batch_size(documents.sparkSession)
    broadcast = BroadcastValue(documents.sparkSession, model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [broadcast.value.predict(chunk["text"]) for chunk in chunks]
        )

    return predict("text")


def _count_ngrams(texts: pa.Array, folding: np.ndarray) -> SparseRows:
    """Count each letter's hashed unigram, left bigram and centered trigram. All non-letters map to one symbol."""
    code_points, text_offsets = to_code_points(texts)
    letters = folding.take(code_points, mode="clip")
    positions = np.flatnonzero(letters)
    # Chunks are small enough to pack the row index and feature index into 32 bits.
    row_keys = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    rows = np.repeat(row_keys[:-1], np.diff(np.searchsorted(positions, text_offsets)))
    hashes = np.zeros(len(positions), np.uint32)
    keys = []
    for offset in (0, -1, 1):
        hashes = (
            hashes ^ hashes >> 15 ^ letters[positions + offset]
        ) * _HASH_MULTIPLIER
        keys.append(rows | hashes >> (32 - _FEATURE_BITS))
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return SparseRows(
        np.searchsorted(unique_keys, row_keys),
        (unique_keys % _FEATURES).astype(np.int64),
        counts,
    )


def _fit_vectorizer(labelled: DataFrame) -> Vectorizer:
    folding = folding_table("LM")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last element holds the total document count.
        doc_counts = np.zeros(_FEATURES + 1, np.int64)
        for chunk in iter_chunks(batches):
            np.add.at(doc_counts, _count_ngrams(chunk["text"], folding).features, 1)
            doc_counts[-1] += chunk.num_rows
        yield pa.record_batch(
            {
                "feature": np.flatnonzero(doc_counts),
                "holders": doc_counts[doc_counts > 0],
            }
        )

    partial_counts = map_batches(
        labelled.select("text"), count_partition, "feature long, holders long"
    )
    features, doc_counts = (
        column.to_numpy()
        for column in partial_counts.groupBy("feature").sum("holders").toArrow()
    )
    doc_freq = np.bincount(features, doc_counts, _FEATURES + 1)
    return Vectorizer(
        folding,
        (1 + np.log((1 + doc_freq[-1]) / (1 + doc_freq[:-1]))).astype(np.float32),
    )


def _sample_examples(
    labelled: DataFrame, max_examples: int, max_languages: int
) -> tuple[tuple[str, ...], Staged]:
    """Return the languages and a stratified sample with ``text``, ``label`` and per-language ``rank``."""
    hashed = labelled.withColumn("hash", F.xxhash64("text"))
    deduplicated = stage(
        hashed.select("lang", "hash").distinct(), "labelled-texts"
    ).frame
    counts = (
        deduplicated.groupBy("lang")
        .count()
        .limit(max_languages + 1)
        .toArrow()
        .sort_by("lang")
    )
    if len(counts) > max_languages:
        raise ValueError(f"There are more than {max_languages} languages.")
    labels = labelled.sparkSession.createDataFrame(
        counts.append_column("label", pa.array(np.arange(len(counts))))
    )

    sample_key = F.shiftrightunsigned("hash", 11).cast("double") * F.col("count")
    sampled = (
        deduplicated.join(F.broadcast(labels), "lang")
        .orderBy(sample_key, "label")
        .limit(max_examples)
    )
    ranked = sampled.withColumn(
        "rank", F.row_number().over(Window.partitionBy("label").orderBy("hash"))
    )
    texts = (
        hashed.join(F.broadcast(ranked), ["lang", "hash"])
        .select("label", "rank", "text")
        .distinct()
    )
    return tuple(counts["lang"].to_pylist()), stage(texts, "language-examples")


def _train_epoch(
    examples: DataFrame, vectorizer: Vectorizer, optimizer: Ftrl, state: np.ndarray
) -> np.ndarray:
    """Train each shard starting from ``state``, then average each state entry over the shards that updated it."""
    broadcast = BroadcastValue(examples.sparkSession, (vectorizer, state))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, shard in groupby(rows, itemgetter("shard")):
            vectorize, initial_state = broadcast.value
            shard_state = initial_state.copy()
            for batch in batched(shard, _BATCH_EXAMPLES):
                texts, labels = zip(
                    *map(itemgetter("text", "label"), batch), strict=True
                )
                optimizer.update(
                    shard_state, vectorize(pa.array(texts)), np.array(labels)
                )
            changed = np.flatnonzero((shard_state != initial_state).any(axis=0))
            yield pa.record_batch(
                {
                    "cell": changed,
                    "sums": shard_state[0].flat[changed],
                    "squares": shard_state[1].flat[changed],
                }
            )

    inputs = examples.select("shard", "label", F.col("text").cast("binary"))
    averages = (
        map_batches(inputs, train_partition, "cell long, sums float, squares float")
        .groupBy("cell")
        .avg("sums", "squares")
    )
    indices, sums, squares = (column.to_numpy() for column in averages.toArrow())
    broadcast.destroy()
    new_state = state.copy()
    new_state[0].flat[indices], new_state[1].flat[indices] = sums, squares
    return new_state


def _calibrate_model(model: LanguageModel, examples: DataFrame) -> LanguageModel:
    broadcast = BroadcastValue(examples.sparkSession, model)
    num_classes = len(model.languages)

    def compute_logits(chunk: pa.RecordBatch) -> dict:
        logits = broadcast.value.vectorizer(chunk["text"]).logits(
            broadcast.value.weights
        )
        return {
            "label": chunk["label"],
            "logits": list_array(
                logits.ravel(), num_classes * np.arange(len(logits) + 1)
            ),
        }

    scored = map_chunks(
        examples, compute_logits, "label long, logits array<double>"
    ).toArrow()
    broadcast.destroy()
    logits = pc.list_flatten(scored["logits"]).to_numpy().reshape(-1, num_classes)
    return replace(
        model, temperature=fit_temperature(logits, scored["label"].to_numpy())
    )
