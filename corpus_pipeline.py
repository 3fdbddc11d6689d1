"""Pipeline that turns raw documents into a packed token stream for training.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
"""

from pyspark.sql import DataFrame, SparkSession

from hazecast.llm.decontamination import drop_contaminated
from hazecast.llm.language import drop_unidentified, fit_language_model
from hazecast.llm.mixing import mix_sources
from hazecast.llm.queries import MIX_CONFIG, export_tokens, read_table
from hazecast.llm.simhash import drop_near_duplicates
from hazecast.llm.staging import stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the documents' labels and drop documents whose language is not identified."""
    return drop_unidentified(docs, fit_language_model(docs))


def keep_first_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping one document per group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep their ID."""
    return mix_sources(docs, MIX_CONFIG)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each document's position in them."""
    return export_tokens(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_first_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_weights),
    ("token_output", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to Parquet and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), stage_name).frame
    return docs
