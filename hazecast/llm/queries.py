"""Queries that run each corpus operator with production settings on the full tables in a folder."""

import os
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.decontamination import flag_contamination
from hazecast.llm.language import fit_language_model, identify_languages
from hazecast.llm.line_dedup import drop_repeated_lines
from hazecast.llm.mixing import MixConfig, plan_mix
from hazecast.llm.repetition import repetition_report
from hazecast.llm.simhash import simhash_groups
from hazecast.llm.surrogates import replace_personal_data
from hazecast.llm.token_files import read_token_files, write_token_files
from hazecast.llm.url_rules import apply_url_rules, create_rule_table
from hazecast.llm.warc import read_archives, resolve_revisits, write_archives
from hazecast.session import apply_defaults, new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
SECRET_CONF_KEY = "spark.hazecast.llm.surrogateSecret"
# In shorter lines, a one-word edit changes the meaning too much to count as a duplicate.
LONG_LINE_WORDS = 10
MIX_CONFIG = MixConfig(
    weights=lambda sources: list(islice(cycle((5, 2, 1)), len(sources)))
)

# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return apply_defaults(spark).read.parquet(f"{folder}/{name}.parquet")


def export_tokens(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write token files to a new scratch folder, then read back each document's position, length and checksum."""
    spark = documents.sparkSession
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        documents,
        output_dir,
        os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )
    return read_token_files(spark, output_dir, with_ids=False)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines within one character edit of an earlier line, or within one word edit for long lines."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(documents, long_line_words=LONG_LINE_WORDS)


def token_stream_index(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's position in the packed token stream and a checksum of its decoded token ids."""
    return export_tokens(read_table(spark, folder, "documents"), tokenizer_folder)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back each page's record metadata."""
    output_dir = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), output_dir)
    records = resolve_revisits(read_archives(spark, output_dir, with_payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition metrics and whether it is suitable for training."""
    return repetition_report(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the most similar item for each document."""
    flagged = flag_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "item_id", "similarity")


def pseudonymised_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace PII with surrogate values. Anyone can reproduce the surrogates unless the session sets a secret."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return replace_personal_data(documents, spark.conf.get(SECRET_CONF_KEY, "unset"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count, with weights cycling through 5, 2, 1 over the sorted sources."""
    return plan_mix(read_table(spark, folder, "documents"), MIX_CONFIG)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Pages that match no rule are allowed."""
    verdicts = apply_url_rules(
        read_table(spark, folder, "pages"), create_rule_table(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    return simhash_groups(read_table(spark, folder, "documents"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training for evaluation."""
    documents = read_table(spark, folder, "documents")
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~_is_holdout()))
    )
    return predictions.select(
        "doc_id", _is_holdout().alias("held_out"), "lang_pred", "score"
    )


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
