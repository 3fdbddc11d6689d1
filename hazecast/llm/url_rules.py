"""URL allowlists and blocklists, matched by hash so that the cost per URL doesn't grow with the number of rules."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.staging import skew_safe_join, stage, enrich_from_lookup

VERDICTS = ("allow", "block")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from ``(verdict, host, path)`` tuples."""
    return spark.createDataFrame(
        list(rules), "verdict string, host string, path string"
    ).coalesce(1)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` to ``pages``.

    A rule (``verdict``, ``host``, ``path``) matches its host and all subdomains when its path is a prefix of the URL
    path. The longest rule takes precedence, with ties going to the longer host and then to 'block'. URLs that match no
    rule get the ``default`` verdict.

    Each URL is exploded into host suffixes and path prefixes of every length used by the rules. These are joined to the
    rules on the first ``prefix_bytes`` of their SHA-256 digest, and matches are verified against the full digest.

    The host extends from the first '://' to '/', '?' or '#', with A-Z lowercased, and the path continues to '?' or '#'.
    A URL that is null or lacks '://' has an empty host and path and matches no rule. All rows are returned, including
    those with null or duplicate IDs. Rules that have a null verdict or can never match are ignored, a null rule path
    matches every path, and any verdict other than 'allow' or 'block' raises an error.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}.")
    rule_index = stage(
        _with_digest(
            _with_rule_precedence(rules),
            F.col("choice.rule"),
            "rule_digest",
            prefix_bytes,
        ),
        "url-rules",
    )
    # Safe to collect: the size of both sets is bounded by the length of the longest rule.
    label_counts, path_lengths = rule_index.frame.select(
        F.collect_set("labels"), F.collect_set("path_length")
    ).first()

    page_key = F.struct("page_id", "url")
    parsed_df = pages.select(
        page_key.alias("key"),
        F.split(_extract_host(), r"\.").alias("parts"),
        _extract_path().alias("path"),
    )
    host_suffixes = F.transform(
        _filter_lengths(label_counts, F.size("parts")),
        lambda n: F.array_join(F.slice("parts", -n, n), "."),
    )
    path_prefixes = F.transform(
        _filter_lengths(path_lengths, F.length("path")), lambda n: F.left("path", n)
    )
    candidates_df = parsed_df.select(
        "key", "path", F.explode(host_suffixes).alias("suffix")
    ).select("key", "suffix", F.explode(path_prefixes).alias("prefix"))
    hashed_df = _with_digest(
        candidates_df, F.concat("suffix", "prefix"), "digest", prefix_bytes
    )
    matches_df = skew_safe_join(hashed_df, rule_index, "short_hash", spread_by="key")
    best_rule = F.max(F.when(F.col("digest") == F.col("rule_digest"), F.col("choice")))
    decisions = stage(
        matches_df.groupBy("key")
        .agg(best_rule.alias("choice"))
        .dropna(subset="choice"),
        "url-decisions",
    )

    def build_columns(decision: Column) -> dict[str, Column]:
        verdict = F.coalesce(decision["choice"]["verdict"], F.lit(default))
        return {
            "host": _extract_host(),
            "path": _extract_path(),
            "rule": decision["choice"]["rule"],
            "verdict": verdict,
        }

    return enrich_from_lookup(pages, page_key, decisions, build_columns)


def _extract_host() -> Column:
    return _ascii_lower(
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, 1)
    )


def _extract_path() -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, 2)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _with_rule_precedence(rules: DataFrame) -> DataFrame:
    """Convert each valid rule to a struct that sorts by precedence, along with its host label count and path length."""
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    verdict_error = F.raise_error(
        F.concat(F.lit("Unknown verdict in a URL rule: "), "verdict")
    )
    rule = F.struct(
        (F.length(host) + F.length(path)).alias("length"),
        F.length(host).alias("host_length"),
        F.when(F.col("verdict").isin(*VERDICTS), F.col("verdict"))
        .otherwise(verdict_error)
        .alias("verdict"),
        F.concat(host, path).alias("rule"),
    )
    valid_df = rules.filter(
        host.rlike("^[^/]+$") & path.rlike("^(/|$)") & F.col("verdict").isNotNull()
    )
    n_labels = F.size(F.split(host, r"\."))
    return valid_df.select(
        rule.alias("choice"),
        n_labels.alias("labels"),
        F.length(path).alias("path_length"),
    ).distinct()


def _with_digest(
    df: DataFrame, expression: Column, digest_col: str, prefix_bytes: int
) -> DataFrame:
    hashed_df = df.withColumn(digest_col, F.unhex(F.sha2(expression, 256)))
    return hashed_df.withColumn("short_hash", F.substring(digest_col, 1, prefix_bytes))


def _filter_lengths(lengths: list[int], max_length: Column) -> Column:
    return F.filter(
        F.lit(sorted(lengths)).cast("array<int>"), lambda length: length <= max_length
    )
