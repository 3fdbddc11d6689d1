"""Pseudonymize personal data with keyed surrogates that keep texts natural and consistent, using only Spark SQL."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm.bisection import find_first_in_sorted
from hazecast.llm.entities import (
    IDENTIFIER,
    IDENTIFIER_OR_WORD,
    DOCUMENT_SCOPED_KINDS,
    canonical_value,
    classify_identifier,
    extract_name_roles,
)
from hazecast.llm.lookalikes import interleave, generate_surrogate, apply_mention_format
from hazecast.llm.staging import (
    Staged,
    document_key,
    skew_safe_join,
    stage,
    enrich_from_lookup,
)

_ATTEMPTS_PER_FORMAT = 3
_MAX_ATTEMPTS = 60


def replace_personal_data(documents: DataFrame, secret: str) -> DataFrame:
    """Replace each PII mention in ``text`` with a surrogate, and add ``n_replaced`` and the sorted ``replaced_kinds``.

    Detects email, IP, MAC and street addresses; phone, card, bank account and US social security numbers; access keys;
    passwords; dates of birth; and names (see ``entities``). Surrogates preserve the mention's type, script, case and
    separators and the gender of names, and have valid check digits. They are derived from ``secret`` and the entity,
    so runs are deterministic and a guess cannot be verified without the secret. The secret is visible in query plans.

    All spellings of an entity map to one surrogate, and a standalone first name or surname stays consistent with the
    full name. Surrogates are unique and never equal a real value: across the corpus for identifiers, and within the
    document for names and dates. Collisions are retried, and the format is widened by a digit, a name part or a few
    years when its values are exhausted.

    Texts without mentions, including null and empty ones, are unchanged. Every row is returned, regardless of id.
    """
    mentions = stage(_extract_mentions(documents), "mentions").frame
    surrogates = _assign_surrogates(
        stage(mentions.select("entity").distinct(), "entities"), secret
    )

    kind = F.col("entity.kind")
    replacement = F.struct(
        "ordinal",
        apply_mention_format(F.col("mention"), kind, F.col("surrogate")).alias("text"),
    )
    edits = (
        skew_safe_join(mentions, surrogates, "entity", spread_by="key")
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(replacement)).alias("replacements"),
            F.max("has_names").alias("has_names"),
            F.sort_array(F.collect_set(kind)).alias("kinds"),
        )
    )

    def build_columns(edit: Column) -> dict[str, Column]:
        def replace_match(match: Column, ordinal: Column) -> Column:
            return F.coalesce(
                find_first_in_sorted(edit["replacements"], "ordinal", ordinal)["text"],
                match,
            )

        with_names = _replace_matches(
            IDENTIFIER_OR_WORD,
            F.transform(_extract_matches(IDENTIFIER_OR_WORD), replace_match),
        )
        without_names = _replace_matches(IDENTIFIER, edit["replacements"]["text"])
        return {
            "text": F.when(edit.isNull(), F.col("text"))
            .when(edit["has_names"], with_names)
            .otherwise(without_names),
            "n_replaced": F.coalesce(F.array_size(edit["replacements"]), F.lit(0)).cast(
                "long"
            ),
            "replaced_kinds": F.coalesce(
                edit["kinds"], F.array().cast("array<string>")
            ),
        }

    return enrich_from_lookup(
        documents, document_key(), stage(edits, "text-edits"), build_columns
    )


def _extract_matches(pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all("text", F.lit(pattern), group)


def _replace_matches(pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` in ``text`` with the corresponding element of ``replacements``."""
    return interleave(F.split("text", pattern), replacements)


def _extract_mentions(documents: DataFrame) -> DataFrame:
    """Return each ``mention`` with its document ``key``, ``ordinal`` (match index in the document) and ``entity``.

    When ``has_names`` is true, every capitalized word is matched and looked up in the document's names. All texts thus
    share the same patterns, and the cost per word barely grows even when a document contains thousands of names.
    """
    with_names = documents.select(
        document_key().alias("key"),
        "text",
        extract_name_roles(F.col("text")).alias("names"),
    )
    has_names = F.array_size("names") > 0

    def annotate_match(match: Column, word: Column) -> Column:
        is_word = F.coalesce(word != "", F.lit(False))
        name = F.when(
            is_word, find_first_in_sorted(F.col("names"), "capitals", F.upper(word))
        )
        return F.struct(
            match.alias("mention"), is_word.alias("is_word"), name.alias("name")
        )

    matches = F.when(has_names, _extract_matches(IDENTIFIER_OR_WORD)).otherwise(
        _extract_matches(IDENTIFIER)
    )
    annotated_matches = F.zip_with(
        matches,
        F.when(has_names, _extract_matches(IDENTIFIER_OR_WORD, 1)).otherwise(F.array()),
        annotate_match,
    )
    # Compute the flag before exploding so that the names array is not copied into every match row.
    mentions = with_names.withColumn("has_names", has_names)
    mentions = mentions.select(
        "key", "has_names", F.posexplode(annotated_matches).alias("ordinal", "found")
    )
    is_name = F.col("name").isNotNull()
    mentions = mentions.select("key", "has_names", "ordinal", "found.*").filter(
        is_name | ~F.col("is_word")
    )
    mentions = mentions.withColumn(
        "kind", F.when(is_name, "name").otherwise(classify_identifier(F.col("mention")))
    )
    entity = F.struct(
        F.when(F.col("kind").isin(*DOCUMENT_SCOPED_KINDS), F.xxhash64("key")).alias(
            "scope"
        ),
        "kind",
        F.coalesce("name.word", canonical_value(F.col("mention"), F.col("kind"))).alias(
            "value"
        ),
        "name.role",
    )
    return mentions.select(
        "key", "has_names", "ordinal", "mention", entity.alias("entity")
    )


def _assign_surrogates(entities: Staged, secret: str) -> Staged:
    """Assign a unique ``surrogate`` to each ``entity``.

    If several entities generate the same unused value in an attempt, the first in sort order gets it; the rest retry.
    """

    def build_claim(value: Column) -> Column:
        return F.struct("entity.scope", "entity.kind", value.alias("value")).alias(
            "claim"
        )

    def derive_seed(*parts: Column) -> Column:
        return F.sha2(
            F.concat(
                F.lit(secret), F.sha2(F.concat_ws("\n", F.lit(secret), *parts), 256)
            ),
            256,
        )

    entity = F.col("entity")
    pending = entities
    assignments = []
    reserved_values = entities.frame.select(build_claim(entity["value"]))
    for attempt in range(_MAX_ATTEMPTS):
        seeded = pending.frame.select(
            "entity",
            derive_seed(entity["kind"], entity["value"], F.lit(str(attempt))).alias(
                "seed"
            ),
            derive_seed(F.substring_index(entity["value"], "@", -1)).alias(
                "domain_seed"
            ),
        )
        candidate = generate_surrogate(
            entity, F.col("seed"), F.col("domain_seed"), attempt // _ATTEMPTS_PER_FORMAT
        )
        claims = seeded.select(build_claim(candidate), "entity").unionByName(
            reserved_values, allowMissingColumns=True
        )
        resolved_claims = claims.groupBy("claim").agg(
            F.min(entity).alias("entity"), F.every(entity.isNotNull()).alias("free")
        )
        assigned = stage(
            resolved_claims.filter("free").select(
                "entity", F.col("claim.value").alias("surrogate")
            ),
            "surrogates",
        )
        assignments.append(assigned)
        if assigned.rows == pending.rows:
            return reduce(Staged.union, assignments)
        reserved_values = reserved_values.unionByName(
            assigned.frame.select(build_claim(F.col("surrogate")))
        )
        pending = stage(
            pending.frame.join(assigned.frame, "entity", "left_anti"), "entities"
        )
    raise RuntimeError(
        f"{pending.rows} entities found no free surrogate in {_MAX_ATTEMPTS} attempts."
    )
