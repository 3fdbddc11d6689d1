"""Regex-based PII detection and canonicalization of entity mentions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazecast.llm.person_names import (
    FEMALE_SURNAME,
    INTRODUCTIONS,
    PARTICLES,
    TITLES,
    given_names,
)

# Street types, including the spaces and articles that connect them to the street name.
_ENGLISH_STREET = r" (?:Street|Road|Avenue|Lane|Boulevard)"
_FRENCH_STREET = r" (?:rue|avenue|boulevard|impasse) (?:de la |des? |du )?"
_GERMAN_STREET = r"(?:straße|strasse|gasse|allee|weg)"
_SPANISH_STREET = r"(?:Calle|Avenida|Paseo) (?:de la |del? )?"

# Parts of a mention that are preserved because they indicate its type: calling codes, key prefixes and street types.
CALLING_CODE = r"^(?:\+[0-9]{1,3}(?![0-9])|\+[0-9]|1(?![0-9]))"
KEY_PREFIX = r"AKIA|AIza|gh[pousr]_|[sp]k_(?:live|test)_|sk-|xox[abp]-"
WEB_TOKEN_PREFIX = "eyJ"
STREET_TYPE = rf"{_ENGLISH_STREET}$|{_FRENCH_STREET}|{_GERMAN_STREET}(?= [0-9])|^{_SPANISH_STREET}"

_START_BOUNDARY = r"(?<![\p{Ll}\p{Lu}0-9])"
_END_OF_NUMBER = r"(?![0-9]|[.-][0-9])"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_HEXTET = r"[0-9A-Fa-f]{1,4}"
_KEY_CHARACTER = r"[A-Za-z0-9_/+-]"
_AFTER_KEY_NAME = r"""(?<=(?i:token|secret|password|passwd|[_-]key|apikey)["']?\s{0,3}[=:]\s{0,3}["']?)"""
_AFTER_HEADER = r"(?<=Authorization: (?:Bearer|Basic) )"
_STREET_WORD = r"\p{Lu}\p{Ll}{1,40}+"
_HOUSE_NUMBER = r" [1-9][0-9]{0,2}(?![ .-]?[0-9])"
_ADDRESS_FORMS = (
    rf"[1-9][0-9]{{0,4}}(?: {_STREET_WORD}){{1,3}}?{_ENGLISH_STREET}(?!\p{{L}})",
    rf"[1-9][0-9]{{0,3}},?{_FRENCH_STREET}{_STREET_WORD}(?:[ -]{_STREET_WORD}){{0,2}}",
    rf"{_STREET_WORD}(?= [1-9])(?<={_GERMAN_STREET}){_HOUSE_NUMBER}",
    rf"{_SPANISH_STREET}{_STREET_WORD}(?: {_STREET_WORD}){{0,2}},?{_HOUSE_NUMBER}",
)
_YEAR = r"(?:19|20)[0-9]{2}"

# Java regex patterns by identifier kind, in order of precedence.
IDENTIFIERS = {
    "email": r"[\p{L}0-9][\p{L}\p{M}0-9._%+-]{0,253}+@(?:[\p{L}0-9-]{1,63}+\.){1,8}\p{L}{2,24}",
    "ipv4": rf"(?<![0-9]\.)(?:{_OCTET}\.){{3}}{_OCTET}(?![0-9]|\.[0-9])",
    "ipv6": rf"[23Ff][0-9A-Fa-f]{{3}}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}})(?!\w)",
    "mac": r"(?<!\b[0-9A-Fa-f]{2}:)[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}(?!:?\w)",
    "iban": r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}(?: ?[0-9]{4}){2,6}(?: ?[0-9]{1,3})?(?!\w)",
    "card": r"(?<![0-9]\.)(?:[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?!\w)",
    "ssn": rf"[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_END_OF_NUMBER}",
    "phone": r"(?:(?:\+1[ .-]?|1[ .-])?(?:\([0-9]{3}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
    r"|(?<![0-9][ .-])0[1-9](?:(?:[ .][0-9]{2}){4}(?! [0-9])|[0-9]{1,3}[ /-][0-9]{3,4} ?[0-9]{3,4})"
    rf"|\+[0-9]{{1,3}}(?:[ .-]?\([0-9]{{1,4}}\))?(?:[ .-]?[0-9]){{7,12}}){_END_OF_NUMBER}",
    "birth_date": rf"(?:{_YEAR}-[01][0-9]-[0-3][0-9]|(?:[0-3]?[0-9][./-]){{2}}{_YEAR})(?![0-9])",
    "address": "|".join(_ADDRESS_FORMS),
    "secret": rf"(?={_KEY_CHARACTER}{{16}})"
    rf"(?:(?:{WEB_TOKEN_PREFIX}[\w-]++\.){{2}}|{KEY_PREFIX}|{_AFTER_KEY_NAME}|{_AFTER_HEADER}){_KEY_CHARACTER}++",
}
# Required preceding context for kinds whose format alone does not indicate PII.
_CONTEXT_PATTERNS = {
    "birth_date": r"(?=[0-9])(?<=\b(?i:born|born on|birth|birthday|DOB|geboren am|née? le|nacid[oa] el):? )"
}
# Quoted passwords (excluding placeholders) and private key bodies. These may contain any other identifier pattern.
_ENCLOSED_SECRETS = (
    r"""(?<=["'])(?<=(?i:password|passwd|passphrase)["']?\s{0,3}[=:]\s{0,3}["'])"""
    r"""(?![$<{%])(?=[^"'\n]{0,127}?[\p{L}0-9])[^\s"'][^"'\n]{3,127}+(?=["'])""",
    r"(?<=\n)(?<=-----BEGIN [A-Z ]{0,10}PRIVATE KEY-----\r?\n)[A-Za-z0-9+/][A-Za-z0-9+/=\r\n]++",
)
NUMERIC_KINDS = ("iban", "card", "ssn", "phone")
CASE_INSENSITIVE_KINDS = ("email", "ipv6", "mac")
# These values are not unique to a person, so they identify an entity only within a single document.
DOCUMENT_SCOPED_KINDS = ("name", "birth_date")

_ANY_IDENTIFIER = "|".join(
    [
        *_ENCLOSED_SECRETS,
        *(
            _CONTEXT_PATTERNS.get(kind, "") + pattern
            for kind, pattern in IDENTIFIERS.items()
        ),
    ]
)
_CAPITALISED = rf"(?:O['’](?!{_ANY_IDENTIFIER}))?\p{{Lu}}[\p{{Ll}}\p{{Lu}}\p{{M}}]++"
IDENTIFIER = f"{_START_BOUNDARY}(?:{_ANY_IDENTIFIER})"
# For texts containing names: matches an identifier or a candidate name word (the only capture group).
IDENTIFIER_OR_WORD = f"{_START_BOUNDARY}(?:{_ANY_IDENTIFIER}|({_CAPITALISED}))"

_TITLE = f"(?:{'|'.join(TITLES.values())}) "
_NAME_WORD = r"\p{Lu}(?:\p{Ll}|['’]\p{Lu})[\p{L}\p{M}]*+(?:-\p{Lu}\p{L}++)?"
_GIVEN_NAME = "|".join(given_names("female") + given_names("male"))
_SURNAME = rf"(?:\p{{Lu}}\. ?){{0,3}}(?:(?:{PARTICLES}) )?{_NAME_WORD}"
_NAME_FORMS = (
    f"(?:{_TITLE}){{1,3}}+(?:{_NAME_WORD} )?{_SURNAME}",
    f"(?:(?:{_GIVEN_NAME}) ){{1,3}}{_SURNAME}",
    f"(?<=(?:{INTRODUCTIONS}) ){_NAME_WORD} {_SURNAME}",
    rf"{_NAME_WORD} {_SURNAME}(?= <[^\s<>@]{{1,64}}+@)",
)
_FULL_NAME = rf"(?=\p{{Lu}}){_START_BOUNDARY}(?:{'|'.join(_NAME_FORMS)})"


def extract_name_roles(text: Column) -> Column:
    """Extract each name ``word`` with its ``role``, sorted by uppercase form (``capitals``), then order of appearance.

    A name is detected if it follows a title or an introduction, starts with a known given name, or precedes an email
    address in angle brackets. Hyphenated names are split into separate words; initials and particles are skipped.
    """

    def parse_name(name: Column, name_idx: Column) -> Column:
        words = F.regexp_extract_all(
            F.regexp_replace(name, f"^(?:{_TITLE})+", ""), F.lit(_NAME_WORD), 0
        )

        def parse_word(word: Column, word_idx: Column) -> Column:
            def build_entry(part: Column) -> Column:
                role = _infer_name_role(
                    part, name, is_last=word_idx == F.size(words) - 1
                ).alias("role")
                return F.struct(
                    F.upper(part).alias("capitals"),
                    name_idx.alias("number"),
                    part.alias("word"),
                    role,
                )

            return F.transform(
                F.regexp_extract_all(word, F.lit(_CAPITALISED), 0), build_entry
            )

        return F.flatten(F.transform(words, parse_word))

    names = F.array_distinct(F.regexp_extract_all(text, F.lit(_FULL_NAME), 0))
    return F.sort_array(F.flatten(F.transform(names, parse_name)))


def _infer_name_role(word: Column, name: Column, is_last: Column) -> Column:
    """Classify a word as a given name or surname. For unknown given names, infer gender from the title, then suffix."""
    role = F.when(word.isin(given_names("female")), "female").when(
        word.isin(given_names("male")), "male"
    )
    role = role.when(is_last & word.rlike(FEMALE_SURNAME), "female surname").when(
        is_last, "surname"
    )
    for gender in ("female", "male"):
        role = role.when(name.rlike(f"^(?:{TITLES[gender]}) "), gender)
    return role.when(word.rlike("[aаяαη]$"), "female").otherwise("male")


def classify_identifier(mention: Column) -> Column:
    """Return the mention's kind, defaulting to ``secret`` because some secrets are matched only by their context."""
    matches = (
        F.when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in IDENTIFIERS.items()
    )
    return F.coalesce(*matches, F.lit("secret"))


def canonical_value(mention: Column, kind: Column) -> Column:
    """Normalize a mention: strip separators and calling codes from numbers; lowercase email, IPv6 and MAC addresses."""
    without_calling_code = F.when(
        kind == "phone", F.regexp_replace(mention, CALLING_CODE, "")
    ).otherwise(mention)
    return (
        F.when(
            kind.isin(*NUMERIC_KINDS),
            F.regexp_replace(without_calling_code, "[^0-9A-Z]", ""),
        )
        .when(kind.isin(*CASE_INSENSITIVE_KINDS), F.lower(mention))
        .otherwise(mention)
    )
