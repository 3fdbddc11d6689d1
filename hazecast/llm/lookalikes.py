"""Column expressions that generate seeded surrogate values with the same type, script and format as the original."""

from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazecast.llm.entities import (
    CALLING_CODE,
    CASE_INSENSITIVE_KINDS,
    KEY_PREFIX,
    NUMERIC_KINDS,
    STREET_TYPE,
    WEB_TOKEN_PREFIX,
)
from hazecast.llm.person_names import NAMES

# Replacement alphabet for each character pattern. Vowels map to vowels to keep words pronounceable.
_ALPHABETS = {
    "[0-9]": digits,
    "[aeiouà-æè-ïò-öù-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстф",
    "[αεηιουωάέήίόύώ]": "αεηιοω",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": "بتجحدرسشعفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטילמנסעפקרשת",
    r"\p{IsDevanagari}": "कखगचजटडतदनपबमयरलवसह",
    r"\p{IsHan}": "王李张刘陈杨黄赵周吴明华文平林海",
    r"\p{IsHiragana}|\p{IsKatakana}": "あいうえおかきくけこさしすせそ",
    r"\p{IsHangul}": "가나다라마바사아자차카타파하",
    r"\p{L}": "bcdfghjklmnprstvwz",
}
_ASCII_ALPHABETS = {"[0-9]": digits, "[a-z]": ascii_lowercase}
_HEX_ALPHABETS = {"[0-9]": digits, "[a-f]": "abcdef"}


def generate_surrogate(
    entity: Column, seed: Column, domain_seed: Column, extra: int
) -> Column:
    """Generate a surrogate in canonical form for ``entity`` (``kind``, ``role``, ``value``).

    ``extra`` widens the format by that many digits or name parts, for when the exact format has no unused values left.
    """
    kind, value = entity["kind"], entity["value"]
    padded = F.concat(value, F.lit("0" * extra))
    return (
        F.when(kind == "name", _name(value, entity["role"], seed, extra))
        .when(kind == "email", _generate_email(value, seed, domain_seed, extra))
        .when(kind == "ipv4", _generate_ipv4(value, seed, extra))
        .when(
            kind == "ipv6", _randomize_after_prefix("^.", value, seed, _HEX_ALPHABETS)
        )
        .when(kind == "mac", _randomize_characters(value, seed, _HEX_ALPHABETS))
        .when(kind == "birth_date", _generate_date(value, seed, extra))
        .when(kind == "address", _generate_street_address(value, seed, extra))
        .when(
            kind == "card",
            _with_luhn_check_digit(
                _randomize_after_prefix("^.", padded, seed), _luhn_sum(value)
            ),
        )
        .when(
            kind == "iban",
            _with_iban_check_digits(_randomize_after_prefix("^..", padded, seed)),
        )
        .when(kind.isin("phone", "ssn"), _randomize_after_prefix("^0?", padded, seed))
        .when(
            value.rlike("^[0-9A-Fa-f-]+$"),
            _randomize_characters(padded, seed, _HEX_ALPHABETS),
        )
        .otherwise(
            _randomize_after_prefix(
                f"^(?:{KEY_PREFIX}|{WEB_TOKEN_PREFIX})?",
                padded,
                seed,
                _ASCII_ALPHABETS | _ALPHABETS,
            )
        )
    )


def apply_mention_format(mention: Column, kind: Column, value: Column) -> Column:
    """Format a canonical ``value`` with the calling code, separators and case of ``mention``."""
    calling_code = F.when(
        kind == "phone", F.regexp_extract(mention, CALLING_CODE, 0)
    ).otherwise("")
    separators = F.split(F.substr(mention, F.length(calling_code) + 1), "[0-9A-Z]")
    return (
        F.when(
            kind.isin(*NUMERIC_KINDS),
            F.concat(calling_code, interleave(separators, _split_characters(value))),
        )
        .when((kind == "name") & (mention == F.upper(mention)), F.upper(value))
        .when(~kind.isin(*CASE_INSENSITIVE_KINDS), value)
        .otherwise(
            F.array_join(
                F.zip_with(
                    _split_characters(mention), _split_characters(value), _match_case
                ),
                "",
            )
        )
    )


def interleave(separators: Column, parts: Column) -> Column:
    """Concatenate ``parts`` into one string, preceding each with the separator at the same index."""
    return F.array_join(
        F.zip_with(
            separators, parts, lambda separator, part: F.concat_ws("", separator, part)
        ),
        "",
    )


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _match_case(old: Column, new: Column) -> Column:
    return F.when(old != F.lower(old), F.upper(new)).otherwise(new)


def _random_index(seed: Column, position: Column, n_choices: Column) -> Column:
    return F.pmod(F.xxhash64(seed, position), n_choices).cast("int")


def _randomize_characters(
    text: Column, seed: Column, alphabets: dict[str, str] = _ALPHABETS
) -> Column:
    """Replace each character with a random one from its alphabet, leaving unmatched characters unchanged."""

    def randomize_char(char: Column, position: Column) -> Column:
        lower = F.lower(char)
        alphabet = F.coalesce(
            *(
                F.when(lower.rlike(pattern), letters)
                for pattern, letters in alphabets.items()
            ),
            char,
        )
        return _match_case(
            char,
            F.substring(
                alphabet, 1 + _random_index(seed, position, F.length(alphabet)), 1
            ),
        )

    return F.array_join(F.transform(_split_characters(text), randomize_char), "")


def _randomize_after_prefix(
    prefix: str,
    text: Column,
    seed: Column,
    alphabets: dict[str, str] = _ASCII_ALPHABETS,
) -> Column:
    return F.concat(
        F.regexp_extract(text, prefix, 0),
        _randomize_characters(F.regexp_replace(text, prefix, ""), seed, alphabets),
    )


def _name(word: Column, role: Column, seed: Column, extra: int) -> Column:
    """Sample a name with the same script and role, falling back to a Latin surname if none is listed."""
    pools = {key: F.split(F.lit(" ".join(names)), " ") for key, names in NAMES.items()}
    matching_pools = (
        F.when((role == pool_role) & word.rlike(rf"^\p{{Is{script}}}"), names)
        for (script, pool_role), names in pools.items()
    )
    pool = F.coalesce(*matching_pools, pools["Latin", "surname"])
    return F.concat_ws(
        "-",
        *(
            pool[_random_index(seed, F.lit(part), F.size(pool))]
            for part in range(extra + 1)
        ),
    )


def _generate_email(
    address: Column, seed: Column, domain_seed: Column, extra: int
) -> Column:
    """Generate an email address with the same TLD. Addresses that share a domain get the same surrogate domain."""
    local_part, domain, tld = (
        F.regexp_extract(address, r"^(.*)(@.*)(\.[^.]*)$", group) for group in (1, 2, 3)
    )
    return F.concat(
        _randomize_characters(F.concat(local_part, F.lit("0" * extra)), seed),
        _randomize_characters(domain, domain_seed),
        tld,
    )


def _generate_street_address(address: Column, seed: Column, extra: int) -> Column:
    """Randomize the house number and street name, preserving the street type."""
    padded = F.regexp_replace(address, "(?<=[0-9])(?![0-9])", "0" * extra)
    randomized = F.regexp_replace(
        _randomize_characters(padded, seed), "(?<![0-9])0", "1"
    )
    street_type = F.lit(STREET_TYPE)
    prefix = F.regexp_extract(padded, f"^(.*?)(?:{STREET_TYPE})", 1)
    return F.overlay(
        randomized, F.regexp_substr(padded, street_type), F.length(prefix) + 1
    )


def _generate_date(date: Column, seed: Column, extra: int) -> Column:
    """Generate a date within a few years of ``date``. The result is valid for both day-first and month-first input."""

    def randomize_date_part(part: Column, position: Column) -> Column:
        value = part.cast("int")
        width = F.length(part)
        max_year_shift = 3 * (extra + 1) ** 2
        low = (
            F.when(width == 4, value - max_year_shift).when(value > 12, 13).otherwise(1)
        )
        high = (
            F.when(width == 4, value + max_year_shift)
            .when(value > 12, 28)
            .when(width == 2, 12)
            .otherwise(9)
        )
        return F.lpad(
            (low + _random_index(seed, position, high - low + 1)).cast("string"),
            width,
            "0",
        )

    return interleave(
        F.split(date, "[0-9]+"),
        F.transform(F.split(date, "[^0-9]"), randomize_date_part),
    )


def _generate_ipv4(address: Column, seed: Column, extra: int) -> Column:
    def randomize_octet(octet: Column, position: Column) -> Column:
        bounds = F.lit([0, 10, 100, 256])
        low, high = (
            (F.lit(0), F.lit(256))
            if extra
            else (bounds[F.length(octet) - 1], bounds[F.length(octet)])
        )
        return (low + _random_index(seed, position, high - low)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), randomize_octet), ".")


def _luhn_sum(number: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 1, F.translate(digit, digits, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return F.aggregate(
        F.transform(_split_characters(F.reverse(number)), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def _with_luhn_check_digit(number: Column, original_sum: Column) -> Column:
    """Set the last digit of ``number`` so that it passes the Luhn check if and only if the original did."""
    payload = F.regexp_replace(number, ".$", "")
    return F.concat(
        payload,
        F.pmod(original_sum - _luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)).cast(
            "string"
        ),
    )


def _with_iban_check_digits(iban: Column) -> Column:
    """Return ``iban`` with its ISO 13616 check digits recomputed."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    country = F.substring(iban, 1, 2)
    bban = F.substr(iban, F.lit(5))
    remainder = F.aggregate(
        _split_characters(F.concat(bban, country, F.lit("00"))),
        F.lit(0),
        update_remainder,
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), bban)
