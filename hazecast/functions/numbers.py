"""Spark SQL expressions for missing values, strict numeric parsing and literals."""

from collections.abc import Iterable

_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def double_literal(value: float) -> str:
    """Format ``value`` as a DOUBLE literal without losing precision."""
    return f"double('{float(value)!r}')"


def double_array_literal(values: Iterable[float]) -> str:
    """Build a non-empty ARRAY<DOUBLE> literal, encoded as one string so that large arrays parse quickly."""
    serialized = " ".join(repr(float(value)) for value in values)
    return f"cast(split('{serialized}', ' ') AS array<double>)"


def string_literals(values: Iterable[str]) -> str:
    """Format values as escaped, comma-separated string literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )


def finite_or_null(value: str) -> str:
    """Replace NaN and infinities with null. Spark sorts NaN and positive infinity above all finite numbers."""
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def parse_decimal(text: str) -> str:
    """Parse ``text`` as a DOUBLE, allowing a sign, an exponent and surrounding spaces; null if invalid.

    A plain cast would also accept ``1f``, ``0x1p3`` and ``NaN``. A very large exponent still overflows to infinity.
    """
    return f"if({text} RLIKE r'{_DECIMAL_PATTERN}', try_cast({text} AS double), NULL)"


def is_digits(text: str, max_digits: int) -> str:
    """Check whether ``text`` consists of 1 to ``max_digits`` ASCII digits; never null."""
    return rf"coalesce({text} RLIKE r'\A[0-9]{{1,{max_digits}}}\z', false)"


def parse_int_or_zero(text: str) -> str:
    """Parse ``text`` as an INT if it is 1 to 9 digits; otherwise return 0."""
    return f"if({is_digits(text, 9)}, int({text}), 0)"


def array_sum(values: str) -> str:
    """Sum an array from left to right."""
    return f"aggregate({values}, 0D, (total, term) -> total + term)"


def array_mean(values: str) -> str:
    """Return the mean of a non-empty array."""
    return f"({array_sum(values)} / size({values}))"
