"""Spark SQL expressions that build Markdown, so reports are rendered on the executors."""

from collections.abc import Iterable, Sequence

from hazecast.functions.numbers import string_literals

MISSING = "'n/a'"


def literal(text: str) -> str:
    return string_literals([text])


def escape_cell(value: str) -> str:
    """Cast a value to string and escape it for use in a table cell."""
    return rf"coalesce(regexp_replace(replace(string({value}), '|', r'\|'), r'[\r\n]+', ' '), {MISSING})"


def format_number(value: str, decimals: int = 2) -> str:
    return f"if({value} IS NULL, {MISSING}, format_string('%.{decimals}f', {value}))"


def table_row(cells: Iterable[str]) -> str:
    return f"concat('| ', concat_ws(' | ', {', '.join(cells)}), ' |')"


def section(title: str, headers: Sequence[str], rows: str) -> str:
    """Build a titled table from an array of rendered rows, or a placeholder if the array is null or empty."""
    table_header = literal(
        f"## {title}\n\n| {' | '.join(headers)} |\n|{' --- |' * len(headers)}\n"
    )
    placeholder = literal(f"## {title}\n\nThis table is empty.")
    return rf"if(size({rows}) > 0, concat({table_header}, array_join({rows}, '\n')), {placeholder})"


def render_bullet_list(values: dict[str, str]) -> str:
    """Render a bullet list from a mapping of labels to preformatted values."""
    bullets = (
        f"concat({literal(f'- {label}: ')}, {value})" for label, value in values.items()
    )
    return rf"concat_ws('\n', {', '.join(bullets)})"


def render_document(title: str, *blocks: str) -> str:
    return (
        rf"concat(concat_ws('\n\n', concat('# ', {title}), {', '.join(blocks)}), '\n')"
    )
