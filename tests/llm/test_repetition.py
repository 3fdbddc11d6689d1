"""Test repetition metrics against a pure-Python reference that counts word n-grams."""

from collections import Counter
from random import Random

import pytest

from hazecast.llm.repetition import RepetitionLimits, repetition_report
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_colliding_columns,
    documents,
    random_text,
    collect_tuples,
    words_of,
)
from tests.support import collect_records


def by_counting(text: str | None) -> dict:
    words = words_of(text)
    line_counts = Counter(line for line in (text or "").split("\n") if words_of(line))
    n_chars = sum(map(len, words))

    def find_repeat_positions(n: int, include_first: bool) -> set[int]:
        starts_by_ngram = {}
        for start in range(len(words) - n + 1):
            starts_by_ngram.setdefault(tuple(words[start : start + n]), []).append(
                start
            )
        repeat_starts = (
            start
            for starts in starts_by_ngram.values()
            if len(starts) > 1
            for start in starts[not include_first :]
        )
        return {start + offset for start in repeat_starts for offset in range(n)}

    dup_line_chars = sum(
        (count - 1) * len("".join(words_of(line)))
        for line, count in line_counts.items()
    )
    return {
        "n_words": len(words),
        "word_chars": n_chars,
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_lines": line_counts.total(),
        "n_dup_lines": line_counts.total() - len(line_counts),
        "n_repeat_words": len(find_repeat_positions(3, include_first=True)),
        "base_failed": len(words) < 50
        or 2 * len(find_repeat_positions(3, include_first=True)) > len(words),
        "dup_line_share": dup_line_chars / max(n_chars, 1),
    } | {
        f"dup_{n}gram_share": sum(
            len(words[pos]) for pos in find_repeat_positions(n, False)
        )
        / max(n_chars, 1)
        for n in (5, 7, 10)
    }


def test_metrics_match_reference_implementation(spark):
    rng = Random(4)
    fragments = [
        "a ",
        "a ",
        "bé ",
        "A ",
        "#|> ",
        "\n",
        "a\n",
        "\r\n",
        "\t",
        "😀",
        "a bé a a bé\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "one two",
        "three one two three",
        random_text(rng, 80_000, "a b c"),
    ]
    result = collect_records(
        repetition_report(documents(spark, enumerate(texts))), "doc_id"
    )
    for row, expected in zip(result, map(by_counting, texts), strict=True):
        assert {name: row[name] for name in expected} == pytest.approx(expected)
        assert not (row["kept"] and row["base_failed"])


def test_reports_verdict_and_failed_rules_for_every_row(spark):
    rng = Random(5)
    clean_text = random_text(rng, 200)
    passage = random_text(rng, 60)
    rows = [
        (1, clean_text),
        (1, clean_text),
        (2, f"{passage} {clean_text} {passage}"),
        (3, clean_text + "\nmenu" * 3),
        (None, "short"),
    ]
    limits = RepetitionLimits(dup_ngram_chars={5: 0.15})
    report = repetition_report(
        with_colliding_columns(documents(spark, rows), "kept", "n_words"), limits
    )
    assert collect_tuples(report, "doc_id", "base_failed", "kept", "failed_rules") == [
        (1, False, True, []),
        (1, False, True, []),
        (2, False, False, ["dup_5gram_share"]),
        (3, False, False, ["n_dup_lines"]),
        (None, True, False, ["n_words"]),
    ]


def test_handles_empty_input(spark):
    assert repetition_report(documents(spark, [])).collect() == []
