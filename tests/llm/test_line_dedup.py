"""Test line deduplication against a brute-force pairwise comparison."""

import re
from functools import cache
from random import Random

import pytest

from hazecast.llm import line_dedup
from hazecast.llm.line_dedup import drop_repeated_lines
from hazecast.llm.queries import deduplicated_lines
from hazecast.llm.staging import BROADCAST_BYTES_CONF_KEY, stage
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    PYTHON_OPERATOR_PATTERN,
    with_colliding_columns,
    documents,
    random_text,
    collect_tuples,
    sort_rows,
    words_of,
)
from tests.support import session_setting


@cache
def within(one: str | tuple, other: str | tuple, edits: int) -> bool:
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(one, other)) if a != b),
        min(len(one), len(other)),
    )
    one, other = one[prefix_len:], other[prefix_len:]
    suffix_pairs = ((one[1:], other[1:]), (one[1:], other), (one, other[1:]))
    return one == other or (
        edits > 0 and any(within(*pair, edits - 1) for pair in suffix_pairs)
    )


def within_one_word_edit(one: str, other: str, long_line_words: int) -> bool:
    word_sequences = tuple(words_of(one)), tuple(words_of(other))
    return min(map(len, word_sequences)) >= long_line_words and within(
        *word_sequences, 1
    )


def brute_force_dedup(
    rows: list[tuple], edits: int, long_line_words: int | None = None
) -> list[tuple]:
    seen_lines, result = set(), []
    for doc_id, text in sorted(rows):
        retained_lines, n_lines, n_removed = [], 0, 0
        for line in (text or "").split("\n"):
            is_blank = not line.strip(" \t\r\f\v")
            is_duplicate = not is_blank and any(
                within(line, other, edits) for other in seen_lines
            )
            if long_line_words:
                is_duplicate = is_duplicate or any(
                    within_one_word_edit(line, other, long_line_words)
                    for other in seen_lines
                )
            n_lines = n_lines + (not is_blank)
            n_removed = n_removed + is_duplicate
            retained_lines += [] if is_duplicate else [line]
            seen_lines |= set() if is_blank else {line}
        result.append((doc_id, text and "\n".join(retained_lines), n_lines, n_removed))
    return sort_rows(result)


def apply_random_edits(rng: Random, line: str) -> str:
    for _ in range(rng.randint(0, 3)):
        pos = rng.choice(
            [0, 63, 64, 65, len(line) - 1, len(line), rng.randrange(len(line) + 1)]
        )
        line = (
            line[:pos]
            + rng.choice(["", "a", "b", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def make_near_duplicate_rows(seed: int, lengths: list[int]) -> list[tuple]:
    rng = Random(seed)
    originals = ["".join(rng.choices("aab é😀", k=length)) for length in lengths]
    texts = [
        "\n".join(apply_random_edits(rng, rng.choice(originals)) for _ in range(5))
        for _ in range(40)
    ]
    return list(
        zip(
            rng.sample(range(-30, 30), 50),
            texts + [text and text[:40] for text in EDGE_CASE_TEXTS],
        )
    )


@pytest.mark.parametrize(
    ("edits", "lengths"),
    [*enumerate([[3, 70], [1, 4, 9, 63, 64, 65, 128, 200], [2, 7, 20, 66]])],
)
def test_dedup_matches_brute_force(spark, edits, lengths):
    rows = make_near_duplicate_rows(edits, lengths)
    assert collect_tuples(
        drop_repeated_lines(documents(spark, rows), edits)
    ) == brute_force_dedup(rows, edits)


@pytest.mark.parametrize("limit", ["-1", "800"], ids=["shuffled", "sifted"])
def test_large_table_plans_match_brute_force_without_python_udfs(
    spark, no_broadcasts, written_plans, limit
):
    rows = make_near_duplicate_rows(7, [5, 30, 130]) + [
        (100 + i, "the same footer") for i in range(300)
    ]
    with session_setting(spark, BROADCAST_BYTES_CONF_KEY, limit):
        result = drop_repeated_lines(documents(spark, rows))
    result.write.format("noop").mode("append").save()
    assert collect_tuples(result) == brute_force_dedup(rows, 1)
    assert not re.search(
        f"{PYTHON_OPERATOR_PATTERN}|Cartesian|NestedLoop|SinglePartition",
        "".join(written_plans),
    )


def test_handles_edge_case_rows_long_lines_and_colliding_columns(spark):
    long_line = random_text(Random(1), 8000)
    rows = [
        (None, "shared line\nfrom nobody"),
        (1, f"shared line\n\nabcdef\n{long_line}"),
        (2, f"abdcef\n{long_line[:-1]}!\n \nshared line\r"),
        (3, "twice\ntwice"),
        (3, "twice\ntwice"),
        (4, "shared line"),
    ]
    result = drop_repeated_lines(
        with_colliding_columns(
            documents(spark, rows), "lines", "numbers", "place", "n_lines"
        )
    )
    expected = [
        (None, "from nobody", 1),
        (1, rows[1][1], 0),
        (2, "abdcef\n ", 2),
        *[(3, "twice", 1)] * 2,
        (4, "", 1),
    ]
    assert collect_tuples(result, "doc_id", "text", "n_removed_lines") == sort_rows(
        expected
    )
    assert set(collect_tuples(result, "lines", "numbers", "key")) == {
        ("lines", "numbers", "key")
    }


def test_compares_very_long_lines_without_truncation(spark):
    line = random_text(Random(2), 85_000)
    rows = [
        (1, line),
        (2, f"{line[:300_000]}é{line[300_000:]}"),
        (3, f"{line[:400_000]}é{line[400_000:]}é"),
    ]
    result = drop_repeated_lines(documents(spark, rows))
    assert collect_tuples(result, "doc_id", "n_removed_lines") == [
        (1, 0),
        (2, 1),
        (3, 0),
    ]


def test_query_removes_long_lines_that_differ_by_one_word(spark, tmp_path):
    # The lines and their edited copies are synthetic test data.
    line = "one two three four five six seven eight nine ten eleven"
    huge_line = random_text(Random(3), 20_000)
    unique_lines = [
        line,
        huge_line,
        line.replace("two three", "three two"),
        "the air is clean",
        "the air is hazy",
    ]
    near_duplicates = [
        line.replace("six", "several"),
        line.replace("one ", ""),
        f"{line} twelve",
        f"meanwhile {huge_line}",
    ]
    documents(spark, enumerate(unique_lines + near_duplicates)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    removed_counts = collect_tuples(
        deduplicated_lines(spark, str(tmp_path)), "doc_id", "n_removed_lines"
    )
    assert removed_counts == list(
        enumerate([0] * len(unique_lines) + [1] * len(near_duplicates))
    )


@pytest.mark.parametrize(
    ("edits", "limit"), [(0, "800"), (1, "-1")], ids=["sifted", "shuffled"]
)
def test_word_edits_match_brute_force_without_python_udfs(
    spark, no_broadcasts, written_plans, edits, limit
):
    rng = Random(4)
    vocabulary = ["a", "ab", "haze", "né", "😀😀"]
    originals = [rng.choices(vocabulary, k=length) for length in (3, 9, 10, 11, 12, 41)]

    def apply_word_edits(words: list[str]) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.choice(
                [
                    0,
                    len(words) // 2,
                    len(words) - 1,
                    len(words),
                    rng.randrange(len(words) + 1),
                ]
            )
            words = (
                words[:pos]
                + rng.choices(vocabulary, k=rng.randint(0, 1))
                + words[pos + rng.randint(0, 1) :]
            )
        return rng.choice([" ", " ", " \t"]).join(words)

    texts = [
        "\n".join(apply_word_edits(rng.choice(originals)) for _ in range(5))
        for _ in range(60)
    ]
    rows = list(enumerate(texts + EDGE_CASE_TEXTS))
    with session_setting(spark, BROADCAST_BYTES_CONF_KEY, limit):
        result = drop_repeated_lines(documents(spark, rows), edits, long_line_words=10)
    assert (
        collect_tuples(result)
        == brute_force_dedup(rows, edits, 10)
        != brute_force_dedup(rows, edits)
    )
    assert not re.search(
        f"{PYTHON_OPERATOR_PATTERN}|Cartesian|NestedLoop|SinglePartition",
        "".join(written_plans),
    )


def test_repeated_runs_within_a_line_produce_no_candidate_variants(spark, monkeypatch):
    staged_tables = {}
    monkeypatch.setattr(
        line_dedup,
        "stage",
        lambda df, label: staged_tables.setdefault(label, stage(df, label)),
    )
    # Synthetic lines: each pair has the same first half but is three edits apart.
    lines = [
        "haze " * 200 + "one two three",
        "haze " * 200 + "four five six",
        "=" * 300 + "abc",
        "=" * 300 + "xyz",
    ]
    result = drop_repeated_lines(documents(spark, enumerate(lines)), long_line_words=10)
    assert collect_tuples(result, "doc_id", "text") == list(enumerate(lines))
    assert (
        staged_tables["suspect-lines"].rows,
        staged_tables["line-variants"].rows,
    ) == (4, 0)


def test_detects_edits_in_repeated_runs_with_any_word_separator(spark):
    # The lines are synthetic test data.
    words = ["haze"] * 30
    lines = [
        " ".join(words),
        " ".join([*words[:17], "smog", *words[18:]]),
        "=" * 200,
        "=" * 64 + "-" + "=" * 135,
        "=" * 199,
    ]
    lines += [
        f"{sep}{sep.join(words[1:])}{sep}" for sep in (" ", "  ", *"\t\v\f\r", "\u00a0")
    ]
    rows = list(enumerate(lines))
    assert collect_tuples(
        drop_repeated_lines(documents(spark, rows), long_line_words=10)
    ) == brute_force_dedup(rows, 1, 10)


def test_handles_empty_input(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
