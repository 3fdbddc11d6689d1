"""Test local alignment against a Smith-Waterman reference, and detection of injected benchmark items."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from hazecast.llm.alignment import GAP, MATCH, MISMATCH, align
from hazecast.llm.bloom import BloomFilter
from hazecast.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from hazecast.llm.staging import stage
from hazecast.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_colliding_columns,
    documents,
    random_text,
    collect_tuples,
    sort_rows,
)

# The benchmark items and their edited copies are synthetic test data.
RANDOM = Random(6)
BENCHMARK_ITEMS = {item_id: random_text(RANDOM, 40) for item_id in range(20)} | {
    20: random_text(RANDOM, 400),
    21: "春眠不觉晓处处闻啼鸟夜来风雨声花落知多少",
    22: "too short",
    23: None,
    24: "",
}


def embed_in_random_text(text: str, before: int = 150) -> str:
    return f"{random_text(RANDOM, before)} {text} {random_text(RANDOM, 150)}"


def perturb_words(text: str) -> str:
    edits = {3: "other", 7: "", 11: "{} moreover"}
    return " ".join(
        edits.get(index % 12, "{}").format(word)
        for index, word in enumerate(text.split())
    )


CONTAMINATED_TEXTS = {
    0: embed_in_random_text(BENCHMARK_ITEMS[0]),
    1: BENCHMARK_ITEMS[1],
    2: embed_in_random_text(BENCHMARK_ITEMS[2].upper().replace(" ", ",\n— ")),
    3: embed_in_random_text(perturb_words(BENCHMARK_ITEMS[3])),
    4: embed_in_random_text(BENCHMARK_ITEMS[4], before=90_000),
    20: embed_in_random_text(" ".join(BENCHMARK_ITEMS[20].split()[90:103])),
    21: embed_in_random_text("诗曰春眠不觉晓，处处闻啼鸟。夜来风雨声，花落知多少也"),
}
CLEAN_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(random_text(RANDOM, 300) for _ in range(60)),
    embed_in_random_text("too short"),
    embed_in_random_text(" ".join(BENCHMARK_ITEMS[5].split()[:6])),
    embed_in_random_text(" ".join(RANDOM.sample(BENCHMARK_ITEMS[6].split(), 40))),
    " ".join(BENCHMARK_ITEMS[7].split()[:10]),
    " ".join(BENCHMARK_ITEMS[7].split()[10:20]),
]
ROWS = [*CONTAMINATED_TEXTS.items(), *enumerate(CLEAN_TEXTS, start=100)]


@pytest.fixture
def benchmark(spark):
    return create_local_df(
        spark,
        [*BENCHMARK_ITEMS.items(), (0, BENCHMARK_ITEMS[0]), (30, BENCHMARK_ITEMS[1])],
        "item_id long, text string",
    )


def reference_alignment_score(item: list[int], passage: list[int]) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal = scores[i, j] + (MATCH if item[i] == passage[j] else MISMATCH)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
        )
    return scores.max()


def test_alignment_score_and_span_agree_with_smith_waterman():
    rng = Random(7)
    items, passages = (
        [rng.choices(range(5), k=rng.randint(1, max_length)) for _ in range(150)]
        for max_length in (15, 40)
    )
    alignments = align(pa.array(items), pa.array(passages))
    for item, passage, score, matches, start, end in zip(items, passages, *alignments):
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[start:end])
        )
        assert score <= MATCH * matches <= MATCH * min(len(item), end - start)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS value")
    bloom_filter = BloomFilter.of(
        stage(hashes_df.filter("id < 1000"), "trial"), "value"
    )
    positive_indices = bloom_filter.passing(
        hashes_df.orderBy("id").toArrow()["value"].to_numpy()
    )
    assert (
        positive_indices[:1000].tolist() == list(range(1000))
        and len(positive_indices) < 1010
    )


def test_locates_injected_items_without_false_positives(spark, benchmark):
    overlaps = {
        (row.doc_id, row.item_id): row
        for row in find_overlaps(documents(spark, ROWS), benchmark).collect()
    }
    assert set(overlaps) == {(doc_id, doc_id) for doc_id in CONTAMINATED_TEXTS} | {
        (1, 30)
    }
    assert [overlaps[doc_id, doc_id].similarity for doc_id in (0, 1, 2, 4, 21)] == [
        1
    ] * 5
    assert (
        overlaps[4, 4].first_word,
        overlaps[4, 4].end_word,
        overlaps[4, 4].matches,
    ) == (90_000, 90_040, 40)
    assert 0.5 < overlaps[3, 3].similarity < 0.8


def test_flags_skewed_item_without_broadcast_joins(spark, benchmark, no_broadcasts):
    duplicates = [(500 + i, BENCHMARK_ITEMS[1]) for i in range(40)] + [
        (None, BENCHMARK_ITEMS[8])
    ] * 2
    flagged_df = flag_contamination(
        with_colliding_columns(documents(spark, ROWS + duplicates), "item_id", "seed"),
        benchmark,
    )
    expected = [(doc_id, True, doc_id) for doc_id in CONTAMINATED_TEXTS] + [
        (doc_id, False, None) for doc_id, _ in ROWS[7:]
    ]
    expected += [(doc_id, True, 1 if doc_id else 8) for doc_id, _ in duplicates]
    assert collect_tuples(flagged_df, "doc_id", "contaminated", "item_id") == sort_rows(
        expected
    )


def test_keeps_clean_row_sharing_id_with_contaminated_row(spark, benchmark):
    corpus_df = with_colliding_columns(
        documents(spark, [(1, BENCHMARK_ITEMS[9]), (1, "harmless"), (2, None)]), "clean"
    )
    assert collect_tuples(
        drop_contaminated(corpus_df, benchmark), "doc_id", "text", "clean"
    ) == [
        (1, "harmless", "clean"),
        (2, None, "clean"),
    ]


def test_handles_empty_corpus_or_benchmark(spark, benchmark):
    assert flag_contamination(documents(spark, []), benchmark).collect() == []
    assert (
        drop_contaminated(documents(spark, ROWS[:3]), benchmark.limit(0)).count() == 3
    )


def test_detects_exact_ngram_of_common_words(spark):
    rng = Random(11)
    common_words = [f"word{i}" for i in range(40)]
    common_span = rng.choices(common_words, k=25)
    item_df = documents(
        spark,
        [(1, " ".join([random_text(rng, 30), *common_span, random_text(rng, 30)]))],
    )
    ngrams = [" ".join(common_span[start : start + 13]) for start in range(13)]
    clean_texts = [" ".join(rng.choices(common_words, k=200)) for _ in range(30)] + [
        " ".join(common_span[:12])
    ]
    overlaps_df = find_overlaps(
        documents(spark, enumerate(ngrams + clean_texts)),
        item_df.withColumnRenamed("doc_id", "item_id"),
    )
    assert sorted(row.doc_id for row in overlaps_df.collect()) == list(range(13))


def assert_detects_shared_passage(spark, n_items: int) -> None:
    # The passage, its questions and the edited copies are synthetic test data.
    rng = Random(12)
    passage = random_text(rng, 60)
    items = [
        f"{passage} " + " ".join(f"q{item_id}w{index}" for index in range(8))
        for item_id in range(n_items)
    ]
    benchmark_df = documents(spark, enumerate(items)).withColumnRenamed(
        "doc_id", "item_id"
    )
    contaminated_texts = [
        passage,
        f"{passage} {random_text(rng, 8)}",
        perturb_words(passage),
        " ".join(passage.split()[20:33]),
        items[-1],
    ]
    clean_texts = [
        " ".join(passage.split()[20:32]),
        *(random_text(rng, 300) for _ in range(20)),
    ]
    corpus_df = documents(spark, enumerate(contaminated_texts + clean_texts))

    expected_pairs = [
        (doc_id, item_id)
        for doc_id in range(len(contaminated_texts))
        for item_id in range(n_items)
    ]
    assert collect_tuples(
        find_overlaps(corpus_df, benchmark_df), "doc_id", "item_id"
    ) == sort_rows(expected_pairs)
    assert collect_tuples(
        drop_contaminated(corpus_df, benchmark_df), "text"
    ) == sort_rows((text,) for text in clean_texts)


@pytest.mark.parametrize("n_items", [17, 1000])
def test_detects_shared_passage_for_all_items(spark, n_items):
    assert_detects_shared_passage(spark, n_items)


def test_detects_shared_passage_without_broadcast_joins(spark, no_broadcasts):
    assert_detects_shared_passage(spark, 1000)


def test_detects_common_word_question_without_its_rare_template(spark):
    rng = Random(13)
    common_words = [f"word{i}" for i in range(40)]
    template = random_text(rng, 8)
    questions = [" ".join(rng.choices(common_words, k=10)) for _ in range(20)]
    items_df = documents(
        spark, enumerate(f"{template} {question}" for question in questions)
    )
    corpus_df = documents(
        spark,
        enumerate(
            questions + [" ".join(rng.choices(common_words, k=200)) for _ in range(30)]
        ),
    )
    overlaps_df = find_overlaps(
        corpus_df, items_df.withColumnRenamed("doc_id", "item_id")
    )
    assert collect_tuples(overlaps_df, "doc_id", "item_id") == sort_rows(
        (doc_id, doc_id) for doc_id in range(20)
    )
