"""Test Simple-8b encoding, tokenization of deduplicated words, and the token file round trip."""

import os
import zlib
from itertools import accumulate, pairwise
from pathlib import Path
from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hazecast.llm import simple8b, token_files, tokenizing
from hazecast.llm.token_files import read_token_files, write_token_files
from hazecast.llm.tokenizing import BatchEncoder, Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_colliding_columns,
    documents,
    random_text,
)
from tests.support import session_setting

RUNS = st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=8)


def vocabulary_file(name: str = "byte_bpe_50k") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


def make_token_ids(runs: list[tuple[int, int]]) -> np.ndarray:
    rng = np.random.default_rng(0)
    return np.concatenate(
        [[], *(rng.integers(0, 1 << bits, size) for bits, size in runs)]
    ).astype(np.uint32)


def reference_pack_words(codes: list[int]) -> list[int]:
    words = []
    while codes:
        for selector, (count, width) in enumerate(
            zip(simple8b.COUNTS.tolist(), simple8b.WIDTHS.tolist())
        ):
            if len(codes) >= count and all(
                code < 1 << width if width else code == 1 for code in codes[:count]
            ):
                payload = (
                    sum(code << slot * width for slot, code in enumerate(codes[:count]))
                    if width
                    else 0
                )
                words.append(selector << 60 | payload)
                codes = codes[count:]
                break
    return words


@settings(deadline=None, database=None, max_examples=60)
@given(RUNS, st.sampled_from([4, 15, 32]))
def test_packing_matches_greedy_reference_and_blocks_decode_independently(
    runs, escape_bits
):
    ids = make_token_ids(runs)
    packed = simple8b.encode(ids, escape_bits)
    blocks = [
        ids[start : start + simple8b.IDS_PER_BLOCK].tolist()
        for start in range(0, len(ids), simple8b.IDS_PER_BLOCK)
    ]
    codes = (
        [value + 1 if value + 1 < 1 << escape_bits else 0 for value in block]
        for block in blocks
    )
    assert packed.words.tolist() == [
        word for block in codes for word in reference_pack_words(block)
    ]
    assert simple8b.decode(packed).tolist() == ids.tolist()
    assert [
        simple8b.decode(packed, i, i + 1).tolist() for i in range(len(blocks))
    ] == blocks


def test_escaped_id_does_not_increase_bit_width_of_adjacent_ids():
    ids = np.array([1] * 14 + [2**32 - 1] + [2] * 15, np.uint32)
    packed = simple8b.encode(ids)
    assert (len(packed.words), packed.escapes.tolist()) == (1, [2**32 - 1])
    assert simple8b.decode(packed).tolist() == ids.tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
def test_batch_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_RUN_BYTES", 500)
    fragments = [
        *"    \n\t\r\xa0\x85\u2003\u3000\x1c\x00aéà×яש1.,|'<日😀",
        "the",
        "'s",
        "ll",
        "\n\n",
        "<|endoftext|>",
    ]
    rng = Random(2)
    tokenizer = Tokenizer.from_file(vocabulary_file(name))
    encoder = BatchEncoder(Vocabulary.read(vocabulary_file(name)))
    for batch_size in (0, 1, 2, *[400] * 20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(14)))
            for _ in range(batch_size)
        ]
        chunks = encoder.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            ids[start:end].tolist()
            for ids, offsets in chunks
            for start, end in pairwise(offsets)
        ] == expected


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> tuple[str, list[tuple]]:
    """Write several token files and return their directory and the rows expected when reading them back."""
    rng = Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, 300) for _ in range(30)),
        "lo mu " * 400_000,
        "after the long one",
    ]
    rows = [*enumerate(texts, start=-5), *[(99, "a repeated row")] * 3, (None, "no id")]
    folder = str(tmp_path_factory.mktemp("tokens") / "stream")
    with (
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
        session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "2"),
        mock.patch.object(token_files, "_WINDOW_BYTES", 5000),
    ):
        unordered_df = with_colliding_columns(
            documents(spark, rng.sample(rows, len(rows))), "body", "origin"
        )
        write_token_files(unordered_df, folder, vocabulary_file())
    tokenizer = Tokenizer.from_file(vocabulary_file())
    encoded_docs = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for _, text in rows
    ]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    return folder, [
        (
            doc_id,
            start,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4")),
            token_ids,
        )
        for (doc_id, _), start, token_ids in zip(rows, offsets, encoded_docs)
    ]


def test_round_trip_preserves_token_ids_and_order(spark, corpus):
    folder, expected = corpus
    assert len(list(Path(folder).glob("*.s8b"))) > 1
    assert (
        sorted(
            map(tuple, read_token_files(spark, folder).collect()),
            key=lambda row: row[1],
        )
        == expected
    )


@pytest.mark.parametrize(("first", "last"), [(13, 22), (41, 42)])
def test_reads_token_stream_by_offset_range(spark, corpus, first, last):
    folder, expected = corpus
    result = read_token_files(
        spark, folder, expected[first][1] - 1, expected[last][1]
    ).collect()
    assert sorted(map(tuple, result), key=lambda row: row[1]) == expected[first:last]


@pytest.mark.parametrize(
    "damage", [lambda data: data[:-3] + b"xyz", lambda data: data[:20]]
)
def test_detects_corrupt_file(spark, tmp_path, damage):
    write_token_files(
        documents(spark, [(1, "some words")]), str(tmp_path), vocabulary_file()
    )
    [file] = tmp_path.glob("*.s8b")
    # Deliberately corrupt the file for this test.
    file.write_bytes(damage(file.read_bytes()))
    with pytest.raises(Exception, match="is damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_commits_output_that_cannot_be_overwritten(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), vocabulary_file())
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, [(1, "late")]), str(tmp_path), vocabulary_file()
        )
