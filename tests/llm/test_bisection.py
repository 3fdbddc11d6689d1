"""Test the per-row binary search expressions against linear scans."""

from itertools import product
from os.path import commonprefix
from random import Random

from pyspark.sql import functions as F

from hazecast.llm.bisection import find_first_in_sorted, common_prefix_length
from hazecast.operators.frames import create_local_df


def test_common_prefix_length_matches_reference_for_all_lengths(spark):
    text = "".join(Random(1).choices("aé😀", k=33))
    pairs = [
        (text[:length] + suffix, text) for length in range(34) for suffix in ("", "!")
    ]
    df = create_local_df(
        spark,
        [*pairs, *(pair[::-1] for pair in pairs), ("", "")],
        "one string, other string",
    )
    results = df.select(
        "one", "other", common_prefix_length(F.col("one"), F.col("other"))
    ).collect()
    assert [length for *_, length in results] == [
        len(commonprefix(pair)) for *pair, _ in results
    ]


def test_find_first_in_sorted_returns_first_match_for_all_array_sizes(spark):
    arrays = [sorted(Random(size).choices(range(8), k=size)) for size in range(18)]
    df = create_local_df(
        spark, product(arrays, range(-1, 9)), "keys array<int>, wanted int"
    )
    entries = F.transform(
        "keys", lambda key, index: F.struct(key.alias("key"), index.alias("place"))
    )
    results = df.select(
        "keys", "wanted", find_first_in_sorted(entries, "key", F.col("wanted"))["place"]
    ).collect()
    assert all(
        index == (keys.index(target) if target in keys else None)
        for keys, target, index in results
    )
