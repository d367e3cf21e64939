"""Test Hamming nearest-neighbor search against a brute-force reference."""

import random

import pytest
from pyspark.sql.functions import col

from notifact.llm import hamming_search
from notifact.llm.hamming_search import find_nearest_codes, sign_code
from notifact.operators import joins


def make_codes_df(spark, rows, bits):
    def to_int64_words(code):
        return [
            (code >> start) % 2**63 - (code >> start & 2**63)
            for start in range(0, bits, 64)
        ]

    encoded_rows = [
        (item_id, None if code is None else to_int64_words(code), "extra")
        for item_id, code in rows
    ]
    return spark.createDataFrame(
        encoded_rows, "id long, code array<long>, best string"
    ).coalesce(2)


def brute_force_top_k(items, queries, k):
    items, queries = (
        {row for row in rows if None not in row} for rows in (items, queries)
    )
    return sorted(
        (query_id, rank, item_id, distance)
        for query_id, query_code in queries
        for rank, (distance, item_id) in enumerate(
            sorted(((query_code ^ c).bit_count(), i) for i, c in items)[:k], 1
        )
    )


@pytest.mark.parametrize(("bits", "broadcast_rows"), [(40, 10_000), (100, 0)])
def test_neighbors_are_exact_with_ties_duplicates_and_nulls(
    spark, monkeypatch, configure, bits, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(bits)
    centres = [rng.getrandbits(bits) for _ in range(8)]
    bit_flips = [rng.sample(range(bits), rng.randrange(10)) for _ in range(300)]
    codes = [
        rng.choice(centres) ^ sum(1 << bit for bit in flipped_bits)
        for flipped_bits in bit_flips
    ]
    items = [
        *enumerate([*codes, *[centres[0]] * 150]),
        (3, codes[3]),
        (500, None),
        (None, codes[0]),
    ]
    queries = [*items[::20], *items[-3:], (900, centres[1] ^ 0b1011)]
    result_df = find_nearest_codes(
        make_codes_df(spark, items, bits),
        make_codes_df(spark, queries, bits),
        bits,
        k=7,
    )
    assert sorted(result_df.collect()) == brute_force_top_k(items, queries, 7)


@pytest.mark.parametrize(
    ("items", "queries"),
    [([(1, 0b000), (2, 0b111)], [(5, 0b111)]), ([], [(5, 1)]), ([(1, 1)], [])],
)
def test_handles_fewer_than_k_items_and_empty_inputs(spark, items, queries):
    result_df = find_nearest_codes(
        make_codes_df(spark, items, 3), make_codes_df(spark, queries, 3), bits=3
    )
    assert sorted(result_df.collect()) == brute_force_top_k(items, queries, 10)


def test_sign_code_handles_edge_case_vectors(spark):
    vectors = [
        ([0.5, -1.0, 0.0, None, float("nan"), 2.0],),
        ([1.0] * 70,),
        ([],),
        (None,),
    ]
    codes_df = spark.createDataFrame(vectors, "v array<float>").select(
        sign_code(col("v"), 66)
    )
    assert [row[0] for row in codes_df.collect()] == [
        [0b100001, 0],
        [-1, 0b11],
        [0, 0],
        None,
    ]


def test_multi_shard_search_is_exact_without_broadcast(spark, monkeypatch, writes):
    monkeypatch.setattr(hamming_search, "CODES_PER_SHARD", 100, raising=False)
    rng = random.Random(5)
    items = [(item_id, rng.getrandbits(64)) for item_id in range(500)]
    result_df = find_nearest_codes(
        make_codes_df(spark, items, 64), make_codes_df(spark, items[::20], 64), 64
    )
    assert sorted(result_df.collect()) == brute_force_top_k(items, items[::20], 10)
    assert writes and not any("Broadcast" in write.plan for write in writes)
