import random
from itertools import combinations, product

import pytest

from notifact.model import LOCATION
from notifact.operators.components import connected_components
from notifact.operators.dimensions import build_new_members, drop_key_conflicts
from notifact.operators.facts import lookup_surrogate_key
from notifact.operators.near_strings import find_single_edit_links
from notifact.operators.numbering import add_row_numbers
from notifact.operators.ranking import histogram_percentiles, top_k_per_group
from tests.builders import make_df, records, collect_rows


def brute_force_connected_components(edges) -> set[frozenset]:
    components = []
    for edge in edges:
        if len(set(edge)) == 2 and None not in edge:
            overlapping = [nodes for nodes in components if nodes & set(edge)]
            components = [nodes for nodes in components if nodes not in overlapping] + [
                set(edge).union(*overlapping)
            ]
    return set(map(frozenset, components))


def is_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("size", [0, 1, 3000])
def test_row_numbers_follow_code_point_order_across_partitions(spark, size):
    rng = random.Random(size)
    words = ["".join(rng.choices("aZé \uffee😀", k=6)) + str(n) for n in range(size)]
    numbered_df = add_row_numbers(
        make_df(spark, zip(words), "word STRING"), ["word"], "number", start=2**40
    )
    assert collect_rows(numbered_df, "number", "word") == list(
        enumerate(sorted(words), 2**40)
    )


@pytest.mark.parametrize(
    "links",
    [
        pytest.param([], id="no links"),
        pytest.param(
            [(1, 1), (2, None), (3, 4), (4, 3), (3, 4)], id="loops, nulls and repeats"
        ),
        pytest.param(
            [(n, n + 1) for n in range(400)]
            + [(1000, leaf) for leaf in range(1001, 1300)]
            + [(2000 + n * n % 97, 2000 + n * 7 % 211) for n in range(90)],
            id="a chain, a star and a tangle",
        ),
    ],
)
def test_components_match_brute_force(spark, links):
    node_labels = collect_rows(
        connected_components(make_df(spark, links, "a LONG, b LONG"))
    )
    components = {
        frozenset(node for node, label in node_labels if label == component_id)
        for _, component_id in node_labels
    }
    assert components == brute_force_connected_components(links)
    assert len(node_labels) == sum(map(len, components))


def test_single_edit_links_yield_same_components_as_all_pairs_comparison(spark):
    words = [
        "".join(letters)
        for size in range(7)
        for letters in product("Aé😀", repeat=size)
    ]
    words = {"", "A", *random.Random(3).sample(words, 150)}
    edges = collect_rows(
        find_single_edit_links(make_df(spark, zip(words), "word STRING"))
    )
    assert all(is_one_edit_apart(*edge) for edge in edges)
    assert brute_force_connected_components(edges) == brute_force_connected_components(
        pair for pair in combinations(words, 2) if is_one_edit_apart(*pair)
    )


def test_link_count_is_linear_in_typo_cluster_size(spark):
    words = [f"SERR{chr(0x4E00 + n)}" for n in range(500)]
    assert (
        find_single_edit_links(make_df(spark, zip(words), "word STRING")).count()
        == len(words) - 1
    )


def test_top_k_breaks_ties_by_ascending_name(spark):
    df = make_df(
        spark,
        [(1, "b", 5), (1, "Z", 5), (1, "c", 9), (2, "x", 0)],
        "year INT, name STRING, n INT",
    )
    top_df = top_k_per_group(df, "year", "n", ["name"], k=2)
    assert collect_rows(top_df, "year", "place", "name") == [
        (1, 1, "c"),
        (1, 2, "Z"),
        (2, 1, "x"),
    ]


def test_percentile_on_bucket_boundary_returns_lower_value(spark):
    histogram_df = make_df(
        spark,
        [("a", 1, 5), ("a", 2, 4), ("a", 30, 1)],
        "place STRING, days INT, records LONG",
    )
    result_df = histogram_percentiles(
        histogram_df, ["place"], "days", {"p50": 50, "p51": 51, "p90": 90, "p91": 91}
    )
    assert collect_rows(result_df) == [("a", 10, 1, 2, 2, 30)]


@pytest.mark.parametrize(
    ("stored_key", "above", "first_key"), [(-1, 0, 1), (7, 0, 8), (7, 20, 21)]
)
def test_new_surrogate_keys_start_after_max_key(spark, stored_key, above, first_key):
    members_df = make_df(spark, [(stored_key, "B")], LOCATION.schema)
    candidates_df = make_df(spark, zip(["b", "B", "", "b"]), "municipality STRING")
    new_members_df = build_new_members(candidates_df, members_df, LOCATION, above)
    assert collect_rows(new_members_df, *LOCATION.schema.names) == [
        (first_key, ""),
        (first_key + 1, "b"),
    ]


def test_drops_rows_with_conflicting_surrogate_or_natural_key(spark):
    members_df = make_df(spark, [(1, "A")], LOCATION.schema)
    candidates_df = make_df(spark, [(1, "B"), (2, "A"), (3, "C")], LOCATION.schema)
    assert collect_rows(
        drop_key_conflicts(candidates_df, members_df, LOCATION), *LOCATION.schema.names
    ) == [(3, "C")]


def test_surrogate_key_lookup_does_not_duplicate_or_drop_rows(spark):
    members_df = make_df(spark, [(4, "A"), (2, "A")], LOCATION.schema)
    df = make_df(spark, zip(["A", "A", "a"]), "municipality STRING")
    assert collect_rows(lookup_surrogate_key(df, members_df, LOCATION)) == [
        ("A", 2),
        ("A", 2),
        ("a", None),
    ]
