"""Test the general-purpose operators against naive Python reference implementations."""

import random
from decimal import Decimal
from itertools import accumulate
from statistics import median_low

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postloom.functions.labels import WHITE_SPACE
from postloom.operators.components import find_connected_components
from postloom.operators.ordering import (
    lower_median,
    with_rank,
    with_running_sheet_total,
)
from postloom.operators.spelling import find_nearest_words
from postloom.plans.audit.mappings import nearest_mapped_codes
from tests.support.awkward import generate_edge_case_tables
from tests.support.results import to_multiset

SHEET_ROWS = st.dictionaries(
    st.tuples(
        st.integers(0, 1), st.sampled_from("aBå"), st.integers(-(2**63), 2**63 - 1)
    ),
    st.integers(-99, 99),
    min_size=40,
)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def find_nearest_match(
    word: str, candidates: set[str]
) -> tuple[str | None, int | None]:
    distance, best_match = min(
        (edit_distance(word.lower(), other.lower()), other) for other in candidates
    )
    return (best_match, distance) if distance <= 3 else (None, None)


@given(SHEET_ROWS)
def test_running_totals_carry_across_blocks(spark, amounts):
    expected = []
    for group in (0, 1):
        keys = sorted(key for key in amounts if key[0] == group)
        running_totals = accumulate(map(amounts.get, keys))
        expected += [(*key, total) for key, total in zip(keys, running_totals)]

    rows = [(*key, amount) for key, amount in amounts.items()]
    df = spark.createDataFrame(
        rows, "team int, snapshot string, row_no bigint, amount int"
    )
    actual = with_running_sheet_total(df, "amount", "through", ["team"], ["snapshot"])
    assert to_multiset(
        actual.select("team", "snapshot", "row_no", "through")
    ) == to_multiset(expected)


def test_rank_matches_row_number_when_group_spans_partitions(spark):
    df = spark.range(500).selectExpr(
        "IF(id < 450, 0, id % 7) AS team", "string(id) AS name"
    )
    actual = with_rank(df, "place", ["team"], [F.desc("name")]).select(
        "team", "name", "place"
    )

    expected_rank = F.expr("row_number() OVER (PARTITION BY team ORDER BY name DESC)")
    assert to_multiset(actual) == to_multiset(df.withColumn("place", expected_rank))


def test_medians_are_exact(spark):
    rng = random.Random(3)
    rows = [
        (
            group,
            Decimal(rng.randrange(10 ** rng.randint(0, 17))) / 10**6,
            rng.randint(1, 4),
        )
        for group in range(1, 30)
        for _ in range(group * 3 - 2)
    ]
    values_by_group = {
        group: [v for g, v, n in rows if g == group for _ in range(n)]
        for group in range(1, 30)
    }

    counts_df = spark.createDataFrame(
        rows, "team int, value decimal(18,6), count bigint"
    )
    actual = lower_median(counts_df, "value", "median", ["team"])
    assert to_multiset(actual) == to_multiset(
        (group, median_low(values)) for group, values in values_by_group.items()
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(-150, 150), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ] * 2

    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    ]

    assert to_multiset(
        find_connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    ) == to_multiset(expected)


def test_segment_join_matches_brute_force_search(spark):
    rng = random.Random(9)
    alphabet = "abcAØøİΣ \N{ELECTRIC PLUG}"

    def add_typos(word: str) -> str:
        for _ in range(rng.randint(1, 5)):
            index = rng.randint(0, len(word))
            insertion = rng.choice(["", rng.choice(alphabet)])
            delete_count = rng.randint(0, 1)
            word = word[:index] + insertion + word[index + delete_count :]
        return word

    for lengths in (range(14), range(8, 30)):
        known = {"".join(rng.choices(alphabet, k=length)) for length in lengths}
        unknown = {"", *(add_typos(word) for word in sorted(known) for _ in range(25))}
        dfs = [
            spark.createDataFrame([*zip(words)], "word string")
            for words in (unknown, known)
        ]

        expected = [(word, *find_nearest_match(word, known)) for word in unknown]
        assert to_multiset(find_nearest_words(*dfs, 3)) == to_multiset(
            row for row in expected if row[2] is not None
        )


def test_unmapped_codes_match_nearest_mapped_code(spark, awkward_dir):
    def get_codes(table: str) -> list[str]:
        raw_codes = (
            row["kodeforklaring"] for row in generate_edge_case_tables()[table]
        )
        return [code.strip() for code in raw_codes if code is not None]

    billed = get_codes("lease_sheet")
    mapped = set(get_codes("lease_accounts"))
    expected = to_multiset(
        (code, billed.count(code), *find_nearest_match(code, mapped))
        for code in set(billed) - mapped
    )
    assert to_multiset(nearest_mapped_codes(spark, awkward_dir)) == expected


def test_whitespace_characters_match_python_strip():
    assert set(WHITE_SPACE) == {
        chr(code_point) for code_point in range(0x110000) if not chr(code_point).strip()
    }
