import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest

from billwarden.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    group_near_duplicates,
    find_hamming_edges,
)
from billwarden.scaling.graphs import compute_spanning_stars
from billwarden.session import temporary_settings
from tests.llm import plain
from tests.llm.corpus import (
    make_edge_case_texts,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_executed_plan, rows


def generate_near_duplicates() -> list[tuple[int, str]]:
    base_words = generate_text(1, 900).split()
    variants = [
        " ".join([*base_words[:pos], "changed", *base_words[pos + 1 :]])
        for pos in range(0, 900, 30)
    ]
    texts = [
        *variants,
        *[generate_text(2, 40)] * 30,
        *(generate_text(seed, 60) for seed in range(3, 30)),
    ]
    return list(enumerate(texts, 100))


def generate_nearby_fingerprints(
    seed: int, size: int, max_flips: int, bit_positions: range = range(64)
) -> list[int]:
    rng = random.Random(seed)
    base_fingerprint = rng.getrandbits(64)
    flips = (rng.sample(bit_positions, rng.randint(0, max_flips)) for _ in range(size))
    return sorted(
        {
            base_fingerprint ^ sum(1 << bit for bit in flipped_bits)
            for flipped_bits in flips
        }
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_bit_sliced_comparison_matches_brute_force_per_bucket(radius):
    fingerprints = [*generate_nearby_fingerprints(1, 400, 7), 0, 2**64 - 1, 2**63, 0]
    bucket_bounds = [0, 1, 3, 64, 128, 131, len(fingerprints)]
    left, right = find_close_pairs(
        np.array(fingerprints, np.uint64), np.array(bucket_bounds), radius
    )
    assert sorted(zip(left, right, strict=True)) == [
        (i, j)
        for bucket in pairwise(bucket_bounds)
        for i, j in combinations(range(*bucket), 2)
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


def test_splitting_skewed_buckets_preserves_connected_components(spark, as_if_large):
    values = sorted(
        {
            *generate_nearby_fingerprints(2, 300, 5),
            *generate_nearby_fingerprints(3, 400, 12, range(1, 64, 2)),
        }
    )
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    fingerprints_df = table(spark, zip(signed_values), "bits bigint")
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        edges = find_hamming_edges(fingerprints_df, radius=2, bucket_rows=32).toArrow()
    star_edges = compute_spanning_stars(
        *(column.to_numpy().view(np.uint64) for column in edges.columns)
    )
    root_by_node = dict(zip(*star_edges.to_pydict().values(), strict=True))
    assert {
        bits: root_by_node.get(bits, bits) for bits in values
    } == plain.group_by_hamming_distance(values, 2)


def test_groups_match_brute_force_on_edge_cases(spark, as_if_large):
    docs = [*generate_near_duplicates(), *make_edge_case_texts(0)]
    expected = plain.group_by_simhash(docs)
    assert len({bits for _, bits, group_id in expected if group_id == 100}) > 3
    assert_rows_equal(
        group_near_duplicates(with_conflicting_columns(table(spark, docs))), expected
    )


def test_keeps_exactly_one_row_per_group(spark):
    duplicate_text = generate_text(1, 50)
    unique_text = generate_text(2, 50)
    null_id_text = generate_text(3, 50)
    docs = [
        (7, duplicate_text),
        (3, duplicate_text.upper()),
        (3, duplicate_text.upper()),
        (None, duplicate_text),
        (3, unique_text),
    ]
    docs += [(None, null_id_text), (None, null_id_text), (9, None), (8, ""), (10, " ")]
    input_df = with_conflicting_columns(table(spark, docs))
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "key"),
        [
            (*doc, "extra")
            for doc in [
                (3, duplicate_text.upper()),
                (3, unique_text),
                (None, null_id_text),
                (8, ""),
            ]
        ],
    )


def test_hot_key_is_partially_deduplicated_before_text_shuffle(spark, as_if_large):
    docs = [(i, generate_text(i, 30)) for i in range(20)]
    deduped_df = drop_near_duplicates(table(spark, docs + docs[:1] * 500))
    assert_rows_equal(deduped_df, docs)
    plan = get_executed_plan(deduped_df)
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)
    assert plan.count("Exchange hashpartitioning") == 2


def test_empty_table_has_no_groups(spark):
    assert rows(group_near_duplicates(table(spark, []))) == []
