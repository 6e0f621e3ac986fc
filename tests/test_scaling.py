"""Test that the skew-handling utilities return exact results and distribute work across tasks."""

import time
from itertools import combinations, pairwise, product
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    col,
    explode,
    floor,
    lag,
    last,
    lead,
    lit,
    nullif,
    pmod,
    sequence,
    spark_partition_id,
    timestamp_seconds,
    transform,
    when,
    xxhash64,
)
from billwarden.operators.ocr_logs import resolve_operations
from billwarden.operators.reports import find_cost_outliers
from billwarden.operators.validation import validate
from billwarden.scaling import windows
from billwarden.scaling.graphs import connected_components, shortest_paths
from billwarden.scaling.intervals import join_min_active_value
from billwarden.scaling.joins import lookup_join, salted_lookup
from billwarden.scaling.links import LinkGraph
from billwarden.scaling.similar_sets import find_similar_sets
from billwarden.scaling.similar_strings import join_within_two_edits
from billwarden.session import temporary_settings
from billwarden.sources.tables import TableReader
from tests import plain
from tests.support import assert_rows_equal, get_executed_plan, rows

AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
SMALL_SKEW_THRESHOLDS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, of which half have key 0 and some have a null key."""
    key = when(col("id") % 2 == 0, 0).otherwise(nullif(col("id") % 499, lit(1)))
    return spark.range(0, 30_000, numPartitions=8).select(key.alias("key"), "id")


def get_max_partition_fraction(df):
    partition_ids = df.withColumn("task", spark_partition_id()).toPandas()["task"]
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_lookup_join_distributes_hot_key_without_broadcast(spark, skewed, adaptive):
    counts_df = skewed.groupBy("key").count()
    with temporary_settings(spark, SMALL_SKEW_THRESHOLDS | {AQE_ENABLED_KEY: adaptive}):
        assert get_max_partition_fraction(skewed.join(counts_df, "key", "left")) > 0.5
        assert get_max_partition_fraction(lookup_join(skewed, counts_df, ["key"])) < 0.3


@pytest.mark.usefixtures("as_if_large")
def test_salting_distributes_duplicate_rows_and_detects_hot_keys_late_in_input(spark):
    is_duplicate = col("id") >= 40_000
    input_df = spark.range(0, 60_000, numPartitions=150).select(
        when(is_duplicate, -1).otherwise(col("id")).alias("key")
    )
    lookup_df = spark.createDataFrame(
        [(-1, "hot"), (5, "cold")], "key int, label string"
    )
    joined_df = salted_lookup(input_df, lookup_df, ["key"])
    assert_rows_equal(
        joined_df.groupBy("label").count(),
        [("hot", 20_000), ("cold", 1), (None, 39_999)],
    )
    assert (
        get_max_partition_fraction(joined_df)
        < 0.25
        < get_max_partition_fraction(input_df.join(lookup_df, "key", "left"))
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("adaptive", ["true", "false"])
@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_lookup_join_matches_null_safe_join(spark, skewed, adaptive, how):
    labels = [(0, "hot"), (None, "none"), (5, "cold")]
    lookup_df = spark.createDataFrame(labels, "key bigint, label string")
    renamed_df = lookup_df.withColumnRenamed("key", "other")
    expected_df = skewed.join(
        renamed_df, col("key").eqNullSafe(col("other")), how
    ).drop("other")
    with temporary_settings(spark, {AQE_ENABLED_KEY: adaptive}):
        assert_rows_equal(
            lookup_join(skewed, lookup_df, ["key"], how), rows(expected_df)
        )


@pytest.mark.usefixtures("as_if_large")
def test_scans_match_native_windows_without_partition_skew(skewed):
    sparse_value = when(col("id") % 9000 == 4, col("id"))
    groups = windows.OrderedGroups.of(skewed, ["key"], ["id"])
    scanned = groups.scan(
        a=windows.previous("id"),
        b=windows.lead_struct("id"),
        c=windows.forward_fill(sparse_value),
        d=windows.running_sum("id"),
        e=windows.group_sum("id"),
    )
    ordered_window = Window.partitionBy("key").orderBy("id")
    expected_df = skewed.select(
        "*",
        lag("id").over(ordered_window),
        lead("id").over(ordered_window),
        last(sparse_value, ignorenulls=True).over(ordered_window),
        F.sum("id").over(ordered_window),
        F.sum("id").over(Window.partitionBy("key")),
    )
    assert_rows_equal(
        scanned.rows().select("key", "id", "a.id", "b.id", "c", "d", "e"),
        rows(expected_df),
    )
    assert (
        get_max_partition_fraction(scanned.rows())
        < 0.35
        < get_max_partition_fraction(expected_df)
    )


@pytest.mark.usefixtures("as_if_large")
def test_scan_splits_tied_rows_across_partitions(skewed):
    tied_df = skewed.select(lit("a").alias("key"), lit(7).alias("time"))
    groups = windows.OrderedGroups.of(tied_df, ["key"], ["time"])
    numbered_df = (
        groups.scan(number=windows.running_sum(lit(1))).rows().select("number")
    )
    assert_rows_equal(numbered_df, zip(range(1, 30_001)))
    assert get_max_partition_fraction(numbered_df) < 0.3


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("few", [0, 32, 1000])
def test_interval_join_returns_min_active_value_at_each_timestamp(spark, few):
    rng = Random(3)
    intervals = [
        ("a", None, 7, 900),
        ("a", 390, None, 901),
        ("b", None, None, 5),
        ("c", 3, 4, 1),
    ]
    for value in rng.sample(range(300), 300):
        start = rng.randrange(10, 350)
        intervals.append(("a", start, start + rng.choice([1, 2, 5, 30]), value))
    intervals_df = spark.createDataFrame(
        intervals, "key string, valid_from int, valid_to int, value int"
    )
    probes = list(product("abcd", range(400)))
    probes_df = spark.createDataFrame(probes, "key string, time int")

    def get_min_active_value(key, timestamp):
        key_intervals = [interval[1:] for interval in intervals if interval[0] == key]
        active_values = [
            value
            for start, end, value in key_intervals
            if (start or 0) <= timestamp < (end or 999)
        ]
        return min(active_values, default=None)

    expected = [
        (key, timestamp, get_min_active_value(key, timestamp))
        for key, timestamp in probes
    ]
    assert_rows_equal(
        join_min_active_value(probes_df, "time", intervals_df, "key", "value", few),
        expected,
    )


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
def test_connected_components_of_long_chains_and_hubs(spark, edges_per_task):
    chain = Random(1).sample(range(-150, 150), 300)
    memberships = [(node, str(pair)) for pair in pairwise(chain) for node in pair]
    memberships += [(2**62 + n, "hub") for n in range(200)] + [
        (999, "alone"),
        (999, "also alone"),
    ]
    graph = plain.build_adjacency(memberships)
    components = [
        component for component in plain.components(graph, graph) if len(component) > 1
    ]
    memberships_df = spark.createDataFrame(memberships, "node bigint, link string")
    expected = [
        (node, min(component)) for component in components for node in component
    ]
    assert_rows_equal(
        LinkGraph(memberships_df, edges_per_task=edges_per_task).groups(), expected
    )


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
def test_nearest_sources_within_and_across_tasks(spark, edges_per_task):
    rng = Random(2)
    memberships = [
        (node, str(rng.randrange(90))) for node in range(-100, 100) for _ in range(2)
    ]
    memberships += [
        (2**62 + node, str(pair)) for pair in pairwise(range(60)) for node in pair
    ]
    sources = [-7, 3, 55, 2**62, 5000]
    memberships_df = spark.createDataFrame(memberships, "node bigint, link string")
    sources_df = spark.createDataFrame(zip(sources), "node bigint")
    result_df = LinkGraph(memberships_df, edges_per_task=edges_per_task).nearest(
        sources_df
    )
    expected = plain.nearest(plain.build_adjacency(memberships), sources)
    assert_rows_equal(result_df, [(node, *label) for node, label in expected.items()])


@pytest.mark.parametrize(
    "length", [2000, 8000], ids=["each fits a task", "larger than a task"]
)
def test_long_chains_do_not_require_one_iteration_per_hop(spark, length):
    link_id = col("id") + floor(col("id") / length)
    link = explode(array(link_id, link_id + 1).cast("array<string>")).alias("link")
    memberships_df = spark.range(8000).select(col("id").alias("node"), link)
    sources_df = spark.range(0, 8000, length).toDF("node")
    start_time = time.monotonic()
    result_df = LinkGraph(memberships_df, edges_per_task=5000).nearest(sources_df)
    assert_rows_equal(
        result_df, [(node, node % length, node - node % length) for node in range(8000)]
    )
    assert time.monotonic() - start_time < 120


def test_reused_operation_id_is_resolved_without_a_join(spark):
    timestamp = timestamp_seconds("id")
    submissions_df = spark.range(50_000).select(
        col("id").alias("invoice_id"), timestamp.alias("submitted_at")
    )
    status = when(col("id") % 200 == 199, "succeeded").otherwise("running")
    polls_df = spark.range(50_000).select(
        timestamp.alias("polled_at"), status.alias("status")
    )
    resolved_df = resolve_operations(
        submissions_df.withColumn("operation_location", lit("jobs/1")),
        polls_df.withColumn("operation_id", lit("1")),
    ).select("invoice_id", "outcome", "polls")
    wait_times = ((invoice_id, 199 - invoice_id % 200) for invoice_id in range(50_000))
    assert_rows_equal(
        resolved_df,
        [
            (n, "succeeded", wait + 1) if wait <= 120 else (n, "timeout", 121)
            for n, wait in wait_times
        ],
    )
    assert "Join" not in get_executed_plan(resolved_df)


@pytest.mark.parametrize("crowd", [0, 3, 1000])
def test_fuzzy_join_finds_all_pairs_within_two_edits(spark, crowd):
    rng = Random(4)
    alphabet = "ab\xe9\N{RECEIPT}"

    def apply_random_edits(text):
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(text))
            replacement = rng.choice(["", *alphabet])
            text = text[:position] + replacement + text[position + rng.randint(0, 1) :]
        return text

    targets = sorted(
        {"".join(rng.choices(alphabet, k=size)) for size in [*range(26)] * 2}
    )
    branch_names = [
        f"Regional Supply Depot {number:04} Ltd" for number in range(0, 4000, 97)
    ]
    probes = {apply_random_edits(target) for target in targets * 25 + branch_names * 5}
    targets += branch_names
    distances = [
        (*pair, plain.edit_distance(*pair)) for pair in product(probes, targets)
    ]
    probes_df = spark.createDataFrame([(probe,) for probe in probes], "probe string")
    targets_df = spark.createDataFrame(
        [(target,) for target in targets], "target string"
    )
    expected = [row for row in distances if row[2] <= 2]
    assert_rows_equal(join_within_two_edits(probes_df, targets_df, crowd), expected)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
@pytest.mark.parametrize("crowd", [0, 3, 1000])
def test_finds_all_set_pairs_meeting_jaccard_threshold(spark, threshold, crowd):
    rng = Random(5)
    base_sets = [rng.sample(range(60), size) for size in (1, 4, 5, 9, 10, 15, 20, 35)]
    sets = [
        set(rng.sample(base, max(1, len(base) - rng.randrange(3))))
        | set(rng.sample(range(500), rng.randrange(3)))
        for base in base_sets * 20
    ]
    records = list(enumerate(map(list, sets)))
    sets_df = spark.createDataFrame(
        records + records[::3], "id bigint, items array<bigint>"
    )
    pairs = [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
    ]
    expected = [pair for pair in pairs if pair[2] >= threshold]
    assert_rows_equal(find_similar_sets(sets_df, threshold, crowd).pairs(), expected)


def test_sets_without_rare_items_avoid_all_pairs_comparison(spark):
    # Each item appears in about 750 sets. The last 100 sets repeat the first 100, with one extra item.
    original_id = col("id") % 50_000
    length = 30 + floor(col("id") / 50_000)
    items = transform(
        sequence(lit(1), length), lambda n: xxhash64(original_id, n) % 1000
    )
    sets_df = spark.range(50_100).withColumn("items", array_distinct(items))
    start_time = time.monotonic()
    pairs_df = find_similar_sets(sets_df, 0.8).pairs().drop("similarity")
    assert_rows_equal(pairs_df, [(set_id, 50_000 + set_id) for set_id in range(100)])
    assert time.monotonic() - start_time < 120


def test_near_duplicates_are_collapsed_into_one_set_for_search(spark):
    items = array_append(sequence(lit(-20).cast("bigint"), lit(-1)), col("id"))
    result = find_similar_sets(spark.range(20_000).withColumn("items", items), 0.8)
    assert_rows_equal(result.matches, [(0, 0, 20 / 22)])
    assert_rows_equal(result.groups().groupBy("group_id").count(), [(0, 20_000)])


def test_duplicate_set_pairs_are_distributed_across_partitions(spark):
    pairs_df = find_similar_sets(
        spark.range(600).withColumn("items", lit([1, 2])), 0.8
    ).pairs()
    assert pairs_df.distinct().count() == pairs_df.count() == 600 * 599 // 2
    assert get_max_partition_fraction(pairs_df) < 0.3


@pytest.mark.usefixtures("as_if_large")
def test_outlier_detection_distributes_hot_company_key(spark, skewed):
    cost = (pmod(xxhash64("row_id"), lit(10_000)) / 100).cast("decimal(12,2)")
    history_df = skewed.selectExpr(
        "id row_id", "string(key) company", "true validation_success"
    )
    with temporary_settings(spark, SMALL_SKEW_THRESHOLDS):
        outliers_df = find_cost_outliers(
            history_df.withColumn("total_cost", cost), deviations=0
        )
        assert get_max_partition_fraction(outliers_df) < 0.3


def test_validation_avoids_python_udfs_and_respects_broadcast_threshold(
    spark, office_dir
):
    reader = TableReader(spark, office_dir)
    plan = get_executed_plan(
        validate(reader.fields(), reader.vendors()).select("result_code")
    )
    assert "BroadcastHashJoin" in plan
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Window", "received_at")
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in get_executed_plan(
            validate(reader.fields(), reader.vendors())
        )


@pytest.mark.parametrize("search", ["components", "paths"])
def test_small_graph_search_uses_multiple_partitions(spark, monkeypatch, search):
    if spark.sparkContext.defaultParallelism == 1:
        pytest.skip("one core has nobody to share with")
    edges_df = spark.range(200).where("id % 4 < 3").selectExpr("id", "id + 1")
    sources_df = spark.range(0, 200, 4).selectExpr(
        "id AS node", "0 AS hops", "id AS source"
    )
    captured_dfs = []
    original_map_in_arrow = type(edges_df).mapInArrow

    def spy_map_in_arrow(df, *args):
        captured_dfs.append(df)
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(edges_df), "mapInArrow", spy_map_in_arrow)
    if search == "components":
        assert_rows_equal(
            connected_components(edges_df), [(n, n - n % 4) for n in range(200)]
        )
    else:
        assert_rows_equal(
            shortest_paths(edges_df, sources_df),
            [(n, n % 4, n - n % 4) for n in range(200)],
        )
    first_input_df = next(
        df for df in captured_dfs if search == "components" or "hops" in df.columns
    )
    assert first_input_df.select(spark_partition_id()).distinct().count() > 1
