"""Correctness tests for the utilities that distribute skewed keys and large inputs across tasks."""

from collections import Counter
from itertools import combinations
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, spark_partition_id

from pixlex.operators import bounds, components, cooccurrence
from pixlex.operators.labels import join_member_labels
from pixlex.operators.ranking import (
    assign_ordered_blocks,
    rank_large_groups,
    top_per_group,
)
from pixlex.operators.seeding import init_uniform
from pixlex.session import DEFAULT_CONFIG, build_session
from pixlex.sources.files import Location
from pixlex.workspace import materialize, scratch_scope, get_shared_folder
from tests.brute_force import group_by_column
from tests.samples import make_df
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    recorded_events,
    settings,
    count_shuffled_rows,
    tuples,
)


@pytest.fixture
def skewed(spark):
    """Yield 3,000 rows, over half in group 0. Disable AQE coalescing so small shuffles keep multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield spark.range(3000).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 7) AS g", "id * 37 % 11 AS score"
    )
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("group", [["g"], []])
def test_rank_large_groups_matches_window_functions(skewed, group):
    order = [desc("score"), "id"]
    window = Window.partitionBy(*group)
    expected = skewed.select(
        "*", row_number().over(window.orderBy(*order)), F.sum("score").over(window)
    )
    assert_same_rows(
        rank_large_groups(skewed, group, order, {"total": col("score")}), expected
    )


def test_top_per_group_applies_limit_before_shuffle(skewed):
    pre_shuffle_plan = get_physical_plan(top_per_group(skewed, ["g"], ["id"], 3)).split(
        "Exchange"
    )[1]
    assert "WindowGroupLimit" in pre_shuffle_plan and "Partial" in pre_shuffle_plan
    large_top_n = top_per_group(skewed, ["g"], ["id"], 1200)
    assert (
        "Window" not in get_physical_plan(large_top_n)
        and large_top_n.filter("g = 0").count() == 1200
    )


def test_ordered_blocks_are_balanced_and_contiguous(skewed):
    for rows in group_by_column(
        sorted(assign_ordered_blocks(skewed, ["g"], ["id"], 100).collect()), "g"
    ).values():
        block_ids = [row.block for row in rows]
        assert block_ids == sorted(block_ids) and all(
            50 <= size <= 100 for size in Counter(block_ids).values()
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_is_salted_above_broadcast_threshold(
    spark, skewed, monkeypatch, how
):
    lookup = make_df(
        spark,
        [(0, "hot"), (0, "again"), (3, "x" * 999), (None, "null")],
        "g long, name string",
    )
    expected = tuples(skewed.join(lookup, "g", how))
    assert "_salt" not in get_physical_plan(
        bounds.join_lookup(skewed, lookup, "g", how)
    )
    assert tuples(bounds.join_lookup(skewed, lookup, "g", how)) == expected
    monkeypatch.setattr(bounds, "MAX_BROADCAST_BYTES", 900)
    assert "_salt" in get_physical_plan(bounds.join_lookup(skewed, lookup, "g", how))
    assert tuples(bounds.join_lookup(skewed, lookup, "g", how)) == expected


def test_label_join_salts_hot_key_without_replicating_other_keys(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(bounds, "MAX_BROADCAST_BYTES", 0)
    members = skewed.selectExpr(
        "id AS cluster_id", "if(g = 0, 'latest.jpg', string(id)) AS file_name"
    )
    labels = members.selectExpr(
        "file_name AS image_path", "array('x') AS labels"
    ).distinct()
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.enabled": False,
        },
    ):
        joined = join_member_labels(members, labels, hot=True).withColumn(
            "task", spark_partition_id()
        )
        with recorded_events(spark, "StageCompleted") as stages:
            rows_per_task = Counter(row.task for row in joined.collect())
    assert rows_per_task.total() == 3000 and max(rows_per_task.values()) < 2 * 3000 / 8
    assert count_shuffled_rows(stages) < 3000 + labels.count() + 64


def test_top_n_runs_one_task_per_input_partition(spark):
    points = spark.range(0, 2000, 1, 200).selectExpr(
        "id AS record_id", "0 AS pos", "array(double(id)) AS vec"
    )
    with recorded_events(spark, "StageCompleted") as stages:
        sampled = tuples(init_uniform(points, 5))
    assert max(stage["Stage Info"]["Number of Tasks"] for stage in stages) == 200
    assert sampled == tuples(init_uniform(points.coalesce(1), 5))


@pytest.mark.parametrize(
    ("rows", "sizes"), [(0, []), (200, [200]), (450, [200, 200, 50])]
)
def test_collect_in_slices_returns_each_row_once_within_size_limit(spark, rows, sizes):
    slices = list(bounds.collect_in_slices(spark.range(rows), 200))
    assert sorted(row for table in slices for row in table["id"].to_pylist()) == list(
        range(rows)
    )
    assert list(map(len, slices)) == sizes


@pytest.mark.parametrize("edges_per_task", [1_000_000, 40])
def test_connected_components_of_chain_star_and_pair(spark, edges_per_task):
    chain = np.random.default_rng(0).permutation(150).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 500)),
        (901, 900),
        (900, 901),
        (999, 999),
    ]
    result = components.connected_components(
        make_df(spark, edges, "a long, b long"), edges_per_task
    ).collect()
    members = sorted(
        sorted(row.node for row in rows)
        for rows in group_by_column(result, "component").values()
    )
    assert members == [list(range(150)), list(range(400, 501)), [900, 901]]


@pytest.mark.parametrize("items_per_product", [1024, 3])
def test_pair_counts_match_brute_force(spark, monkeypatch, items_per_product):
    monkeypatch.setattr(cooccurrence, "ITEMS_PER_PRODUCT", items_per_product)
    rng = np.random.default_rng(1)
    letters = ["a", "B", "é", "z", " a", "𝔸", "ｱ"]
    sets = [
        rng.choice(letters, size, replace=False).tolist()
        for size in rng.integers(0, 7, 40)
    ]
    item_counts = Counter(item for items in sets for item in items)
    pair_counts = Counter(
        pair for items in sets for pair in combinations(sorted(items), 2)
    )
    result = cooccurrence.pair_counts(
        make_df(spark, zip(sets), "items array<string>"), "items"
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b], len(sets))
        for (a, b), n in pair_counts.items()
    ]
    assert_same_rows(
        result.select("a", "b", "n_both", "n_a", "n_b", "n_sets"), expected
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cleanup_deletes_only_scoped_scratch_tables(spark, tmp_path):
    shared_dir = Path(get_shared_folder(spark))
    outer_df = materialize(spark.range(3))
    paths_before = set(shared_dir.iterdir())
    with scratch_scope():
        assert (
            materialize(outer_df).count() == 3
            and set(shared_dir.iterdir()) > paths_before
        )
    assert set(shared_dir.iterdir()) == paths_before
    with pytest.raises(PermissionError):
        Location(spark, tmp_path).discard()


def test_explicit_config_overrides_defaults(spark):
    key = "spark.sql.parquet.columnarReaderBatchSize"
    assert all(spark.conf.get(name) == value for name, value in DEFAULT_CONFIG.items())
    spark.conf.set(key, 7)
    assert build_session("tests").conf.get(key) == "7"
    spark.conf.set(key, DEFAULT_CONFIG[key])


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
