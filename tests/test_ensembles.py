"""Tests for tree ensembles: parity with MLlib and training cost."""

from __future__ import annotations

import uuid

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array

from cohortwise.functions.trees import (
    Route,
    WordLayout,
    bin_features,
    build_split_bitmaps,
    find_leaf_indices,
    make_leaves,
    sum_tree_predictions,
)
from cohortwise.operators import classifiers, ensembles
from cohortwise.operators.classifiers import TreeSettings, TreeTrainer
from cohortwise.sources.model_store import open_models, save_models
from tests.helpers import collect_pandas

FEATURES = ["amount", "days", "flag"]


def make_trainer(spark, num_rows: int, copies: str = "1") -> TreeTrainer:
    df = spark.range(num_rows).selectExpr(
        "pmod(xxhash64(id, 1), 5000) / 100 - 10 AS amount",
        "pmod(xxhash64(id, 2), 31) AS days",
        "pmod(xxhash64(id, 3), 2) AS flag",
        "int(pmod(xxhash64(id, 4), 70) < 10 + amount + days * flag) AS target",
        f"{copies} AS copies",
    )
    return TreeTrainer(df, FEATURES)


def assert_same_model(trainer: TreeTrainer, classifier, estimator) -> None:
    train_df = VectorAssembler(inputCols=FEATURES, outputCol="x").transform(
        trainer.weighted_rows
    )
    estimator.setParams(
        featuresCol="x", labelCol="target", weightCol="copies", seed=trainer.seed
    )
    mllib_model = estimator.setMaxBins(TreeSettings.max_bins).fit(train_df)
    scored_df = mllib_model.transform(classifier.score(train_df, "own"))
    scores = collect_pandas(
        scored_df.select("own", vector_to_array("probability")[1].alias("expected"))
    )
    assert np.allclose(scores.own, scores.expected, rtol=0, atol=1e-10)
    assert classifier.model.featureImportances == pytest.approx(
        mllib_model.featureImportances.toArray()
    )


def test_deterministic_tree_matches_mllib(spark, monkeypatch):
    monkeypatch.setattr(ensembles, "BLOCK_ROWS", 3000)
    # Force the bootstrap to sample every row exactly once.
    monkeypatch.setattr(ensembles, "_DRAW_SHARES", np.zeros(1))
    trainer = make_trainer(spark, 20_000)
    classifier = trainer.random_forest(
        TreeSettings(1, 7, forest_leaf_rows=40, forest_split_features=3)
    )
    estimator = RandomForestClassifier(
        numTrees=1, maxDepth=7, minInstancesPerNode=40, bootstrap=False
    )
    assert_same_model(trainer, classifier, estimator)


def test_bootstrap_counts_are_poisson_distributed_and_differ_by_tree():
    row_indices, draw_counts = ensembles._draw_bootstrap(200_001, 42, 0)
    proportions = np.bincount(draw_counts.astype(int))[1:5] / 200_001
    assert proportions == pytest.approx(np.exp(-1) / np.array([1, 2, 6, 24]), abs=0.004)
    overlap = np.intersect1d(row_indices, ensembles._draw_bootstrap(200_001, 42, 1)[0])
    assert len(overlap) / len(row_indices) == pytest.approx(1 - np.exp(-1), abs=0.005)


def test_forest_runs_one_job_per_level_and_round_trips_through_storage(spark, tmp_path):
    trainer = make_trainer(spark, 5000)
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    forest = trainer.random_forest(TreeSettings(forest_trees=20))
    cuts = forest.model.cuts
    blocks = ensembles.binned_blocks(
        trainer.single_rows, FEATURES, cuts, 5000
    ).repartition(3)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        trees = ensembles.grow_forest(
            blocks, cuts, (1.0, 1.0), 20, 14, 1, 2, trainer.seed
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup(job_group)) == 14
    save_models(spark, str(tmp_path), {"forest": forest}, {})
    loaded = open_models(spark, str(tmp_path)).models["forest"].model
    assert [tree.tolist() for tree in loaded.trees] == [tree.tolist() for tree in trees]


def test_boosting_matches_mllib(spark, monkeypatch):
    monkeypatch.setattr(classifiers, "SMALL_PARTITION_ROWS", 8000)
    monkeypatch.setattr(ensembles, "BLOCK_ROWS", 3000)
    trainer = make_trainer(spark, 20_000, copies="1 + id % 3")
    classifier = trainer.gradient_boosting(
        TreeSettings(boosting_trees=12, boosting_leaf_rows=20)
    )
    assert_same_model(
        trainer,
        classifier,
        GBTClassifier(maxIter=12, maxDepth=3, minInstancesPerNode=20),
    )


def test_ensembles_reuse_binned_blocks_for_same_rows_and_weights(spark, monkeypatch):
    binned_rdds = []

    def binned_blocks_spy(*args):
        binned_rdds.append(ensembles.binned_blocks(*args))
        return binned_rdds[-1]

    monkeypatch.setattr(classifiers, "binned_blocks", binned_blocks_spy)
    trainer = make_trainer(spark, 300)
    stump_settings = TreeSettings(1, 1, boosting_trees=1)
    trainer.random_forest(stump_settings)
    trainer.gradient_boosting(stump_settings)
    assert len(binned_rdds) == 1
    trainer.random_forest(stump_settings, balanced=True)
    assert len(binned_rdds) == 2


@pytest.mark.parametrize("filled", [0, 1, 500])
def test_histogram_compression_omits_empty_bins(filled):
    counts = np.zeros(100_003, np.uint32)
    counts[np.arange(filled) * 199] = 2**32 - 1 - np.arange(filled) ** 3
    compressed = ensembles._compress_histogram(counts)
    assert compressed[0] == 12_501 + 4 * filled
    assert (
        ensembles._merge_histograms([compressed, compressed], len(counts))
        == 2 * counts.astype(np.int64)
    ).all()


def test_forest_is_independent_of_word_layout(spark, monkeypatch):
    trainer = make_trainer(spark, 3000)
    settings = TreeSettings(3, 7)
    forest = trainer.random_forest(settings).model
    monkeypatch.setattr(ensembles, "WordLayout", lambda widths: WordLayout(widths, 6))
    retrained = trainer.random_forest(settings).model
    assert [tree.tolist() for tree in retrained.trees] == [
        tree.tolist() for tree in forest.trees
    ]
    widths = [len(cuts) + 1 for cuts in forest.cuts]
    bins = np.indices(widths, np.uint8).reshape(len(widths), -1)
    for layout in (WordLayout(widths), WordLayout(widths, 6)):
        leaf_indices = Route(forest.trees[0], layout).follow(bins, layout.pack(bins))
        assert (leaf_indices == find_leaf_indices(forest.trees[0], bins)).all()


def test_task_count_is_low_for_small_inputs_and_a_multiple_of_parallelism_for_large():
    min_task_rows = ensembles.LEAST_BOOSTING_TASK_ROWS
    row_counts = (1, 1_900_000, 19_000_000, 114_000_000)
    assert [
        ensembles.task_count(num_rows, 8, min_task_rows) for num_rows in row_counts
    ] == [1, 2, 16, 64]


def test_repartition_blocks_produces_balanced_sorted_partitions(spark):
    block_ids = [
        (partition_id, index) for partition_id in range(5) for index in range(4)
    ]
    blocks = spark.sparkContext.parallelize([(block_id,) for block_id in block_ids], 5)
    partitions = (
        ensembles.repartition_blocks(blocks, 20 * ensembles.BLOCK_ROWS, False)
        .keys()
        .glom()
        .collect()
    )
    assert [len(partition) for partition in partitions] == [5] * 4 and sorted(
        sum(partitions, [])
    ) == block_ids
    assert all(partition == sorted(partition) for partition in partitions)


def test_bootstrap_cache_is_bounded_and_matches_uncached_samples(monkeypatch):
    monkeypatch.setattr(ensembles, "CACHED_BOOTSTRAPS", 4)
    block = ensembles._with_bootstraps(
        7, 42, ((3, 1), None, np.zeros(30_001, np.uint8), None)
    )
    assert block[3].nbytes == 2 * 30_001
    for tree_index in range(7):
        expected = ensembles._draw_bootstrap(30_001, 42, 1, tree_index, 3, 1)
        assert np.array_equal(ensembles._get_bootstrap(block, 42, tree_index), expected)


def test_boosting_aggregates_at_most_half_the_rows_below_the_root():
    widths = np.array([100, 1, 2, 31, 2, 1])
    rng = np.random.default_rng(1)
    bins = rng.integers(widths[:, None], size=(len(widths), 4000)).astype(np.uint8)
    targets = (rng.integers(160, size=4000) < bins[0] + bins[2] * bins[3]).astype(
        np.uint8
    )
    layout, row_counts = WordLayout(widths, 8), []
    block = (layout.pack(bins, np.uint8), targets, np.ones(4000), np.zeros(4000))

    def sum_residuals(tree, nodes):
        (sums,) = ensembles._residual_sums(
            [block], (), tree, nodes, widths, layout, (1, 1), True
        )
        row_counts.append(sums[0, :, :100].sum())
        return sums

    tree = ensembles._grow_boosted_tree(
        sum_residuals, sum_residuals(make_leaves([0.0]), [0]), widths, 6, 1
    )
    assert (
        row_counts[0] == 4000 and len(row_counts) == 6 and max(row_counts[1:]) <= 2000
    )
    leaf_indices = find_leaf_indices(tree, bins)
    for leaf in np.unique(leaf_indices):
        assert tree["value"][leaf] == pytest.approx(
            2 * targets[leaf_indices == leaf].mean() - 1
        )


def test_forest_reuses_routes_across_batches(spark, monkeypatch):
    forest = make_trainer(spark, 2000).random_forest(TreeSettings(3, 7)).model
    routes = []

    def route_spy(*args):
        routes.append(Route(*args))
        return routes[-1]

    monkeypatch.setattr("cohortwise.functions.trees.Route", route_spy)
    for batch in np.random.default_rng(1).uniform(-10, 40, (4, len(FEATURES), 500)):
        expected = (
            sum_tree_predictions(forest.trees, bin_features(batch, forest.cuts)) / 3
        )
        assert (forest.probabilities(batch) == expected).all()
    assert len(routes) == 3


def test_model_is_broadcast_once_across_plans(spark, monkeypatch):
    trainer = make_trainer(spark, 2000)
    sc = spark.sparkContext
    broadcast_values = []
    forest = trainer.random_forest(TreeSettings(3, 5))
    original_broadcast = sc.broadcast
    monkeypatch.setattr(
        sc,
        "broadcast",
        lambda value: broadcast_values.append(value) or original_broadcast(value),
    )
    scored = collect_pandas(
        forest.score(forest.score(trainer.weighted_rows, "first"), "second")
    )
    assert [len(trees) for trees in broadcast_values] == [3]
    expected = forest.model.probabilities(scored[name] for name in FEATURES)
    assert (scored["first"] == expected).all() and (scored["second"] == expected).all()


def test_repartition_blocks_colocates_similar_blocks_and_spreads_the_remainder(spark):
    block_ids = [
        (partition_id, index) for partition_id in range(4) for index in range(5)
    ]
    blocks = spark.sparkContext.parallelize([(block_id,) for block_id in block_ids], 4)
    partitions = (
        ensembles.repartition_blocks(blocks, 16 * ensembles.BLOCK_ROWS, False)
        .keys()
        .glom()
        .collect()
    )
    block_indices = [
        sorted(index for _, index in partition) for partition in partitions
    ]
    assert block_indices == [[task] * 4 + [4] for task in range(4)]


@pytest.mark.parametrize("sample_rows, most_passes", [(5000, 44), (10, 62)])
def test_speculative_splits_reduce_boosting_passes_without_changing_trees(
    spark, monkeypatch, sample_rows, most_passes
):
    monkeypatch.setattr(ensembles, "BLOCK_ROWS", 3000)
    monkeypatch.setattr(ensembles, "LEAST_BOOSTING_TASK_ROWS", 10_000)
    monkeypatch.setattr(ensembles, "GUESS_SAMPLE_ROWS", sample_rows)
    trainer = make_trainer(spark, 20_000, "1 + id % 3")
    settings = TreeSettings(boosting_trees=20)
    with monkeypatch.context() as patch:
        patch.setattr(ensembles, "GUESSED_LEVELS", 1)
        expected = trainer.gradient_boosting(settings).model.trees
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        trees = trainer.gradient_boosting(settings).model.trees
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert [tree.tolist() for tree in trees] == [tree.tolist() for tree in expected]
    assert len(sc.statusTracker().getJobIdsForGroup(job_group)) <= most_passes


def test_forest_is_independent_of_routing_and_counting_strategy(spark, monkeypatch):
    trainer = make_trainer(spark, 3001)
    settings = TreeSettings(3, 10, 5)
    forests = []
    for candidate_cost, max_side_bits in ((0, 0), (0, 512), (np.inf, 512)):
        monkeypatch.setattr(ensembles, "CANDIDATE_COST", candidate_cost)
        monkeypatch.setattr("cohortwise.functions.trees.MOST_SIDE_BITS", max_side_bits)
        forest = trainer.random_forest(settings).model
        forests.append([tree.tolist() for tree in forest.trees])
    assert forests[0] == forests[1] == forests[2]
    layout = WordLayout([len(cuts) + 1 for cuts in forest.cuts])
    bins = np.indices(layout.widths, np.uint8).reshape(len(FEATURES), -1)
    words = layout.pack(bins)
    split_bitmaps = build_split_bitmaps(bins, layout.widths)
    for tree in [*forest.trees, make_leaves([0.5])]:
        assert (
            Route(tree, layout).follow(bins, words, sides=split_bitmaps)
            == find_leaf_indices(tree, bins)
        ).all()


def test_training_rows_are_checkpointed_packed_and_sorted_by_their_columns(
    spark, monkeypatch
):
    monkeypatch.setattr(classifiers, "SMALL_PARTITION_ROWS", 200)
    features = {
        "flag": "id % 2",
        "signed": "id % 3 - 1",
        "fraction": "id % 5 / 2",
        "zero": "0",
        "wide": "id % 7 * 300000000",
        "wider": "pmod(xxhash64(id), 2147483647)",
        "huge": "id * 1e30D",
        "days": "id % 31",
    }
    feature_exprs = (f"double({sql}) AS {name}" for name, sql in features.items())
    input_df = spark.range(600).selectExpr(
        "1 + id % 4 AS copies", *feature_exprs, "id % 2D AS target"
    )
    checkpointed_dfs = []
    original_checkpoint = classifiers.checkpoint
    monkeypatch.setattr(
        classifiers,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    actual_df = TreeTrainer(input_df, list(features)).weighted_rows
    expected_df = input_df.repartition(3, *input_df.columns).sortWithinPartitions(
        *input_df.columns
    )
    expected_df = expected_df.select(*features, "target", "copies")
    assert actual_df.dtypes == expected_df.dtypes and [
        len(df.columns) for df in checkpointed_dfs
    ] == [7]
    partitioned_rows = [
        df.selectExpr("*", "spark_partition_id()").collect()
        for df in (actual_df, expected_df)
    ]
    assert partitioned_rows[0] == partitioned_rows[1]
