from __future__ import annotations

import zlib

import pytest

from cohortwise.errors import InvalidParameterError
from cohortwise.llm import jobs, sharding
from tests.helpers import collect_pandas
from tests.llm.corpus import (
    document,
    documents,
    edge_case_documents,
    prose,
    with_clashing_columns,
)


def assert_contiguous_slots(sharded) -> None:
    for _, slots in sharded.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_splits_shards_along_widest_dimension(spark):
    grid_df = spark.range(1600).selectExpr(
        "id AS doc_id",
        "lpad(id, 12, '0') AS text",
        "id % 40 AS x",
        "id DIV 40 * 1e6 AS y",
    )
    actual = collect_pandas(
        sharding.assign_shards(grid_df, target_bytes=8000, dimensions=["x", "y"])
    )
    assert (actual["shard"] == 2 * (actual["x"] >= 20) + (actual["y"] >= 20e6)).all()


def test_preserves_edge_case_rows_and_extra_columns_regardless_of_input_order(spark):
    rows = edge_case_documents()
    docs = with_clashing_columns(documents(spark, rows))
    actual = collect_pandas(sharding.assign_shards(docs, 4))
    assert list(actual.columns) == [*docs.columns, "shard"]
    assert sorted(actual["size"]) == sorted(
        len((row[1] or "").encode()) + 8 for row in rows
    )
    assert set(actual["node"]) == {"mine"}
    assert_contiguous_slots(actual)
    reordered = collect_pandas(
        sharding.assign_shards(documents(spark, rows[::-1]).coalesce(1), 4)
    )
    assignments = [
        pdf.set_index(["shard", "slot"])["text"].to_dict()
        for pdf in (actual, reordered)
    ]
    assert assignments[0] == assignments[1]


def test_handles_fewer_rows_than_shards(spark, tmp_path):
    empty_df = sharding.assign_shards(documents(spark, []), 3)
    assert sharding.write_shards(empty_df, str(tmp_path / "none")).collect() == []
    actual = sharding.assign_shards(
        documents(spark, [document(1, None, None)]), 3
    ).collect()
    assert [(row.size, row.slot) for row in actual] == [(8, 0)]


@pytest.mark.parametrize("wish", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 5}])
def test_requires_exactly_one_positive_sizing_option(spark, wish):
    with pytest.raises(InvalidParameterError):
        sharding.assign_shards(documents(spark, []), **wish)
