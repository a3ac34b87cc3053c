"""Tests that shards are balanced and hold every row exactly once, in a reproducible random order."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoptrail.llm import queries, sharding
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    records,
    with_conflicting_columns,
)
from tests.plan_rules import physical_plan
from tests.support import create_df, collect_sorted_rows


def assert_shards_balanced_and_contiguous(assignments, n_shards):
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (s, slot) for s in range(n_shards) for slot in range(sizes[s])
    ]
    assert max(sizes.values()) - min(sizes[shard] for shard in range(n_shards)) <= 1


def test_positions_match_reference_fisher_yates_shuffle(spark):
    seed, index = F.lit(7), F.col("id")
    swap_index = F.pmod(F.xxhash64(seed, index), index + 1)
    final_position = sharding.fisher_yates_position(index, F.lit(50), seed)
    rows = spark.range(50).select(swap_index, final_position).collect()
    elements = list(range(50))
    for i, (j, _) in enumerate(rows):
        elements[i], elements[j] = elements[j], elements[i]
    assert [position for _, position in rows] == [
        elements.index(element) for element in range(50)
    ]


def test_order_depends_on_seed_but_not_on_partitioning(spark):
    def get_shuffled_ids(n_partitions, seed):
        sharded_df = sharding.assign_shards(
            spark.range(0, 600, 1, n_partitions), 7, seed, rows_per_bucket=20
        )
        assert "Python" not in physical_plan(sharded_df)
        rows = collect_sorted_rows(sharded_df.select("shard", "slot", "id"))
        assert_shards_balanced_and_contiguous([row[:2] for row in rows], 7)
        return [row[2] for row in rows]

    baseline_ids = get_shuffled_ids(1, seed=0)
    assert baseline_ids == get_shuffled_ids(5, seed=0) != get_shuffled_ids(1, seed=1)
    assert 250 < sum(a < b for a, b in zip(baseline_ids, baseline_ids[1:])) < 350


def test_duplicate_rows_are_distributed_across_shards(spark, monkeypatch):
    monkeypatch.setattr(sharding, "COPIES_PER_TASK", 30)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 20),
        *[(None, None)] * 100,
        *[(1, "x" * 100_000)] * 2,
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))
    docs_df = docs_df.withColumns(
        {"shard": F.lit("old"), "tags": F.create_map(F.lit(1), "text")}
    )
    sharded_rows = sharding.assign_shards(docs_df, 4, rows_per_bucket=16).collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert_shards_balanced_and_contiguous(
        [(row.shard, row.slot) for row in sharded_rows], 4
    )
    assert (
        max(Counter(row.shard for row in sharded_rows if row.doc_id is None).values())
        < 45
    )


def test_files_sorted_by_name_preserve_slot_order(spark, tmp_path):
    sharding.write_shards(
        spark.range(500), str(tmp_path / "shards"), 3, rows_per_bucket=10
    )
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots))) and len(slots) in (166, 167)


def test_handles_small_and_empty_inputs_and_rejects_zero_shards(spark, tmp_path):
    docs_df = create_documents_df(spark, ["a", "b"])
    assert_shards_balanced_and_contiguous(
        collect_sorted_rows(sharding.assign_shards(docs_df, 8).select("shard", "slot")),
        8,
    )
    assert sharding.write_shards(docs_df.limit(0), str(tmp_path / "none"), 8).isEmpty()
    with pytest.raises(ValueError):
        sharding.assign_shards(docs_df, 0)


def test_shuffled_shards_query_assigns_every_document(spark, small_tables):
    results_by_id = records(queries.shuffled_shards(spark, small_tables))
    docs_by_id = records(queries.read(spark, small_tables))
    assert {i: row["size"] for i, row in results_by_id.items()} == {
        i: len(row["text"].encode()) + 1 for i, row in docs_by_id.items()
    }
    assert_shards_balanced_and_contiguous(
        [(row["shard"], row["slot"]) for row in results_by_id.values()], 8
    )
