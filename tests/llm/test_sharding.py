import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql.functions import col, octet_length

from tests.llm.corpus import (
    Doc,
    create_docs_df,
    make_edge_case_docs,
    make_plain_docs,
    collect_sorted_rows,
)
from threatsift.llm.sharding import assign_shards, minimax_cuts, write_shards


def shards_needed(sizes, capacity):
    n_shards, remaining = 1, capacity
    for size in sizes:
        n_shards, remaining = (
            (n_shards, remaining - size)
            if size <= remaining
            else (n_shards + 1, capacity - size)
        )
    return n_shards if capacity >= max(sizes) else float("inf")


def assign_doc_shards(spark, docs, n_shards):
    return assign_shards(
        create_docs_df(spark, docs), n_shards, octet_length("text"), col("text")
    )


@pytest.mark.parametrize(
    ("groups", "shards", "giant"),
    [
        (1, 1, 0),
        (3, 7, 0),
        (200, 40, 0),
        (60_000, 7, 0),
        (60_000, 40, 0),
        (60_000, 12, 4_000_000),
    ],
)
def test_boundaries_minimize_max_shard_size(spark, groups, shards, giant):
    rng = random.Random(groups + shards)
    sizes = [int(rng.paretovariate(1.5) * 40) for _ in range(groups)]
    sizes[groups // 3] += giant
    offsets = np.array([*accumulate(sizes, initial=0)])
    ranges_df = spark.createDataFrame(
        pa.table({"start": offsets[:-1], "end": offsets[1:]})
    )
    boundaries = minimax_cuts(ranges_df, shards)
    loads = [end - start for start, end in pairwise(boundaries)]
    assert (
        set(boundaries) <= set(offsets)
        and len(loads) == shards
        and sum(loads) == sum(sizes)
    )
    assert shards_needed(sizes, max(loads) - 1) > shards
    assert sum(load > 0 for load in loads) == min(groups, shards)


def test_groups_are_colocated_and_slots_are_contiguous(spark):
    docs = (
        make_plain_docs(300)
        + make_edge_case_docs()
        + [Doc(2000 + n, "one text") for n in range(200)]
    )
    rows = collect_sorted_rows(
        assign_doc_shards(spark, docs, 6), "shard", "slot", "doc_id", "text"
    )
    assert Counter(row[2] for row in rows) == Counter(doc.doc_id for doc in docs)
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for shard, slot, _, text in rows:
        slots_by_shard[shard].append(slot)
        shards_by_text[text].add(shard)
    assert slots_by_shard == {
        shard: list(range(len(slots_by_shard[shard]))) for shard in range(6)
    }
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert (
        collect_sorted_rows(
            assign_doc_shards(spark, docs[::-1], 6), "shard", "slot", "doc_id", "text"
        )
        == rows
    )


def test_writes_shard_rows_in_slot_order(spark, tmp_path):
    docs = [Doc(n, f"text {n:03d}") for n in range(90)]
    write_shards(assign_doc_shards(spark, docs, 3), str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            n for file in files for n in parquet.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(30))


def test_empty_input(spark):
    assert assign_doc_shards(spark, [], 4).isEmpty()
