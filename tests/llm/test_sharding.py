import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from hazeline.llm.corpus import read_documents
from hazeline.llm.queries import SHARD_DIMENSIONS, curve_shards
from hazeline.llm.sharding import (
    assign_shards,
    hilbert_index,
    shard_ranges,
    write_shards,
)
from tests.llm.texts import documents, sort_rows


def assert_balanced_contiguous_shards(rows, num_shards):
    """Assert that shards are contiguous and balanced by size. ``rows`` are (shard, slot, curve index, size) tuples."""
    rows, sizes_by_shard = sorted(rows), defaultdict(list)
    assert [row[2] for row in rows] == sorted(row[2] for row in rows)
    for shard, slot, _, size in rows:
        assert slot == len(sizes_by_shard[shard])
        sizes_by_shard[shard].append(size)
    sizes = [row[3] for row in rows]
    assert set(sizes_by_shard) <= set(range(num_shards))
    assert all(
        abs(sum(sizes_by_shard[shard]) - sum(sizes) / num_shards) <= max(sizes)
        for shard in range(num_shards)
    )


def get_shard_assignments(rows):
    return [
        (row.shard, row.slot, row.curve_index, len((row.text or "").encode()) + 1)
        for row in rows
    ]


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_filter_on_either_dimension_prunes_most_shards(spark):
    docs = spark.range(8_000).selectExpr(
        "id AS doc_id", "'same' AS text", "exp(9 * rand(1)) AS x", "md5(hex(id)) AS y"
    )
    ranges = shard_ranges(assign_shards(docs, ["x", "y"], 64), ["x", "y"]).collect()
    assert {row.rows for row in ranges} == {125}
    assert sum(row.min_x <= 30 <= row.max_x for row in ranges) <= 16
    assert sum(row.min_y <= "5" <= row.max_y for row in ranges) <= 16


def test_skewed_cell_is_split_evenly_across_shards(spark):
    docs = documents(spark, ["the same text"] * 3_000 + ["other"] * 100)
    assert_balanced_contiguous_shards(
        get_shard_assignments(assign_shards(docs, SHARD_DIMENSIONS, 3).collect()), 3
    )


def test_sample_round_trips_through_shards(spark, sample_dir):
    rows = curve_shards(spark, sample_dir).collect()
    texts = [
        (row.doc_id, row.text.encode())
        for row in read_documents(spark, sample_dir).collect()
    ]
    assert sort_rows(row[:3] for row in rows) == sort_rows(
        (n, len(text) + 1, zlib.crc32(text)) for n, text in texts
    )
    assert_balanced_contiguous_shards(
        [(row.shard, row.slot, row.curve_index, row.size) for row in rows], 16
    )


def test_edge_case_rows(awkward, tmp_path):
    written = write_shards(
        awkward.withColumn("slot", awkward.lang),
        str(tmp_path / "shards"),
        SHARD_DIMENSIONS,
        16,
    )
    assert sort_rows(
        written.drop("shard", "slot", "curve_index").collect()
    ) == sort_rows(awkward.collect())
    assert_balanced_contiguous_shards(get_shard_assignments(written.collect()), 16)


def test_empty_input(nothing, tmp_path):
    assert (
        write_shards(nothing, str(tmp_path / "shards"), SHARD_DIMENSIONS, 16).collect()
        == []
    )
