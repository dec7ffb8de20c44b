"""Test that Python worker memory stays bounded during a task and is released afterwards."""

import subprocess
import sys
import tracemalloc
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from hazeline.llm import jaccard, token_shards
from hazeline.llm.arrays import CHUNK_BYTES, pieces
from hazeline.llm.wavelet import WaveletMatrix

HEAP_FRAGMENTATION_SCRIPT = """
import os
import numpy as np
from hazeline.llm.arrays import pieces

def resident():
    return int(open("/proc/self/statm").read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

kept = [np.ones(50_000, np.uint8) for _ in range(2_000)][99::100]
before = resident()
list(pieces(iter([])))
print(before - resident())
"""


def test_task_releases_freed_memory_to_os():
    repo_root = Path(__file__).parents[2]
    assert (
        int(
            subprocess.check_output(
                [sys.executable, "-c", HEAP_FRAGMENTATION_SCRIPT], cwd=repo_root
            )
        )
        > 50_000_000
    )


def test_shard_decoding_uses_bounded_memory_per_token():
    ids = np.random.default_rng(0).zipf(1.5, 1_000_000).clip(max=49_000)
    matrix = WaveletMatrix.of(ids)
    tracemalloc.start()
    decoded, (_, peak_bytes) = matrix.decode(), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.array_equal(decoded, ids) and peak_bytes < 9 * len(ids)


@pytest.mark.parametrize(
    ("module", "stage"), [(jaccard, "near_duplicates"), (token_shards, "token_shards")]
)
def test_arrow_batch_size_is_bounded_for_long_texts(spark, monkeypatch, module, stage):
    def check_size(batch):
        if batch.nbytes > 1.5 * CHUNK_BYTES:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    monkeypatch.setattr(
        module,
        "pieces",
        lambda batches, *args, **kwargs: pieces(
            map(check_size, batches), *args, **kwargs
        ),
    )
    docs = spark.range(400, numPartitions=2).selectExpr(
        "id AS doc_id", "repeat(md5(string(id)) || ' ', 1500) AS text"
    )
    assert dict(corpus_pipeline.STAGES)[stage](spark, docs, "").count() == 400
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
