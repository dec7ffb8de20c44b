"""Check word hashing and packed shuffles against pure Python reference results."""

from collections import defaultdict

import hypothesis
import numpy as np
import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazeline.llm.blocks import (
    RECORDS_PER_BUCKET,
    as_records,
    pack_blocks,
    records_with_shared_keys,
    unpack_blocks,
)
from hazeline.llm.words import shingle_hashes, split_words
from tests.llm.texts import words_of

hypothesis_settings = hypothesis.settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


def assert_one_to_one(hashes, values):
    pairs = set(zip(hashes.tolist(), values, strict=True))
    assert len(pairs) == len(set(values)) == len(set(hashes.tolist()))


@hypothesis_settings
@hypothesis.given(st.lists(st.text("aAb \n\x0b\x00éÉ\u00a0", max_size=40), max_size=6))
def test_word_and_shingle_hashes_are_one_to_one(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    tokenized = [words_of(text) for text in texts]
    assert np.diff(words.bounds).tolist() == list(map(len, tokenized))
    assert_one_to_one(words.hashes, sum(tokenized, []))
    shingles = [
        tuple(tokens[i : i + 3])
        for tokens in tokenized
        for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    assert_one_to_one(shingle_hashes(words.hashes, words.bounds, 3)[0], shingles)


@hypothesis_settings
@hypothesis.given(
    st.lists(
        st.tuples(st.integers(0, 2**64 - 1), st.integers(0, 300), st.integers(0, 3)),
        min_size=2,
    )
)
def test_pack_and_unpack_blocks_round_trip(rows):
    records = np.array(rows, np.uint64).T
    batches = [
        pack_blocks(half, half[2]) for half in np.array_split(records, 2, axis=1)
    ]
    assert sorted(
        map(tuple, unpack_blocks(pa.Table.from_batches(batches)).T.tolist())
    ) == sorted(rows)


def test_keeps_only_shared_keys_and_spreads_hot_key_across_partitions(spark):
    def generate_records(batches):
        for batch in batches:
            owners = batch["id"].to_numpy()
            yield as_records(
                np.where(owners % 3 == 0, 7, 100 + owners % 25_000), owners
            )

    owners_by_key = defaultdict(set)
    for owner in range(30_000):
        owners_by_key[7 if owner % 3 == 0 else 100 + owner % 25_000].add(owner)
    shared_df = records_with_shared_keys(
        spark.range(30_000), generate_records, ["key", "owner"], 40 * RECORDS_PER_BUCKET
    )
    rows = shared_df.withColumn("task", F.spark_partition_id()).collect()
    assert {row[:2] for row in rows} == {
        (key, i) for key, ids in owners_by_key.items() if len(ids) > 1 for i in ids
    }
    assert np.bincount([row.task for row in rows if row.key == 7]).max() < 5_000
