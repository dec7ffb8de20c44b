import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hazeline.llm.arrays import from_binary
from hazeline.llm.fingerprints import GEAR_TABLE, chunk_ends, fingerprint_texts
from tests.llm.texts import make_edge_case_rows, sort_rows


def reference_chunks(text):
    """Chunk the text byte by byte, resetting the rolling hash at each chunk boundary."""
    data = text.encode()
    chunks = []
    start = 0
    state = 0
    for offset, byte in enumerate(data):
        state = (2 * state + int(GEAR_TABLE[byte])) % 65_536
        length = offset + 1 - start
        if (
            length >= 16
            and state < (682 if length < 48 else 2_730)
            or length == 192
            or offset + 1 == len(data)
        ):
            chunks.append(data[start : offset + 1])
            start, state = offset + 1, 0
    return chunks


def test_chunk_boundaries_match_reference_rolling_hash(writer):
    texts = [
        "",
        "short",
        "é" * 700,
        *(writer.text(writer.randrange(400)) for _ in range(50)),
        "",
    ]
    expected = np.cumsum(
        [len(chunk) for text in texts for chunk in reference_chunks(text)]
    )
    assert chunk_ends(*from_binary(pa.array(texts)), 48).tolist() == expected.tolist()


def test_containment_is_length_weighted_and_shift_resistant(spark, writer):
    text = writer.text(600)
    others = [
        text,
        f"a few words first {text}",
        text + writer.text(5_000),
        text[: len(text) // 2],
        writer.text(600),
    ]
    df = spark.createDataFrame(
        [(n, text, other) for n, other in enumerate(others)],
        ["doc_id", "text", "other"],
    )
    actual = fingerprint_texts(df, ["other"]).orderBy("doc_id").collect()
    chunks = set(reference_chunks(text))
    expected = [
        sum(map(len, chunks & set(reference_chunks(other)))) / sum(map(len, chunks))
        for other in others
    ]
    assert [row.in_other for row in actual] == pytest.approx(expected)
    assert expected == pytest.approx([1, 0.97, 0.99, 0.5, 0], abs=0.04)
    assert [row.fingerprint == row.other_fingerprint for row in actual] == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_edge_case_rows(awkward):
    df = awkward.withColumns(
        {"same": F.col("text"), "none": F.lit(None).cast("string")}
    )
    actual = fingerprint_texts(df, ["same", "none"])
    actual = actual.select(
        "doc_id", F.length("fingerprint") == 0, "in_same", "in_none"
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (row[0], not row[1], 1.0, float(not row[1])) for row in make_edge_case_rows()
    )


def test_empty_input(nothing):
    assert fingerprint_texts(nothing).collect() == []
