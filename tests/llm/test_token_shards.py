import os
import zlib
from itertools import accumulate
from pathlib import Path

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hazeline.llm import encoding
from hazeline.llm.queries import TOKENIZER_FILE, tokenise
from hazeline.llm.token_shards import TokenShards, write_token_shards
from hazeline.llm.wavelet import WaveletMatrix
from tests.llm.texts import make_edge_case_rows, documents, sort_rows


def get_tokenizer_path(name=TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(texts, name=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


@hypothesis.settings(max_examples=60, deadline=None, derandomize=True, database=None)
@hypothesis.given(
    st.sampled_from([0, 1, 63, 64, 511, 512, 513, 2_048, 3_000]),
    st.sampled_from([1, 2, 9, 70_000]),
)
def test_wavelet_matrix_queries_match_numpy(length, vocab_size):
    ids = np.random.default_rng(length).integers(vocab_size, size=length)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.of(ids).to_bytes())
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token_id in (-1, 0, 1, 8, 1 << 20, *ids[:3].tolist()):
        positions = np.flatnonzero(ids == token_id).tolist()
        assert (matrix.count(token_id), matrix.occurrences(token_id).tolist()) == (
            len(positions),
            positions,
        )


@pytest.mark.parametrize(
    ("name", "word_by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_shards_decode_count_and_locate_token_ids(
    spark, writer, tmp_path, name, word_by_word
):
    fragments = [
        "the",
        "'s",
        " ",
        " ",
        "\n",
        "\u0301",
        "ΟΔΟΣ",
        "İ",
        "42",
        "\u00a0",
        "\u2003",
        "\x1c",
        "?!",
        "<|endoftext|>",
    ]
    fragments += ["The", "ß", ".", ",", " ", "<|ENDOFTEXT|>"]
    texts = [
        "".join(writer.choices(fragments, k=writer.randrange(60))) for _ in range(200)
    ]
    docs = documents(spark, writer.sample(list(enumerate(texts)), len(texts)))
    write_token_shards(
        docs, str(tmp_path), get_tokenizer_path(name), 1, word_by_word, shard_tokens=500
    )
    shards = TokenShards(spark, str(tmp_path))
    expected = reference_token_ids(texts, name)
    stream = sum(expected, [])
    offsets = [0, *accumulate(map(len, expected))]

    rows = shards.documents().orderBy("doc_id").collect()
    assert [
        (row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ] == list(zip(offsets, expected))
    assert len(list(tmp_path.glob("shards/*.parquet"))) > len(stream) / 1_000
    positions = [0, 499, 500, 1_234, len(stream) - 1]
    assert dict(shards.tokens_at([*positions, len(stream), -1]).collect()) == {
        pos: stream[pos] for pos in positions
    }
    token = stream[5]
    assert dict(shards.counts([1, token, 99_999]).collect()) == {
        t: stream.count(t) for t in (1, token, 99_999)
    }
    matches = [
        (offsets[n] + pos, n, pos)
        for n, ids in enumerate(expected)
        for pos, t in enumerate(ids)
        if t == token
    ]
    assert sort_rows(shards.occurrences(token).collect()) == sort_rows(matches)


def test_frequent_words_are_not_reencoded_when_cache_is_full(writer, monkeypatch):
    encode_texts = encoding.encode_texts
    encoded_words = []

    def encode_texts_spy(tokenizer, texts):
        encoded_words.extend(" ".join(texts.to_pylist()).split())
        return encode_texts(tokenizer, texts)

    monkeypatch.setattr(encoding, "encode_texts", encode_texts_spy)
    monkeypatch.setattr(encoding, "_MOST_KEPT_IDS", 500)
    encoder = encoding.WordEncoder(
        tokenizer := encoding.load_tokenizer(get_tokenizer_path())
    )
    for _ in range(20):
        text = " ".join(
            [
                "frequent",
                *("".join(writer.choices("abcdefghéT.", k=6)) for _ in range(20)),
            ]
        )
        assert (
            encoder(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )
    assert encoded_words.count("frequent") == 1


@pytest.mark.parametrize(
    ("name", "is_bare"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_lowercase_fast_path_skips_only_no_op_steps(writer, name, is_bare):
    tokenizer = encoding.load_tokenizer(get_tokenizer_path(name))
    simplified = encoding._simplify_for_lowercase(tokenizer)
    text = "".join(writer.choices("etaoinshrdlu ", k=5_000))
    assert (simplified is not tokenizer, [*simplified.encode(text).ids, 1]) == (
        is_bare,
        *reference_token_ids([text], name),
    )


def test_tokenise_handles_edge_case_rows(awkward):
    rows = sorted(
        make_edge_case_rows(),
        key=lambda row: (
            row[0] is None,
            row[0] or 0,
            zlib.crc32((row[1] or "").encode()),
        ),
    )
    token_ids = reference_token_ids(row[1] for row in rows)
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], pos, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, pos, ids in zip(rows, offsets, token_ids)
    ]
    assert sort_rows(tokenise(awkward).collect()) == sort_rows(expected)


def test_tokenise_handles_empty_input(nothing):
    assert tokenise(nothing).collect() == []
