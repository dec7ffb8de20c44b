import math
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pytest
from pyarrow import fs

from hazeline.llm.arrays import mix64
from hazeline.llm.blocks import as_records
from hazeline.llm.hash_arrays import ShardedHashTable
from hazeline.llm.language_model import (
    FALLBACK_DISCOUNTS,
    KneserNeyModel,
    estimate_discounts,
    train_model,
)
from hazeline.llm.queries import language_model_scores
from tests.llm.texts import make_edge_case_rows, documents, sort_rows, words_of

START, END = " start", " end"


class ReferenceModel:
    """Dictionary-based reference implementation of the standard Kneser-Ney recursion."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            self.discounts[length] = (
                0,
                *estimate_discounts(
                    [list(counts.values()).count(k) for k in (1, 2, 3, 4)]
                ),
            )
            lower_order_counts = Counter()
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += count if ngram[1:2] == (START,) else 1
            counts = lower_order_counts

    def grams(self, text):
        tokens = [START] * (self.order - 1) + words_of(text) + [END]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        backoff = self.probability(ngram[1:])
        if not counts:
            return backoff
        count = counts.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(n, 3)] for n in counts.values())
        return (count - discounts[min(count, 3)] + discount_mass * backoff) / sum(
            counts.values()
        )

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


def generate_zipf_text(writer, num_words):
    return " ".join(f"W{int(writer.paretovariate(0.6))}" for _ in range(num_words))


@pytest.mark.parametrize("is_remote", [False, True])
def test_hash_table_returns_stored_values_and_zeros_for_missing_keys(
    spark, tmp_path, monkeypatch, is_remote
):
    table = ShardedHashTable(tmp_path.as_uri(), shard_bits=2, width=2)
    hashes = np.sort(mix64(np.arange(9_000)))
    values = as_records(hashes % 7, hashes >> 8)
    is_stored = (np.arange(9_000) % 2 == 0) & (table.shard_of(hashes) != 3)
    for shard in range(3):
        mask = is_stored & (table.shard_of(hashes) == shard)
        table.write(shard, hashes[mask], values[:, mask])
    if is_remote:
        remote_fs_stub = SimpleNamespace(
            FileSystem=fs.FileSystem, copy_files=fs.copy_files, LocalFileSystem=()
        )
        monkeypatch.setattr("hazeline.llm.hash_arrays.fs", remote_fs_stub)
    assert (table.lookup(hashes[::-1])[:, ::-1] == values * is_stored).all()


def test_discounts_match_hand_computed_values():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts([5, 0, 1, 1])
        == estimate_discounts([10, 1, 50, 1])
        == FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize(
    ("order", "bytes_per_shard"), [(1, 10**9), (3, 3_000), (4, 10**9)]
)
def test_scores_match_reference_model(spark, writer, tmp_path, order, bytes_per_shard):
    texts = [generate_zipf_text(writer, writer.randrange(80)) for _ in range(150)]
    train_model(documents(spark, texts[:120]), str(tmp_path), order, bytes_per_shard)
    model = KneserNeyModel.load(spark, str(tmp_path))
    reference = ReferenceModel(texts[:120], order)
    scores = [
        row.score
        for row in model.score(documents(spark, texts)).orderBy("doc_id").collect()
    ]
    assert scores == pytest.approx([reference.score(text) for text in texts], rel=1e-9)
    context = ("w1",) * (order - 1)
    assert sum(
        reference.probability((*context, w))
        for w in [*reference.followers[()], "unseen"]
    ) == pytest.approx(1)


def test_fluent_text_has_lower_perplexity_than_shuffled_text(spark, writer, tmp_path):
    phrases = [writer.text(6, vocabulary=40) for _ in range(30)]
    texts = [" ".join(writer.choices(phrases, k=10)) for _ in range(101)]
    shuffled_text = " ".join(writer.sample(texts[100].split(), 60))
    model = train_model(documents(spark, texts[:100]), str(tmp_path))
    fluent, shuffled = (
        model.score(documents(spark, [texts[100], shuffled_text]))
        .orderBy("doc_id")
        .collect()
    )
    assert fluent.unigram_score == pytest.approx(shuffled.unigram_score)
    assert fluent.perplexity < 5 and shuffled.perplexity > 40
    with pytest.raises(FileExistsError):
        train_model(documents(spark, texts), str(tmp_path))


def test_edge_case_rows(spark, awkward, tmp_path):
    awkward.write.parquet(str(tmp_path / "documents.parquet"))
    rows = [(row[0], [*words_of(row[1]), END]) for row in make_edge_case_rows()]
    held_out = {
        doc_id: doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1
        for doc_id, _ in rows
    }
    counts = Counter(
        token for doc_id, tokens in rows if not held_out[doc_id] for token in tokens
    )
    total = counts.total()

    def expected_row(doc_id, tokens):
        base = math.fsum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        return (
            doc_id,
            held_out[doc_id],
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            round(base, 3),
        )

    actual = language_model_scores(spark, str(tmp_path)).collect()
    assert sort_rows((*r[:5], round(r.base_score, 3)) for r in actual) == sort_rows(
        expected_row(*r) for r in rows
    )
    assert all(-math.inf < row.score < 0 for row in actual)


def test_empty_input(spark, nothing, tmp_path):
    model = train_model(nothing, str(tmp_path))
    assert model.score(nothing).collect() == []
    assert model.score(documents(spark, ["any text"])).select(
        "n_known", "score"
    ).collect() == [(0, 0)]
