from itertools import combinations

import duckdb
import pytest

from hazeline import crosscheck
from hazeline.llm import set_tiles
from hazeline.llm.jaccard import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from hazeline.llm.queries import close_copy_groups
from tests.llm.texts import make_edge_case_rows, documents, sort_rows, get_shingles
from tests.support import assert_same_rows


def reference_similar_pairs(sets, percent):
    pairs = combinations(enumerate(sets), 2)
    sizes = {(m, n): (len(a & b), len(a | b)) for (m, a), (n, b) in pairs if a}
    return {
        pair: overlap / union
        for pair, (overlap, union) in sizes.items()
        if 100 * overlap >= percent * union
    }


def reference_groups(texts, similarity):
    sets = [get_shingles(text, similarity.shingle_words) for text in texts]
    labels = list(range(len(texts)))
    for m, n in reference_similar_pairs(sets, similarity.percent):
        if labels[m] != labels[n]:
            low, high = sorted((labels[m], labels[n]))
            labels = [low if label == high else label for label in labels]
    return [
        (n, len(sets[n]), label, sets.index(sets[n]) if sets[n] else n)
        for n, label in enumerate(labels)
    ]


def variants(writer):
    """Generate texts of varied length with chains of edited, truncated and extended copies around any threshold."""
    texts = [writer.text(writer.randrange(9), vocabulary=4) for _ in range(60)]
    for size in (*range(3, 40, 3), 60, 90, 140, 300):
        cluster = [writer.text(size)]
        for _ in range(14):
            parent = writer.choice(cluster)
            words = parent.split()
            edit_size = writer.randrange(1, size // 7 + 2)
            edited = writer.edited(parent, min(len(words), edit_size // 4 + 1))
            cluster.append(
                writer.choice(
                    [
                        edited,
                        " ".join(words[edit_size:]),
                        f"{parent} {writer.text(edit_size)}",
                    ]
                )
            )
        texts += cluster
    return writer.sample(texts, len(texts))


@pytest.mark.parametrize(
    "similarity", [Similarity(3, 90), Similarity(5, 80), Similarity(1, 55)]
)
def test_connected_components_match_brute_force(spark, writer, similarity):
    texts = variants(writer)
    actual = near_duplicate_groups(documents(spark, texts), similarity).collect()
    assert sorted(actual) == reference_groups(texts, similarity)


def test_similar_pairs_match_brute_force(spark, writer):
    texts = variants(writer)
    sets = [get_shingles(text, 2) for text in texts]
    deduped = [
        shingles if sets.index(shingles) == i else set()
        for i, shingles in enumerate(sets)
    ]
    actual = similar_pairs(documents(spark, texts), Similarity(2, 80)).collect()
    assert sorted(actual) == sorted(
        (*pair, jaccard)
        for pair, jaccard in reference_similar_pairs(deduped, 80).items()
    )


def test_large_cluster_near_threshold_is_verified_in_slices(spark, writer, monkeypatch):
    monkeypatch.setattr(set_tiles, "SETS_PER_SLICE", 40)
    texts = [writer.text(120)]
    for _ in range(400):
        texts.append(writer.edited(writer.choice(texts[:30]), writer.randrange(5)))
    similarity = Similarity(3, 90)
    actual = near_duplicate_groups(documents(spark, texts), similarity).collect()
    assert sorted(actual) == reference_groups(texts, similarity)


def test_sample_groups_match_duckdb_reference(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(
            crosscheck.build_statement("close_copy_groups")
        ).to_arrow_table()
    assert_same_rows(close_copy_groups(spark, sample_dir).toArrow(), expected)


def test_edge_case_rows(awkward):
    rows = make_edge_case_rows()
    dup_text = rows[4][1]
    expected = [
        (doc_id, len(get_shingles(text, 5)), *[5 if text == dup_text else doc_id] * 2)
        for doc_id, text, *_ in rows
    ]
    assert sort_rows(near_duplicate_groups(awkward).collect()) == sort_rows(expected)
    deduped = drop_near_duplicates(awkward)
    assert deduped.columns == awkward.columns
    assert sort_rows(r[:4] for r in deduped.collect()) == sort_rows(
        [rows[4], *(r for r in rows if r[1] != dup_text)]
    )


def test_empty_input(nothing):
    assert drop_near_duplicates(nothing).collect() == []
