import re

import numpy as np

from hazeline.llm.corpus import read_documents
from hazeline.llm.passages import (
    PassageRule,
    _verify_candidates,
    compact_windows,
    find_duplicate_passages,
    remove_duplicate_passages,
)
from hazeline.runtime import materialize
from tests.llm.texts import (
    make_edge_case_rows,
    documents,
    sort_rows,
    get_shingles,
    words_of,
)


def test_compact_windows_match_reference_cartesian_tree():
    values = np.random.default_rng(0).integers(1 << 63, size=900, dtype=np.uint64)
    bounds = [0, 400, 400, 405, 900]

    def build_nodes(start, end):
        if end - start < 10:
            return []
        root = start + int(values[start:end].argmin())
        return [
            *build_nodes(start, root),
            [start, root, end],
            *build_nodes(root + 1, end),
        ]

    assert compact_windows(values, np.array(bounds), 10).T.tolist() == build_nodes(
        0, 400
    ) + build_nodes(405, 900)


def test_keeps_passage_only_in_first_document(spark, writer):
    passage, too_short, (before, after) = (
        writer.text(50),
        writer.text(40),
        (writer.text(30) for _ in range(2)),
    )
    texts = [
        f"{writer.text(70)} {passage} {writer.text(9)} {too_short}",
        f"{before}\n{passage.upper()}  {after}",
        passage,
        f"{writer.text(30)} {too_short} {writer.text(30)}",
    ]
    assert [
        tuple(row)
        for row in remove_duplicate_passages(documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    ] == [
        (0, 50, 0, [], texts[0]),
        (1, 50, 50, [(30, 80)], f"{before}\n{after}"),
        (2, 50, 50, [(0, 50)], ""),
        (3, 0, 0, [], texts[3]),
    ]


def test_detects_near_duplicates_without_exact_fifty_word_match(spark, writer):
    words = writer.words(160)

    def make_variant(n):
        """Apply a substitution, deletion or insertion at every fortieth word."""
        template = [f"x{n}", "", f"x{n} {{}}"][n % 3]
        return " ".join(
            template.format(word) if i % 40 == n % 40 else word
            for i, word in enumerate(words)
        )

    texts = [
        " ".join(words),
        *(f"{writer.text(20)} {make_variant(n)} {writer.text(20)}" for n in range(120)),
    ]
    removed = [
        row.removed_words
        for row in remove_duplicate_passages(documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]
    assert removed[0] == 0 and min(removed[1:]) >= 100 and np.mean(removed[1:]) >= 150


def test_detects_duplicates_when_min_hashes_fall_in_short_boilerplate(spark, writer):
    boilerplate = writer.text(44)
    passages = [f"{boilerplate} {writer.text(6, 10**12)}" for _ in range(100)]
    texts = [
        f"{writer.text(9, 10**12)} {middle} {writer.text(9, 10**12)}"
        for middle in (boilerplate, *passages * 2)
    ]
    rows = (
        remove_duplicate_passages(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.removed for row in rows] == [[]] * 101 + [[(9, 59)]] * 100


def test_frequent_short_boilerplate_does_not_reduce_near_duplicate_recall(
    spark, writer
):
    boilerplates = [writer.words(40) for _ in range(100)]
    originals = [boilerplate + writer.words(20, 10**12) for boilerplate in boilerplates]
    edited = [[*words[:43], "changed", *words[44:]] for words in originals]
    texts = [" ".join(words + writer.words(30, 10**12)) for words in boilerplates * 20]
    texts += [" ".join(words) for words in originals + edited]
    baseline = (
        remove_duplicate_passages(documents(spark, texts[2_000:]))
        .orderBy("doc_id")
        .collect()
    )
    actual = (
        remove_duplicate_passages(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert (
        not any(row.removed for row in actual[:2_100])
        and sum(bool(row.removed) for row in baseline) >= 90
    )
    assert [
        base.doc_id
        for base, row in zip(baseline, actual[2_000:])
        if row.removed_words < base.removed_words
    ] == []


def test_detects_large_cluster_when_shingles_first_occur_in_partial_matches(
    spark, writer
):
    words = writer.words(50)
    parts = [words[:40], words[10:]] * 100
    texts = [
        f"{writer.text(30, 10**12)} {' '.join(part)} {writer.text(30, 10**12)}"
        for part in parts
    ]
    texts += [" ".join([*words[:49], f"x{i}"]) for i in range(400)]
    matches = (
        find_duplicate_passages(documents(spark, texts))
        .select("doc_id", "start", "end")
        .collect()
    )
    assert (
        set(matches) == {(doc_id, 0, 49) for doc_id in range(201, 600)}
        and len(matches) < 400 * 20
    )


def test_frequent_passage_yields_about_one_match_per_document(spark, writer):
    passage = writer.text(60)
    docs = documents(
        spark,
        [
            f"{writer.text(15, 10**12)} {passage} {writer.text(15, 10**12)}"
            for _ in range(1_500)
        ],
    )
    matches = (
        find_duplicate_passages(docs)
        .select("doc_id", "start", "end", "source_start", "source_end")
        .collect()
    )
    assert (
        set(matches) == {(doc_id, 15, 75, 15, 75) for doc_id in range(1, 1_500)}
        and len(matches) < 2_000
    )


def test_removes_all_duplicate_spans_from_sample_and_keeps_unique_text(
    spark, sample_dir, without_broadcasts
):
    docs = read_documents(spark, sample_dir)
    actual = {row.doc_id: row for row in remove_duplicate_passages(docs).collect()}
    seen_hashes = set()
    seen_shingles = set()
    duplicate_count = 0
    missed_count = 0
    for doc_id, text in sorted(docs.select("doc_id", "text").collect()):
        words, removed = words_of(text), {
            i for start, end in actual[doc_id].removed for i in range(start, end)
        }
        window_hashes = [hash(tuple(words[i : i + 50])) for i in range(len(words) - 49)]
        duplicated = {
            i
            for start, h in enumerate(window_hashes)
            if h in seen_hashes
            for i in range(start, start + 50)
        }
        duplicate_count = duplicate_count + len(duplicated)
        missed_count = missed_count + len(duplicated - removed)
        assert words_of(actual[doc_id].text) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        for start, end in actual[doc_id].removed:
            assert (
                np.mean(
                    [
                        tuple(words[i : i + 5]) in seen_shingles
                        for i in range(start, end - 4)
                    ]
                )
                >= 0.8
            )
        seen_hashes.update(window_hashes)
        seen_shingles.update(get_shingles(text, 5))
    assert duplicate_count > 10_000 and missed_count == 0


def test_verification_shuffles_only_candidate_documents(
    spark, capsys, without_broadcasts
):
    hashed = spark.range(5_000).selectExpr(
        "id AS doc_id", "0L AS version", "unhex(repeat(md5('a'), 15)) AS hashes"
    )
    keys = (
        "id + 10 AS doc_id",
        "0L AS version",
        "id AS source_id",
        "0L AS source_version",
    )
    candidates = spark.range(10).selectExpr(
        *keys, "0 AS start", "60 AS end", "0 AS source_start", "60 AS source_end"
    )
    verified = _verify_candidates(
        PassageRule(), materialize(candidates), materialize(hashed)
    )
    assert sorted((row.doc_id, row.end, row.failed) for row in verified.collect()) == [
        (doc_id, 60, None) for doc_id in range(10, 20)
    ]
    verified.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_row_counts)) == 10


def test_edge_case_rows(awkward):
    actual = remove_duplicate_passages(awkward).select("doc_id", "text").collect()
    expected = [
        (doc_id, "" if doc_id == 2**62 else text or "")
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_empty_input(nothing):
    assert remove_duplicate_passages(nothing).collect() == []
