from itertools import combinations

import pytest

from hazeline.llm.decontamination import (
    SpacedSeeds,
    benchmark_blocks,
    contamination_report,
    decontaminate,
    find_overlaps,
)
from tests.llm.texts import make_edge_case_rows, documents, sort_rows


def items(spark, *rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def reference_overlaps(text, item):
    """Find overlaps by brute force over all alignments and windows."""
    doc_words, item_words = text.split(), item.split()
    for shift in range(-len(item_words), len(doc_words)):
        matches = [
            i
            for i, w in enumerate(doc_words)
            if 0 <= i - shift < len(item_words) and w == item_words[i - shift]
        ]
        windows = [[i for i in matches if start <= i < start + 13] for start in matches]
        if covered := [i for window in windows if len(window) >= 11 for i in window]:
            yield min(covered), max(covered), min(covered) - shift


def test_matching_tolerates_any_two_substitutions_but_not_three(spark, writer):
    words = writer.words(13)
    changes = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("other" if i in positions else word for i, word in enumerate(words))
        for positions in changes
    ]
    report = contamination_report(
        documents(spark, texts), items(spark, " ".join(words))
    ).orderBy("doc_id")
    assert [row.contaminated for row in report.collect()] == [
        len(positions) == 2 for positions in changes
    ]


@pytest.mark.parametrize("words_per_pass", [10_000, 70])
def test_overlaps_match_brute_force(spark, writer, words_per_pass):
    benchmark = [writer.text(writer.randrange(13, 50), vocabulary=6) for _ in range(6)]
    leaks = [
        writer.edited(writer.choice(benchmark), writer.randrange(9)) for _ in range(40)
    ]
    texts = [
        f"{writer.text(writer.randrange(20), 6)} {leak} {writer.text(writer.randrange(20), 6)}"
        for leak in leaks
    ]
    actual = find_overlaps(
        documents(spark, texts), items(spark, *benchmark), words_per_pass=words_per_pass
    )
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(benchmark)
        for overlap in reference_overlaps(text, item)
    ]
    assert sort_rows(actual.drop("text_hash").collect()) == sort_rows(expected) != []


def test_long_item_is_split_without_losing_overlaps_at_block_boundaries(spark, writer):
    words = writer.words(300)
    benchmark = items(spark, " ".join(words))
    sizes = [
        block.groupBy().sum("places").first()[0]
        for block in benchmark_blocks(benchmark, SpacedSeeds(), 150)
    ]
    assert max(sizes) <= 150 and sum(sizes) == 300 - SpacedSeeds().shortest + 1
    texts = [" ".join(words[start : start + 11]) for start in range(290)] + [
        " ".join(words)
    ]
    actual = find_overlaps(documents(spark, texts), benchmark, words_per_pass=150).drop(
        "text_hash"
    )
    assert sorted(actual.collect()) == [
        *((start, 0, 0, 10, start) for start in range(290)),
        (290, 0, 0, 299, 0),
    ]


def test_ignores_case_and_punctuation_and_requires_full_match_for_short_items(spark):
    benchmark = items(
        spark, "Which river runs through the old town of Prague?", "the old town", None
    )
    texts = [
        "Q: WHICH river\nruns through the old-town of Prague",
        "which river runs through the new town of prague",
    ]
    assert [
        row.doc_id
        for row in decontaminate(documents(spark, texts), benchmark).collect()
    ] == [1]


@pytest.mark.parametrize("words_per_pass", [10_000, 10])
def test_items_shorter_than_masks_match_exactly_at_any_position(
    spark, writer, words_per_pass
):
    benchmark = [writer.text(length, 10**12) for length in range(1, 12)]
    cases = [
        (item, before, after)
        for item in range(11)
        for before in (0, 20)
        for after in (0, 20)
    ]
    texts = [
        f"{writer.text(before)} {benchmark[item]} {writer.text(after)}"
        for item, before, after in cases
    ]
    texts += [
        f"{writer.text(20)} {writer.edited(item, 1)} {writer.text(20)}"
        for item in benchmark
    ]
    actual = find_overlaps(
        documents(spark, texts),
        items(spark, *benchmark, "?!"),
        words_per_pass=words_per_pass,
    )
    expected = [
        (doc_id, item, before, before + item, 0)
        for doc_id, (item, before, _) in enumerate(cases)
    ]
    assert sorted(actual.drop("text_hash").collect()) == expected


def test_rejects_masks_that_allow_false_negatives():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("1111111",))


def test_edge_case_rows(spark, awkward):
    rows = make_edge_case_rows()
    leaked, suffix = rows[4][1], rows[12][1][-200:]
    benchmark = items(spark, (None, leaked), (None, leaked), (2, suffix), (3, ""))
    flags = [
        bool(text) and (text == leaked or text.endswith(suffix)) for _, text, *_ in rows
    ]
    report = (
        contamination_report(awkward, benchmark).select("doc_id", "items").collect()
    )
    assert sort_rows(report) == sort_rows(
        (row[0], int(flag)) for row, flag in zip(rows, flags)
    )
    clean_df = decontaminate(awkward, benchmark)
    assert clean_df.columns == awkward.columns
    assert sort_rows(r[:4] for r in clean_df.collect()) == sort_rows(
        r for r, flag in zip(rows, flags) if not flag
    )


def test_empty_corpus_or_benchmark(spark, nothing, writer):
    assert contamination_report(nothing, items(spark, writer.text(20))).collect() == []
    assert decontaminate(documents(spark, [writer.text(20)]), items(spark)).count() == 1
