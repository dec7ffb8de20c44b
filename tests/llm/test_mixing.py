from collections import Counter, defaultdict

import pytest

from hazeline.llm.mixing import mix_sources, named_weights, plan_mix, cyclic_weights
from hazeline.llm.queries import source_mix
from tests.llm.texts import make_edge_case_rows, documents, sort_rows, words_of


def reference_targets(sizes, weights, budget=1.0):
    """Cap each target at three times its source size, redistributing the excess until no target exceeds its cap."""
    targets, remaining = {}, dict(weights)
    while remaining:
        scale = (budget * sum(sizes.values()) - sum(targets.values())) / sum(
            remaining.values()
        )
        if not (
            capped := [
                source
                for source in remaining
                if scale * remaining[source] > 3 * sizes[source]
            ]
        ):
            return targets | {
                source: scale * weight for source, weight in remaining.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del remaining[source]
    return targets


def assert_meets_targets(rows, weights, budget=1.0):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = reference_targets(sizes, weights, budget)
    for row in rows:
        assert (row.source_size, row.target) == pytest.approx(
            (sizes[row.source], targets.get(row.source, 0))
        )
        assert (
            abs(sampled_sizes[row.source] - row.target)
            <= max_doc_sizes[row.source] / 2 + 0.5
        )
        assert (
            row.copies <= 3
            and abs(row.copies - row.target / max(row.source_size, 1)) < 1
        )


def test_targets_are_capped_and_copies_are_monotonic_in_budget(spark, writer):
    sources = writer.choices(
        ["hot", "b", "c", "tiny", "unweighted"], [70, 15, 8, 1, 6], k=20_000
    )
    docs = documents(
        spark,
        [
            (n, writer.text(writer.randrange(8)), "en", source)
            for n, source in enumerate(sources)
        ],
    )
    weights = {"hot": 1, "b": 2, "c": 3, "tiny": 4}
    by_budget = defaultdict(list)
    for row in (
        plan_mix(docs, named_weights(weights), [0, 0.1, 0.5, 1, 9])
        .orderBy("budget", "doc_id")
        .collect()
    ):
        by_budget[row.budget].append(row)
    for budget, rows in by_budget.items():
        assert_meets_targets(rows, weights, budget)
    for rows in zip(*by_budget.values(), strict=True):
        assert [row.copies for row in rows] == sorted(row.copies for row in rows)


def test_sample_mix_uses_cyclic_weights(spark, sample_dir):
    rows = source_mix(spark, sample_dir).collect()
    assert_meets_targets(
        rows,
        {
            source: (5, 2, 1)[n % 3]
            for n, source in enumerate(sorted({r.source for r in rows}))
        },
    )
    assert all(row.taken == row.copies * row.size for row in rows)


def test_edge_case_mix_matches_plan_regardless_of_partitioning(awkward):
    weights = cyclic_weights(5, 2, 1)
    plan = plan_mix(awkward, weights).collect()
    sizes = [
        (doc_id, len(words_of(text))) for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert sort_rows((row.doc_id, row.size) for row in plan) == sort_rows(sizes)
    assert_meets_targets(plan, {"a": 5, "b": 2, "c": 1, "é": 5, None: 2})
    mixed = mix_sources(awkward.repartition(3), weights)
    assert mixed.columns == awkward.columns
    assert sort_rows(mixed.select("doc_id").collect()) == sort_rows(
        (r.doc_id,) for r in plan for _ in range(r.copies)
    )


def test_empty_input(nothing):
    weights = cyclic_weights(1)
    assert (
        plan_mix(nothing, weights).collect()
        == mix_sources(nothing, weights).collect()
        == []
    )
