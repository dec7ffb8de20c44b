import pytest
from pyspark.sql import functions as F

from hazeline.llm.corpus import read_documents, read_table
from hazeline.llm.quality import (
    drop_low_quality,
    score_quality,
    train_classifier,
    url_levels,
    with_site_priors,
)
from hazeline.llm.queries import SITE_LEVELS
from tests.llm.texts import make_edge_case_rows, documents, sort_rows

LABEL_CONDITIONS = {"junk": "quality = 0", "toxic": "toxic = 1"}


def train_quality_classifier(docs, labels):
    return train_classifier(
        docs,
        labels,
        {name: F.expr(condition) for name, condition in LABEL_CONDITIONS.items()},
    )


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return read_documents(spark, str(data_root / "sf0.1")), read_table(
        spark, str(data_root / "sf0.1"), "labels"
    )


@pytest.fixture(scope="module")
def model(tables):
    docs, labels = tables
    return train_quality_classifier(docs, labels.filter("doc_id % 3 != 0"))


def test_held_out_accuracy(tables, model):
    docs, labels = tables
    df = score_quality(docs, model, SITE_LEVELS).join(
        labels.filter("doc_id % 3 = 0"), "doc_id"
    )
    keep_rates = {
        r[:2]: r[2]
        for r in df.groupBy("quality", "toxic")
        .agg(F.avg(F.col("keep").cast("int")))
        .collect()
    }
    assert (
        keep_rates[1, 0] >= 0.99
        and keep_rates[0, 0] <= 0.02
        and keep_rates[1, 1] <= 0.1
    )


def test_site_prior_shrinkage_decreases_with_page_count(spark):
    def make_site(host, path, num_pages, num_flagged):
        return [(host, path, float(i < num_flagged)) for i in range(num_pages)]

    rows = [row for i in range(30) for row in make_site(f"usual{i}", "", 100, 5 + i)]
    rows += (
        make_site("spam", "a", 400, 360)
        + make_site("spam", "new", 1, 0)
        + make_site("small", "", 3, 3)
        + make_site(None, None, 1, 1)
    )
    rows += make_site("mixed", "forum", 200, 100) + make_site(
        "mixed", "articles", 200, 2
    )
    df = spark.createDataFrame(rows, "host string, path string, belief double")
    priors_df = with_site_priors(df, ["host", "path"], {"prior": F.col("belief")})
    priors = {
        row[:2]: row[2]
        for row in priors_df.groupBy("host", "path").avg("prior").collect()
    }
    global_mean = sum(row[2] for row in rows) / len(rows)
    assert priors[None, None] == pytest.approx(global_mean, abs=0.001)
    assert (
        priors["spam", "a"] == pytest.approx(0.9, abs=0.02)
        and priors["spam", "new"] > 0.85
    )
    assert global_mean < priors["small", ""] < 0.55
    assert priors["mixed", "articles"] < 0.1 and priors["mixed", "forum"] > 0.4


def test_site_prior_distinguishes_identical_texts(spark, tables, model):
    docs, labels = tables
    texts = (
        docs.join(labels.filter("toxic = 0"), "doc_id")
        .select("text", "quality")
        .limit(600)
        .collect()
    )
    sites = "https://bad.example/p", "https://good.example/p"
    rows = [
        (doc_id, text, "en", sites[quality])
        for doc_id, (text, quality) in enumerate(texts)
    ]
    rows += [
        (-1, "plain", "en", "https://www.good.example/p/1"),
        (-2, "plain", "en", "http://BAD.example/p/2?q"),
    ]
    scored = score_quality(documents(spark, rows), model, url_levels("source")).filter(
        "doc_id < 0"
    )
    bad_site_row, good_site_row = scored.orderBy("doc_id").collect()
    assert bad_site_row.junk_evidence == pytest.approx(good_site_row.junk_evidence)
    assert bad_site_row.junk_probability > 100 * good_site_row.junk_probability


def test_edge_case_rows(awkward, model):
    scored = score_quality(awkward, model, SITE_LEVELS).collect()
    assert sort_rows((row.doc_id,) for row in scored) == sort_rows(
        row[:1] for row in make_edge_case_rows()
    )
    assert all(0 <= row.junk_probability <= 1 for row in scored) and not any(
        r.keep for r in scored if r.doc_id == 10
    )
    filtered_df = drop_low_quality(awkward, model, SITE_LEVELS)
    assert filtered_df.columns == awkward.columns
    assert sort_rows(filtered_df.select("doc_id").collect()) == sort_rows(
        (row.doc_id,) for row in scored if row.keep
    )


def test_handles_null_and_conflicting_labels_and_class_without_positives(
    spark, awkward
):
    rows = [
        (10, 0, None),
        (10, 1, 0),
        (5, 1, 0),
        (8, 1, 0),
        (None, 0, 1),
        (1, None, None),
        (77, 0, 1),
    ]
    model = train_quality_classifier(
        awkward, spark.createDataFrame(rows, "doc_id bigint, quality int, toxic int")
    )
    scored = score_quality(awkward, model, SITE_LEVELS).filter("doc_id IN (5, 8, 10)")
    actual = set(scored.select("doc_id", "keep", "toxic_probability").collect())
    assert actual == {(5, True, 0), (8, True, 0), (10, False, 0)}


def test_empty_input(nothing, tables):
    assert (
        drop_low_quality(
            nothing, train_quality_classifier(nothing, tables[1]), SITE_LEVELS
        ).collect()
        == []
    )
