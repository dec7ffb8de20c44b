import textwrap

import numpy as np
import pytest

from hazeline.llm.corpus import read_documents
from hazeline.llm.licences import calibrate, classify_paragraphs, scan_licences
from hazeline.llm.logistic import softmax
from tests.llm.texts import make_edge_case_rows, documents, sort_rows

# None of these synthetic paragraphs appears in the classifier's training notices or negative examples.
HELD_OUT_EXAMPLES = {
    "This project is released under the MIT licence; see the file COPYING.": "mit",
    "// permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files, to deal in the software without restriction, including the rights to use and copy": "mit",
    "Copyright 2031 Example Ltd. LICENSED UNDER THE APACHE LICENSE, VERSION 2.0": "apache",
    "Our tool is distributed under the terms of the GNU General Public License, version 2 or later.": "gpl",
    "The codec is available under the GNU Lesser General Public License, version 2.1.": "lgpl",
    "The server is licensed under the GNU Affero General Public License v3.": "agpl",
    "Photos licensed under CC BY 4.0 unless noted.": "cc-by",
    "Text is available under CC BY-SA 3.0; additional terms may apply.": "cc-by-sa",
    "Licensed under CC BY-NC 2.0.": "cc-by-nc",
    "Slides licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc",
    "(c) 2031 Example Press. All Rights Reserved": "proprietary",
    "Fishing is licensed under local rules.": "unknown",
    "He left MIT in the spring and released an album.": "unknown",
    "The general public has rights that are reserved in the constitution.": "unknown",
    "Licensed under the Example Corp Evaluation License.": "unknown",
}

# The opening paragraphs of two public licences, with placeholder copyright lines.
MIT = (
    "Copyright (c) 2031 Example Ltd.",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    "the Software.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO '
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
)
BSD_PARAGRAPHS = (
    "Copyright (c) 2031 Example Ltd.",
    "All rights reserved.",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer.",
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.",
)


def wrap_paragraphs(paragraphs, width, sep="\n\n", prefix=""):
    return textwrap.indent(
        sep.join(textwrap.fill(paragraph, width) for paragraph in paragraphs), prefix
    )


def test_detects_wrapped_licences_at_any_width(spark):
    layouts = [
        (width, sep, prefix)
        for width in (16, 40, 72, 80)
        for sep in ("\n\n", "\r\n")
        for prefix in ("", " * ")
    ]
    texts = [
        wrap_paragraphs(licence, *layout)
        for layout in layouts
        for licence in (MIT, BSD_PARAGRAPHS)
    ]
    rows = (
        scan_licences(documents(spark, texts))
        .orderBy("doc_id")
        .select("licence", "families")
        .collect()
    )
    assert rows == [("mit", ["mit"]), ("bsd", ["bsd", "proprietary"])] * len(layouts)


def test_wrapped_notice_is_reported_once_at_its_first_line(spark):
    texts = [
        wrap_paragraphs(BSD_PARAGRAPHS, 80),
        "Photos\nlicensed under CC BY\n4.0\nCode released under the\nMIT License",
    ]
    df = (
        classify_paragraphs(documents(spark, texts))
        .filter("confirmed")
        .select("doc_id", "paragraph", "family")
    )
    assert sort_rows(df.collect()) == [
        (0, 2, "proprietary"),
        (0, 4, "bsd"),
        (1, 1, "cc-by"),
        (1, 3, "mit"),
    ]


def test_classifies_held_out_paragraphs_embedded_in_text(spark, writer):
    texts = [
        f"{writer.text(30)}\n{paragraph} {writer.text(200)}\n{writer.text(9)}"
        for paragraph in HELD_OUT_EXAMPLES
    ]
    rows = scan_licences(documents(spark, texts)).orderBy("doc_id").collect()
    assert (
        dict(zip(HELD_OUT_EXAMPLES, (row.licence for row in rows))) == HELD_OUT_EXAMPLES
    )
    assert all(
        row.paragraph == 1 and row.probability > 0.5
        for row in rows
        if row.licence != "unknown"
    )


def test_confirms_custom_notices_but_not_mentions(spark):
    notices = {
        "house": ["Shared under the House Sharing Terms, edition two."],
        "guest": ["Guests may copy this."],
    }
    texts = [
        "shared under the house sharing terms edition two\nguests may copy this freely",
        "House Sharing edition",
    ]
    df = classify_paragraphs(documents(spark, texts), notices).filter("confirmed")
    assert sort_rows(df.select("doc_id", "paragraph", "family").collect()) == [
        (0, 0, "house"),
        (0, 1, "guest"),
    ]


def test_calibration_corrects_overconfidence_and_bias_against_unknown():
    rng = np.random.default_rng(0)
    true_logits = rng.normal(size=(3, 4_000)) * 2
    labels = (softmax(true_logits).cumsum(axis=0) < rng.random(4_000)).sum(axis=0)
    scale, offsets = calibrate(2 * (true_logits - [[1], [0], [0]]), labels)
    assert (scale, *offsets) == pytest.approx((0.5, 1, 0, 0), abs=0.1)


def test_precision_and_recall_on_sample(spark, sample_dir):
    docs = read_documents(spark, sample_dir)
    keywords = {
        "MIT License": "mit",
        "Apache": "apache",
        "GNU": "gpl",
        "BY-NC": "cc-by-nc",
        "rights": "proprietary",
    }
    expected = {
        row.doc_id: sorted(name for kw, name in keywords.items() if kw in row.text)
        for row in docs.collect()
    }
    actual = dict(scan_licences(docs).select("doc_id", "families").collect())
    assert all(
        set(actual[doc_id]) <= set(families) for doc_id, families in expected.items()
    )
    assert sum(map(len, actual.values())) >= 0.9 * sum(map(len, expected.values())) > 0


def test_edge_case_rows(spark, awkward):
    docs = awkward.unionByName(
        documents(
            spark, [(None, f"{make_edge_case_rows()[12][1]} All rights reserved.")] * 2
        ),
        allowMissingColumns=True,
    )
    expected = [(row[0], "unknown") for row in make_edge_case_rows()] + [
        (None, "proprietary")
    ] * 2
    assert sort_rows(
        scan_licences(docs).select("doc_id", "licence").collect()
    ) == sort_rows(expected)


def test_empty_input(nothing):
    assert scan_licences(nothing).collect() == []
