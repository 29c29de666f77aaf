"""Tests for license detection. The notices are synthetic and use wordings not seen in training."""

import re

import pytest

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import collect_tuples
from turnmeter.llm import licenses, queries
from turnmeter.llm.tables import read_table

HELD_OUT = {
    "You may reuse this page under the MIT license.": "MIT",
    "# Licensed to you under the Apache\n# License, Version 2.0; see the NOTICE file": "Apache",
    "Our tool is covered by the GNU General Public License (v2 or later).": "GPL",
    "The bindings come under the GNU Lesser General Public License.": "LGPL",
    "Server code: GNU Affero General Public License v3": "AGPL",
    "Copyright 2031 Example Ltd. All rights reserved. Provided under a BSD license.": "BSD",
    "These files fall under the Mozilla Public License.": "MPL",
    "Photo by Ana, CC BY 2.0": "CC-BY",
    "Content is shared as CC BY-SA 3.0 unless noted.": "CC-BY-SA",
    "Made available with a Creative Commons Attribution-NonCommercial licence.": "CC-BY-NC",
    "© 2031 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    f"{generate_text(1, 200)} Released under the MIT License. {generate_text(2, 200)}": "MIT",
    "Released under the Example Community License.": "unknown",
    "He left MIT without a license to practise.": "unknown",
    "The Apache people live in the south-west.": "unknown",
    "All tables were reserved, so they knew their rights.": "unknown",
    "The general public is welcome.": "unknown",
}


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(
        create_documents_df(
            spark, make_edge_case_rows() + list(enumerate(HELD_OUT, 100))
        )
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = make_edge_case_rows() + [
        (doc_id, f"{generate_text(doc_id, 30)}\nAll rights reserved.")
        for doc_id in range(10, 200)
    ]
    return licenses.train_license_model(
        with_conflicting_columns(create_documents_df(spark, rows))
    )


def test_classifies_held_out_notices_and_labels_edge_case_rows_unknown(docs, model):
    licenses_df = licenses.document_licenses(docs, licenses.find_notices(docs, model))
    expected = [(doc_id, "unknown") for doc_id in (None, 1, 2, 3, 5, 6, 7, 8)] + list(
        enumerate(HELD_OUT.values(), 100)
    )
    assert collect_tuples(licenses_df, "doc_id", "license") == expected


def test_prediction_without_matching_template_is_unconfirmed(spark, model):
    docs = create_documents_df(
        spark, [(1, "Released under the MIT or some other License.")]
    )
    notices_df = licenses.find_notices(docs, model, max_unknown=1)
    assert collect_tuples(notices_df, "family", "confirmed") == [("MIT", False)]
    assert collect_tuples(
        licenses.document_licenses(docs, notices_df), "license", "unconfirmed"
    ) == [("unknown", 1)]


def test_scans_every_paragraph_of_long_text(spark, model):
    filler = "\n".join(generate_text(line_no, 20) for line_no in range(3_000))
    docs = create_documents_df(
        spark, [(1, f"License: CC0\n\n{filler}\r\nReleased under the MIT License.")]
    )
    notices_df = licenses.find_notices(docs, model)
    assert collect_tuples(notices_df, "paragraph_no", "family") == [
        (0, "public-domain"),
        (3_001, "MIT"),
    ]
    assert collect_tuples(licenses.document_licenses(docs, notices_df), "families") == [
        (["MIT", "public-domain"],)
    ]


def test_training_on_empty_corpus_returns_usable_model(spark):
    empty_df = create_documents_df(spark, [])
    model = licenses.train_license_model(empty_df)
    assert not licenses.document_licenses(
        empty_df, licenses.find_notices(empty_df, model)
    ).collect()
    docs = create_documents_df(
        spark, [(1, "License: BSD-3-Clause"), (2, generate_text(1, 9)), (3, "")]
    )
    assert collect_tuples(licenses.find_notices(docs, model), "doc_id", "family") == [
        (1, "BSD")
    ]


def test_detects_declared_licenses_without_python_udfs_or_joins(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    family_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache",
        "GNU General": "GPL",
        "CC BY-NC": "CC-BY-NC",
        "All rights reserved": "proprietary",
    }
    texts = collect_tuples(read_table(spark, data_dir, "documents"), "doc_id", "text")
    expected = [
        (
            doc_id,
            next(
                (
                    family
                    for phrase, family in family_by_phrase.items()
                    if phrase in text
                ),
                "unknown",
            ),
        )
        for doc_id, text in texts
    ]
    licenses_df = queries.declared_licenses(spark, data_dir)
    assert collect_tuples(licenses_df, "doc_id", "license") == expected
    assert not re.search(
        "Python|Arrow|Join", licenses_df._jdf.queryExecution().executedPlan().toString()
    )
