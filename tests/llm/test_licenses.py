"""License detection tests. The notices are synthetic and worded differently from the training examples."""

import textwrap

import pytest
from pyspark.sql import functions as F

from refrain.llm import licenses
from refrain.llm.queries import read
from tests.llm.corpora import (
    assert_no_python_or_cartesian_nodes,
    make_documents,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows, read_stored_rows

LICENSE_NOTICES = {
    "The Quill toolkit is offered to everybody under an MIT licence.": "MIT",
    "# Permission is hereby granted, free of charge, to any person obtaining a copy": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except': "Apache",
    "Our code carries the BSD 3-Clause License.": "BSD",
    "THIS SOURCE CODE FORM IS SUBJECT TO THE MOZILLA PUBLIC LICENSE": "MPL",
    "You may share it according to the GNU General Public License as published by the foundation.": "GPL",
    "This library falls under the GNU Lesser General Public License, or any later version.": "LGPL",
    "Servers must follow the GNU Affero General Public License.": "AGPL",
    "Photo by Quill, CC BY 4.0": "CC-BY",
    "Map data (CC-BY-SA 2.0)": "CC-BY-SA",
    "Shared as Creative Commons Attribution-NonCommercial 2.5": "CC-BY-NC",
    "I hereby declare these notes dedicated to the public domain.": "public-domain",
    "© 2031 Quill Ltd. ALL RIGHTS RESERVED.": "proprietary",
}

NON_LICENSE_TEXTS = [
    "She studied physics at MIT.",
    "The Apache people live in the Southwest.",
    "His fishing license ran out in May.",
    "The general public was invited, and all tables were reserved.",
    "Licensed under the Quill Community License.",
    "Write to me and cc my colleague by Friday.",
]

# The standard opening lines of two licenses, with a fictional copyright holder.
WRAPPED_NOTICES = {
    "BSD": """Copyright (c) 2031 Quill Ltd.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:""",
    "ISC": """Copyright (c) 2031 Quill Ltd.

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
}


@pytest.fixture(scope="module")
def model(spark):
    return licenses.train(licenses.build_default_examples(spark))


def test_classifies_unseen_notices_without_false_positives(spark, model):
    expected = LICENSE_NOTICES | dict.fromkeys(NON_LICENSE_TEXTS, "unknown")
    rows = [
        (doc_id, f"{prose(doc_id)}\n{line}\n{prose(-doc_id)}")
        for doc_id, line in enumerate(expected)
    ]
    result_df = licenses.detect_licenses(make_documents(spark, rows), model)
    assert (
        dict(
            zip(
                expected, [row.license for row in result_df.orderBy("doc_id").collect()]
            )
        )
        == expected
    )
    assert_no_python_or_cartesian_nodes(result_df)


def test_prediction_is_confirmed_only_by_matching_template(spark, model):
    docs_df = make_documents(
        spark,
        [
            (
                1,
                f"first\n{prose(1, 300)} Released under the MIT License. {prose(2, 300)}",
            )
        ],
    )
    for templates, confirmed in [
        (licenses.TEMPLATES, True),
        ({"MIT": ["quite other words"]}, False),
        ({}, False),
    ]:
        notices_df = licenses.find_notices(docs_df, model, templates).select(
            "paragraph", "family", "confirmed"
        )
        assert collect_rows(notices_df) == [(1, "MIT", confirmed)]


def test_line_wrapping_does_not_change_license_family(spark, model):
    cases = [(text, family) for family, text in WRAPPED_NOTICES.items()]
    cases += [
        (line_break.join(textwrap.wrap(text, width, break_long_words=False)), family)
        for text, family in (
            dict(cases) | LICENSE_NOTICES | dict.fromkeys(NON_LICENSE_TEXTS, "unknown")
        ).items()
        for width in (1, 20, 40, 72)
        for line_break in ("\n", "\r\n *\r\n * ")
    ]
    result_df = licenses.detect_licenses(
        make_documents(
            spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
        ),
        model,
    )
    assert [
        (cases[row.doc_id][0], row.license)
        for row in result_df.orderBy("doc_id").collect()
    ] == cases


def test_license_grant_overrides_all_rights_reserved_but_not_other_proprietary_notices(
    spark,
):
    weights = {"mit": [0.0, 2.0, 0.0], "reserved": [0.0, 0.0, 9.0]}
    custom_model = licenses.LicenseModel(
        ["unknown", "MIT", "proprietary"], [0.0] * 3, weights
    )
    headers = [
        "",
        "All rights reserved.",
        "All rights reserved. Proprietary and confidential.",
    ]
    docs_df = make_documents(
        spark,
        [(doc_id, f"{header}\nMIT License") for doc_id, header in enumerate(headers)],
    )
    mit_only, reserved, proprietary = (
        licenses.detect_licenses(docs_df, custom_model).orderBy("doc_id").collect()
    )
    assert (reserved.license, reserved.probability) == ("MIT", mit_only.probability)
    assert (
        proprietary.license == "proprietary"
        and reserved.families == proprietary.families == ["MIT", "proprietary"]
    )


def test_notice_does_not_confirm_unrelated_adjacent_line(spark):
    custom_model = licenses.LicenseModel(
        ["unknown", "MIT"], [0.0] * 2, {"mit": [0.0, 5.0]}
    )
    notices_df = licenses.find_notices(
        make_documents(spark, [(1, "She left MIT early.\nMIT License")]), custom_model
    )
    assert sorted(collect_rows(notices_df.select("paragraph", "confirmed"))) == [
        (0, False),
        (1, True),
    ]


def test_probabilities_are_calibrated_against_unknown_class(spark):
    examples = [
        ("Quill" if i % 10 < 7 else "unknown", f"quill terms n{i}") for i in range(1000)
    ]
    examples += [("unknown", f"plain words n{i}") for i in range(200)] + [
        (None, "unlabelled"),
        ("unknown", None),
    ]
    custom_model = licenses.train(
        make_df(spark, examples, "family string, text string")
    )
    (notice,) = licenses.find_notices(
        make_documents(spark, [(1, "Quill terms\nplain words")]), custom_model
    ).collect()
    assert notice.probability == pytest.approx(0.7, abs=0.1)


def test_handles_edge_case_rows(spark, model):
    mit = "Released under the MIT License."
    gpl = "Licensed under the GNU GPL."
    rows = [
        *edge_case_rows(),
        (None, mit),
        (10, gpl),
        (10, gpl),
        (10, mit),
        (11, f"{prose(0, 60_000)}\n{mit}"),
    ]
    result_df = licenses.detect_licenses(
        with_conflicting_columns(make_documents(spark, rows)), model
    )
    results_by_id = {row.doc_id: row for row in result_df.collect()}
    assert results_by_id.keys() == {doc_id for doc_id, _ in rows}
    assert (results_by_id[10].families, results_by_id[10].n_confirmed) == (
        ["GPL", "MIT"],
        3,
    )
    assert results_by_id[None].license == results_by_id[11].license == "MIT"
    assert all(
        tuple(results_by_id[doc_id])[1:] == ("unknown", None, [], 0, 0)
        for doc_id in range(1, 8)
    )


def test_breaks_probability_ties_by_family_name(spark):
    tied_model = licenses.LicenseModel(
        ["unknown", "B", "A"],
        [0.0] * 3,
        {"bee": [0.0, 5.0, 0.0], "ant": [0.0, 0.0, 5.0]},
    )
    docs_df = make_documents(spark, [(1, "bee terms\nant terms")])
    assert (
        licenses.detect_licenses(
            docs_df, tied_model, {"A": ["ant terms"], "B": ["bee terms"]}
        )
        .first()
        .license
        == "A"
    )


def test_empty_input_returns_no_rows(spark, model):
    assert (
        collect_rows(licenses.detect_licenses(make_documents(spark, []), model)) == []
    )


def test_detects_exactly_the_licenses_in_sample_documents(spark, larger_dir, model):
    markers = {
        "MIT": "MIT",
        "Apache": "Apache",
        "GPL": "GNU",
        "CC-BY-NC": "CC BY-NC",
        "proprietary": "All rights",
    }
    detected_df = licenses.detect_licenses(read(spark, larger_dir), model).select(
        "doc_id", F.explode("families")
    )
    stored_rows = read_stored_rows(larger_dir, "documents")
    expected = {
        (doc_id, family)
        for doc_id, text, *_ in stored_rows
        for family in markers
        if f"{markers[family]} " in text
    }
    assert set(collect_rows(detected_df)) == expected
