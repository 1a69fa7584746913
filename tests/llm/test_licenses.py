"""Tests for license scanning, using real notices embedded in synthetic documents."""

import pytest

from riskdesk.llm.license_templates import TEMPLATES, LicenseTemplate
from riskdesk.llm.licenses import LICENSE_KEYWORD_PATTERN, LicenseScanner, scan_licenses
from riskdesk.workspace import create_small_dataframe
from tests.comparison import get_query_plan, collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    TextGenerator,
    assert_columns_unchanged,
    create_documents_df,
    add_conflicting_columns,
)

SCANNER = LicenseScanner(
    TEMPLATES, LICENSE_KEYWORD_PATTERN, winners=12, min_similarity=0.9
)
MIT_GRANT = next(
    template.text
    for template in TEMPLATES
    if template.text.startswith("Permission is hereby")
)


def get_confirmed_licenses(text):
    return [
        finding["license"] for finding in SCANNER.scan(text) if finding["confirmed"]
    ]


@pytest.mark.parametrize("words_around", [0, 5, 300])
def test_distinguishes_each_template_from_similar_licenses(words_around):
    generator = TextGenerator()
    for template in TEMPLATES:
        text = f"{generator.text(words_around)}\n{template.text}\n{generator.text(words_around)}"
        assert get_confirmed_licenses(text) == [template.license], template.text


def test_ignores_case_line_breaks_and_comment_markers():
    commented = "intro\n * " + MIT_GRANT.upper().replace(", ", ",\n * ") + "\n */ code"
    (finding,) = SCANNER.scan(commented)
    assert (
        finding["confirmed"]
        and finding["similarity"] == 1
        and finding["reduction"] > 0.9
    )
    assert commented[finding["start"] : finding["end"]].split()[::-1][0] == "SOFTWARE"
    assert commented[finding["start"] :].startswith("PERMISSION")


def test_reports_word_diffs_and_confirms_rewording_but_not_negation():
    (reworded,) = SCANNER.scan(MIT_GRANT.replace("furnished", "supplied"))
    assert (reworded["confirmed"], reworded["missing"]) == (True, ["furnished"])
    (negated,) = SCANNER.scan(MIT_GRANT.replace("is hereby", "is not hereby"))
    assert (negated["confirmed"], negated["added"]) == (False, ["not"])


@pytest.mark.parametrize(
    "text",
    [
        "Licensed under the Apache License, Version 1.1.",
        "Licensed under the GNU General Public License, version 4.",
        "This work is not licensed under the MIT License.",
        "You need a driving license, and all seats are reserved.",
    ],
)
def test_unknown_versions_negations_and_unrelated_text_are_not_confirmed(text):
    assert get_confirmed_licenses(text) == []


def test_accepts_v_prefixed_versions():
    assert get_confirmed_licenses(
        "licensed under the GNU General Public License v3.0"
    ) == ["GPL-3.0"]
    assert get_confirmed_licenses(
        "under the GNU Lesser General Public License V2.1"
    ) == ["LGPL-2.1"]
    assert get_confirmed_licenses("under the Apache License v2.0") == ["Apache-2.0"]


@pytest.mark.parametrize("words_around", [0, 300])
@pytest.mark.parametrize(
    ("notice", "name", "missing", "added"),
    [
        ("MIT License", "MIT", ["under"], []),
        ("under the Apache License, Version 1.1", "Apache-2.0", ["2"], []),
        ("under the Apache Software License 2.0", "Apache-2.0", [], ["software"]),
        ("under the Mozilla Open License 2.0", "MPL-2.0", ["public"], ["open"]),
    ],
)
def test_short_notice_differing_by_one_word_is_unconfirmed(
    notice, name, missing, added, words_around
):
    # The altered notices are synthetic test data.
    generator = TextGenerator()
    (finding,) = SCANNER.scan(
        f"{generator.text(words_around)}\n{notice}\n{generator.text(words_around)}"
    )
    assert (finding["license"], finding["confirmed"]) == (name, False)
    assert (finding["missing"], finding["added"]) == (missing, added)


def test_partial_match_requires_license_name_and_does_not_mask_restrictions():
    assert SCANNER.scan("The trade mark is used under license.") == []
    assert (
        get_confirmed_licenses(
            "Under the MIT License (see MIT License) for research use only"
        )
        == []
    )
    assert get_confirmed_licenses(f"MIT License\n{MIT_GRANT}") == ["MIT"]


def test_open_license_with_restriction_in_same_sentence_is_unconfirmed():
    (restricted,) = SCANNER.scan(
        "Released under the MIT License, for research use only."
    )
    assert (restricted["confirmed"], restricted["added"]) == (
        False,
        ["research", "use", "only"],
    )
    assert (
        get_confirmed_licenses(
            "Licensed under the Apache License, Version 2.0 with Commons Clause"
        )
        == []
    )
    assert get_confirmed_licenses(
        "Released under the MIT License. We are a non-commercial club."
    ) == ["MIT"]
    multi_license_text = "Code under the MIT License, text under Creative Commons Attribution-NonCommercial 4.0"
    assert get_confirmed_licenses(f"{multi_license_text} for non-commercial use") == [
        "MIT",
        "CC-BY-NC-4.0",
    ]


def test_detects_notice_in_long_legal_text_once():
    legal_text = "the license gives permission to whoever holds copyright " * 400
    assert get_confirmed_licenses(
        f"{legal_text} Released under the MIT License. {legal_text}"
    ) == ["MIT"]


def test_handles_edge_case_rows_and_multiple_licenses(spark):
    multi_license_text = (
        "Licensed under CC BY-NC 4.0.\nThe code is released under the MIT License."
    )
    long_text = f"{TextGenerator().text(300_000)} All rights reserved."
    rows = [
        (1, None),
        (2, ""),
        (3, multi_license_text),
        (3, multi_license_text),
        (None, long_text),
    ]
    docs = add_conflicting_columns(create_small_dataframe(spark, rows, DOCUMENT_SCHEMA))
    scanned_df = scan_licenses(docs.selectExpr("*", "1 AS findings", "2 AS category"))
    assert collect_sorted_rows(scanned_df, "doc_id", "licenses", "category") == [
        (None, ["LicenseRef-All-Rights-Reserved"], "reserved"),
        (1, [], None),
        (2, [], None),
        *[(3, ["CC-BY-NC-4.0", "MIT"], "restricted")] * 2,
    ]
    assert_columns_unchanged(scanned_df, docs)
    assert "Exchange" not in get_query_plan(scanned_df)
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()


def test_rejects_template_without_license_keyword(spark):
    with pytest.raises(ValueError, match="no cue"):
        scan_licenses(
            create_documents_df(spark, []),
            templates=[LicenseTemplate("Own", "permissive", "Use it")],
        )
