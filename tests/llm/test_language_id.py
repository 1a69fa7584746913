"""Tests for language identification, using synthetic languages with different alphabets."""

from itertools import pairwise, product

import numpy as np
import pytest

from riskdesk.llm.language_id import decode_language_spans, fit_language_model
from riskdesk.llm.words import lengths_to_offsets
from riskdesk.workspace import create_small_dataframe
from tests.llm.corpora import (
    TextGenerator,
    create_documents_df,
    add_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"
TEXT_GENERATORS = {
    "aa": TextGenerator(1, "bdgklmnaaeio"),
    "bb": TextGenerator(2, "klmnprstioéuu"),
    "cy": TextGenerator(3, "бвгджзаеи"),
    "zh": TextGenerator(4, "日本語文字山川田"),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generator.text(80), lang)
        for lang, generator in TEXT_GENERATORS.items()
        for _ in range(40)
    ]
    rows += [
        (None, "no text"),
        ("123", "no letter"),
        ("unlabelled", None),
        ("unknown", "und"),
    ]
    return fit_language_model(
        add_conflicting_columns(
            create_small_dataframe(spark, rows, LABELLED_SCHEMA), "start"
        )
    )


def identify(spark, model, *texts):
    predictions_df = create_documents_df(spark, texts).select(
        "doc_id", model.identify("text")
    )
    return [result for _, result in sorted(predictions_df.collect())]


def test_viterbi_path_score_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets(rng.integers(0, 7, 60))
    scores = rng.integers(-6, 1, (offsets[-1], 3)).astype(np.float32)
    starts, languages = decode_language_spans(scores, offsets, penalty=2.0)
    labels = np.repeat(languages, np.diff([*starts, len(scores)]))

    def score_path(rows, path):
        return sum(row[lang] for row, lang in zip(rows, path)) - 2 * np.count_nonzero(
            np.diff(path)
        )

    for start, end in pairwise(offsets):
        best_score = max(
            score_path(scores[start:end], path)
            for path in product(range(3), repeat=end - start)
        )
        assert score_path(scores[start:end], labels[start:end]) == best_score


def test_identifies_language_of_held_out_texts(spark, model):
    assert model.languages == list(TEXT_GENERATORS)
    expected = list(TEXT_GENERATORS) * 50
    results = identify(
        spark, model, *(TEXT_GENERATORS[lang].text(6) for lang in expected)
    )
    assert [result.lang for result in results] == expected
    assert all(0.9 < result.score <= 1 for result in results)


def test_segments_mixed_language_text_into_spans(spark, model):
    segments = [
        (lang, TEXT_GENERATORS[lang].text(n))
        for lang, n in [("aa", 60), ("cy", 1), ("bb", 20)]
    ]
    text = " 😀 12 ".join(segment for _, segment in segments)
    loanword_text = " ".join(
        [
            TEXT_GENERATORS["aa"].text(20),
            TEXT_GENERATORS["bb"].text(1),
            TEXT_GENERATORS["aa"].text(20),
        ]
    )
    mixed_result, loanword_result = identify(spark, model, text, loanword_text)
    assert [
        (span.lang, text[span.start : span.end]) for span in mixed_result.spans
    ] == segments
    assert mixed_result.lang == "aa" and 0.6 < mixed_result.score < 0.85
    assert [span.lang for span in loanword_result.spans] == ["aa"]


def test_handles_edge_case_texts(spark, model):
    *no_letter_results, greek_result, long_result = identify(
        spark, model, None, "", "12 ½ ?! ́", "αβγ", TEXT_GENERATORS["bb"].text(100_000)
    )
    assert [tuple(result) for result in no_letter_results] == [("und", 0, [])] * 3
    assert greek_result.lang in TEXT_GENERATORS and 0 < greek_result.score < 0.9
    assert (long_result.lang, len(long_result.spans)) == ("bb", 1)
    assert identify(spark, model) == []


def test_handles_empty_training_set_and_rejects_oversized_model(spark):
    (result,) = identify(
        spark,
        fit_language_model(create_small_dataframe(spark, [], LABELLED_SCHEMA)),
        "word",
    )
    assert result.lang == "und"
    with pytest.raises(ValueError, match="model_bytes"):
        fit_language_model(
            create_small_dataframe(spark, [("a", "a"), ("b", "b")], LABELLED_SCHEMA),
            model_bytes=1 << 20,
        )
