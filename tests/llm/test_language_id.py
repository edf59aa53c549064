"""Test language identification on held-out data and edge-case rows."""

from hourvane.llm.language_id import fit_language_filters, identify_language
from tests.llm.corpora import (
    SYLLABLES,
    make_corpus,
    make_corpus_from_texts,
    make_edge_case_rows,
    generate_prose,
)
from tests.tables import row_multiset


def caesar_shift(text: str, shift: int) -> str:
    """Lowercase the text and rotate its ASCII letters to simulate another language."""
    return text.lower().translate({97 + n: 97 + (n + shift) % 26 for n in range(26)})


def test_classifies_held_out_texts_despite_shared_boilerplate(spark):
    footer = "\n" + generate_prose(0, 15) * 20
    rows = [
        (n, generate_prose(n, 90, lang) + footer, lang)
        for n, lang in enumerate([*SYLLABLES] * 40, 1)
    ]
    filters = fit_language_filters(make_corpus(spark, rows[:60]))
    predictions = identify_language(make_corpus(spark, rows[60:]), filters).collect()
    assert all(
        row.lang_pred == row.lang and 0.8 < row.score <= 1 for row in predictions
    )


def test_corrects_for_false_positives_in_saturated_language_filters(spark):
    rows = [
        (n, caesar_shift(generate_prose(n, 400), n % 11), f"l{n % 11}")
        for n in range(44)
    ]
    filters = fit_language_filters(make_corpus(spark, rows[:22]), max_filter_bytes=4096)
    assert filters.cells.nbytes <= 4096 and filters.false_positives.min() > 0.3
    unknown_lang_text = "".join(map(chr, range(0x4E00, 0x5200)))
    held_out_df = make_corpus(spark, rows[22:] + [(99, unknown_lang_text)])
    *known_rows, unknown_row = identify_language(held_out_df, filters).collect()
    assert all(row.lang_pred == row.lang for row in known_rows)
    assert unknown_row.score < 0.1


def test_only_texts_without_letters_are_undetermined(spark):
    numeric_prefix_row = (20, "1 " * 70_000 + generate_prose(9, 60, "de"), None)
    docs_df = make_corpus(
        spark, make_edge_case_rows() + [numeric_prefix_row, (21, "42 + ²!"), (22, "ж")]
    )
    predictions = identify_language(docs_df, fit_language_filters(docs_df)).collect()
    assert len(predictions) == docs_df.count()
    assert [
        (r.doc_id, r.score) for r in predictions if r.lang_pred not in SYLLABLES
    ] == [(doc_id, 0.0) for doc_id in (1, 2, 3, 21)]
    assert [row.lang_pred for row in predictions if row.doc_id in (1, 20)] == [
        "und",
        "de",
    ]


def test_language_is_undetermined_without_training_data(spark):
    filters = fit_language_filters(make_corpus(spark, []))
    predictions_df = identify_language(make_corpus_from_texts(spark, ["word"]), filters)
    assert row_multiset(predictions_df, "lang_pred", "score") == {("und", 0.0): 1}
    assert identify_language(make_corpus(spark, []), filters).collect() == []
