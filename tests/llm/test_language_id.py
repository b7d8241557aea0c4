"""Tests for script detection, Viterbi decoding and language spans, using synthetic languages."""

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from catalogsift.llm.language_id import MAX_WEIGHTS, UNDETERMINED, LanguageModel
from catalogsift.llm.scripts import SCRIPTS, split_words_by_script
from catalogsift.llm.viterbi import viterbi_decode
from tests.llm.samples import bag, create_documents_df

SYLLABLES = {
    "soft": "la le mi no ré ou ille an".split(),
    "hard": "kra tz sch un ber la pf an".split(),
    "east": "ка ли мо ну ст ра".split(),
    "isle": "か き の は 山 川".split(),
}
LABELLED_SCHEMA = "lang string, text string"


def generate_text(lang, seed, n_words):
    rng = random.Random(seed)
    lengths = (rng.randint(1, 4) for _ in range(n_words))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths
    )


def fit_language_model(spark):
    rows = [
        (lang, generate_text(lang, seed, 200))
        for lang in SYLLABLES
        for seed in range(5)
    ]
    rows += [
        rows[0],
        (None, generate_text("soft", 9, 50)),
        ("mute", "123"),
        ("soft", None),
    ]
    return LanguageModel.fit(
        spark.createDataFrame(rows, LABELLED_SCHEMA).withColumn("cell", F.lit(0))
    )


def test_words_split_at_script_boundaries_and_keep_combining_marks():
    texts = ["Cafe\u0301s, 12 Москва2go", "", "\u0301 😀", "हिन्दी 東京へ ᚠx"]
    words = split_words_by_script(pa.array(texts))
    text_indices = np.repeat(range(len(texts)), words.counts)
    assert [
        (texts[text_index][start : start + length], SCRIPTS[words.scripts[code]])
        for text_index, start, length, code in zip(
            text_indices, words.starts, words.lengths, words.codes
        )
    ] == [
        *[("Cafe\u0301s", "Latin"), ("Москва", "Cyrillic"), ("go", "Latin")],
        *[
            ("हिन्दी", "Devanagari"),
            ("東京", "Han"),
            ("へ", "Kana"),
            ("ᚠ", "other"),
            ("x", "Latin"),
        ],
    ]


@pytest.mark.parametrize("penalty", [0, 0.7, 3, 100])
def test_viterbi_finds_optimal_path(penalty):
    rng = np.random.default_rng(0)
    lengths = rng.integers(0, 7, 40)
    scores = rng.normal(size=(lengths.sum(), 3))
    scores[:, :2][rng.random((len(scores), 2)) < 0.15] = -np.inf

    def score_path(rows, labels):
        switches = sum(previous != current for previous, current in pairwise(labels))
        return sum(row[label] for row, label in zip(rows, labels)) - penalty * switches

    boundaries = np.cumsum(lengths)[:-1]
    paths = np.split(viterbi_decode(scores, lengths, penalty), boundaries)
    for rows, labels in zip(np.split(scores, boundaries), paths):
        best_score = max(
            score_path(rows, path) for path in product(range(3), repeat=len(rows))
        )
        assert score_path(rows, labels) == pytest.approx(best_score)


def test_script_restricts_candidate_languages(spark):
    model = fit_language_model(spark)
    assert model.languages == ("east", "hard", "isle", "soft")
    is_candidate = np.isfinite(
        model.word_scores(split_words_by_script(pa.array(["zzz щщ 川 αβ"])))
    )
    assert is_candidate.astype(int).tolist() == [
        [0, 1, 0, 1],
        [1, 0, 0, 0],
        [0, 0, 1, 0],
        [1] * 4,
    ]


def test_detects_language_spans_in_multilingual_text(spark):
    segments = [("soft", 60), ("hard", 25), ("east", 1), ("soft", 30), ("isle", 8)]
    text, expected = "😀 ", []
    for seed, (lang, n_words) in enumerate(segments, 20):
        passage = f"{SYLLABLES[lang][2] * 2} {generate_text(lang, seed, n_words)} {SYLLABLES[lang][2] * 2}"
        expected.append(
            (lang, len(text), len(text) + len(passage), len(passage.replace(" ", "")))
        )
        text += passage + ". "
    loanword_text = (
        f"{generate_text('soft', 30, 20)} kratz {generate_text('soft', 31, 20)}"
    )
    model = fit_language_model(spark)
    documents_df = create_documents_df(spark, [(1, text), (2, loanword_text)])

    mixed_row, loanword_row = sorted(model.identify(documents_df).collect())
    assert list(map(tuple, mixed_row.spans)) == expected
    expected_score = sum(span[3] for span in expected if span[0] == "soft") / sum(
        s[3] for s in expected
    )
    assert (mixed_row.lang_pred, mixed_row.score) == (
        "soft",
        pytest.approx(expected_score),
    )
    assert [span.lang for span in loanword_row.spans] == ["soft"]
    low_penalty_row = (
        model.identify(documents_df, switch_penalty=1).filter("doc_id = 2").first()
    )
    assert "kratz" in [
        loanword_text[span.start : span.end][-5:] for span in low_penalty_row.spans
    ]


def test_handles_edge_cases_and_long_documents(spark):
    long_text = (
        generate_text("soft", 1, 20_000) + " " + generate_text("hard", 2, 60_000)
    )
    rows_without_words = [(1, None), (2, ""), (None, "12 😀 \u0301?"), (None, None)]
    rows = [
        *rows_without_words,
        (3, long_text),
        (4, "KRATZ"),
        (4, "KRATZ"),
        (5, "sch" * 200_000),
        (6, "αβγ"),
    ]
    model = fit_language_model(spark)
    result_df = model.identify(
        create_documents_df(spark, rows, "score", "spans", "lang", "lang_pred")
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "lang_pred",
        "score",
        "spans",
    ]
    predictions = bag(
        result_df.filter("doc_id IS DISTINCT FROM 6"), "doc_id", "lang_pred"
    )
    assert predictions == {
        **{(1, UNDETERMINED): 1, (2, UNDETERMINED): 1, (None, UNDETERMINED): 2},
        **{(3, "hard"): 1, (4, "hard"): 2, (5, "hard"): 1},
    }
    for row in result_df.collect():
        assert 0 <= row.score <= 1
        assert (row.lang_pred in model.languages) == (row.score > 0) == bool(row.spans)
    assert model.identify(create_documents_df(spark, [])).collect() == []


def test_empty_training_set_predicts_undetermined(spark):
    model = LanguageModel.fit(spark.createDataFrame([], LABELLED_SCHEMA))
    result = model.identify(create_documents_df(spark, [(1, "words")])).first()
    assert (result.lang_pred, result.score, result.spans) == (UNDETERMINED, 0, [])


def test_fit_rejects_model_exceeding_max_weights(spark):
    labelled_df = spark.createDataFrame(
        [(label, "text") for label in "abc"], LABELLED_SCHEMA
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        LanguageModel.fit(labelled_df, n_features=MAX_WEIGHTS // 2)
