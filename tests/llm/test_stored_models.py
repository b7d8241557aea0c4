"""Test that saved models round-trip exactly and can be applied to another corpus."""

import numpy as np
import pytest

from catalogsift.llm import jobs
from catalogsift.llm.language_id import LanguageModel
from catalogsift.llm.stored_models import load_model, save_model
from catalogsift.llm.tables import read_corpus_table
from catalogsift.llm.whitening import Whitening
from tests.llm.samples import bag

WHITENING = Whitening(
    2**40, np.array([0.1, 0.2]), np.eye(2)[:, :1], np.array([1 / 3]), 1e-300
)
WEIGHTS = np.arange(800_000, dtype=np.float32).reshape(2, -1)


@pytest.mark.parametrize(
    "model",
    [
        WHITENING,
        LanguageModel(("", "中文"), WEIGHTS, np.eye(2, dtype=bool)),
        LanguageModel((), WEIGHTS[:0], np.zeros((0, 2), bool)),
    ],
    ids=["whitening", "several chunks", "no languages"],
)
def test_round_trip(spark, tmp_path, model):
    path = f"{tmp_path}/a [model]"
    save_model(spark, model, path)
    for name, value in vars(load_model(spark, type(model), path)).items():
        assert type(value) is type(getattr(model, name))
        np.testing.assert_array_equal(value, getattr(model, name), strict=True)


def test_missing_model_or_wrong_model_type_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="needs the output"):
        jobs.languages(spark, str(tmp_path), reuse=True)
    with pytest.raises(ValueError, match="nothing has been built"):
        load_model(spark, Whitening, str(tmp_path))
    save_model(spark, WHITENING, str(tmp_path))
    with pytest.raises(ValueError, match="holds no LanguageModel"):
        load_model(spark, LanguageModel, str(tmp_path))


def test_saved_language_model_classifies_unlabelled_texts(spark, data_folder, tmp_path):
    sample_path = str(data_folder / "sf0.001")
    model_path = str(tmp_path / "model")
    unlabelled_df = read_corpus_table(spark, sample_path, "documents").select(
        "doc_id", "text"
    )
    unlabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected = bag(jobs.languages(spark, sample_path, output=model_path))
    assert expected and expected == bag(
        jobs.languages(spark, str(tmp_path), reuse=True, output=model_path)
    )
