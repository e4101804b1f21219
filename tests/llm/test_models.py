"""Test that models round-trip through save and load, and cannot be loaded as a different model type."""

import numpy as np
import pytest

from lockstep.llm import likelihood, secret_scan
from lockstep.llm.lattice import PieceModel
from lockstep.llm.toxicity import ToxicityModel
from tests.builders import table
from tests.llm.corpus import make_documents, generate_text


def test_loads_latest_saved_model_and_rejects_other_model_types(spark, folder):
    with pytest.raises(FileNotFoundError):
        ToxicityModel.load(spark, folder)
    for model in (
        ToxicityModel({}, -2.0),
        ToxicityModel({2**63 - 1: 1 / 3, -7: 4.0}, -3.1, converged=False),
    ):
        model.save(spark, folder)
        assert ToxicityModel.load(spark, folder) == model
    with pytest.raises(FileNotFoundError):
        likelihood.LanguageModel.load(spark, folder)
    with pytest.raises(FileExistsError):
        secret_scan.RandomnessModel(np.zeros(1, np.float32)).save(spark, folder)


def test_randomness_model_round_trip_preserves_log_ratios(spark, folder):
    # This key is fake test data.
    model = secret_scan.train(
        table(
            spark,
            [("q7ZxK2mV", True), ("name", False)],
            "token string, is_random boolean",
        )
    )
    model.save(spark, folder)
    assert np.array_equal(
        secret_scan.RandomnessModel.load(spark, folder).log_ratios, model.log_ratios
    )


def test_language_model_round_trip_preserves_scores(spark, folder):
    vocabulary = PieceModel.from_scores(
        {b" ba": -1.0, b"de": -2.0, "lé".encode(): -3.0, b"\x00": -9.0}
    )
    model = likelihood.train(
        make_documents(spark, [generate_text(1, 500, vocabulary=100), None]),
        vocabulary,
        refits=1,
    )
    model.save(spark, folder)
    docs = make_documents(spark, [generate_text(2, 50), "\x00 😀", None])
    loaded = likelihood.LanguageModel.load(spark, folder)
    assert np.allclose(
        *(sorted(m.score(docs).collect()) for m in (model, loaded)), rtol=1e-12
    )
