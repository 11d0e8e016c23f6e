import numpy as np
import pytest

from ebbwatch.llm.convnet import (
    Architecture,
    ByteConvNet,
    TrainingSettings,
    Weights,
    initialise_weights,
    loss_and_gradients,
)
from ebbwatch.llm.documents import text_or_empty
from ebbwatch.llm.language import fit_language_model, identify_language
from ebbwatch.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_random_text,
    make_df,
)
from tests.support import collect_sorted_rows

SMALL_ARCHITECTURE = Architecture(
    window=16, stride=12, widths=(2, 4), filters_per_width=3, embedding_size=4
)
FAST_TRAINING = TrainingSettings(max_rows=150, steps=120)
ALPHABETS = {"el": "αβγδεζηθ", "en": "etaoinsh", "ru": "абвгдежз"}


def make_random_weights(rng: np.random.Generator) -> Weights:
    shapes = (array.shape for array in initialise_weights(SMALL_ARCHITECTURE, 3, rng))
    return Weights(*(rng.normal(size=shape) / 2 for shape in shapes))


def junk(seed: int) -> str:
    words = make_random_text(seed, 60).split()
    if seed % 2:
        return "!! ".join(words).upper()
    return " ".join(word for word in words[:4] for _ in range(15))


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, quality int", rows)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = make_random_weights(rng)
    windows = rng.integers(0, 9, (5, 2, 19))
    targets = rng.integers(0, 3, 5)

    loss, gradients = loss_and_gradients(weights, windows, targets)

    for name, gradient in gradients._asdict().items():
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        perturbed_weights = weights._replace(
            **{name: getattr(weights, name) + perturbation}
        )
        loss_delta = loss_and_gradients(perturbed_weights, windows, targets)[0] - loss
        assert loss_delta == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        ), name


def test_batched_scoring_matches_reference_forward_pass(spark):
    weights = Weights(*map(np.float32, make_random_weights(np.random.default_rng(1))))
    texts = [
        "",
        "é",
        "exactly 16 bytes",
        "just over a window",
        make_random_text(1, 1200),
    ]

    def reference_forward_pass(text: bytes) -> np.ndarray:
        pooled = []
        for start in [*range(0, len(text) - 16, 12), max(len(text) - 16, 0)]:
            symbols = [*text[start : start + 16], *[-1] * 19]
            patches = [
                weights.embedding[symbols[offset : offset + 4]].ravel()
                for offset in range(16)
            ]
            pooled.append(
                np.maximum(
                    (patches @ weights.filters).max(axis=0) + weights.filter_bias, 0
                )
            )
        exp_logits = np.exp(
            np.mean(pooled, axis=0) @ weights.output + weights.output_bias
        )
        return exp_logits / exp_logits.sum()

    probabilities = ByteConvNet(SMALL_ARCHITECTURE, (0, 1, 2), weights).probabilities(
        text_or_empty()
    )
    scored_rows = collect_sorted_rows(
        make_documents_df(spark, enumerate(texts)).select("doc_id", probabilities)
    )

    expected = [reference_forward_pass(text.encode()) for text in texts]
    np.testing.assert_allclose([row[1] for row in scored_rows], expected, atol=1e-4)


class TestQuality:
    @pytest.fixture(scope="class")
    @staticmethod
    def model(spark):
        rows = [
            (i, junk(i) if i % 3 == 0 else make_random_text(i, 60)) for i in range(200)
        ]
        labels = [(i, int(i % 3 != 0)) for i in range(200)]
        edge_case_labels = [
            (None, 1),
            (1, None),
            (1, 1),
            (2, 7),
            (9001, 0),
            (9008, 1),
            (777, 0),
        ]
        docs_df = make_documents_df(spark, rows + EDGE_CASE_DOCUMENTS)
        return fit_quality_model(
            docs_df, make_labels_df(spark, labels + edge_case_labels), FAST_TRAINING
        )

    def test_filters_unseen_documents_by_quality(self, spark, model):
        high_quality_rows = [(i, make_random_text(i, 80)) for i in range(1000, 1030)]
        low_quality_rows = [(i, junk(i)) for i in range(1030, 1060)]
        low_quality_rows.append((1060, make_random_text(0, 200) + junk(1) * 40))
        docs_df = make_documents_df(spark, high_quality_rows + low_quality_rows)

        filtered_df = drop_low_quality(docs_df, model)

        assert (
            filtered_df.columns == docs_df.columns
            and collect_sorted_rows(filtered_df, "doc_id", "text") == high_quality_rows
        )

    def test_scores_all_edge_case_rows(self, spark, model):
        scored_rows = collect_sorted_rows(
            score_quality(make_documents_df(spark, EDGE_CASE_DOCUMENTS), model)
        )

        assert len(scored_rows) == len(EDGE_CASE_DOCUMENTS)
        assert all(
            0 <= score <= 1 and predicted == (score >= 0.3)
            for _, score, predicted in scored_rows
        )
        scores = {doc_id: score for doc_id, score, _ in scored_rows}
        assert scores[9001] == pytest.approx(scores[9002]) and scores[9008] > 0.9

    def test_empty_tables(self, spark):
        docs_df = make_documents_df(spark, [(1, "anything")])
        untrained_model = fit_quality_model(docs_df, make_labels_df(spark, []))

        assert collect_sorted_rows(score_quality(docs_df, untrained_model)) == [
            (1, 0.5, 1)
        ]
        assert (
            collect_sorted_rows(
                score_quality(make_documents_df(spark, []), untrained_model)
            )
            == []
        )


class TestLanguage:
    SCHEMA = "doc_id long, text string, lang string"

    def test_learns_rare_language_and_predicts_from_full_text(self, spark):
        langs = ["en"] * 2000 + ["ru"] * 300 + ["el"] * 8
        rows = [
            (i, make_random_text(i, 30, ALPHABETS[lang]), lang)
            for i, lang in enumerate(langs)
        ]
        rows += [(None, "x", "xx"), (5000, "x", None), (5001, None, "en"), rows[0]]
        model = fit_language_model(make_df(spark, self.SCHEMA, rows), FAST_TRAINING)
        unseen_texts = [
            make_random_text(7000, 40, alphabet) for alphabet in ALPHABETS.values()
        ]
        unseen_texts.append(
            f"{make_random_text(1, 100, ALPHABETS['en'])} {make_random_text(2, 3000, ALPHABETS['ru'])}"
        )

        predictions = collect_sorted_rows(
            identify_language(make_documents_df(spark, enumerate(unseen_texts)), model)
        )
        edge_case_predictions = collect_sorted_rows(
            identify_language(
                make_documents_df(spark, [*EDGE_CASE_DOCUMENTS, (1, "4 + 2")]), model
            )
        )

        assert [lang for _, lang, _ in predictions] == ["el", "en", "ru", "ru"]
        assert len(edge_case_predictions) == len(EDGE_CASE_DOCUMENTS) + 1 and all(
            0 <= score <= 1 for *_, score in edge_case_predictions
        )
        assert [row for row in edge_case_predictions if row[1] not in ALPHABETS] == [
            (doc_id, "und", 0.0) for doc_id in (1, 9001, 9002, 9003)
        ]

    def test_empty_tables(self, spark):
        empty_df = make_df(spark, self.SCHEMA, [])
        untrained_model = fit_language_model(empty_df)

        assert collect_sorted_rows(identify_language(empty_df, untrained_model)) == []
        single_doc_df = make_documents_df(spark, [(1, "a")])
        assert collect_sorted_rows(
            identify_language(single_doc_df, untrained_model)
        ) == [(1, "und", 0)]
