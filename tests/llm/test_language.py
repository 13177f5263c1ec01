import pytest

from landfall import InvalidSettings
from landfall.llm.language import LanguageModel
from tests.helpers import row_multiset
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text

# Synthetic languages, each with a different alphabet.
ALPHABETS = {"north": "aekrstuvy", "south": "aeilmnorp", "east": "абвгдежзи"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 200, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(10)
    ]
    rows += [
        *((*row, None) for row in EDGE_CASE_ROWS),
        (1, "123", "letterless"),
        (2, None, "south"),
    ]
    return LanguageModel.train(documents(spark, rows, "lang string"))


def identify(spark, model, texts):
    docs = documents(spark, enumerate(texts))
    return [
        prediction
        for _, prediction in sorted(
            docs.select("doc_id", model.identify("text")).collect()
        )
    ]


def test_identifies_unseen_monolingual_texts(spark, model):
    texts = {
        generate_text(-n, 10 * n, alphabet).upper(): lang
        for lang, alphabet in ALPHABETS.items()
        for n in (1, 90)
    }
    predictions = identify(spark, model, texts)
    assert [pred.mixture for pred in predictions] == [
        [(lang, 1.0)] for lang in texts.values()
    ]
    assert all(
        pred.lang == pred.mixture[0].lang and 0.99 < pred.score <= 1
        for pred in predictions
    )


@pytest.mark.parametrize(
    "words",
    [{"south": 300, "north": 700}, {"north": 20_000, "south": 30_000, "east": 50_000}],
)
def test_mixture_reflects_language_proportions_of_full_text(spark, model, words):
    text = " ".join(
        generate_text("mixed", count, ALPHABETS[lang]) for lang, count in words.items()
    )
    (prediction,) = identify(spark, model, [text])
    proportions = {lang: count / sum(words.values()) for lang, count in words.items()}
    assert dict(prediction.mixture) == pytest.approx(proportions, abs=0.02)
    assert (prediction.lang, prediction.score) == pytest.approx(
        tuple(prediction.mixture[0])
    )
    assert prediction.lang == max(words, key=words.get)


def test_mixture_ignores_single_foreign_word(spark, model):
    (prediction,) = identify(
        spark, model, [f"{generate_text('x', 300, ALPHABETS['south'])} где"]
    )
    assert prediction.mixture == [("south", 1.0)]


def test_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == ("east", "north", "south")
    assert set(row_multiset(identify(spark, model, [None, "", " 12 ?", "🛰́"]))) == {
        ("und", 0.0, ())
    }
    edge_case_predictions = identify(
        spark, model, [text for _, text in EDGE_CASE_ROWS if text and text.strip()]
    )
    assert all(
        pred.lang in ALPHABETS and 0 < pred.score <= 1 for pred in edge_case_predictions
    )


def test_prediction_is_independent_of_adjacent_rows(spark, model):
    docs = documents(spark, enumerate(["ae", "где", "ae", "kyv", "ae"])).coalesce(1)
    assert len(row_multiset(docs.select("text", model.identify("text")))) == 3


def test_model_without_training_data_predicts_undetermined(spark):
    empty_df = documents(spark, [], "lang string")
    model = LanguageModel.train(empty_df)
    assert identify(spark, model, ["words"]) == [("und", 0.0, [])]
    assert not empty_df.select(model.identify("text")).collect()


def test_train_rejects_too_many_languages(spark):
    docs = documents(spark, [(n, "a", str(n)) for n in range(3)], "lang string")
    with pytest.raises(InvalidSettings):
        LanguageModel.train(docs, max_languages=2)
