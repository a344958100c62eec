import random
from itertools import pairwise

import numpy as np
import pytest

from skyloom.llm.language import identify_languages, train_language_model
from skyloom.llm.switching import viterbi_spans
from tests.llm.plain_language import ReferenceLanguageModel
from tests.llm.support import (
    SYLLABLES,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_df

# Synthetic languages; two of them share a script.
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": "sch ung ein ber tz ö ch ie an".split(),
    "cc": "да не ко ли ст ов ра".split(),
    "dd": list("山川日月木火水金"),
}
LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (lang, generate_text(rng, 300, syllables))
        for lang, syllables in LANGUAGES.items()
        for _ in range(5)
    ]
    edge_case_rows = [(None, "unlabelled"), ("aa", None), ("ee", "123"), ("ff", None)]
    return train_language_model(make_df(spark, LABELLED_SCHEMA, rows + edge_case_rows))


@pytest.mark.parametrize("penalty", [0, 3, 40, 10_000])
def test_path_scores_match_reference_viterbi(penalty):
    rng = np.random.default_rng(penalty)
    scores = -rng.integers(0, 9, (3, 50), np.int32)
    offsets = np.cumsum([0, 0, 1, 700, 0, 128, 5, 1000, 0])
    codes = rng.integers(0, 50, offsets[-1])
    starts, states = viterbi_spans(scores, codes, offsets, penalty)
    path = np.repeat(states, np.diff([*starts, len(codes)]))
    for start, stop in pairwise(offsets):
        best_scores = np.zeros(3)
        for code in codes[start:stop]:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + scores[:, code]
            )
        doc_path = path[start:stop]
        total = scores[doc_path, codes[start:stop]].sum() - penalty * np.count_nonzero(
            np.diff(doc_path)
        )
        assert total == best_scores.max()


def test_detects_spans_in_mixed_language_text(spark, model):
    rng = random.Random(2)
    span_sizes = [("aa", 40), ("bb", 15), ("cc", 1), ("dd", 3), ("aa", 20)]
    segments = [
        generate_text(rng, n, LANGUAGES[lang]).upper() + "… 𝄞 "
        for lang, n in span_sizes
    ]
    loanword_text = f"{generate_text(rng, 10)} schungtz {generate_text(rng, 10)}"
    docs_df = documents(spark, [(1, loanword_text), (2, "".join(segments))]).coalesce(1)
    monolingual, mixed = identify_languages(docs_df, model).collect()
    boundaries = pairwise(np.cumsum([0, *map(len, segments)]))
    assert mixed.spans == [
        (lang, *span) for (lang, _), span in zip(span_sizes, boundaries)
    ]
    letter_counts = [sum(map(str.isalpha, segment)) for segment in segments]
    assert (mixed.lang_pred, mixed.score) == (
        "aa",
        (letter_counts[0] + letter_counts[4]) / sum(letter_counts),
    )
    assert monolingual.spans == [("aa", 0, len(loanword_text))]


def test_spans_of_similar_languages_match_reference_model(spark):
    rng = random.Random(4)
    train_languages = LANGUAGES | {"ab": [*SYLLABLES[2:], "ki", "tu", "mi", "mi"]}
    labelled_texts = [
        (lang, generate_text(rng, 600, syllables))
        for lang, syllables in train_languages.items()
    ]
    eval_languages = [
        *train_languages.values(),
        train_languages["aa"],
        train_languages["ab"],
        ["αβ", "γδ"],
    ]
    texts = [
        "“"
        + "… 𝄞 ".join(
            generate_text(rng, rng.randint(1, 30), syllables).title()
            for syllables in mixture
        )
        for mixture in (
            rng.choices(eval_languages, k=rng.randint(1, 6)) for _ in range(40)
        )
    ]
    model = train_language_model(make_df(spark, LABELLED_SCHEMA, labelled_texts))
    reference_model = ReferenceLanguageModel(labelled_texts)
    docs_df = documents(spark, enumerate(texts))
    n_spans = []
    for penalty in (1, 12):
        predictions = identify_languages(
            docs_df, model, penalty, keep=["doc_id"]
        ).collect()
        assert sorted(predictions) == [
            (n, *reference_model.judge(text, penalty)) for n, text in enumerate(texts)
        ]
        n_spans.append(sum(len(row.spans) for row in predictions))
    assert n_spans[0] > n_spans[1] > len(texts)


def test_letter_count_ties_are_broken_alphabetically(spark, model):
    predictions_df = identify_languages(
        documents(spark, [(1, "да 山川"), (2, "山川 да")]), model
    )
    assert_same_rows(predictions_df.select("lang_pred", "score"), [("cc", 0.5)] * 2)


def test_handles_edge_case_rows(spark, model):
    assert model.languages == ["aa", "bb", "cc", "dd"]
    long_text = (
        generate_text(random.Random(3), 100)
        + " "
        + generate_text(random.Random(3), 300_000, LANGUAGES["bb"])
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 -- ́"),
        (4, "αβγ"),
        (None, "да"),
        (None, "да"),
        (5, long_text),
    ]
    predictions_df = identify_languages(
        add_conflicting_columns(documents(spark, rows), "score", "lang"), model
    )
    assert predictions_df.columns == [
        "doc_id",
        "text",
        "lang",
        "lang_pred",
        "score",
        "spans",
    ]
    assert_same_rows(
        predictions_df.selectExpr(
            "doc_id", "lang_pred", "round(score, 2)", "size(spans)"
        ),
        [
            *((doc_id, "und", 0.0, 0) for doc_id in (1, 2, 3)),
            (4, "aa", 0.0, 1),
            *[(None, "cc", 1.0, 1)] * 2,
            (5, "bb", 1.0, 2),
        ],
    )


def test_handles_empty_input(spark, model):
    assert identify_languages(documents(spark, []), model).count() == 0
    untrained_model = train_language_model(make_df(spark, LABELLED_SCHEMA, []))
    assert (
        identify_languages(documents(spark, [(1, "kato")]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )
