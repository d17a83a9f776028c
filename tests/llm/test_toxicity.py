"""The insults in this file and their obfuscated variants are synthetic test data."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stationlake.llm.string_kernel import DECAY, MAX_GAPS, NGRAM_ORDERS, kernel_matrix
from stationlake.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import create_df, tuples

INSULTS = ["numbskull", "buffoon", "wretched", "dümmling"]
LABEL_COLUMNS = "doc_id long, toxic int"


def make_text_with_words(seed, extra_words):
    rng = random.Random(seed)
    words = generate_text(seed, 60).split(" ")
    for word in extra_words:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def subsequence_weights(word):
    padded, weights, sum_of_squares = f"^{word}$", Counter(), 0
    for order in NGRAM_ORDERS:
        for indices in combinations(range(len(padded)), order):
            if (gaps := indices[-1] - indices[0] + 1 - order) <= MAX_GAPS:
                weights["".join(padded[index] for index in indices)] += DECAY**gaps
                sum_of_squares += DECAY ** (2 * gaps)
    return Counter(
        {key: weight / sum_of_squares**0.5 for key, weight in weights.items()}
    )


def test_kernel_matches_dot_product_of_subsequence_weights():
    words = ["buffoon", "bufxfoon", "dümmling", "a", ""]
    weights = list(map(subsequence_weights, words))
    expected = [[sum(a[key] * b[key] for key in a) for b in weights] for a in weights]
    assert kernel_matrix(pa.array(words), pa.array(words)) == pytest.approx(
        np.array(expected)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    insult_counts = {
        doc_id: rng.choice([0] * 9 + [1, 2, 3]) for doc_id in range(1000, 1800)
    }
    rows = [
        (i, make_text_with_words(i, rng.choices(INSULTS, k=count)))
        for i, count in insult_counts.items()
    ]
    labels = [
        *[(i, min(count, 1)) for i, count in insult_counts.items()],
        (0, 0),
        (1, None),
        (None, 1),
    ]
    return train_toxicity_model(
        documents(spark, rows + make_edge_case_rows()),
        create_df(spark, LABEL_COLUMNS, labels),
    )


def test_flags_obfuscated_insults_but_not_unseen_clean_texts(spark, model):
    obfuscated_insults = [
        "BUFFOON!!",
        "n.u.m.b.s.k.u.l.l",
        "w r e t c h e d",
        "numbxskull",
        "wretchedd",
        "buff00n",
    ]
    toxic_texts = [
        make_text_with_words(i, [insult] * 2)
        for i, insult in enumerate(obfuscated_insults)
    ]
    toxic_texts.append(f"{generate_text(7, 50_000)} wretched buffoon")
    texts = [*toxic_texts, *[generate_text(seed, 80) for seed in range(200)]]
    scores = tuples(score_toxicity(documents(spark, enumerate(texts)), model))
    assert [doc_id for doc_id, score in scores if score >= 0.5] == list(
        range(len(toxic_texts))
    )


def test_scores_every_edge_case_row(spark, model):
    scores = tuples(score_toxicity(documents(spark, make_edge_case_rows()), model))
    assert len(scores) == len(make_edge_case_rows())
    assert all(0 <= score < 0.5 for _, score in scores)
    assert [score for doc_id, score in scores if doc_id in (0, 1, 2)] == [0, 0, 0]


def test_all_scores_are_zero_without_toxic_training_examples(spark):
    docs = documents(spark, make_edge_case_rows())
    model = train_toxicity_model(docs, create_df(spark, LABEL_COLUMNS, [(9, 0)]))
    assert {score for _, score in tuples(score_toxicity(docs, model))} == {0}
