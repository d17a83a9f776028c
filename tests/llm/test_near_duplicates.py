import random
from fractions import Fraction
from itertools import combinations

import pytest

from stationlake.llm import set_join, shared_keys
from stationlake.llm.near_duplicates import (
    adaptive_prefixes,
    drop_near_duplicates,
    near_duplicate_components,
    near_duplicate_links,
)
from tests.llm.corpora import (
    get_text_by_id,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    shingle_set,
    split_words,
)
from tests.support import assert_same_rows, create_df, tuples


def corpus():
    """Build rows with a large near-duplicate cluster, a chain, short texts and borderline pairs."""
    rng = random.Random(0)
    cluster = [
        replace_random_words(generate_text(10, 120), rng.randrange(6), seed)
        for seed in range(250)
    ]
    chain_words = split_words(generate_text(11, 400))
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 5)]
    short_texts = [
        " ".join(rng.choices(["a", "B", "b", "É", "é"], k=rng.randint(1, 6)))
        for _ in range(80)
    ]
    borderline = [
        " ".join(split_words(generate_text(12 + n, 103))[:k])
        for n in (87, 88)
        for k in (n, 103)
    ]
    texts = [*cluster, *chain, *short_texts, *borderline]
    return [
        *make_edge_case_rows(),
        *zip(rng.sample(range(-2000, -1), len(texts)), texts, strict=True),
    ]


def brute_force_near_duplicates(rows, width, threshold):
    shingles = {
        doc_id: shingle_set(text, width)
        for doc_id, text in get_text_by_id(rows).items()
    }
    links, component = {}, {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        similarity = overlap and Fraction(
            overlap, len(shingles[a]) + len(shingles[b]) - overlap
        )
        if similarity >= threshold:
            links[a, b] = similarity
            low, high = sorted([component[a], component[b]])
            component = {
                i: low if label == high else label for i, label in component.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), component[doc_id]) for doc_id in shingles
    ], links


def test_components_match_brute_force(spark):
    expected, _ = brute_force_near_duplicates(corpus(), 4, Fraction("0.85"))
    assert (
        tuples(near_duplicate_components(documents(spark, corpus()), 4, 0.85))
        == expected
    )


def test_components_are_unaffected_by_hot_keys_list_slicing_and_shuffle_joins(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(shared_keys, "HOT_DOCUMENTS", 20)
    monkeypatch.setattr(shared_keys, "MAX_HOT_KEYS", 50)
    monkeypatch.setattr(set_join, "SLICE_LENGTH", 16)
    expected, _ = brute_force_near_duplicates(corpus(), 5, Fraction("0.8"))
    assert tuples(near_duplicate_components(documents(spark, corpus()))) == expected


def test_returns_all_links_between_equivalence_classes(spark):
    members_df, links_df = near_duplicate_links(documents(spark, corpus()), 3, 0.7)
    _, expected = brute_force_near_duplicates(corpus(), 3, Fraction("0.7"))
    class_by_doc_id = dict(tuples(members_df, "doc_id", "class_id"))
    assert all(
        (class_by_doc_id[a] == class_by_doc_id[b]) == (s == 1)
        for (a, b), s in expected.items()
    )
    class_ids = set(class_by_doc_id.values())
    assert_same_rows(
        tuples(links_df),
        [(*p, float(s)) for p, s in expected.items() if class_ids >= set(p)],
    )


@pytest.mark.parametrize(
    ("counts", "matches"), [([2] * 100, 4), ([2] * 22 + [10**6] * 78, 2)]
)
def test_prefix_extends_only_over_low_frequency_shingles(spark, counts, matches):
    shared_keys_df = create_df(
        spark, shared_keys.DOCUMENT_KEYS_SCHEMA, [(1, 100, list(range(100)), counts)]
    )
    prefixes_df = adaptive_prefixes(shared_keys_df, Fraction("0.8"))
    assert tuples(prefixes_df, "matches", "keys") == [
        (matches, list(range(20 + matches)))
    ]


def test_keeps_one_row_per_duplicate_group(spark):
    docs = documents(spark, make_edge_case_rows())
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert tuples(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in get_text_by_id(make_edge_case_rows()) if doc_id != 10
    ]
