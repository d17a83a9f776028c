import random
import re
from collections import defaultdict
from itertools import groupby

import pytest

from stationlake.llm import shared_keys
from stationlake.llm.passages import remove_repeated_passages, tune_bands
from tests.llm.corpora import (
    get_text_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import tuples


def brute_force_duplicate_passages(rows, width):
    """Yield the expected output rows, considering only word-for-word duplicate passages."""
    texts = get_text_by_id(rows)
    words = {
        i: list(re.finditer(r"[^\x20\x09-\x0D]+", text)) for i, text in texts.items()
    }
    occurrences_by_ngram = defaultdict(list)
    for doc_id, matches in words.items():
        lowercased = [match[0].encode().lower() for match in matches]
        for start in range(len(lowercased) - width + 1):
            occurrences_by_ngram[b" ".join(lowercased[start : start + width])].append(
                (doc_id, start)
            )
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for occurrences in occurrences_by_ngram.values():
        for doc_id, start in (
            occurrences if occurrences[0][0] != occurrences[-1][0] else []
        ):
            repeated[doc_id].update(range(start, start + width))
            removed[doc_id].update(
                range(start, start + width) if doc_id != occurrences[0][0] else []
            )
    for doc_id, text in texts.items():
        runs = groupby(
            enumerate(words[doc_id]),
            lambda word, removed_indices=removed[doc_id]: word[0] in removed_indices,
        )
        runs = [list(run) for is_removed, run in runs if is_removed]
        spans = [{"start": run[0][1].start(), "end": run[-1][1].end()} for run in runs]
        for span in reversed(spans):
            text = text[: span["start"]] + text[span["end"] :]
        yield doc_id, len(repeated[doc_id]), len(removed[doc_id]), spans, text


@pytest.mark.parametrize("hot_documents", [5, 1000])
def test_finds_duplicate_passages_at_any_offset(spark, monkeypatch, hot_documents):
    monkeypatch.setattr(shared_keys, "HOT_DOCUMENTS", hot_documents)
    rng = random.Random(0)
    passages = [generate_text(20 + n, n) for n in (30, 49, 50, 51, 200)]
    passages += ["same\n" * 80, passages[-1].upper()]

    def make_filler(seed):
        return generate_text(seed, rng.randrange(30)) + f" é😀{seed} "

    rows = [
        (i, f"{make_filler(i)}{rng.choice(passages)} {make_filler(10 * i)}")
        for i in range(200, 300)
    ]
    rows += [*make_edge_case_rows(), (300, (generate_text(300, 60) + "\n") * 2)]
    assert tuples(remove_repeated_passages(documents(spark, rows))) == list(
        brute_force_duplicate_passages(rows, 50)
    )


def test_similar_paragraphs_are_clustered_and_kept_only_in_first_document(spark):
    def replace_every_nth(words, offset, step):
        return [
            f"new{step}-{i}" if i % step == offset else word
            for i, word in enumerate(words)
        ]

    # The variants share no 50-word sequence. Neighbours in the chain have a similarity of 0.81.
    original = split_words(generate_text(1, 490))
    near_duplicate = replace_every_nth(original, 20, 49)
    chain = [
        original,
        replace_every_nth(near_duplicate, 40, 49),
        near_duplicate,
        replace_every_nth(original, 10, 30),
    ]
    rows = [
        (i, f"{generate_text(i + 50, 20)}\n{' '.join(words)}\nend")
        for i, words in enumerate(chain)
    ]
    result_df = remove_repeated_passages(documents(spark, rows))
    assert tuples(result_df, "doc_id", "n_repeated_words", "text") == [
        (0, 490, rows[0][1]),
        (1, 490, f"{generate_text(51, 20)}\n\nend"),
        (2, 490, f"{generate_text(52, 20)}\n\nend"),
        (3, 0, rows[3][1]),
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9, 1.0])
def test_tune_bands_uses_fewest_bands_that_meet_target_recall(threshold):
    bands, rows_per_band = tune_bands(threshold, 0.995)
    band_miss_probability = 1 - threshold**rows_per_band
    assert band_miss_probability**bands <= 0.005 < band_miss_probability ** (bands - 1)
