import math
import random
import re
from collections import Counter

import pytest

from stationlake.llm.quality import (
    binomial_tail,
    calibrate,
    drop_low_quality,
    evaluate_quality,
    measure_documents,
)
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, split_words
from tests.support import assert_same_rows, create_df, collect_dicts, tuples

LABEL_COLUMNS = "doc_id long, quality int"


def expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(8)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_reference_and_only_base_rules_apply_without_labels(spark):
    rng = random.Random(0)
    fragments = ["a ", "é\n", "<a> ", " \n"]
    rows = [
        (1000 + i, "".join(rng.choices(fragments, [9, 4, 1, 1], k=i)))
        for i in range(150)
    ]
    rows += make_edge_case_rows()
    result_df = evaluate_quality(
        documents(spark, rows), create_df(spark, LABEL_COLUMNS, [])
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    expected = [(row[0], *expected_counts(row[1])) for row in rows]
    assert_same_rows(
        tuples(result_df, "doc_id", *count_columns, "base_failed", "kept"),
        [(*row, not row[-1]) for row in expected],
    )


@pytest.mark.parametrize(
    ("events", "trials"), [(0, 0), (0, 90), (3, 200), (40, 900), (7, 7)]
)
def test_binomial_tail_matches_exact_sum(events, trials):
    terms = [
        math.comb(trials, k) * 0.05**k * 0.95 ** (trials - k) for k in range(events + 1)
    ]
    assert binomial_tail(events, trials, 0.05) == pytest.approx(sum(terms), rel=1e-9)


def test_cutoff_applies_only_to_strata_certified_on_holdout(spark):
    # Synthetic low-quality documents have a symbol on every word. In "code", so do 20% of good ones.
    group_sizes = {
        ("en", False, 1): 600,
        ("en", True, 0): 900,
        ("code", False, 1): 160,
        ("code", True, 1): 40,
        ("rare", False, 1): 10,
        ("rare", True, 0): 5,
        (None, False, 1): 300,
        (None, True, None): 5,
    }
    doc_specs = list(Counter(group_sizes).elements())
    rows = [
        (
            i,
            generate_text(i, 30).replace(" ", "# " if has_symbols else " "),
            lang,
            "web",
        )
        for i, (lang, has_symbols, _) in enumerate(doc_specs)
    ]
    labels_df = create_df(
        spark, LABEL_COLUMNS, [(i, spec[2]) for i, spec in enumerate(doc_specs)] * 2
    )
    metrics_df = measure_documents(documents(spark, rows))
    calibration = calibrate(metrics_df, labels_df)
    assert [cutoff.rule for cutoff in calibration.cutoffs] == ["symbols"]
    certified = dict(tuples(calibration.strata, "stratum", "certified"))
    assert certified == {None: 1, "en": 1, "code": 0, "rare": 0}
    for row in collect_dicts(calibration.judge(metrics_df)):
        lang, has_symbols, _ = doc_specs[row["doc_id"]]
        assert row["rejected_by"] == (
            "symbols" if has_symbols and certified[lang] else None
        )
        assert row["kept"] == (row["rejected_by"] is None)


def test_drop_low_quality_filters_each_row_independently(spark):
    labels_df = create_df(
        spark, LABEL_COLUMNS, [(100, 1), (100, 0), (None, 1), (9, None)]
    )
    passing_rows = [
        row for row in make_edge_case_rows() if not expected_counts(row[1])[-1]
    ]
    filtered_df = drop_low_quality(
        documents(spark, [*make_edge_case_rows(), (None, "short")]), labels_df
    )
    assert tuples(filtered_df) == tuples(documents(spark, passing_rows))
