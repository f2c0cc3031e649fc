import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    junk,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import rows, values
from tests.support.frames import frame
from yardbook.llm.quality import ranking
from yardbook.llm.quality.boosting import fit_forest
from yardbook.llm.quality.examples import collect_labelled_examples
from yardbook.llm.quality.rules import fit_rules, with_quality_verdicts

GOOD_DOC_IDS = [n for n in range(200) if n % 5]


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [random_text(n) if n in GOOD_DOC_IDS else junk(n) for n in range(200)]
    return with_conflicting_columns(
        make_documents(spark, texts), "score", "strength", "kept", "quality"
    )


@pytest.fixture(scope="module")
def labels(spark):
    """Return labels for half of the corpus; the other half is held out."""
    label_rows = [(n, int(n in GOOD_DOC_IDS)) for n in range(100)] + [
        (1, 1),
        (150, None),
        (None, 0),
        (999, 0),
    ]
    return frame(spark, "doc_id bigint, quality int", label_rows)


@pytest.fixture(scope="module")
def ranker(corpus, labels):
    return ranking.fit_ranker(corpus, labels)


def test_labelled_sample_is_bounded_and_deduplicated(corpus, labels):
    sizes = [
        len(
            collect_labelled_examples(
                corpus.union(corpus), labels, ranking.describe, limit
            )[1]
        )
        for limit in (30, 1000)
    ]
    assert sizes == [30, 100]


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    features, (a, b) = rng.normal(size=(500, 3)), rng.integers(500, size=(2, 30_000))
    a_wins = rng.logistic(size=len(a)) < (features[a] - features[b]) @ true_weights
    weights = ranking.fit_bradley_terry(
        features, np.where(a_wins, a, b), np.where(a_wins, b, a)
    )
    assert weights == pytest.approx(true_weights, abs=0.1)


def test_ranker_keeps_exactly_the_high_quality_documents(corpus, ranker):
    filtered_df = ranking.filter_high_quality(corpus, ranker)
    assert filtered_df.dtypes == corpus.dtypes
    assert values(filtered_df, "doc_id") == GOOD_DOC_IDS


def test_clean_corpus_keeps_all_rows_including_duplicates(spark, ranker):
    texts = [
        (1, random_text(301)),
        (1, random_text(301)),
        (None, random_text(302)),
        (2, random_text(303, 20_000)),
    ]
    assert ranking.filter_high_quality(
        make_documents(spark, texts), ranker
    ).count() == len(texts)


@pytest.mark.parametrize(("share", "passing"), [(0, 200), (0.1, 180), (1, 0)])
def test_rejects_requested_quantile(corpus, ranker, share, passing):
    scores = values(ranking.score_quality(corpus, ranker, share), "score")
    assert sum(score >= ranking.PASS_SCORE for score in scores) == passing


def test_keeps_rows_tied_at_quantile_threshold(spark, ranker):
    assert (
        ranking.filter_high_quality(
            make_documents(spark, [None, "", ""]), ranker, 0.5
        ).count()
        == 3
    )


@pytest.mark.parametrize("which", ["quality = 1", "false"])
def test_single_class_or_empty_labels_reject_nothing(corpus, labels, which):
    assert (
        ranking.filter_high_quality(
            corpus, ranking.fit_ranker(corpus, labels.filter(which))
        ).count()
        == 200
    )
    verdicts_df = with_quality_verdicts(corpus, fit_rules(corpus, labels.filter(which)))
    assert verdicts_df.filter("kept = base_failed").isEmpty()


def test_trees_respect_monotonic_constraints_on_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    target = np.sin(9 * features).sum(axis=1) + 2 * features[:, 0] - 2 * features[:, 1]
    forest = fit_forest(features, (target > 0.5).astype(float), np.array([1, -1, 0]))
    diffs_by_feature = []
    for feature in range(3):
        grid = np.repeat(features[:50], 40, axis=0)
        grid[:, feature] = np.tile(np.linspace(0, 1, 40), 50)
        diffs_by_feature.append(np.diff(forest.log_odds(grid).reshape(50, 40)).round(9))
    assert [(diffs.min() < 0, diffs.max() > 0) for diffs in diffs_by_feature] == [
        (0, 1),
        (1, 0),
        (1, 1),
    ]


def test_trees_reject_held_out_low_quality_documents_missed_by_base_rules(
    corpus, labels
):
    verdicts_df = with_quality_verdicts(corpus, fit_rules(corpus, labels))
    assert values(verdicts_df.filter("kept"), "doc_id") == GOOD_DOC_IDS
    assert (
        verdicts_df.filter("NOT kept AND NOT base_failed AND doc_id >= 100").count()
        >= 15
    )


def test_features_are_independent_of_batching():
    texts = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    unbatched = np.vstack([ranking.describe([text]) for text in texts])
    assert (
        np.array_equal(ranking.describe(texts), unbatched)
        and np.isfinite(unbatched).all()
    )


def test_base_rules_at_threshold_boundaries(spark, corpus, labels):
    vocab = [f"w{n}" for n in range(100)]
    word_lists = [
        vocab[:49],
        vocab[:50],
        vocab[:45] + vocab[:15],
        vocab[:44] + vocab[:15],
    ]
    input_df = make_documents(spark, [" ".join(words) for words in word_lists])
    verdicts_df = with_quality_verdicts(input_df, fit_rules(corpus, labels.limit(0)))
    assert rows(verdicts_df, "doc_id", "base_failed") == [
        (0, True),
        (1, False),
        (2, False),
        (3, True),
    ]
