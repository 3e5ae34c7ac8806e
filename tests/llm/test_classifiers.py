"""Tests for the quality and toxicity classifiers. The low-quality text and insults are synthetic test data."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words
from tests.support import assert_same_rows, sample_data_dir
from viatica.llm.kneser_ney import Smoothing, fit_model_pair
from viatica.llm.quality_classifier import FEATURE_EXPRESSIONS, fit_quality_model
from viatica.llm.quality_rules import build_ledger
from viatica.llm.queries import quality_scores, read_table, toxicity_scores
from viatica.llm.toxicity import fit_toxicity_model, score_toxicity


def make_labels_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, label int")


def quality(rows, labels):
    metrics_df = build_ledger(rows)
    return fit_quality_model(metrics_df, labels).score(metrics_df)


def toxicity(rows, labels):
    return score_toxicity(rows, fit_toxicity_model(rows, labels))


def inject_insults(rng, text):
    return " ".join(
        rng.choice(["Nitwit!", "dolt", "(oaf)"]) if i % 20 == 3 else w
        for i, w in enumerate(words(text))
    )


def test_quality_scores_match_gaussian_posteriors_with_covariance_shrinkage(spark):
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randrange(5, 99)) for _ in range(150)]
    texts = [
        text.replace("a", "A#", rng.randrange(3 if i % 3 else 7))
        for i, text in enumerate(texts)
    ]
    labels = np.array([int(i % 3 > 0) for i in range(100)])
    metrics_df = build_ledger(documents(spark, texts))
    scores_df = fit_quality_model(
        metrics_df, make_labels_df(spark, enumerate(labels.tolist())), 0.3, 0.2
    ).score(metrics_df)

    features = np.array(
        metrics_df.orderBy("doc_id").selectExpr(*FEATURE_EXPRESSIONS.values()).collect()
    )
    samples_by_class = [features[:100][labels == label] for label in (0, 1)]
    priors = [(len(samples) + 1) / 102 for samples in samples_by_class]
    pooled_covariance = sum(
        prior * np.cov(samples.T, bias=True)
        for prior, samples in zip(priors, samples_by_class)
    )
    densities = []
    for prior, samples in zip(priors, samples_by_class):
        covariance = 0.8 * (
            0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled_covariance
        )
        covariance += 0.2 * np.diag(np.maximum(features[:100].var(axis=0), 1e-4))
        centered = features - samples.mean(axis=0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        densities.append(
            prior * np.exp(-distances / 2) / math.sqrt(np.linalg.det(covariance))
        )
    assert [
        row.score for row in scores_df.orderBy("doc_id").collect()
    ] == pytest.approx(densities[1] / sum(densities))


def test_models_without_discriminative_ngrams_match_standard_kneser_ney(spark):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices("abcdef", [9, 5, 3, 1, 1, 1], k=rng.randrange(1, 30)))
        for _ in range(20)
    ]

    def extract_trigrams(text):
        padded = ["^", "^", *text.split()]
        return set(zip(padded, padded[1:], padded[2:]))

    counts = {3: Counter(ngram for text in texts for ngram in extract_trigrams(text))}
    for n in (2, 1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])

    def probability(ngram):
        if not ngram:
            return 1 / (len(counts[1]) + 1)
        successor_counts = [
            count
            for other, count in counts[len(ngram)].items()
            if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        return (
            max(counts[len(ngram)][ngram] - 0.75, 0)
            + 0.75 * len(successor_counts) * probability(ngram[1:])
        ) / sum(successor_counts)

    train_df = spark.createDataFrame(
        [(i % 2, text) for i, text in enumerate(texts)], "label int, text string"
    )
    eval_texts = [*texts[:3], "f f f new a b", ""]
    actual, lengths = fit_model_pair(
        train_df, Smoothing(3, min_evidence=1e9)
    ).log_likelihoods(pa.array(eval_texts))
    expected = [
        sum(math.log(probability(ngram)) for ngram in extract_trigrams(text))
        for text in eval_texts
    ]
    assert actual.tolist() == [pytest.approx(expected, rel=1e-5)] * 2
    assert lengths.tolist() == [len(extract_trigrams(text)) for text in eval_texts]


def test_class_models_are_normalized_and_insults_are_more_likely_under_toxic_model(
    spark,
):
    rng = random.Random(2)
    rows = [
        (i % 2, " ".join(rng.choices(["a", "b", "c", "dolt"][: 3 + i % 2], k=20)))
        for i in range(80)
    ]
    model_pair = fit_model_pair(spark.createDataFrame(rows, "label int, text string"))
    for context in ("", "a", "dolt", "new"):
        log_likelihoods, _ = model_pair.log_likelihoods(
            pa.array(
                [f"{context} {word}" for word in ("", "a", "b", "c", "new", "dolt")]
            )
        )
        probabilities = np.exp(log_likelihoods[:, 1:] - log_likelihoods[:, :1])
        assert probabilities.sum(axis=1) == pytest.approx([1, 1], rel=1e-5)
        assert probabilities[1, -1] > 4 * probabilities[0, -1]


def test_toxicity_model_trains_on_bounded_sample_and_detects_insults_at_end_of_long_text(
    spark, many_partitions
):
    rng = random.Random(3)
    texts = [generate_text(rng, rng.randrange(30, 150)) for _ in range(800)]
    texts = [
        inject_insults(rng, text) if i % 4 == 0 else text
        for i, text in enumerate(texts)
    ]
    docs_df = documents(
        spark,
        [
            *texts,
            f"{generate_text(rng, 40_000)} {inject_insults(rng, generate_text(rng, 40_000))}",
            generate_text(rng, 80_000),
        ],
    )
    labels_df = make_labels_df(spark, ((i, int(i % 4 == 0)) for i in range(600)))
    model = fit_toxicity_model(docs_df, labels_df, max_class_bytes=40_000)
    assert model.pair.value.vocabulary_size < 80_000 / 20
    predictions_df = (
        score_toxicity(docs_df, model)
        .filter("doc_id >= 600")
        .selectExpr("doc_id", "score >= 0.3")
    )
    assert_same_rows(predictions_df, [(i, i % 4 == 0) for i in range(600, 802)])


@pytest.mark.parametrize("classify", [quality, toxicity])
def test_scores_every_row_with_edge_case_texts_and_labels(spark, classify):
    ids = [*range(len(EDGE_CASE_TEXTS)), 3, None]
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, "one", "one"], ids)
    labels = [
        (0, 0),
        (1, 1),
        (3, 0),
        (3, 1),
        (4, None),
        (5, 7),
        (6, 0),
        (None, 1),
        (99, 1),
    ]
    scores = classify(docs_df, make_labels_df(spark, labels)).collect()
    assert Counter(row.doc_id for row in scores) == Counter(ids)
    assert all(0 <= row.score <= 1 for row in scores)
    assert len({row.score for row in scores if row.doc_id in (3, None)}) == 1


@pytest.mark.parametrize("classify", [quality, toxicity])
def test_single_class_and_empty_input(spark, classify):
    scores_df = classify(
        documents(spark, ["a b", "C#", None]), make_labels_df(spark, [(0, 1), (1, 1)])
    )
    assert_same_rows(scores_df.select("score"), [(0.75,)] * 3)
    assert classify(documents(spark, []), make_labels_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("query", "column"), [(quality_scores, "quality"), (toxicity_scores, "toxic")]
)
def test_held_out_accuracy_per_class(spark, query, column):
    sf_dir = sample_data_dir("sf0.1")
    held_out_df = (
        query(spark, sf_dir)
        .filter("held_out")
        .join(read_table(spark, sf_dir, "labels"), "doc_id")
    )
    positive_rates = dict(held_out_df.groupBy(column).avg("predicted").collect())
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.9


@pytest.mark.parametrize(
    ("query", "column", "fold"),
    [(quality_scores, "quality", "% 5 = 0"), (toxicity_scores, "toxic", "% 4 = 2")],
)
def test_scores_ignore_held_out_labels_and_metadata_columns(
    spark, sample_tables, tmp_path, query, column, fold
):
    held_out_expr = f"crc32(string(doc_id)) {fold}"
    flipped_label_expr = f"if({held_out_expr}, 1 - {column}, {column}) AS {column}"
    read_table(spark, sample_tables, "labels").selectExpr(
        "doc_id", flipped_label_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    texts_df = read_table(spark, sample_tables, "documents").select("doc_id", "text")
    texts_df.write.parquet(f"{tmp_path}/documents.parquet")
    scores_df = query(spark, sample_tables)
    assert scores_df.filter(
        f"held_out != ({held_out_expr}) OR predicted != int(score >= 0.3)"
    ).isEmpty()
    assert_same_rows(query(spark, str(tmp_path)), scores_df)
