"""Tests for the toxicity classifier. All insulting texts are synthetic test data."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from cohortwise.functions.sql import create_small_df
from cohortwise.llm import jobs, subwords
from cohortwise.llm.toxicity import TrainingSettings, train_toxicity
from tests.helpers import collect_pandas, reference_roc_auc
from tests.llm.corpus import (
    document,
    documents,
    edge_case_documents,
    prose,
    with_clashing_columns,
)

INSULTS = ["blockhead", "nincompoop", "dunderpate"]


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, toxic int")


def score_texts(spark, model, texts) -> list[float]:
    texts_df = create_small_df(spark, zip(texts), "text string")
    return [row[0] for row in texts_df.select(model.score("text")).collect()]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        prose(i, 60) + f" {rng.choice(INSULTS)}" * (i % 4 == 0) for i in range(400)
    ]
    docs = documents(
        spark, [document(*row) for row in enumerate(texts)] + edge_case_documents()
    )
    edge_cases = [
        (900, 1),
        (901, 0),
        (905, 0),
        (903, None),
        (904, 7),
        (None, 1),
        (5000, 1),
        (0, 1),
    ]
    labels = make_labels_df(
        spark, [(i, int(i % 4 == 0)) for i in range(400)] + edge_cases
    )
    settings = TrainingSettings(max_examples=350, max_entries=2500)
    return train_toxicity(
        with_clashing_columns(docs), with_clashing_columns(labels), settings
    )


def test_held_out_accuracy_on_large_sample(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = collect_pandas(jobs.toxicity_scores(spark, data_dir), "doc_id")
    assert list(scores["held_out"]) == [
        zlib.crc32(b"%d" % key) % 5 == 0 for key in scores.index
    ]
    assert (scores["predicted"] == (scores["score"] >= 0.5)).all()
    holdout = (
        pd.read_parquet(f"{data_dir}/labels.parquet")
        .join(scores, on="doc_id")
        .query("held_out")
    )
    assert reference_roc_auc(holdout["toxic"], holdout["score"]) > 0.95
    assert holdout.query("toxic == 1")["predicted"].mean() > 0.8
    assert holdout.query("toxic == 0")["predicted"].mean() < 0.02


def test_held_out_labels_and_metadata_do_not_affect_scores(spark, small_dir, tmp_path):
    labels = pd.read_parquet(f"{small_dir}/labels.parquet")
    held_out = [zlib.crc32(b"%d" % key) % 5 == 0 for key in labels["doc_id"]]
    labels.loc[held_out, "toxic"] = 1 - labels["toxic"]
    labels.to_parquet(tmp_path / "labels.parquet")
    docs = pd.read_parquet(f"{small_dir}/documents.parquet").assign(
        lang="xx", source="none"
    )
    docs[::-1].to_parquet(tmp_path / "documents.parquet", index=False)
    before = collect_pandas(jobs.toxicity_scores(spark, small_dir), "doc_id")
    after = collect_pandas(jobs.toxicity_scores(spark, str(tmp_path)), "doc_id")
    assert list(after["score"]) == pytest.approx(list(before["score"]), abs=1e-9)


def test_subword_embeddings_generalize_to_unseen_misspellings(spark, model):
    suffixes = [
        "BLOCKHEADS!",
        "nincompooop",
        "dunderpatte",
        "bl0ckhead bl0ckhead",
        "neighbour",
    ]
    scores = score_texts(
        spark, model, [f"{prose(1000, 40)} {suffix}" for suffix in suffixes]
    )
    assert [score >= 0.5 for score in scores] == [True, True, True, True, False]


def test_score_matches_softmax_of_mean_embedding_logits(spark, model):
    texts = [row[1] for row in edge_case_documents()] + [
        prose(7, 30_000) + " blockhead" * 600
    ]
    vectors = dict(zip(model.buckets.tolist(), model.embeddings))
    expected = []
    for buckets, weights in subwords.build_ngram_bags(
        [(text or "").encode() for text in texts]
    ):
        weighted_vectors = [
            w * vectors[b] for b, w in zip(buckets.tolist(), weights) if b in vectors
        ]
        logits = (
            sum(weighted_vectors, np.zeros(len(model.output))) @ model.output
            + model.bias
        )
        expected.append(np.exp(logits[1]) / np.exp(logits).sum())
    assert score_texts(spark, model, texts) == pytest.approx(expected, rel=1e-4)
    assert max(expected[:-1]) < 0.5 < expected[-1]


def test_bags_count_padded_word_ngrams_across_chunk_boundaries(monkeypatch):
    monkeypatch.setattr(subwords, "CHARS_AT_ONCE", 7)
    texts = ["Banana, a BANANA!", "", "übel  😀😀"]
    for text, (_, weights) in zip(
        texts, subwords.build_ngram_bags([text.encode() for text in texts])
    ):
        padded = [f"<{word.strip(',!')}>" for word in text.lower().split()]
        ngrams = Counter(
            w[i : i + n]
            for w in padded
            for n in range(3, 7)
            for i in range(len(w) - n + 1)
        )
        assert sorted(weights * ngrams.total()) == pytest.approx(
            sorted(ngrams.values())
        )


@pytest.mark.parametrize(
    "labels, score", [([], 1 / 3), ([(1, 0), (2, 0)], 0.2), ([(1, 1)], 0.5)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = documents(
        spark, [document(1, "one text"), document(2, "another")][: len(labels)]
    )
    prior_model = train_toxicity(docs, make_labels_df(spark, labels))
    assert score_texts(spark, prior_model, ["one text", None]) == pytest.approx(
        [score] * 2
    )
