"""Tests that text models learn from n-grams, use only training data, and do not overfit noise."""

import random
import unicodedata
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.errors import NothingToLearnError
from postpulse.models import text
from postpulse.plans.definitions import load_sql_definition
from postpulse.plans.prediction.experiments import text_popularity_model
from postpulse.session import create_local_df
from tests.support.compare import assert_rows_equal, connect_duckdb

POST_SCHEMA = "post_id bigint, content string, content_length bigint, prior_engagement bigint, label int"
NUM_BUCKETS = 512


def extract_unigrams_and_bigrams(content):
    runs = groupby(
        (content or "").lower(), lambda c: unicodedata.category(c)[0] in "LMN"
    )
    words = ["".join(run) for is_word, run in runs if is_word]
    return list(
        dict.fromkeys(
            words + [f"{first} {second}" for first, second in pairwise(words)]
        )
    )


def generate_posts(seed, n_posts):
    """Yield posts where most positives contain 'free tickets' and most negatives the reverse order."""
    rng = random.Random(seed)
    for post_id in range(n_posts):
        label = post_id % 2
        filler = rng.choices("ab cd éf gh ij kl".split(), k=4)
        phrase = "Free tickets!" if (rng.random() < 0.95) == label else "tickets, free"
        yield post_id, " ".join([*filler, phrase]), 25, rng.randrange(
            5 + 5 * label
        ), label


@pytest.fixture(scope="module")
def models(spark):
    return text.fit(
        create_local_df(spark, generate_posts(0, 400), POST_SCHEMA), NUM_BUCKETS
    )


def test_with_terms_extracts_unigrams_and_bigrams(table):
    contents = [
        None,
        "",
        " \n!",
        "One",
        "a A, a_b",
        "é\u0300té 42²  日本語\U0001f600x",
        "İ ΟΔΟΣ",
    ]
    result_df = text.with_terms(table("content string", zip(contents)))
    assert_rows_equal(
        result_df,
        [
            (c, extract_unigrams_and_bigrams(c), len(extract_unigrams_and_bigrams(c)))
            for c in contents
        ],
    )


def test_word_order_predicts_held_out_labels(table, models):
    scored_pdf = models.score(table(POST_SCHEMA, generate_posts(1, 200))).toPandas()
    assert ((scored_pdf.text_logit > 0) == scored_pdf.label).mean() > 0.9
    assert ((scored_pdf.combined_logit > 0) == scored_pdf.label).mean() > 0.9


@pytest.mark.parametrize("out_of_fold", [False, True])
def test_term_scores_match_dense_matrix_reference(table, models, out_of_fold):
    posts_df = table(POST_SCHEMA, generate_posts(0, 400))
    hashed_terms = F.transform(
        "terms", lambda term: F.pmod(F.xxhash64(term), F.lit(NUM_BUCKETS))
    )
    ids, labels, folds, buckets = zip(
        *text.with_terms(posts_df)
        .select("post_id", "label", text.fold_column(), hashed_terms)
        .collect()
    )
    binary_tf = np.array(
        [
            np.bincount(post_buckets, minlength=NUM_BUCKETS) > 0
            for post_buckets in buckets
        ]
    )
    idf = np.log(401 / (binary_tf.sum(axis=0) + 1))
    tfidf = binary_tf * idf / np.sqrt(binary_tf.sum(axis=1, keepdims=True))

    def compute_expected_score(row_index):
        train_mask = np.array(folds) != (folds[row_index] if out_of_fold else -1)
        gradient = (np.array(labels)[train_mask] - 0.5) @ tfidf[train_mask]
        return tfidf[row_index] @ (
            gradient / (np.square(tfidf[train_mask]).sum(axis=0) / 4 + text.PENALTY)
        )

    result_df = models.weights.describe(posts_df, out_of_fold).select(
        "post_id", "term_score"
    )
    assert_rows_equal(result_df, zip(ids, map(compute_expected_score, range(400))))


def test_fit_does_not_overfit_random_tokens(table):
    rng = random.Random(2)
    noise = [" ".join(f"w{rng.randrange(900)}" for _ in range(9)) for _ in range(600)]
    posts_df = table(
        POST_SCHEMA, [(n, content, 40, 0, n % 2) for n, content in enumerate(noise)]
    )
    scored_dfs = [
        text.fit(train_df, NUM_BUCKETS).score(posts_df)
        for train_df in (posts_df, posts_df.repartition(5))
    ]
    assert_rows_equal(*scored_dfs, rel_tol=1e-9)
    assert scored_dfs[0].agg(F.stddev("text_logit")).first()[0] < 0.25


def test_reloaded_models_preserve_scores_and_ignore_case_and_punctuation(
    table, folder, models
):
    models.save(folder)
    contents = ["free tickets ab", " FREE…tickets\n(Ab) ", None, "?!"]
    posts_df = table(
        POST_SCHEMA, [(n, content, n, 0, None) for n, content in enumerate(contents)]
    )
    scored_df = text.TextModels.load(folder).score(
        posts_df.withColumn("bucket", F.lit(1))
    )
    assert_rows_equal(
        scored_df.drop("bucket"), models.score(posts_df), rel_tol=0, abs_tol=0
    )
    logits = [row.text_logit for row in scored_df.orderBy("post_id").collect()]
    assert logits[0] == logits[1] != logits[2] == logits[3]


def test_fit_rejects_single_class_labels(table):
    with pytest.raises(NothingToLearnError):
        text.fit(table(POST_SCHEMA, [(1, "a", 1, 0, 1)]))


def test_job_fits_idf_on_train_split_with_auc_comparable_to_baseline(
    spark, sample_dir, folder
):
    result_df = text_popularity_model(spark, sample_dir, folder.path)
    with connect_duckdb(sample_dir) as connection:
        from_clause = (
            f"({load_sql_definition('scored_examples')}) JOIN posts USING (post_id)"
        )
        posts = connection.sql(
            f"SELECT split, post_id, label, content, probability FROM {from_clause}"
        )
        posts = posts.fetchall()
    assert_rows_equal(
        result_df.select("post_id", "label", "n_terms", "baseline_probability"),
        [
            (n, label, len(extract_unigrams_and_bigrams(c)), p)
            for split, n, label, c, p in posts
            if split == "test"
        ],
    )
    weights_df = text.TextModels.load(folder / "text_models").weights.table
    n_train = sum(split == "train" for split, *_ in posts)
    assert_rows_equal(weights_df.agg(F.max("rarity")), [(np.log((n_train + 1) / 2),)])
    auc_by_model = dict(
        (folder / "metrics").read_table().select("model", "roc_auc").collect()
    )
    assert (
        auc_by_model["combined"] > auc_by_model["baseline"] - 0.03
        and auc_by_model["text"] > 0.5
    )
