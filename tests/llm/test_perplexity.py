import math
from collections import Counter
from itertools import pairwise, product
from random import Random
from zlib import crc32

import numpy as np
import pytest

from chargemart.llm import bigram_shards, perplexity
from chargemart.llm.perplexity import document_perplexities, score_documents
from chargemart.llm.pitman_yor import train_bigram_model
from chargemart.llm.seating import PitmanYorPrior
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    lower_ascii,
    collect_records,
    read_sample_table,
    split_words,
)

END_TOKEN = ""


def tokenize_text(text):
    return [*split_words(lower_ascii(text)), END_TOKEN]


def log_stirling(customers, discount):
    """Return the logarithms of the generalised Stirling numbers for 0 to ``customers`` tables."""
    row = np.array([-np.inf, 0.0])
    for n_seated in range(1, customers):
        existing_table_term = row + np.log(n_seated - discount * np.arange(len(row)))
        row = np.logaddexp(
            np.append(existing_table_term, -np.inf), np.append(-np.inf, row)
        )
    return row


def assert_counts_are_exact(row, text, counts):
    tokens = tokenize_text(text)
    total = counts.total() + 0.5 * (len(counts) + 1)
    assert (row["n_tokens"], row["n_known"]) == (
        len(tokens),
        sum(token in counts for token in tokens),
    )
    base_score = math.fsum(
        math.log10((counts[token] + 0.5) / total) for token in tokens
    )
    assert row["base_score"] == pytest.approx(base_score, rel=1e-9)


@pytest.mark.parametrize(
    ("customers", "rate"),
    [(2, 0.3), (7, 2), (256, 30), (300, 0.2), (900, 40), (900, 20_000)],
)
def test_sampled_table_counts_match_conditional_distribution(customers, rate):
    tables = np.arange(customers + 1)
    log_weights = log_stirling(customers, 0.7) + tables * np.log(rate)
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ tables
    std = np.sqrt(probs @ (tables - mean) ** 2)
    samples = PitmanYorPrior(0.7, 1).draw_tables(
        np.full(5000, customers), np.full(5000, rate), np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(mean, abs=0.2 * std)
    assert samples.std() == pytest.approx(std, rel=0.1)


def test_predictions_approximate_exact_posterior_mean(spark):
    texts = ["a b a b a b a c", "a b c c c"]
    prior = PitmanYorPrior(0.5, 2.0)
    bigram_counts = Counter(
        bigram
        for text in texts
        for bigram in pairwise([END_TOKEN, *tokenize_text(text)])
    )
    words = [END_TOKEN, *"abc"]

    def log_weight(customers, tables):
        new_table_term = sum(
            math.log(prior.new_table_weight(table)) for table in range(sum(tables))
        )
        stirling_term = sum(
            log_stirling(c, prior.discount)[t] for c, t in zip(customers, tables)
        )
        return (
            new_table_term
            + stirling_term
            - math.lgamma(prior.strength + sum(customers))
        )

    def predictive_prob(customers, tables, word, parent_prob):
        mass = customers.get(word, 0) - prior.discount * tables.get(word, 0)
        mass += prior.new_table_weight(sum(tables.values())) * parent_prob
        return mass / (prior.strength + sum(customers.values()))

    weighted_sums, total_weight = Counter(), 0
    for table_counts in product(
        *(range(1, count + 1) for count in bigram_counts.values())
    ):
        restaurants = {
            context: [
                {w: n for (v, w), n in zip(bigram_counts, counts) if v == context}
                for counts in (bigram_counts.values(), table_counts)
            ]
            for context in words
        }
        parent_customers = {
            word: sum(tables.get(word, 0) for _, tables in restaurants.values())
            for word in words
        }
        child_log_weight = sum(
            log_weight(customers.values(), tables.values())
            for customers, tables in restaurants.values()
        )
        for parent_tables in product(
            *(range(1, count + 1) for count in parent_customers.values())
        ):
            total_weight += (
                weight := math.exp(
                    child_log_weight
                    + log_weight(parent_customers.values(), parent_tables)
                )
                / 5 ** sum(parent_tables)
            )
            for context, word in product(words, words):
                parent_prob = predictive_prob(
                    parent_customers, dict(zip(words, parent_tables)), word, 1 / 5
                )
                weighted_sums[context, word] += weight * predictive_prob(
                    *restaurants[context], word, parent_prob
                )

    model = train_bigram_model(
        create_documents_df(spark, enumerate(texts)),
        prior,
        prior,
        burn_in=1,
        samples=40,
    )
    for row in collect_records(
        score_documents(
            create_documents_df(spark, enumerate([*texts, "c a", "b b", ""])), model
        )
    ):
        expected = sum(
            math.log10(weighted_sums[bigram] / total_weight)
            for bigram in pairwise([END_TOKEN, *tokenize_text(row["text"])])
        )
        assert row["score"] == pytest.approx(expected, abs=0.04 * row["n_tokens"])


def test_sharded_model_is_normalised_and_has_exact_counts(spark, monkeypatch):
    for module in (bigram_shards, perplexity):
        monkeypatch.setattr(module, "PLANNING_FRACTION", 1.0)
    rng = Random(0)
    train_rows = [
        (n, " ".join(rng.choices("Abcdefg", weights=[9, 3, 2, 1, 1, 1, 0.02], k=300)))
        for n in range(9)
    ]
    train_rows += [*EDGE_CASE_ROWS, train_rows[0]]
    counts = Counter(token for _, text in train_rows for token in tokenize_text(text))
    model = train_bigram_model(
        create_documents_df(spark, train_rows),
        burn_in=1,
        samples=1,
        shard_bytes=700,
        passes=2,
    )
    assert model.layout.shards > 5 and model.layout.spans.max() > 3

    words = [*(word for word in counts if word), "unknown"]
    probes = [
        " ".join(ngram)
        for word in words
        for ngram in [[word], [word, word], [word, "a"], [word, "a", word]]
    ]
    eval_rows = [*train_rows, *enumerate(probes), (1, "a b zz " * 60_000)]
    result = collect_records(
        score_documents(
            create_documents_df(spark, eval_rows).repartition(3),
            model,
            task_tokens=20_000,
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(eval_rows)
    for row in result:
        assert_counts_are_exact(row, row["text"], counts)

    # After an unknown word the model backs off to its parent, so token probabilities can be derived from document scores.
    texts = (
        [f"{context} {word} unknown" for context in ["", *words] for word in words]
        + words
        + [""]
    )
    text_probs = {
        row.text: 10**row.score
        for row in score_documents(
            create_documents_df(spark, enumerate(texts)), model
        ).collect()
    }
    unknown_prob = text_probs[" unknown unknown"] / text_probs["unknown"]
    assert unknown_prob == pytest.approx(model.unknown_probability, rel=1e-4)
    transition_weights = [
        [text_probs[f"{v} {w} unknown"] / text_probs[f" {w} unknown"] for w in words]
        + [text_probs[v]]
        for v in words
    ]
    similar_transition_matrix = np.array(
        [*transition_weights, [1.0] * len(words) + [text_probs[""]]]
    )
    assert np.abs(np.linalg.eigvals(similar_transition_matrix)).max() == pytest.approx(
        1, rel=1e-4
    )


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = train_bigram_model(create_documents_df(spark, []), burn_in=0, samples=1)
    result = collect_records(
        score_documents(create_documents_df(spark, [(1, "a b"), (2, None)]), model)
    )
    assert sorted(
        (row["n_tokens"], row["n_known"], row["base_score"], row["score"])
        for row in result
    ) == [
        (1, 0, 0, 0),
        (3, 0, 0, 0),
    ]
    assert score_documents(create_documents_df(spark, []), model).collect() == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, small_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_sample_table(small_dir)}
    held_out_ids = {n for n in texts if crc32(str(n).encode()) % 5 == 1}
    counts = Counter(
        token for n in texts.keys() - held_out_ids for token in tokenize_text(texts[n])
    )
    rows = document_perplexities(spark, small_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: n in held_out_ids for n in texts
    }
    for row in rows:
        assert row.train_tokens == counts.total()
        assert_counts_are_exact(row, texts[row.doc_id], counts)
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9
