import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from playmart.llm import queries
from playmart.llm.hmm import BaumWelch, HiddenMarkovModel
from playmart.llm.language_model import END, FIRST_WORD, RARE, LanguageModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows

SEQUENCES = [[0, 3, 3, 1], [2], [], [1, 1, 0, 2, 3], [3, 0]]


def tokenize_text(text):
    return [*(text or "").encode().lower().split(), None]


def compute_expected_counts(training_texts, rows):
    counts = Counter(token for text in training_texts for token in tokenize_text(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, tokens in ((doc_id, tokenize_text(text)) for doc_id, text in rows):
        base_score = math.fsum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        yield doc_id, len(tokens), sum(token in counts for token in tokens), base_score


def test_forward_backward_matches_brute_force_path_enumeration():
    model = HiddenMarkovModel.from_counts(
        np.random.default_rng(0).random((1 + 3 + 4, 3)) * 20, np.zeros(4)
    )
    probabilities = np.vstack([model.initial, model.transition, model.emission])
    log_likelihoods = []
    counts = np.zeros((1 + 3 + 4, 3))
    for symbols in SEQUENCES:
        path_probs, path_indices = [], []
        for path in product(range(3), repeat=len(symbols)):
            indices = [
                (1 + prev_state, state) for prev_state, state in pairwise([-1, *path])
            ]
            indices += [
                (4 + symbol, state) for symbol, state in zip(symbols, path, strict=True)
            ]
            path_probs.append(math.prod(probabilities[index] for index in indices))
            path_indices.append(indices)
        log_likelihoods.append(math.log10(sum(path_probs)))
        for path_prob, indices in zip(path_probs, path_indices, strict=True):
            for index in indices:
                counts[index] += path_prob / sum(path_probs)
    flat_symbols = np.array(sum(SEQUENCES, []))
    offsets = np.cumsum([0, *map(len, SEQUENCES)])
    np.testing.assert_allclose(
        model.log10_likelihoods(flat_symbols, offsets), log_likelihoods
    )
    np.testing.assert_allclose(model.expected_counts(flat_symbols, offsets), counts)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_scores_edge_case_texts_when_most_words_need_join_lookup(spark):
    training_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 300, "abC") for seed in (1, 1, 2)),
        "w" * 100 + " </s>",
    ]
    rows = [
        *enumerate([*training_texts, generate_text(3, 50_000, "abcd")]),
        (3, "x"),
        (3, "other text"),
        (None, "no id"),
    ]
    model = LanguageModel.fit(
        make_documents_df(spark, enumerate(training_texts)),
        5,
        30,
        BaumWelch(states=3, iterations=2),
    )
    scored_df = model.score(make_documents_df(spark, rows))
    assert 5 < len(model.lexicon.words) <= 30
    assert_same_rows(
        scored_df.drop("score"), compute_expected_counts(training_texts, rows)
    )

    hmm_vocab = model.lexicon.words[:5].to_pylist()
    symbol_by_token = {None: END} | {
        word: symbol for symbol, word in enumerate(hmm_vocab, FIRST_WORD)
    }
    rare_counts = Counter(
        token
        for text in training_texts
        for token in tokenize_text(text)
        if token not in symbol_by_token
    )
    rare_total = rare_counts.total() + 0.1 * (len(rare_counts) + 1)

    def compute_expected_score(text):
        score, state_probs = 0.0, model.chain.initial
        for token in tokenize_text(text):
            prob_given_symbol = (
                1
                if token in symbol_by_token
                else (rare_counts[token] + 0.1) / rare_total
            )
            joint = (
                state_probs
                * model.chain.emission[symbol_by_token.get(token, RARE)]
                * prob_given_symbol
            )
            score = score + math.log10(joint.sum())
            state_probs = joint / joint.sum() @ model.chain.transition
        return score

    assert_same_rows(
        scored_df.select("doc_id", "score"),
        [(doc_id, compute_expected_score(text)) for doc_id, text in rows],
    )


def test_handles_empty_input(spark):
    model = LanguageModel.fit(
        make_documents_df(spark, []), training=BaumWelch(iterations=1)
    )
    assert_same_rows(
        model.score(make_documents_df(spark, [(1, "a b")])),
        [(1, 3, 0, 0.0, 3 * math.log10(0.5))],
    )
    assert model.score(make_documents_df(spark, [])).isEmpty()


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, data_dir):
    rows = read_table_rows(data_dir, "documents", "doc_id", "text")
    training_texts = [
        text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 10
    ]
    scores = queries.language_model_scores(spark, data_dir).toArrow()
    assert_same_rows(
        scores.select(["doc_id", "n_tokens", "n_known", "base_score"]),
        compute_expected_counts(training_texts, rows),
    )
    assert set(scores["train_tokens"].to_pylist()) == {
        sum(len(tokenize_text(text)) for text in training_texts)
    }
    held_out = scores.filter(scores["held_out"]).to_pylist()
    assert len(held_out) == len(rows) - len(training_texts)
    assert np.mean([row["base_score"] < row["score"] < 0 for row in held_out]) > 0.9
