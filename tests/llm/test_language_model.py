import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    Doc,
    create_docs_df,
    make_edge_case_docs,
    sort_rows,
    make_plain_docs,
    collect_sorted_rows,
    split_words,
)
from threatsift.llm import parcels
from threatsift.llm.arrays import distinct_rows, argsort_rows
from threatsift.llm.elias_fano import EliasFano
from threatsift.llm.language_model import NgramModel
from threatsift.llm.ngram_trie import COST_STEP, Trie
from threatsift.llm.vocabulary import COMMON_WORDS, Vocabulary, WordCounts
from threatsift.llm.words import Words

END, DISCOUNT = " ", 0.9
NUMBERS = st.lists(st.integers(0, 50) | st.integers(0, 1 << 62), max_size=700)


def trigrams(text):
    tokens = [END, END, *split_words(text, lower=True), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceKneserNey:
    def __init__(self, texts):
        self.trigrams = Counter(trigram for text in texts for trigram in trigrams(text))
        self.words = Counter(w for _, _, w in self.trigrams.elements())
        self.bigrams = Counter((v, w) for _, v, w in self.trigrams)
        self.totals = Counter(
            gram[:-1] for gram in (self.trigrams + self.bigrams).elements()
        )
        self.types = Counter(gram[:-1] for gram in self.trigrams + self.bigrams)
        self.mass = self.words.total() + len(self.words) + 1

    def alone(self, w):
        return (self.words[w] + 1) / self.mass

    def probability(self, u, v, w):
        probability = self.alone(w)
        for context, counts in (((v,), self.bigrams), ((u, v), self.trigrams)):
            if self.totals[context]:
                discounted_count = max(counts[*context, w] - DISCOUNT, 0)
                backoff_mass = DISCOUNT * self.types[context] * probability
                probability = (discounted_count + backoff_mass) / self.totals[context]
        return probability


def train(spark, docs, folder, shard_tokens=1 << 20, **encode_options):
    vocabulary = Vocabulary.of(create_docs_df(spark, docs))
    blocks = vocabulary.encode(create_docs_df(spark, docs), **encode_options)
    return NgramModel.train(vocabulary, blocks, str(folder), DISCOUNT, shard_tokens)


@given(NUMBERS, NUMBERS)
def test_elias_fano_random_access_and_successor_lookup(values, extra_targets):
    values, targets = np.array(sorted(values), np.int64), np.array(
        values + extra_targets, np.int64
    )
    sequence = EliasFano.encode(values)
    assert sequence[np.arange(len(sequence))].tolist() == values.tolist()
    for queries in (targets, targets[-1:]):
        indices, is_equal = sequence.successor(queries)
        assert indices.tolist() == np.searchsorted(values, queries).tolist()
        assert is_equal.tolist() == np.isin(queries, values).tolist()


def test_elias_fano_overhead_is_about_two_bits_per_value():
    sequence = EliasFano.encode(
        np.sort(np.random.default_rng(0).integers(0, 1 << 26, 1 << 16))
    )
    n_bytes = sequence.lows.nbytes + sequence.unary.nbytes + sequence.directory.nbytes
    assert 8 * n_bytes / len(sequence) < 12.5


@given(st.lists(st.tuples(*[st.integers(0, 2) | st.integers(0, 1 << 31)] * 3)))
def test_distinct_rows_returns_sorted_rows_and_inverse_indices(rows):
    columns, inverse = distinct_rows(*np.array(rows, np.int64).reshape(-1, 3).T)
    distinct = list(zip(*columns))
    assert (
        distinct == sorted(set(rows)) and [distinct[index] for index in inverse] == rows
    )


@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 2, 1 << 20, 1 << 40, (1 << 63) - 1])] * 3)
    )
)
def test_argsort_rows_is_stable_with_and_without_key_packing(rows):
    order = argsort_rows(*np.array(rows, np.int64).reshape(-1, 3).T)
    assert order.tolist() == sorted(range(len(rows)), key=rows.__getitem__)


def test_looks_up_counts_for_common_rare_and_unknown_words():
    counts = np.array([9, 4, 2, 1])
    words_per_count = np.array([1, COMMON_WORDS - 2, 3, 5])
    expected = np.append(np.repeat(counts, words_per_count), 0)
    assert np.array_equal(
        WordCounts(counts, words_per_count).of(np.arange(len(expected))), expected
    )


@given(NUMBERS)
def test_column_serialization_round_trips(values):
    column = np.array(values, np.int64)
    deserialized = parcels.unwrap(parcels.serialize(column, column % 3))
    assert [array.tolist() for array in deserialized] == [values, (column % 3).tolist()]


@given(st.lists(st.none() | st.text("aAbé\x00 \n\x0b\x1f ", max_size=60), min_size=1))
def test_word_hashes_are_consistent_and_collision_free(texts):
    tokenized = Words.of(pa.array(texts, pa.string()))
    expected = [split_words(text, lower=True) for text in texts]
    assert tokenized.counts.tolist() == [len(words) for words in expected]
    pairs = set(zip(sum(expected, []), tokenized.hashes().tolist()))
    assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs})


def test_scores_match_reference_kneser_ney_regardless_of_sharding(spark, tmp_path):
    skewed = [
        Doc(2000 + n, " ".join(f"the {n % 7}x{m}" for m in range(90)))
        for n in range(40)
    ]
    train_docs = make_plain_docs(80) + make_edge_case_docs() + skewed
    docs = train_docs + [
        Doc(3000, "the unseen words the ka"),
        Doc(3001, "ka the 1x3 the 2x9"),
    ]
    docs += [
        doc._replace(doc_id=4000 + doc.doc_id) for doc in make_plain_docs(30, seed=5)
    ]

    unsharded = train(spark, train_docs, tmp_path / "whole")
    scores = collect_sorted_rows(
        unsharded.score(unsharded.vocabulary.encode(create_docs_df(spark, docs)))
    )
    reference = ReferenceKneserNey([doc.text for doc in train_docs])
    assert unsharded.vocabulary.counts.n_tokens == reference.words.total()
    assert len(scores) == len(docs)
    for (doc_id, text, *_), row in zip(sort_rows(docs), scores):
        grams = trigrams(text)
        assert row[:3] == (
            doc_id,
            len(grams),
            sum(w in reference.words for _, _, w in grams),
        )
        assert row[3] == pytest.approx(
            sum(math.log10(reference.alone(w)) for _, _, w in grams)
        )
        expected_score = sum(math.log10(reference.probability(*gram)) for gram in grams)
        assert abs(row[4] - expected_score) <= COST_STEP * (2 + len(grams) / 2)

    encode_options = {"common_words": 50, "block_bytes": 5_000}
    train(spark, train_docs, tmp_path / "split", shard_tokens=1_000, **encode_options)
    sharded = NgramModel.load(spark, str(tmp_path / "split"))
    assert sharded.layout.value.split_words > 5
    assert (
        collect_sorted_rows(
            sharded.score(
                sharded.vocabulary.encode(create_docs_df(spark, docs), **encode_options)
            )
        )
        == scores
    )


def test_memory_mapped_trie_probabilities_sum_to_one(spark, tmp_path):
    counts = train(spark, make_plain_docs(60), tmp_path).vocabulary.counts
    allocated = pa.total_allocated_bytes()
    trie = Trie.open(pa.memory_map(str(next(tmp_path.glob("tries/*/*.arrow")))))
    assert pa.total_allocated_bytes() <= allocated
    w = np.arange(counts.n_words + 1)
    unigram_costs = np.rint(np.log10(counts.probabilities(w)) / -COST_STEP).astype(int)
    for u, v in [(0, 1), (5, 5), (400, 2), (counts.n_words, 30)]:
        costs = trie.costs(np.full_like(w, u), np.full_like(w, v), w, unigram_costs)
        assert (10 ** (-COST_STEP * costs)).sum() == pytest.approx(1, abs=0.1)


def test_model_trained_on_empty_corpus_scores_zero(spark, tmp_path):
    model = train(spark, [], tmp_path)
    blocks = model.vocabulary.encode(
        create_docs_df(spark, [Doc(1, "a b"), Doc(2, None)])
    )
    assert collect_sorted_rows(model.score(blocks)) == [
        (1, 3, 0, 0, 0),
        (2, 1, 0, 0, 0),
    ]
    assert model.score(model.vocabulary.encode(create_docs_df(spark, []))).isEmpty()
    with pytest.raises(FileExistsError):
        NgramModel.train(model.vocabulary, blocks, str(tmp_path))
