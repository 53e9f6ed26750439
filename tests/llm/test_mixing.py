from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    Doc,
    create_docs_df,
    make_edge_case_docs,
    make_plain_docs,
    collect_sorted_rows,
    split_words,
)
from threatsift.llm.mixing import MixConfig, permute, plan_mix

RECIPE = MixConfig((5, 2, 1), share=1.5, max_epochs=2, block_words=64, shard_blocks=50)
DOCS = make_plain_docs(300) + make_edge_case_docs() + [Doc(2000, None, source="silent")]


def count_words_by_source(docs):
    word_counts = Counter()
    for doc in docs:
        word_counts[doc.source] += len(split_words(doc.text))
    return word_counts


def expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[n % 3] for n, name in enumerate(names)}
    capped, budget = {}, 1.5 * sizes.total()
    while True:
        scale = (budget - sum(capped.values())) / sum(
            weights[n] for n in names if n not in capped
        )
        next_capped = {
            n: 2 * sizes[n] for n in names if scale * weights[n] > 2 * sizes[n]
        }
        if next_capped == capped:
            return {name: capped.get(name, scale * weights[name]) for name in names}
        capped = next_capped


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(create_docs_df(spark, DOCS), RECIPE)


def test_sources_meet_targets_without_exceeding_max_epochs(mix):
    sizes = count_words_by_source(DOCS)
    by_id = {doc.doc_id: doc for doc in DOCS}
    targets = expected_targets(sizes)
    sampled_words = Counter()
    rows = mix.taken().collect()
    assert len(rows) == len(DOCS)
    for row in rows:
        doc = by_id[row.doc_id]
        assert (row.size, row.source_size) == (
            len(split_words(doc.text)),
            sizes[doc.source],
        )
        assert (
            row.target == pytest.approx(targets[doc.source])
            and row.taken <= 2 * row.size
        )
        sampled_words[doc.source] += row.taken
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)


def test_shards_are_full_mixed_and_use_a_block_once_per_epoch(mix):
    spans = mix.spans.collect()
    slots = Counter()
    for span in spans:
        slots[span.shard * 50 + span.slot] += span.words
    assert sorted(slots) == list(range(len(slots))) and max(slots.values()) == 64
    assert sum(n_words < 64 for n_words in slots.values()) <= 2 * len(
        count_words_by_source(DOCS)
    )
    assert len({(span.position, span.first_word, span.epoch) for span in spans}) == len(
        spans
    )
    source_by_id = {doc.doc_id: doc.source for doc in DOCS}
    assert len({source_by_id[span.doc_id] for span in spans if span.shard == 0}) >= 4


def test_mixed_corpus_contains_exactly_the_sampled_words(spark, mix):
    docs_df = create_docs_df(spark, DOCS)
    mixed_df = mix.apply(docs_df)
    assert mixed_df.columns == docs_df.columns
    rows = mixed_df.collect()
    texts = {doc.doc_id: doc.text for doc in DOCS}
    targets = {
        name: size
        for name, size in expected_targets(count_words_by_source(DOCS)).items()
        if size
    }
    assert dict(count_words_by_source(rows)) == pytest.approx(targets, abs=0.5)
    for row in rows:
        original_words = iter(split_words(texts[row.doc_id]))
        assert all(word in original_words for word in split_words(row.text))
    assert sum(row.text == texts[row.doc_id] for row in rows) > len(DOCS)


def test_mix_is_independent_of_input_order_and_partitioning(spark, mix):
    rerun = plan_mix(create_docs_df(spark, DOCS[::-1]).repartition(7), RECIPE)
    assert collect_sorted_rows(rerun.spans.drop("identity")) == collect_sorted_rows(
        mix.spans.drop("identity")
    )


def test_weights_by_source_name(spark):
    docs = [
        Doc(n, "word " * 100, source=source)
        for n, source in enumerate(["a", "b", None])
    ]
    sampled_df = plan_mix(
        create_docs_df(spark, docs), MixConfig({"a": 3, None: 1}, share=0.4)
    ).taken()
    assert collect_sorted_rows(sampled_df, "doc_id", "taken") == [
        (0, 90),
        (1, 0),
        (2, 30),
    ]
    with pytest.raises(ValueError):
        MixConfig({"a": 0})


@pytest.mark.parametrize("size", [1, 2, 97, 1000])
def test_indexes_are_permuted(spark, size):
    permuted_cols = [permute(col("id"), lit(size), lit(key)) for key in (1, 2)]
    first, second = zip(*spark.range(size).select(*permuted_cols).collect())
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 3 or sum(a == b for a, b in zip(first, second)) < 8


def test_empty_input(spark):
    mix = plan_mix(create_docs_df(spark, []), RECIPE)
    assert mix.taken().isEmpty() and mix.apply(create_docs_df(spark, [])).isEmpty()
