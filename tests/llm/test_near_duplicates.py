import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    Doc,
    create_docs_df,
    make_edge_case_docs,
    sort_rows,
    make_plain_docs,
    collect_sorted_rows,
    split_words,
)
from threatsift.llm.minmax_hash import ShingleSets
from threatsift.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)


def shingles(text, width):
    words = split_words(text, lower=True)
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_near_duplicates(docs, width):
    sets = {doc.doc_id: shingles(doc.text, width) for doc in docs}
    component = {doc_id: doc_id for doc_id in sets}
    for a, b in combinations([doc_id for doc_id in sets if doc_id is not None], 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= 80 * (len(sets[a]) + len(sets[b]) - overlap):
            low, high = sorted([component[a], component[b]])
            component = {
                n: low if label == high else label for n, label in component.items()
            }
    ids = [doc.doc_id for doc in docs]
    return sort_rows((n, len(sets[n]), component[n], n == component[n]) for n in ids)


def make_hard_cases():
    """Generate clusters around the similarity threshold, a transitive chain and boilerplate."""
    rng = random.Random(3)

    def random_words(count):
        return [f"w{rng.getrandbits(40)}" for _ in range(count)]

    base, boilerplate, chain, texts = (
        random_words(120),
        random_words(60),
        random_words(400),
        [],
    )
    for _ in range(150):
        edited = list(base)
        for index in rng.sample(range(120), rng.randint(0, 6)):
            edited[index] = rng.choice(["x", "y"])
        texts.append(edited)
    texts += [boilerplate + random_words(rng.randint(4, 40)) for _ in range(120)]
    texts += [chain[start : start + 100] for start in range(0, 300, 10)]
    lines = [random_words(15) for _ in range(6)]
    texts += [sum(rng.sample(lines, rng.randint(4, 6)), []) for _ in range(80)]
    for _ in range(30):
        short = random_words(8)
        texts += [short, short[:7], short[:3], [word.upper() for word in short[:3]]]
    rng.shuffle(texts)
    return [Doc(2000 + n, " ".join(words)) for n, words in enumerate(texts)]


@pytest.mark.parametrize("crowded", [1, 8, 1000])
def test_connected_components_match_brute_force(spark, crowded):
    docs = make_plain_docs(30) + make_edge_case_docs() + make_hard_cases()
    actual_df = find_near_duplicates(
        create_docs_df(spark, docs), SimilarityConfig(shingle_words=4, crowded=crowded)
    )
    assert collect_sorted_rows(actual_df) == brute_force_near_duplicates(docs, 4)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = make_plain_docs(20) + make_edge_case_docs()
    docs_df = create_docs_df(
        spark, [*docs, Doc(2000, docs[3].text.upper().lower() + " more")]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == sort_rows(
        {(doc.doc_id,) for doc in docs} - {(1011,)}
    )


def test_min_max_hash_is_unbiased_with_lower_variance_than_minhash():
    estimates = []
    for seed in range(1500):
        words = [f"{seed}-{n}" for n in range(4)]
        sets = ShingleSets.of(pa.array([" ".join(words[:3]), " ".join(words[1:])]), 1)
        first, second = sets.signatures(16, seed).T
        estimates.append((first == second).mean())
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.01)
    assert np.var(estimates) < 0.8 * (0.5 * 0.5 / 32)


@pytest.mark.parametrize("docs", [[], [Doc(1, None), Doc(2, " ")]])
def test_empty_input_and_blank_texts(spark, docs):
    assert collect_sorted_rows(
        find_near_duplicates(create_docs_df(spark, docs))
    ) == brute_force_near_duplicates(docs, 5)
