"""Test tokenisation, packing and token files against whole-text tokenizer output."""

import os
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, models

from tests.llm.corpus import (
    create_docs_df,
    make_edge_case_docs,
    sort_rows,
    make_plain_docs,
    collect_sorted_rows,
)
from threatsift.llm import packing, queries, tokenizing
from threatsift.llm.rans import FrequencyTable
from threatsift.llm.token_files import read_checkpoints, read_tokens, write_tokens
from threatsift.llm.tokenizing import TextEncoder

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
DOCS = make_plain_docs(300) + make_edge_case_docs()
TEXT_FRAGMENTS = [
    *"  \n\t\r\x0b\x1c\x85\xa0 　'sAé́Σİ12!🙂東",
    "'ll",
    "the",
    "<|endoftext|>",
]


@cache
def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@cache
def warm_encoder(name):
    return queries.load_encoder(name, end_id=2)


def expected_token_ids(text, name, end_id):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def unpack_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
    )
)
def test_per_word_encoding_matches_whole_text_encoding(name, texts):
    ids, offsets = warm_encoder(name).encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [
        expected_token_ids(t, name, 2) for t in texts
    ]


def test_word_cache_eviction_does_not_change_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 100)
    encoder = queries.load_encoder(BYTES, end_id=2)
    for doc in DOCS[:20] * 2:
        assert encoder.encode(pa.array([doc.text]))[0].tolist() == expected_token_ids(
            doc.text, BYTES, 2
        )


def test_encodes_whole_text_when_tokenizer_merges_across_spaces(tmp_path):
    vocabulary = {"f": 0, " ": 1, "t": 2, "f ": 3, "f t": 4}
    Tokenizer(models.BPE(vocabulary, [("f", " "), ("f ", "t")])).save(
        str(tmp_path / "t.json")
    )
    ids, _ = TextEncoder(str(tmp_path / "t.json"), end_id=9).encode(pa.array(["f t"]))
    assert ids.tolist() == [4, 9]


@given(st.lists(st.integers(1, 12), max_size=80))
def test_each_placement_minimises_sum_of_squares(sizes):
    packer = packing.SumOfSquaresPacker(12, count())
    levels = defaultdict(int)

    def sum_of_squares(window, size):
        new_levels = levels | {window: levels.get(window, 0) + size}
        return sum(
            n * n for level, n in Counter(new_levels.values()).items() if level < 12
        )

    for size in sizes:
        candidates = [
            window for window, level in levels.items() if level + size <= 12
        ] + ["new"]
        best = min(
            (sum_of_squares(window, size), -levels.get(window, 0))
            for window in candidates
        )
        window, offset = packer.place(size)
        assert (
            offset == levels.get(window, 0)
            and (sum_of_squares(window, size), -offset) == best
        )
        levels[window] += size


def test_sequences_contain_each_token_once_with_low_padding(spark):
    def pack_docs(docs_df):
        split_df = packing.tokenise_and_split(
            docs_df, queries.load_encoder(WORDS, 1), 256
        )
        return packing.pack_pieces(split_df, 256, streams=3)

    pieces_df = pack_docs(create_docs_df(spark, DOCS))
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(pieces_df, 256, 0).collect()
    }
    expected = Counter()
    for doc in DOCS:
        ids = expected_token_ids(doc.text, WORDS, 1)
        starts = range(0, len(ids), 256)
        expected.update(
            (doc.doc_id, start, len(ids), *ids[start : start + 256]) for start in starts
        )
    actual, token_counts = Counter(), Counter()
    for piece in pieces_df.orderBy("offset").collect():
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
        ids = unpack_ids(sequences[piece.sequence_id].ids)[piece.offset :][
            : piece.length
        ]
        actual[piece.doc_id, piece.start, piece.doc_tokens, *ids] += 1
    assert actual == expected
    assert token_counts.total() > 0.9 * 256 * len(sequences)
    for sequence_id, row in sequences.items():
        assert unpack_ids(row.ids)[token_counts[sequence_id] :] == [0] * (
            256 - row.n_tokens
        )
        assert len(set(row.doc_ids)) == len(row.doc_ids)
    assert collect_sorted_rows(
        pack_docs(create_docs_df(spark, DOCS[::-1]).repartition(5))
    ) == collect_sorted_rows(pieces_df)


def test_packing_empty_corpus_yields_no_sequences(spark):
    pieces_df = packing.tokenise_and_split(
        create_docs_df(spark, []), queries.load_encoder(WORDS, 1), 256
    )
    assert packing.assemble_sequences(
        packing.pack_pieces(pieces_df, 256, streams=1), 256, 0
    ).isEmpty()


@pytest.mark.parametrize("length", [0, 1, 1023, 1025, 100_000])
@pytest.mark.parametrize("alphabet", [1, 2, 70_000])
def test_rans_coding_is_lossless_and_near_entropy(length, alphabet):
    symbols = np.random.default_rng(length).zipf(1.3, length) % alphabet
    counts = np.bincount(symbols, minlength=alphabet)
    table = FrequencyTable.from_counts(counts)
    states, words = table.encode(symbols)
    assert table.decode(states, words, length).tolist() == symbols.tolist()
    assert 32 * len(words) <= 1.01 * -np.log2(counts[symbols] / max(length, 1)).sum()


def test_rejects_zero_frequency_symbol():
    with pytest.raises(ValueError):
        FrequencyTable.from_counts(np.array([3, 0])).encode(np.array([1]))


def test_token_files_round_trip_in_order_and_detect_corruption(spark, tmp_path):
    docs = random.Random(0).sample(DOCS, len(DOCS))
    write_tokens(
        create_docs_df(spark, docs),
        queries.load_encoder(BYTES, 2),
        str(tmp_path),
        5_000,
        10_000,
    )
    encoded_docs = [
        (doc.doc_id, expected_token_ids(doc.text, BYTES, 2)) for doc in sort_rows(DOCS)
    ]
    starts = accumulate((len(ids) for _, ids in encoded_docs), initial=0)
    expected = [
        (doc_id, start, len(ids), ids)
        for (doc_id, ids), start in zip(encoded_docs, starts)
    ]
    actual = collect_sorted_rows(read_tokens(spark, str(tmp_path)))
    assert [(*row[:3], unpack_ids(row[3])) for row in actual] == expected

    files = sorted(tmp_path.glob("blocks/*"))
    assert len(files) > 4
    assert sum(file.stat().st_size for file in files) < sum(
        len(ids) for _, ids in encoded_docs
    )
    checkpoints_df = read_checkpoints(spark, str(tmp_path)).filter("start > 50000")
    resumed = collect_sorted_rows(read_tokens(spark, str(tmp_path), checkpoints_df))
    assert 0 < len(resumed) < len(actual) and resumed == actual[-len(resumed) :]

    # Flip one bit to simulate corruption.
    content = bytearray(files[1].read_bytes())
    content[len(content) // 2] ^= 1
    files[1].write_bytes(content)
    with pytest.raises(PythonException, match="checksum"):
        read_tokens(spark, str(tmp_path)).collect()


def test_writes_empty_corpus_and_rejects_existing_output(spark, tmp_path):
    write_tokens(
        create_docs_df(spark, []), queries.load_encoder(BYTES, 2), str(tmp_path)
    )
    assert read_tokens(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_tokens(
            create_docs_df(spark, []), queries.load_encoder(BYTES, 2), str(tmp_path)
        )
