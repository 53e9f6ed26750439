"""Compression-based language identification.

Each language has a raw-content zstandard dictionary of its most frequent words, and a text is
assigned the language whose dictionary compresses it best. Texts are normalized to lowercase words
and compressed in short passages, because a long text would otherwise match against its own
content instead of the dictionary.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    array_join,
    array_remove,
    arrow_udf,
    col,
    collect_list,
    desc,
    explode,
    octet_length,
    sort_array,
    split,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from threatsift.functions.constants import typed_literal
from threatsift.llm.arrays import run_starts
from threatsift.llm.tasks import (
    to_binary_array,
    flatten_bytes,
    prepare_for_python_udf,
    share,
    chunk_texts,
)
from threatsift.llm.words import PUNCTUATION_SPLIT_TABLE
from threatsift.operators.ranking import first_per_key, top_n_per_key

UNDETERMINED = "und"

# Every task holds all dictionaries in memory, so exceeding this limit raises an error.
MAX_LANGUAGES = 500

# Minimum relative margin between the best and second-best compressed sizes.
MIN_MARGIN = 0.01

# The margin at which the confidence score is 0.5.
_HALF_CONFIDENCE_MARGIN = 0.02

_PASSAGE_BYTES = 1024
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier backed by one compression dictionary per language."""

    dictionaries: Broadcast

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        texts_per_language: int = 1_000,
        dictionary_bytes: int = 64 << 10,
    ) -> "LanguageIdentifier":
        """Train on documents with a non-null `lang` and at least one letter in `text`.

        Each language is fitted on at most `texts_per_language` distinct, untruncated texts,
        sampled by hash. Words with the highest document frequency go at the end of the
        dictionary, where back-references are cheapest.
        """
        valid_df = docs.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
        sample_df = _sample_per_language(
            valid_df.select("lang", "text"), texts_per_language
        )
        words = array_remove(array_distinct(split(_normalise_column("text"), " ")), "")
        grouped = sample_df.select("lang", explode(words).alias("word")).groupBy(
            "lang", "word"
        )
        window = Window.partitionBy("lang").orderBy(desc("count"), "word")
        entry = when(col("depth") < dictionary_bytes, struct("depth", "word"))
        dictionary_df = (
            grouped.count()
            .withColumn("depth", F.sum(octet_length("word") + 1).over(window))
            .groupBy("lang")
            .agg(array_join(sort_array(collect_list(entry), asc=False)["word"], " "))
        )
        contents = {
            lang: f" {words} ".encode()
            for lang, words in sorted(dictionary_df.collect())
        }
        return cls(share(docs.sparkSession, _Dictionaries(contents)))

    def guess(self, text: Column | str) -> Column:
        """Return a struct of the predicted language, `lang_pred`, and its `margin` over the next.

        Ties go to the language that sorts first, with margin 0. A single-language model gives
        margin 1. The result is 'und' with margin 0 if the text is null or has no letters, or if
        the model has no languages.
        """
        dictionaries = self.dictionaries

        @arrow_udf("lang_pred string, margin double")
        def predict_language(texts: pa.Array) -> pa.Array:
            return dictionaries.value.guess(texts)

        return predict_language(text)

    def identify(self, docs: DataFrame, min_margin: float = MIN_MARGIN) -> DataFrame:
        """Predict the language of each document.

        Returns `doc_id`, `lang_pred`, `score`, `margin` and `rejected`. The score ranges from 0
        to 1 and increases with the margin.
        """
        predictions_df = prepare_for_python_udf(docs).select(
            "doc_id", self.guess("text").alias("guess")
        )
        margin = col("guess.margin")
        return predictions_df.select(
            "doc_id",
            "guess.lang_pred",
            (margin / (margin + _HALF_CONFIDENCE_MARGIN)).alias("score"),
            margin,
            (margin < min_margin).alias("rejected"),
        )

    def drop_unclear(
        self, docs: DataFrame, min_margin: float = MIN_MARGIN
    ) -> DataFrame:
        """Filter out documents with a margin below `min_margin`, preserving all columns."""
        return prepare_for_python_udf(docs).filter(
            self.guess("text")["margin"] >= min_margin
        )


def normalise(texts: pa.Array) -> pa.Array:
    """Return each text's lowercase words as bytes, separated and surrounded by single spaces."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    padded = (
        np.insert(data, np.repeat(offsets, 2)[1:-1], 32)
        .tobytes()
        .translate(PUNCTUATION_SPLIT_TABLE)
    )
    data = np.frombuffer(padded, np.uint8)
    offsets = offsets + 2 * np.arange(len(offsets))
    keep_mask = (data != 32) | run_starts(data)
    keep_mask[offsets[:-1]] = True
    return to_binary_array(
        data[keep_mask], offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    )


class _Dictionaries:
    def __init__(self, contents: dict[str, bytes]):
        self.contents = contents

    def guess(self, texts: pa.Array) -> pa.StructArray:
        labels = pa.array([*self.contents, UNDETERMINED])
        best = np.full(len(texts), len(self.contents))
        margins = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
        has_letter = has_letter.to_numpy(zero_copy_only=False)
        for chunk in chunk_texts(texts) if self.contents else ():
            sizes = self.compressed_sizes(texts[chunk])
            ranked = np.sort(
                np.vstack([sizes, np.full(sizes.shape[1], np.inf)]), axis=0
            )
            np.copyto(best[chunk], sizes.argmin(axis=0), where=has_letter[chunk])
            np.copyto(
                margins[chunk], 1 - ranked[0] / ranked[1], where=has_letter[chunk]
            )
        return pa.StructArray.from_arrays(
            [labels.take(best), margins], ["lang_pred", "margin"]
        )

    def compressed_sizes(self, texts: pa.Array) -> np.ndarray:
        """Return compressed sizes in bytes, with shape (n_languages, n_texts)."""
        data, offsets = flatten_bytes(normalise(texts))
        data, passages, text_starts = memoryview(data), [], []
        for begin, end in pairwise(offsets.tolist()):
            text_starts.append(len(passages))
            boundaries = [*range(begin, end, _PASSAGE_BYTES), end]
            passages += [data[start:stop] for start, stop in pairwise(boundaries)]
        sizes = [
            [*map(len, map(compressor.compress, passages))]
            for compressor in self._compressors
        ]
        return np.add.reduceat(sizes, text_starts, axis=1)

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        # Words are short, so allow four-byte matches. Omit headers, which would dilute the margins.
        parameters = zstandard.ZstdCompressionParameters(
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            strategy=zstandard.STRATEGY_GREEDY,
            window_log=18,
            hash_log=16,
            chain_log=16,
            search_log=2,
            min_match=4,
            write_content_size=False,
            write_dict_id=False,
        )

        def build_compressor(content: bytes) -> zstandard.ZstdCompressor:
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=parameters)
            return zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=parameters
            )

        return [build_compressor(content) for content in self.contents.values()]


def _normalise_column(text: Column | str) -> Column:
    @arrow_udf("string")
    def normalise_udf(texts: pa.Array) -> pa.Array:
        return normalise(texts).cast(pa.string())

    return normalise_udf(text)


def _sample_per_language(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample the `sample_size` distinct texts with the lowest hashes for each language.

    Hashes are uniform, so a text's rank can be estimated from its language's distinct count.
    Pre-filtering on that estimate limits the shuffle to about twice the sample size.
    """
    df = df.withColumn("draw", xxhash64("text"))
    counts = dict(
        df.groupBy("lang").agg(approx_count_distinct("draw")).take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"the documents name more than {MAX_LANGUAGES} languages")
    n_distinct = try_element_at(typed_literal(counts, "map<string, long>"), col("lang"))
    expected_rank = (col("draw") / 2.0**64 + 0.5) * n_distinct
    candidates_df = df.filter(expected_rank <= 2 * sample_size + 30)
    deduplicated_df = first_per_key(candidates_df, ["lang", "draw"], ["text"])
    return top_n_per_key(deduplicated_df, ["lang"], ["draw"], sample_size)
