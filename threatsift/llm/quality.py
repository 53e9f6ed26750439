"""Quality filters calibrated on labelled documents to bound the false rejection rate.

Each rule compares one quality metric with a default limit. Each stratum, such as a language,
scales all these limits by one factor, which is chosen in two steps (Learn then Test):

1. Scan a fixed grid from lenient to strict, certifying factors for as long as an exact binomial
   test rejects the hypothesis that the false rejection rate exceeds the maximum. Fixed-sequence
   testing needs no correction within a stratum; Bonferroni correction is applied across strata.
2. Select the certified factor that makes the fewest errors on the labels.

Nothing is fitted before the test, so all labelled documents serve as the holdout. The guarantee
assumes that they are independent draws from their stratum. All of this runs in Spark SQL.
"""

from collections.abc import Callable, Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    count_if,
    desc,
    exp,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log1p,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from threatsift.llm.words import WORD
from threatsift.operators.ranking import first_per_key
from threatsift.operators.skew import skew_safe_join, repartition_if_small
from threatsift.sources.storage import materialize, temporary_steps

# Base rules, applied in every stratum.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

SYMBOLS = r"[#*$%&|<>]"

# Calibrated rules: (numerator, denominator) metrics mapped to the default limit on their ratio.
Limits = Mapping[tuple[str, str], float]
LIMITS: Limits = MappingProxyType(
    {
        ("n_symbols", "n_words"): 0.1,
        ("n_dup_lines", "n_lines"): 0.3,
        ("n_repeat_words", "n_words"): 0.15,
        ("n_capitals", "word_chars"): 0.15,
        ("word_chars", "n_words"): 10.0,
    }
)

# Factor grid: steps of 0.05, up to 20 times the default limits.
_GRID_STEPS_PER_UNIT = 20
_MAX_GRID_STEP = 400

_TERM_BATCH_SIZE = 1024


def compute_quality_metrics(
    docs: DataFrame, stratum: Column | str = "lang"
) -> DataFrame:
    """Return each document's `doc_id`, `stratum` and quality metrics.

    - `n_words`, `word_chars`: the number of words and of code points in them;
    - `n_symbols`, `n_capitals`: the number of symbols and of uppercase letters;
    - `n_lines`, `n_dup_lines`: lines containing a word, and how many duplicate an earlier line;
    - `n_repeat_words`: words covered by 8-grams that occur more than once;
    - `base_failed`: fewer than 20 words, or more than 30% of them in repeated 8-grams.
    """
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    metrics = repartition_if_small(docs).select(
        "doc_id",
        coalesce(stratum).alias("stratum"),
        regexp_count(text, lit(SYMBOLS)).cast("long").alias("n_symbols"),
        regexp_count(text, lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        inline(transform(array(lines), _line_counts)),
        inline(transform(array(regexp_extract_all(text, lit(WORD), 0)), _word_counts)),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate(
    metrics: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
    limits: Limits = LIMITS,
) -> DataFrame:
    """Choose each stratum's `factor` from `labels` (`doc_id`, `quality`: 1 good, 0 bad).

    With probability at least 1 - `error_probability`, no stratum's factor rejects more than
    `max_false_rejection` of its good documents that pass the base rules. If no certified factor
    rejects more bad documents than good ones, the stratum is omitted and only the base rules
    apply to it. Null is a separate stratum. Ties go to the most lenient factor. Null labels are
    ignored, and a document with conflicting labels counts as good.
    """
    doc_labels = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg((F.max("quality") == 1).alias("is_good"))
    stratum_window = Window.partitionBy("stratum")
    cumulative_window = stratum_window.orderBy(desc("step"))
    with temporary_steps(metrics.sparkSession) as store:
        histogram = store(
            metrics.filter(~col("base_failed"))
            .select("doc_id", "stratum", _last_rejecting_step(limits).alias("step"))
            .join(doc_labels, "doc_id")
            .groupBy("stratum", "step")
            .agg(
                count_if("is_good").alias("good"),
                count_if(~col("is_good")).alias("bad"),
            )
        )
        strata = histogram.groupBy("stratum").agg(F.sum("good").alias("n_good"))
        alpha = error_probability / max(strata.count(), 1)
        critical_value = binomial_critical_value(
            col("n_good"), max_false_rejection, alpha
        )
        strata = store(
            strata.select(
                _stratum_join_key(), "n_good", critical_value.alias("good_allowed")
            )
        )
        candidates = histogram.select(
            _stratum_join_key(),
            "stratum",
            (col("step") / _GRID_STEPS_PER_UNIT).alias("factor"),
            F.sum("good").over(cumulative_window).alias("good_rejected"),
            F.sum("bad").over(cumulative_window).alias("bad_rejected"),
        )
        gain = col("bad_rejected") - col("good_rejected")
        certified = candidates.join(strata, "stratum_key").filter(
            (col("good_rejected") <= col("good_allowed")) & (gain > 0)
        )
        best = first_per_key(certified, ["stratum_key"], [gain.desc(), desc("factor")])
        return materialize(best.drop("stratum_key"))


def judge(metrics: DataFrame, factors: DataFrame, limits: Limits = LIMITS) -> DataFrame:
    """Add the stratum's `factor` and a `kept` flag: base rules pass and no scaled limit is hit."""
    factor_lookup = factors.select(_stratum_join_key(), "factor")
    joined = skew_safe_join(
        metrics.select("*", _stratum_join_key()),
        factor_lookup,
        ["stratum_key"],
        "doc_id",
        how="left",
    )
    is_rejected = coalesce(
        _last_rejecting_step(limits) / _GRID_STEPS_PER_UNIT >= col("factor"), lit(False)
    )
    return joined.withColumn("kept", ~col("base_failed") & ~is_rejected).drop(
        "stratum_key"
    )


def binomial_critical_value(trials: Column, rate: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(trials, rate) <= k) <= alpha, or -1 if there is none.

    Requires alpha < 0.5. Terms are summed in log space, and in batches to keep arrays small.
    """

    def add_term(state: Column, _: Column) -> Column:
        k = state["allowed"] + 1
        high = greatest(state["sum"], state["term"])
        low = least(state["sum"], state["term"])
        log_cdf = high + log1p(exp(low - high))
        next_log_pmf = state["term"] + log((trials - k) / (k + 1) * (rate / (1 - rate)))
        return when(
            exp(log_cdf) <= alpha, make_state(k, next_log_pmf, log_cdf)
        ).otherwise(state)

    def make_state(k: Column, next_log_pmf: Column, log_cdf: Column) -> Column:
        state = struct(k.cast("long"), next_log_pmf, log_cdf)
        return state.cast("struct<allowed: long, term: double, sum: double>")

    def add_batch(state: Column, _: Column) -> Column:
        return aggregate(sequence(lit(1), lit(_TERM_BATCH_SIZE)), state, add_term)

    initial_state = make_state(lit(-1), trials * log1p(lit(-rate)), lit(float("-inf")))
    batches = sequence(lit(0), floor(trials * rate / _TERM_BATCH_SIZE))
    return aggregate(batches, initial_state, add_batch)["allowed"]


def _stratum_join_key() -> Column:
    """Wrap `stratum` in a struct to get a null-safe join key."""
    return struct("stratum").alias("stratum_key")


def _last_rejecting_step(limits: Limits) -> Column:
    """Return the highest grid step whose factor would reject the document."""
    steps = [
        try_divide(*ratio) * (_GRID_STEPS_PER_UNIT / limit)
        for ratio, limit in limits.items()
    ]
    return least(floor(greatest(lit(0), *steps)), lit(_MAX_GRID_STEP))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`, avoiding per-element evaluation in lambdas."""
    return transform(array(value), lambda x: func(x))[0]


def _line_counts(lines: Column) -> Column:
    n_duplicates = size(lines) - size(array_distinct(lines))
    return struct(size(lines), n_duplicates).cast(
        "struct<n_lines: long, n_dup_lines: long>"
    )


def _word_counts(words: Column) -> Column:
    starts = sequence(lit(1), size(words) - (REPEAT_WINDOW - 1))
    windows = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    n_repeated = when(
        size(words) > REPEAT_WINDOW, _evaluate_once(windows, _count_repeated_words)
    ).otherwise(0)
    counts = struct(size(words), length(array_join(words, "")), n_repeated)
    return counts.cast("struct<n_words: long, word_chars: long, n_repeat_words: long>")


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated n-grams, given the n-gram hashes in `windows`."""

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_ngrams, index + offset)["hash"] for offset in (-1, 1)
            )
            return (ngram["hash"] == prev_hash) | (ngram["hash"] == next_hash)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        # Each n-gram adds the words up to the next one's start; `least` skips the final null.
        increments = transform(
            starts,
            lambda start, index: least(get(starts, index + 1) - start, ngram_size),
        )
        return aggregate(increments, lit(0), lambda acc, words: acc + words)

    ngram_size = lit(REPEAT_WINDOW)
    positions = sequence(lit(1), size(windows))
    ngrams = arrays_zip(windows, positions).cast(
        "array<struct<hash: long, start: int>>"
    )
    starts = _evaluate_once(sort_array(ngrams), find_repeated_starts)
    has_repeats = size(array_distinct(windows)) < size(windows)
    return when(has_repeats, _evaluate_once(starts, count_covered_words)).otherwise(0)
