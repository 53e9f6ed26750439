"""Mix sources to target weights as fixed-size word blocks grouped into shards, in Spark SQL.

1. Each source's documents are concatenated in pseudorandom order and split into fixed-size
   blocks. Only the source's last block may be shorter.
2. Each source gets one ticket per block needed to reach its target. All tickets are shuffled and
   assigned to shards. A shard's per-source counts are thus a multinomial sample conditioned on
   the global totals, which are therefore exact.
3. A source's slots are numbered across shards and mapped to its blocks by a keyed permutation
   of the block indexes, with a new key for each epoch.
4. Slots are joined to blocks on source and block index.

No step collects a whole source in one partition, so large sources do not cause skew.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from threatsift.functions.constants import typed_literal
from threatsift.llm.ordering import with_running_totals
from threatsift.llm.words import SPACE, WORD
from threatsift.operators.ranking import first_per_key
from threatsift.operators.skew import skew_safe_join, repartition_if_small
from threatsift.sources.storage import MaterializeFn, materialize, temporary_steps

# Either a mapping from source name to weight (unlisted sources get 0), or a sequence of weights
# cycled over the sources sorted by name, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

_SHUFFLE_ROUNDS = 64
_TICKETS_PER_ROW = 1 << 16


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `share` times the input word count, up to `max_epochs` per source."""

    weights: Weights
    share: float = 1.0
    max_epochs: int = 1
    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=0) < 0 or sum(weights) <= 0:
            raise ValueError("weights must not be negative, and one must be positive")


@dataclass(frozen=True)
class MixPlan:
    """Assignment of document spans to shard slots. Deterministic for a given input and config.

    `documents` has one row per input row: `position` in the shuffled order, `doc_id`, `size` in
    words, and its source's `source_size` and `target`. `spans` has one row per document span in a
    slot: `shard`, `slot`, `epoch`, `position`, `doc_id`, `first_word` and `words`.
    """

    documents: DataFrame
    spans: DataFrame

    def taken(self) -> DataFrame:
        """Return the number of words sampled from each document as `taken`, including repeats."""
        sampled_counts = self.spans.groupBy("position").agg(
            F.sum("words").alias("taken")
        )
        return self.documents.join(sampled_counts, "position", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Build the mixed corpus from `docs`, with one row per sampled document and epoch.

        Partially sampled texts are trimmed to the sampled words. All other columns are
        unchanged.
        """
        sorted_spans = sort_array(collect_list(struct("first_word", "words")))
        doc_epochs = self.spans.groupBy("position", "identity", "size", "epoch").agg(
            sorted_spans.alias("runs"), F.sum("words").alias("words")
        )
        keyed_docs = docs.select(_document_key(), struct("*").alias("row"))
        joined = doc_epochs.join(
            first_per_key(keyed_docs, ["identity"], ["identity"]), "identity"
        )
        words_with_spaces = regexp_extract_all("row.text", lit(f"{WORD}{SPACE}*"), 0)
        excerpt = transform(array(words_with_spaces), _join_runs)[0]
        text = when(col("words") < col("size"), excerpt).otherwise(col("row.text"))
        return joined.select(col("row").withField("text", text).alias("row")).select(
            "row.*"
        )


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan a weighted mix of documents by `source`, treating null as its own source.

    The word budget is allocated by weight. Each target is capped at `max_epochs` times the source
    size, and the excess is redistributed until no source exceeds its cap. The words sampled from
    a source equal its target, rounded to the nearest word. Empty documents are never sampled.
    """
    word_count = regexp_count(coalesce("text", lit("")), lit(WORD)).cast("long")
    # Non-null key that sorts by source name, nulls last.
    source_key = coalesce(concat(lit("0"), "source"), lit("1"))
    with temporary_steps(docs.sparkSession) as materialize_fn:
        doc_sizes = materialize_fn(
            repartition_if_small(docs).select(
                _document_key(),
                source_key.alias("source_key"),
                word_count.alias("size"),
            )
        )
        sources = materialize_fn(
            _compute_source_targets(doc_sizes, config, materialize_fn)
        )
        order_by = ["source_key", xxhash64(lit(config.seed), "identity"), "identity"]
        sum_exprs = {"position": lit(1), "start": col("size")}
        doc_offsets = with_running_totals(
            doc_sizes, order_by, sum_exprs, materialize_fn
        )
        documents = materialize(
            skew_safe_join(doc_offsets, sources, ["source_key"], salt_by="position")
            .withColumn("doc_id", col("identity.doc_id"))
            .withColumn("start", col("start") - col("source_start"))
        )
        sampled_blocks = materialize_fn(
            _sample_blocks(
                _assign_slots(sources, config, materialize_fn), sources, config
            )
        )
        return MixPlan(
            documents,
            materialize(_compute_spans(documents, sampled_blocks, config.block_words)),
        )


def permute(index: Column, size: Column, key: Column) -> Column:
    """Apply a keyed pseudorandom permutation of [0, size) to `index` (swap-or-not shuffle).

    Each round pairs indexes by reflection around a pivot and swaps each pair based on a hash bit.
    """

    def swap_round(current: Column, round_no: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_no), size) - current, size)
        pair_hash = xxhash64(key, round_no, greatest(current, partner))
        return when(pair_hash < 0, partner).otherwise(current)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_round
    )


def _document_key() -> Column:
    return struct("doc_id", xxhash64("source", "text").alias("content")).alias(
        "identity"
    )


def _div(dividend: Column | str, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        weights_by_key = {
            "1" if name is None else f"0{name}": value
            for name, value in weights.items()
        }
        weight = try_element_at(
            typed_literal(weights_by_key, "map<string, double>"), col("source_key")
        )
        return coalesce(weight, lit(0.0))
    return typed_literal(list(weights), "array<double>")[
        (col("source_no") % len(weights)).cast("int")
    ]


def _compute_source_targets(
    doc_sizes: DataFrame, config: MixConfig, materialize_fn: MaterializeFn
) -> DataFrame:
    """Compute each source's `target`, rounded word `quota` and blocks to sample (`tickets`)."""
    size = col("source_size")
    weight = col("weight")
    sources = doc_sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sum_exprs = {"source_no": lit(1), "source_start": size}
    sources = with_running_totals(sources, ["source_key"], sum_exprs, materialize_fn)
    sources = materialize_fn(
        sources.withColumn("weight", _source_weight(config.weights))
    )
    cap = size * config.max_epochs
    target = least(
        cap.cast("double"), weight * _words_per_weight(sources, config, materialize_fn)
    )
    quota = col("quota")
    divisor = greatest(size, lit(1))
    block_size = config.block_words
    n_tickets = _div(quota, divisor) * col("blocks") + _div(
        quota % divisor + block_size - 1, block_size
    )
    return (
        sources.withColumns(
            {"target": target, "blocks": _div(size + block_size - 1, block_size)}
        )
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("tickets", n_tickets)
    )


def _words_per_weight(
    sources: DataFrame, config: MixConfig, materialize_fn: MaterializeFn
) -> float:
    """Return the words per unit of weight after redistributing the excess of capped sources.

    Uses water-filling: sources reach their cap in order of size / weight. Assuming exactly the
    first i are capped gives a lower bound that is tight for the true i, so take the maximum.
    """
    size = col("source_size")
    weight = col("weight")
    total_words, total_weight = sources.agg(F.sum(size), F.sum(weight)).first()
    if not total_weight:
        return 0.0
    sum_exprs = {"full_words": size * config.max_epochs, "full_weight": weight}
    ranked = with_running_totals(
        sources.filter(weight > 0),
        [size / weight, "source_no"],
        sum_exprs,
        materialize_fn,
    )
    lower_bound = try_divide(
        config.share * total_words - col("full_words"),
        total_weight - col("full_weight"),
    )
    return ranked.agg(F.max(lower_bound)).first()[0]


def _assign_slots(
    sources: DataFrame, config: MixConfig, materialize_fn: MaterializeFn
) -> DataFrame:
    """Assign each (`shard`, `slot`) a source and a sample index within that source (`draw`)."""
    chunk_start = col("first")
    n_tickets = col("tickets")
    chunk_starts = sequence(lit(0), n_tickets - 1, lit(_TICKETS_PER_ROW))
    ticket_ids = sequence(
        chunk_start, least(chunk_start + _TICKETS_PER_ROW, n_tickets) - 1
    )
    tickets = (
        sources.filter(n_tickets > 0)
        .select("source_no", n_tickets, explode(chunk_starts).alias("first"))
        .repartition(
            sources.sparkSession.sparkContext.defaultParallelism,
            "source_no",
            chunk_start,
        )
        .select("source_no", explode(ticket_ids).alias("ticket"))
    )
    order_by = [
        xxhash64(lit(config.seed), "source_no", "ticket"),
        "source_no",
        "ticket",
    ]
    slots = materialize_fn(
        with_running_totals(
            tickets, order_by, {"dealt": lit(1)}, materialize_fn
        ).select(
            "source_no",
            _div("dealt", config.shard_blocks).alias("shard"),
            (col("dealt") % config.shard_blocks).alias("slot"),
        )
    )
    counts = slots.groupBy("source_no", "shard").count()
    running_count = F.sum("count").over(
        Window.partitionBy("source_no").orderBy("shard")
    )
    counts = counts.select(
        "source_no", "shard", (running_count - col("count")).alias("first_draw")
    )
    index_in_shard = (
        row_number().over(Window.partitionBy("source_no", "shard").orderBy("slot")) - 1
    )
    return slots.join(counts, ["source_no", "shard"]).select(
        "source_no", "shard", "slot", (col("first_draw") + index_in_shard).alias("draw")
    )


def _sample_blocks(
    slots: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Select each slot's `block` and its exclusive end offset in the source's words (`used`).

    The partial block comes last in each epoch, so the word count of all earlier samples is known.
    The last sample is truncated to the remaining quota.
    """
    block_size = config.block_words
    source_size = col("source_size")
    epoch = _div("draw", col("blocks"))
    index_in_epoch = col("draw") % col("blocks")
    full_blocks = _div(source_size, block_size)
    keyed_slots = skew_safe_join(
        slots, sources, ["source_no"], salt_by="draw"
    ).withColumn("epoch_key", xxhash64(lit(config.seed), "source_key", epoch))
    permuted = permute(index_in_epoch, full_blocks, col("epoch_key"))
    remaining_quota = col("quota") - epoch * source_size - index_in_epoch * block_size
    return keyed_slots.withColumn(
        "block", when(index_in_epoch < full_blocks, permuted).otherwise(index_in_epoch)
    ).select(
        "source_no",
        "block",
        "shard",
        "slot",
        epoch.alias("epoch"),
        (col("block") * block_size + least(remaining_quota, lit(block_size))).alias(
            "used"
        ),
    )


def _compute_spans(
    documents: DataFrame, sampled_blocks: DataFrame, block_size: int
) -> DataFrame:
    doc_start = col("start")
    doc_end = col("start") + col("size")
    blocks = explode(
        sequence(_div(doc_start, block_size), _div(doc_end - 1, block_size))
    )
    doc_blocks = documents.filter(col("size") > 0).withColumn("block", blocks)
    span_start = greatest(doc_start, col("block") * block_size)
    return (
        doc_blocks.join(sampled_blocks, ["source_no", "block"])
        .withColumns(
            {
                "first_word": span_start - doc_start,
                "words": least(doc_end, "used") - span_start,
            }
        )
        .filter(col("words") > 0)
        .select(
            *("shard", "slot", "epoch", "position", "doc_id", "identity", "size"),
            *("first_word", "words"),
        )
    )


def _join_runs(words: Column) -> Column:
    slices = transform(
        "runs", lambda span: F.slice(words, span["first_word"] + 1, span["words"])
    )
    return array_join(flatten(slices), "")
