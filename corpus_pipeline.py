"""From raw documents to training sequences, in five stages.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Its
result is written to Parquet and read back, so losing an executor only recomputes one stage.
Every stage except the last preserves its input columns. Null text is treated as empty, and empty
input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from threatsift.llm import queries
from threatsift.llm.language_id import LanguageIdentifier
from threatsift.llm.mixing import plan_mix
from threatsift.llm.near_duplicates import drop_near_duplicates
from threatsift.llm.toxicity import ToxicityModel
from threatsift.sources.storage import materialize, temporary_steps


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels and drop documents above their language's threshold.

    If no document is labelled toxic, nothing is dropped.
    """
    labels = queries.read_labels(spark, sf_dir).filter(~queries.held_out(4))
    model = ToxicityModel.train(docs, labels)
    return model.drop_toxic(docs, model.calibrate(docs, labels))


def remove_unclear_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no confident match to a language in the corpus."""
    return LanguageIdentifier.train(docs).drop_unclear(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at Jaccard similarity >= 0.8 on five-word shingles, keeping the lowest ID."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, trim or drop documents so that each source meets its target word count."""
    mixed_df = plan_mix(docs, queries.MIX_CONFIG).apply(docs)
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences; upsampled documents are packed once per copy."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unclear_language),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the packed sequence segments."""
    docs = queries.read_documents(spark, sf_dir)
    with temporary_steps(spark) as checkpoint:
        for _, stage in STAGES[:-1]:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), arguments.tables).write.parquet(
        arguments.output
    )
