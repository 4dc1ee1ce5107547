"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the previous stage's output and the data folder containing the labels and the
benchmark. All stages but the last preserve their input columns, regardless of column names. Empty
input produces empty output at every stage, and texts are never truncated.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import queries
from candlewick.llm.decontamination import drop_contaminated
from candlewick.llm.pii.redaction import redact_personal_data
from candlewick.llm.quality import drop_low_quality
from candlewick.llm.simhash import drop_near_duplicates
from candlewick.llm.tables import table
from candlewick.runtime import materialized
from candlewick.sources.tables import replace_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Only the text is evaluated, so duplicate rows and nulls in other columns get no special handling.
    """
    return drop_low_quality(docs, queries.train_line_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near duplicates.

    Exact duplicates are reduced to one row, and all null and empty texts form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``, preserving all rows and nulls."""
    redacted_df = redact_personal_data(docs, queries.train_span_model(spark))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target weights, numbering each row's copies in the ``copy`` column.

    Null and empty texts are never sampled, and duplicate rows are sampled identically.
    """
    return queries.build_mixture(spark, sf_dir, docs).sample(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("personal_data", redact),
    ("domain_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each in the shared folder."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir), free_shuffles=True)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write the training mix."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="the Parquet folder to replace")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    replace_table(run(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
