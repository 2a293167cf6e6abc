"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage reads the full output of the previous stage and writes Parquet, so losing an executor
requires recomputing at most part of one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, size

from cohortwise.llm.bpe import ByteBpe
from cohortwise.llm.decontamination import drop_contaminated
from cohortwise.llm.lines import TemplatePolicy, clean_recurring_lines
from cohortwise.llm.quality import drop_low_quality
from cohortwise.llm.simhash import MAX_DISTANCE, drop_near_duplicates
from cohortwise.session import build_session
from cohortwise.sources.tables import read_with_stored_schema
from cohortwise.workspace import resolve_output_dir

# Near-duplicates share most of their lines. The SimHash stage keeps the first document in each
# group, so leave that one intact and let that stage drop the near-duplicates it can detect.
BOILERPLATE_POLICY = TemplatePolicy(keep_first=True, near_copy_bits=MAX_DISTANCE)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines and passages. Drop documents that lose every word; keep null texts."""
    return clean_recurring_lines(docs, BOILERPLATE_POLICY)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of near-duplicates. Null and empty texts form a single group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and empty texts are kept."""
    return drop_contaminated(docs, read_with_stored_schema(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` for each row. Null text has no tokens.

    ``is_lossless`` indicates whether decoding the token ids reproduces the original bytes.
    """
    round_trip_col = ByteBpe(spark).encode_and_decode("text")
    return docs.select("doc_id", "text", round_trip_col.alias("coded")).select(
        "doc_id",
        size("coded.ids").cast("bigint").alias("n_tokens"),
        col("coded.ids").alias("token_ids"),
        expr("coded.decoded = binary(coalesce(text, ''))").alias("is_lossless"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", cut_boilerplate),
    ("simhash_near_dedup", keep_one_near_copy),
    ("decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes to a new subdirectory of ``output_dir``, which defaults to a unique path
    under the checkpoint directory.
    """
    run_dir = resolve_output_dir(spark, output_dir)
    docs = read_with_stored_schema(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        stage_df = stage(spark, docs, sf_dir)
        path = f"{run_dir}/{stage_number}-{name}"
        stage_df.write.parquet(path)
        docs = spark.read.schema(stage_df.schema).parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with the documents and benchmark tables"
    )
    parser.add_argument("output_dir", help="where each stage writes its table")
    args = parser.parse_args()
    encoded_df = run(build_session(), args.data_dir, args.output_dir)
    encoded_df.agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
