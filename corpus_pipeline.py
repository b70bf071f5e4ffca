"""Five-stage pipeline that turns raw documents into a packing manifest for training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py SOURCE TARGET

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the table directory with the labelled
training data for both classifiers. Each stage's output is written as Parquet and read by the next.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import exact_dedup, near_dedup, quality, queries, toxicity
from tillhouse.session import build_session
from tillhouse.sources.tables import open_tables
from tillhouse.storage import output_folder, write_and_read_back


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that importance resampling does not select."""
    selection = queries.select_by_quality(docs, open_tables(spark, sf_dir))
    return quality.drop_unselected(docs, selection)


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier and drop the documents it flags."""
    tables = open_tables(spark, sf_dir)
    model = toxicity.fit_toxicity(tables.table("documents"), tables.table("labels"))
    return toxicity.drop_toxic(docs, model)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping one document per distinct text."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_first_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping one document per cluster."""
    return near_dedup.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece a sequence and an offset."""
    return queries.build_packing_manifest(docs)


PIPELINE_STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_harmless),
    ("exact_dedup", keep_first_copies),
    ("near_dedup", keep_first_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each result to a new subdirectory of `output_dir`."""
    output_root = output_folder(spark, output_dir, "corpus")
    docs = open_tables(spark, sf_dir).table("documents")
    for name, stage in PIPELINE_STAGES:
        docs = write_and_read_back(
            stage(spark, docs, sf_dir), f"{output_root}/{name}.parquet"
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.source, arguments.target)
