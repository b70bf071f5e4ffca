"""Score documents for toxicity with the classifier from `subwords`.

The model is fitted on a bounded sample of labelled documents and broadcast. Scoring is a single
pass over full texts with no shuffle. Every row is scored, including duplicates and rows with a null
id. Null and empty texts score the same as out-of-vocabulary text. Empty input yields empty output.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, xxhash64

from tillhouse.llm.arrays import slice_batches
from tillhouse.llm.frames import bottom_k_sample, named, select_texts, sanitise_text
from tillhouse.llm.subwords import SubwordModel, TrainingConfig, train
from tillhouse.llm.tasks import prepare_workers
from tillhouse.storage import workspace

THRESHOLD = 0.7


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    examples_per_class: int = 10_000,
    bytes_per_class: int = 12_000_000,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train a classifier on the documents labelled 0 or 1, ignoring null and other labels.

    Distinct, untruncated texts are sampled from each class in hash order, up to
    `examples_per_class` or `bytes_per_class`. A text with conflicting labels is treated as toxic.
    """
    hashed_docs = select_texts(docs, id_col, text_col).withColumn(
        "draw", xxhash64("text")
    )
    doc_labels = labels.select(named(id_col), named(label_col).cast("int")).toDF(
        "doc_id", "label"
    )
    doc_sizes = hashed_docs.selectExpr("doc_id", "draw", "octet_length(text) AS bytes")
    agg_exprs = ("min(doc_id) AS doc_id", "max(label) AS label", "max(bytes) AS bytes")
    with workspace(docs.sparkSession) as scratch:
        labelled = doc_sizes.join(doc_labels.where("label IN (0, 1)"), "doc_id")
        deduplicated = scratch.stage(
            labelled.groupBy("draw").agg(*map(expr, agg_exprs))
        )
        candidates = deduplicated.where(f"bytes <= {bytes_per_class}")
        non_toxic, toxic = (
            bottom_k_sample(candidates.where(f"label = {label}"), examples_per_class)
            for label in (0, 1)
        )
        cumulative_bytes = expr("sum(bytes) OVER (PARTITION BY label ORDER BY draw)")
        sampled = (
            non_toxic.union(toxic)
            .withColumn("bytes", cumulative_bytes)
            .where(f"bytes <= {bytes_per_class}")
        )
        examples = hashed_docs.join(
            broadcast(scratch.stage(sampled)), ["doc_id", "draw"]
        )
        model = _train_on_examples(
            examples.select("draw", "label", "text").distinct(), config
        )
    pa.default_memory_pool().release_unused()
    return model


def score_toxicity(
    docs: DataFrame,
    model: SubwordModel,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `score` (toxicity probability) and `predicted` (1 if score >= threshold)."""
    scores = docs.select(
        named(id_col).alias("doc_id"), _score_column(docs, model, text_col)
    )
    return scores.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: SubwordModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that score below `threshold`."""
    return docs.where(_score_column(docs, model, text_col) < threshold)


def _train_on_examples(examples: DataFrame, config: TrainingConfig) -> SubwordModel:
    sample = examples.toArrow().sort_by("draw")
    # Arrow's memory pool retains freed memory (here, the unsorted copy) until explicitly released.
    pa.default_memory_pool().release_unused()
    return train(sample["text"], sample["label"].to_numpy(), config)


def _score_column(docs: DataFrame, model: SubwordModel, text_col: str) -> Column:
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        scores = [
            broadcast_model.value.probabilities(batch["text"]) for batch in batches
        ]
        return pa.chunked_array(scores, pa.float64()).combine_chunks()

    return predict_toxicity(sanitise_text(text_col).cast("string")).alias("score")
