"""Exact deduplication against a sharded cuckoo-filter index of document texts.

Only digests are shuffled to the filters. A miss guarantees that a text is new. On a hit, the full
text is compared with the content stored under that digest, so hash collisions cannot lose data.

Texts are compared in full after collapsing each run of ASCII whitespace to one space. Null text
is treated as empty. Duplicate rows are all counted and get the same result. Rows with a null id
are ignored. Empty input gives an empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    explode,
    lit,
    min_by,
    pmod,
    regexp_replace,
    sha2,
    struct,
    substring,
)

from tillhouse.llm.cuckoo import CuckooFilter
from tillhouse.llm.frames import (
    named,
    filter_by_ids,
    salted_join,
    select_texts,
    sanitise_text,
    exclude_ids,
)
from tillhouse.llm.tasks import Batches, map_batches, prepare_workers
from tillhouse.operators.broadcasting import broadcast_if_small
from tillhouse.storage import (
    Location,
    Storage,
    checkpoint,
    escape_glob,
    folder_path,
    workspace,
)

KEYS_PER_SHARD = 100_000
_SHARD_SCHEMA = "shard long, fingerprints binary, keys array<long>"
_CONTENT_SCHEMA = "doc_id long, text string, digest long"
# Single spaces are not matched, because those no-op replacements would dominate the cost.
_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class CuckooIndex:
    """One cuckoo filter per digest shard, plus the indexed documents and their normalised text.

    The index is immutable: every update returns a new one, so tasks are safe to retry.
    """

    shards: DataFrame
    content: DataFrame
    shard_count: int
    digest_digits: int

    @classmethod
    def empty(
        cls, spark: SparkSession, expected_docs: int, digest_digits: int = 15
    ) -> CuckooIndex:
        """Create an empty index sized for `expected_docs`, keyed by up to 15 SHA-256 hex digits."""
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        shard_count = max(
            min(expected_docs, num_partitions),
            math.ceil(expected_docs / KEYS_PER_SHARD),
            1,
        )
        empty_dfs = (
            spark.createDataFrame([], schema).limit(0)
            for schema in (_SHARD_SCHEMA, _CONTENT_SCHEMA)
        )
        return cls(*empty_dfs, shard_count, digest_digits)

    def insert(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> tuple[CuckooIndex, DataFrame]:
        """Insert documents and return the new index and a deduplication result for each row.

        The result columns are `doc_id, keep_id, group_size, kept, text_sha256`. If a text is
        already indexed, the existing document is kept; otherwise the smallest id is kept.
        `group_size` is the number of rows in `docs` with that text.
        """
        incoming = self._digested(
            select_texts(docs, id_col, text_col).where("doc_id IS NOT NULL")
        )
        with workspace(docs.sparkSession) as work:
            digests = work.stage(incoming.drop("text"))
            changes = map_batches(
                digests.select("digest"), _count_digests, "digest long, change long"
            )
            shards = self._changed(changes)
            hits = work.stage(shards.select(explode("hits").alias("digest")))
            candidate_ids = salted_join(digests, hits, ["digest"], "left_semi").select(
                "doc_id"
            )
            candidate_ids = work.stage(candidate_ids)
            candidates = work.stage(filter_by_ids(incoming, candidate_ids))
            groups = work.stage(self._equal_texts(candidates, hits))
            verified = salted_join(
                candidates, groups, ["digest", "text"], sizes=groups
            ).drop("text")
            unique_docs = exclude_ids(digests, candidate_ids).withColumns(
                {"keep_id": col("doc_id"), "count": lit(1), "live": lit(False)}
            )
            results = checkpoint(unique_docs.unionByName(verified))
        is_kept = col("doc_id") == col("keep_id")
        new_keys = results.where(is_kept & ~col("live")).select("doc_id", "text_sha256")
        new_docs = (
            incoming.join(new_keys, new_keys.columns, "left_semi")
            .drop("text_sha256")
            .distinct()
        )
        index = replace(
            self, shards=shards.drop("hits"), content=self.content.unionByName(new_docs)
        )
        group_size = col("count").alias("group_size")
        return index, results.select(
            "doc_id", "keep_id", group_size, is_kept.alias("kept"), "text_sha256"
        )

    def delete(self, docs: DataFrame, id_col: str = "doc_id") -> CuckooIndex:
        """Delete indexed documents by id, so that their texts are treated as new again."""
        ids = checkpoint(docs.select(named(id_col).cast("long")))
        content = exclude_ids(self.content, ids)
        unreferenced = filter_by_ids(self.content, ids).join(
            content, "digest", "left_anti"
        )
        shards = self._changed(unreferenced.selectExpr("digest", "-1L AS change"))
        return replace(self, shards=shards.drop("hits"), content=content)

    def save(self, location: Location) -> None:
        """Write the index to a new folder, with content partitioned by shard, sorted by digest."""
        spark = self.shards.sparkSession
        settings = spark.range(1).select(
            lit(self.shard_count).alias("shard_count"),
            lit(self.digest_digits).alias("digest_digits"),
        )
        content = self.content.repartition(self._shard()).sortWithinPartitions("digest")
        with Storage(spark).publishing(folder_path(location)) as folder:
            settings.write.parquet(f"{folder}/settings")
            self.shards.write.parquet(f"{folder}/shards")
            content.write.parquet(f"{folder}/content")

    @classmethod
    def load(cls, spark: SparkSession, location: Location) -> CuckooIndex:
        folder = escape_glob(folder_path(location))
        shards, content, settings = (
            spark.read.parquet(f"{folder}/{name}")
            for name in ("shards", "content", "settings")
        )
        return cls(shards, content, **settings.first().asDict())

    def _digested(self, df: DataFrame) -> DataFrame:
        digest = conv(substring("text_sha256", 1, self.digest_digits), 16, 10).cast(
            "long"
        )
        return (
            df.withColumn("text", _normalise_whitespace(col("text")))
            .withColumn("text_sha256", sha2("text", 256))
            .withColumn("digest", digest)
        )

    def _shard(self) -> Column:
        return pmod("digest", lit(self.shard_count))

    def _changed(self, changes: DataFrame) -> DataFrame:
        prepare_workers(changes.sparkSession)
        by_shard = changes.withColumn("shard", self._shard()).groupBy("shard")
        cogrouped = by_shard.cogroup(self.shards.groupBy("shard"))
        return checkpoint(
            cogrouped.applyInArrow(_update_shard, f"{_SHARD_SCHEMA}, hits array<long>")
        )

    def _equal_texts(self, candidates: DataFrame, hits: DataFrame) -> DataFrame:
        """Group candidates and indexed documents with matching digests by their full text."""
        existing = self.content.join(broadcast_if_small(hits), "digest", "left_semi")
        combined = candidates.unionByName(
            existing.withColumnRenamed("doc_id", "live_id"), True
        )
        return combined.groupBy("digest", "text").agg(
            coalesce(F.min("live_id"), F.min("doc_id")).alias("keep_id"),
            count("doc_id").alias("count"),
            (count("live_id") > 0).alias("live"),
        )


def find_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return per-row deduplication results using a new index; see `CuckooIndex.insert`."""
    return CuckooIndex.empty(docs.sparkSession, docs.count()).insert(
        docs, id_col, text_col
    )[1]


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deduplicate by text, keeping the smallest id. Rows with a null id are always kept."""
    duplicates = find_exact_duplicates(docs, id_col, text_col).where("group_size > 1")
    duplicate_ids = checkpoint(duplicates.select("doc_id"))
    first_row = min_by(struct(*map(named, docs.columns)), named(id_col)).alias("first")
    by_text = filter_by_ids(docs, duplicate_ids, id_col).groupBy(
        _normalise_whitespace(sanitise_text(text_col))
    )
    return exclude_ids(docs, duplicate_ids, id_col).union(
        by_text.agg(first_row).select("first.*")
    )


def _normalise_whitespace(text: Column) -> Column:
    return regexp_replace(text, _WHITESPACE_PATTERN, " ")


def _count_digests(batches: Batches) -> Batches:
    """Pre-aggregate digests per batch, so that heavily duplicated texts do not skew a shard."""
    for batch in batches:
        digests, counts = np.unique(batch["digest"].to_numpy(), return_counts=True)
        yield pa.record_batch({"digest": digests, "change": counts})


def _update_shard(key: tuple, changes: pa.Table, stored: pa.Table) -> pa.Table:
    """Insert digests with a positive `change` and delete the rest; report duplicates in `hits`."""
    state = (
        stored[name][0].as_py() for name in ("fingerprints", "keys") if len(stored)
    )
    cuckoo_filter, hits = CuckooFilter(*state), set()
    for digest, change in sorted(
        zip(*changes.select(["digest", "change"]).to_pydict().values())
    ):
        if change < 0:
            cuckoo_filter.discard(digest)
        elif not cuckoo_filter.add(digest) or change > 1:
            hits.add(digest)
    digest_list_type = pa.list_(pa.int64())
    return pa.table(
        {
            "shard": [key[0].as_py()],
            "fingerprints": [cuckoo_filter.table.tobytes()],
            "keys": pa.array([sorted(cuckoo_filter.keys)], digest_list_type),
            "hits": pa.array([sorted(hits)], digest_list_type),
        }
    )
