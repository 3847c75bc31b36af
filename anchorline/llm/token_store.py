"""Store a tokenized corpus as Parquet list columns, laid out so that readers fetch only the pages they need.

A store is a directory with two tables. ``shards`` has one row per document, sorted by ``doc_id``, with its token
``ids`` and their ``offset`` in the shard. ``manifest`` has one row per shard, with the total token count of all
preceding shards.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, greatest, least, lit, struct

from anchorline.llm.arrays import to_list_array
from anchorline.llm.frames import frugally, prepare_texts
from anchorline.llm.tokenizing import make_batch_encoder

MAX_BROADCAST_SHARDS = 2_000_000

_SHARDS_SCHEMA = (
    "shard bigint, doc_id bigint, offset bigint, n_tokens bigint, ids array<int>"
)
_MANIFEST_SCHEMA = (
    "shard bigint, shard_documents bigint, shard_tokens bigint, shard_start bigint"
)


@dataclass(frozen=True)
class StorageLayout:
    """Parquet layout settings. Dictionary encoding suits natural text; delta encoding suits slowly increasing ids."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_documents: int = 256

    def writer_options(self) -> dict[str, object]:
        """Return the Parquet writer options. The writer adds page-level column and offset indexes automatically."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            # Check the page size after every row: document lengths vary too much for the writer to estimate it.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 1,
        }


class TokenStore:
    """Reads a token store selectively, by document or by token range."""

    def __init__(self, spark: SparkSession, path: str):
        self._shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
        self.manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (the token offset in the corpus), ``n_tokens`` and ``ids`` for each document.

        Filters on ``doc_id`` are pushed down to skip row groups and pages, and ``ids`` is read only if selected.
        """
        return self._located(self._shards)

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the tokens at corpus positions ``[start, stop)``, as ``doc_id``, ``start``, ``ids`` per document."""
        overlapping_shards = self.manifest.where(
            f"shard_start < {stop} AND shard_start + shard_tokens > {start}"
        )
        shard_key = struct("shard", "shard_start")
        first, last = overlapping_shards.agg(F.min(shard_key), F.max(shard_key)).first()
        doc_filter = lit(False)
        if first and start < stop:
            overlapping_docs = self._located(
                self._shards.where(col("shard").between(first.shard, last.shard))
            )
            overlapping_docs = overlapping_docs.where(
                f"start < {stop} AND start + n_tokens > {start}"
            )
            doc_filter = col("doc_id").between(
                *overlapping_docs.agg(F.min("doc_id"), F.max("doc_id")).first()
            )
        begin = greatest("start", lit(start))
        end = least(col("start") + col("n_tokens"), lit(stop))
        ids = F.slice(
            "ids", (begin - col("start") + 1).cast("int"), (end - begin).cast("int")
        )
        return self._located(self._shards.where(doc_filter)).select(
            "doc_id", begin.alias("start"), ids.alias("ids")
        )

    def _located(self, df: DataFrame) -> DataFrame:
        manifest = (
            broadcast(self.manifest)
            if self.manifest.count() <= MAX_BROADCAST_SHARDS
            else self.manifest
        )
        start = col("shard_start") + col("offset")
        return df.join(manifest, "shard").select(
            "doc_id", start.alias("start"), "n_tokens", "ids"
        )


def write_token_store(
    documents: DataFrame,
    path: str,
    vocabulary: str,
    end_id: int,
    layout: StorageLayout = StorageLayout(),
    shards: int | None = None,
) -> TokenStore:
    """Tokenize each ``text`` in full, append ``end_id``, and write the token ids to a new directory at ``path``.

    ``vocabulary`` is a ``tokenizers`` file. If ``shards`` is not set, Spark sizes the shards like any other shuffle.

    Null or empty texts are stored as just ``end_id``, and long texts are stored untruncated in one row. Rows with a
    null ``doc_id`` are dropped, and duplicate ids are deduplicated by keeping the greatest text. Other columns are
    ignored. Empty input produces an empty store.
    """
    spark = documents.sparkSession
    encode = make_batch_encoder(spark, vocabulary, end_id)

    def encode_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id, tokens_written = None, 0
        for doc_ids, token_ids, offsets in encode(batches):
            shard_id = doc_ids[0] if shard_id is None else shard_id
            columns = [
                np.full_like(doc_ids, shard_id),
                doc_ids,
                tokens_written + offsets[:-1],
                np.diff(offsets),
            ]
            names = ["shard", "doc_id", "offset", "n_tokens", "ids"]
            yield pa.record_batch(
                [*columns, to_list_array(token_ids.astype(np.int32), offsets)], names
            )
            tokens_written += len(token_ids)

    texts = prepare_texts(documents)
    partitioned = (
        texts.repartitionByRange(shards, "doc_id")
        if shards
        else texts.repartitionByRange("doc_id")
    )
    tokenized = partitioned.sortWithinPartitions("doc_id").mapInArrow(
        encode_shard, _SHARDS_SCHEMA
    )
    with frugally(spark):
        tokenized.write.options(**layout.writer_options()).parquet(f"{path}/shards")

    shard_sizes = (
        spark.read.schema(_SHARDS_SCHEMA)
        .parquet(f"{path}/shards")
        .groupBy("shard")
        .agg(
            count("*").alias("shard_documents"), F.sum("n_tokens").alias("shard_tokens")
        )
    )
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col(
        "shard_tokens"
    )
    shard_sizes.withColumn("shard_start", shard_start).write.parquet(f"{path}/manifest")
    return TokenStore(spark, path)
