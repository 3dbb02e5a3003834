"""Write and read a corpus as a single stream of token ids in plane-compressed blocks.

A token folder contains:

* ``blocks``: one row per block, with its planes (see :mod:`skytally.llm.planes`) and the documents
  that overlap it. Each task writes one *shard* of consecutive blocks, all the same size except the
  last. Blocks are stored as uncompressed Parquet so that Spark can commit them on any storage.
* ``index``: each block's global ``start`` offset, document id range and file name.
* ``manifest.json``: the codec and the totals. It is written last and serves as a success marker.
"""

from __future__ import annotations

import dataclasses
import hashlib
import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skytally.llm.corpus import text_hash
from skytally.llm.encoding import Encoder
from skytally.llm.planes import PlaneCodec
from skytally.llm.tasks import Batches, slice_batches, cache_per_worker
from skytally.operators.joins import broadcast_if_small
from skytally.sources.filesystem import SharedPath

DEFAULT_CODEC = PlaneCodec()

_TEXT_BATCH_SIZE = 1 << 21
# ``offset`` and ``doc_offsets`` are token offsets relative to the start of the shard.
_BLOCK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "offset": pa.int64(),
        "n_ids": pa.int64(),
        "planes": pa.list_(pa.binary()),
        "doc_ids": pa.list_(pa.int64()),
        "doc_offsets": pa.list_(pa.int64()),
    }
)
_FRAGMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "offset": pa.int64(),
        "ids": pa.binary(),
    }
)
# Small row groups let a reader fetch a few blocks without scanning the whole file.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_tokens(
    docs: DataFrame,
    target: str,
    tokenizer_file: str | os.PathLike,
    end_id: int,
    codec: PlaneCodec = DEFAULT_CODEC,
) -> TokenFolder:
    """Tokenize each ``text`` in full, append ``end_id`` and write the ids sorted by ``doc_id``.

    ``target`` must not already contain a token folder. ``tokenizer_file`` is read on the driver.
    The texts are shuffled once for the sort; the token ids are never shuffled.

    A null or empty text produces only the end id. Null document ids sort last, ties are broken by
    text hash, and duplicate rows are kept. Other columns are ignored. Empty input produces a
    folder with no blocks.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(spark, Encoder, tokenizer_json)

    def encode_shard(batches: Batches) -> Batches:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        builder = _BlockBuilder(TaskContext.get().partitionId(), codec)
        for batch in slice_batches(batches, _TEXT_BATCH_SIZE):
            ids, offsets = get_encoder().encode(batch["text"])
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            builder.add(
                batch["doc_id"].to_pylist(), np.diff(offsets) + 1, terminated_ids
            )
            yield from builder.blocks(at_least=codec.block_ids)
        yield from builder.blocks(at_least=1)

    # The input partition id is the last key only so that heavily duplicated rows can span shards.
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "origin"]
    blocks = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .withColumns({"text_hash": text_hash(), "origin": F.spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
        .mapInArrow(encode_shard, from_arrow_schema(_BLOCK_SCHEMA))
    )
    blocks.write.options(**_PARQUET_OPTIONS).parquet(f"{target}/blocks")
    _build_block_index(_read_blocks(spark, target)).write.parquet(f"{target}/index")

    totals = (
        spark.read.parquet(f"{target}/index").agg(F.count("*"), F.sum("n_ids")).first()
    )
    manifest = {
        "codec": dataclasses.asdict(codec),
        "tokenizer_sha256": hashlib.sha256(tokenizer_json.encode()).hexdigest(),
        "end_id": end_id,
        "n_blocks": totals[0],
        "n_ids": totals[1] or 0,
    }
    SharedPath(spark, f"{target}/manifest.json").create_text(
        json.dumps(manifest, indent=2)
    )
    return TokenFolder(spark, target)


class TokenFolder:
    """Reader for :func:`write_tokens` output. ``ids`` are little-endian uint32 values."""

    def __init__(self, spark: SparkSession, path: str):
        manifest_path = SharedPath(spark, f"{path}/manifest.json")
        if not manifest_path.exists():
            raise FileNotFoundError(f"{path} is not a complete token folder")
        self.manifest = json.loads(manifest_path.read_text())
        self.index = spark.read.parquet(f"{path}/index")
        self._codec = PlaneCodec(**self.manifest["codec"])
        self._blocks = _read_blocks(spark, path)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

        Only the few documents that span a block boundary are shuffled, to merge their fragments.
        """
        shard_starts = self.index.where(F.col("offset") == 0).select("shard", "start")
        blocks = self._blocks.join(broadcast_if_small(shard_starts), "shard")
        codec = self._codec

        def read_fragments(complete: bool) -> DataFrame:
            return blocks.mapInArrow(
                lambda batches: (
                    _decode_fragments(block, codec, complete)
                    for block in _iter_rows(batches)
                ),
                from_arrow_schema(_FRAGMENT_SCHEMA),
            )

        sorted_fragments = F.sort_array(F.collect_list(F.struct("offset", "ids")))[
            "ids"
        ]
        merged_ids = F.aggregate(
            sorted_fragments, F.lit(b""), lambda acc, x: F.concat(acc, x)
        )
        spanning_docs = (
            read_fragments(False)
            .groupBy("doc_id", "start", "n_tokens")
            .agg(merged_ids.alias("ids"))
        )
        return read_fragments(True).drop("offset").unionByName(spanning_docs)

    def between(self, start: int, stop: int) -> DataFrame:
        """Return the tokens in ``[start, stop)`` as one row of ``start`` and ``ids`` per block.

        Blocks are pruned using the index, so only those overlapping the range are decompressed.
        """
        index_entries = self.index.where(
            (F.col("start") < stop) & (F.col("start") + F.col("n_ids") > start)
        )
        first_shard, last_shard = index_entries.agg(
            F.min("shard"), F.max("shard")
        ).first()
        blocks = self._blocks.where(
            F.col("shard").between(first_shard, last_shard)
        ).join(
            broadcast_if_small(index_entries.select("shard", "offset", "start")),
            ["shard", "offset"],
        )
        codec = self._codec

        def decode_range(batches: Batches) -> Batches:
            for block in _iter_rows(batches):
                ids = codec.unpack(block["planes"], block["n_ids"])
                n_skipped = max(0, start - block["start"])
                id_bytes = ids[n_skipped : stop - block["start"]].tobytes()
                yield pa.record_batch(
                    {"start": [block["start"] + n_skipped], "ids": [id_bytes]}
                )

        return blocks.mapInArrow(decode_range, "start bigint, ids binary")


class _BlockBuilder:
    """Buffers one task's tokenized documents and splits them into blocks."""

    def __init__(self, shard_id: int, codec: PlaneCodec):
        self._number, self._codec = shard_id, codec
        self._written = 0
        self._ids = np.empty(0, np.uint32)
        self._doc_ids: list[int | None] = []
        self._doc_offsets = np.zeros(1, np.int64)

    def add(
        self, doc_ids: list[int | None], lengths: np.ndarray, ids: np.ndarray
    ) -> None:
        self._ids = np.concatenate([self._ids, ids])
        self._doc_ids += doc_ids
        self._doc_offsets = np.append(
            self._doc_offsets, self._doc_offsets[-1] + np.cumsum(lengths)
        )

    def blocks(self, at_least: int) -> Batches:
        """Yield blocks while the buffer holds ``at_least`` or more token ids."""
        while len(self._ids) >= at_least:
            ids, self._ids = np.split(self._ids, [self._codec.block_ids])
            offset, self._written = self._written, self._written + len(ids)
            n_started = np.searchsorted(self._doc_offsets, self._written)
            doc_fields = self._doc_ids[:n_started], self._doc_offsets[: n_started + 1]
            row = (self._number, offset, len(ids), self._codec.pack(ids), *doc_fields)
            yield pa.record_batch([[value] for value in row], schema=_BLOCK_SCHEMA)
            n_ended = np.searchsorted(self._doc_offsets, self._written, "right") - 1
            self._doc_ids, self._doc_offsets = (
                self._doc_ids[n_ended:],
                self._doc_offsets[n_ended:],
            )


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_BLOCK_SCHEMA)).parquet(
        f"{folder}/blocks"
    )


def _build_block_index(blocks: DataFrame) -> DataFrame:
    # This unpartitioned window only processes one row per write task.
    running_total = F.sum("n_ids").over(Window.orderBy("shard"))
    shard_starts = (
        blocks.groupBy("shard")
        .agg(F.sum("n_ids").alias("n_ids"))
        .select("shard", (running_total - F.col("n_ids")).alias("shard_start"))
    )
    blocks_with_file = blocks.withColumn("file", F.col("_metadata.file_name"))
    return blocks_with_file.join(shard_starts, "shard").select(
        (F.col("shard_start") + F.col("offset")).alias("start"),
        "n_ids",
        F.array_min("doc_ids").alias("first_doc_id"),
        F.array_max("doc_ids").alias("last_doc_id"),
        "file",
        "shard",
        "offset",
    )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield from batch.slice(row_index, 1).to_pylist()


def _decode_fragments(block: dict, codec: PlaneCodec, complete: bool) -> pa.RecordBatch:
    """Decode a block's fully contained documents if ``complete``, otherwise its partial ones."""
    ids = codec.unpack(block["planes"], block["n_ids"])
    offsets = np.array(block["doc_offsets"])
    local_offsets = (offsets - block["offset"]).clip(0, len(ids))
    doc_indices = np.flatnonzero(
        (np.diff(local_offsets) == np.diff(offsets)) == complete
    )
    columns = [
        [block["doc_ids"][i] for i in doc_indices],
        block["start"] + offsets[doc_indices],
        np.diff(offsets)[doc_indices],
        np.full(len(doc_indices), block["offset"]),
        [ids[local_offsets[i] : local_offsets[i + 1]].tobytes() for i in doc_indices],
    ]
    return pa.record_batch(columns, schema=_FRAGMENT_SCHEMA)
