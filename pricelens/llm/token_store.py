"""Store training token IDs in ORC files, sorted by document ID.

::

    <location>/tokens/part-*.orc    one row per document; one file per shard (a doc_id range)
    <location>/shards/part-*.orc    shard index: each shard's offset in the global token stream

ORC stores token IDs as run-length encoded integers, in stripes that separate tasks can read in
parallel. Each row group has an index entry with per-column min/max statistics and a Bloom filter on
``doc_id``, so lookups skip stripes and row groups that cannot contain the requested documents.

Texts are shuffled once and tokenized once, in the write task. The shard index is written last, so a
partially written store cannot be opened.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.batches import to_list_array, lengths_to_bounds, rebatch_by_text_size
from pricelens.llm.corpus import select_unique_texts
from pricelens.llm.steps import shuffle_cleanup
from pricelens.llm.token_encoder import TokenEncoder
from pricelens.sources import files

# Caps the size of the broadcast shard index. Spark's part file names also sort numerically up to
# this limit.
MAX_SHARDS = 100_000
_SHARD_TEXT_BYTES = 256 << 20

# ``first`` (inclusive) and ``stop`` (exclusive) are a document's token offsets within its shard.
_ENCODED_SCHEMA = "doc_id bigint, first bigint, stop bigint, token_ids array<int>"
_SHARDED_ROW_SCHEMA = f"{_ENCODED_SCHEMA}, shard int"
_SHARD_INDEX_SCHEMA = "shard int, shard_start bigint, shard_tokens bigint"


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings.

    A reader holds one stripe in memory, and a lookup decodes ``rows_per_group`` documents.
    """

    stripe_bytes: int = 16 << 20
    rows_per_group: int = 1_000
    false_positive_rate: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, str | int | float]:
        return {
            "compression": self.compression,
            # This format version supports RLEv2 integer encoding.
            "orc.write.format": "0.12",
            # Bit-pack IDs at their minimum width instead of aligning them to bytes.
            "orc.encoding.strategy": "COMPRESSION",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": 1,
            "orc.create.index": "true",
            "orc.row.index.stride": self.rows_per_group,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.false_positive_rate,
        }


DEFAULT_LAYOUT = OrcLayout()


class TokenStore:
    """A fully written token store.

    Read methods return ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``, where ``start`` is
    the offset of the row's first token in the global token stream.
    """

    def __init__(self, spark: SparkSession, location: str):
        if not files.is_write_complete(spark, f"{location}/shards"):
            raise FileNotFoundError(f"No finished token store at {location}")
        self._rows = spark.read.schema(_SHARDED_ROW_SCHEMA).orc(f"{location}/tokens")
        self._shards = spark.read.schema(_SHARD_INDEX_SCHEMA).orc(f"{location}/shards")

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        encoder: TokenEncoder,
        location: str,
        shards: int | None = None,
        layout: OrcLayout = DEFAULT_LAYOUT,
    ) -> TokenStore:
        """Tokenize documents and write them to a new store.

        Defaults to one shard per 256 MB of text, with at least one per core. The end token is the
        only special token added, and the only token for a null or empty text. Long texts are not
        split or truncated. Rows with a null ID cannot be ordered and are dropped. Rows are
        deduplicated by ID, keeping the lexicographically greatest text. Empty input produces an
        empty store. Other columns are ignored. An existing store is never overwritten.
        """
        spark = docs.sparkSession
        texts = select_unique_texts(docs)
        shards = _estimate_shard_count(texts) if shards is None else shards
        if not 1 <= shards <= MAX_SHARDS:
            raise ValueError(f"shards must be from 1 to {MAX_SHARDS}")
        encoded_df = (
            texts.repartitionByRange(shards, "doc_id")
            .sortWithinPartitions("doc_id")
            .mapInArrow(partial(_encode_shard, encoder), _ENCODED_SCHEMA)
            .withColumn("shard", F.spark_partition_id())
        )
        with shuffle_cleanup(spark):
            encoded_df.write.options(**layout.options()).orc(f"{location}/tokens")
        written_df = spark.read.schema(_SHARDED_ROW_SCHEMA).orc(f"{location}/tokens")
        _build_shard_index(written_df).write.orc(f"{location}/shards")
        return cls(spark, location)

    def total_tokens(self) -> int:
        return self._shards.agg(F.sum("shard_tokens")).first()[0] or 0

    def documents(self) -> DataFrame:
        """Return all documents. Large files are split across tasks at stripe boundaries."""
        return self._placed(self._rows)

    def look_up(self, doc_ids: Iterable[int]) -> DataFrame:
        """Look up documents by ID using the ORC row indexes and Bloom filters."""
        return self._placed(self._rows.filter(F.col("doc_id").isin(list(doc_ids))))

    def read_range(self, start: int, stop: int) -> DataFrame:
        """Read the range ``[start, stop)`` of the global token stream for training.

        The first and last documents are trimmed to the range. Rows outside it are skipped using
        the ORC min/max statistics for ``shard``, ``first`` and ``stop``.
        """
        shard_start = F.col("shard_start")
        overlaps_range = (shard_start < stop) & (
            shard_start + F.col("shard_tokens") > start
        )
        shard_info = F.struct("shard", "shard_start")
        first_shard, last_shard = (
            self._shards.filter(overlaps_range)
            .agg(F.min(shard_info), F.max(shard_info))
            .first()
        )
        if first_shard is None or start >= stop:
            return self.documents().limit(0)

        shard = F.col("shard")
        overlapping_df = self._rows.filter(
            shard.between(first_shard.shard, last_shard.shard)
            & (
                (shard > first_shard.shard)
                | (F.col("stop") > start - first_shard.shard_start)
            )
            & (
                (shard < last_shard.shard)
                | (F.col("first") < stop - last_shard.shard_start)
            )
        )
        slice_start = F.greatest("start", F.lit(start))
        slice_length = (
            F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
        )
        offset_in_doc = (slice_start - F.col("start")).cast("int")
        return self._placed(overlapping_df).select(
            "doc_id",
            slice_start.alias("start"),
            slice_length.alias("n_tokens"),
            F.slice("token_ids", offset_in_doc + 1, slice_length.cast("int")).alias(
                "token_ids"
            ),
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self._shards), "shard").select(
            "doc_id",
            (F.col("shard_start") + F.col("first")).alias("start"),
            (F.col("stop") - F.col("first")).alias("n_tokens"),
            "token_ids",
        )


def ids_checksum(token_ids: Column) -> Column:
    """Compute the CRC-32 of the token IDs as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("bigint")
    def checksum(token_lists: pa.Array) -> pa.Array:
        ids = pc.list_flatten(token_lists).to_numpy().astype("<u4")
        offsets = lengths_to_bounds(pc.list_value_length(token_lists).to_numpy())
        return pa.array(
            [zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets)],
            pa.int64(),
        )

    return checksum(token_ids)


def _estimate_shard_count(texts: DataFrame) -> int:
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cores = texts.sparkSession.sparkContext.defaultParallelism
    return min(max(total_bytes // _SHARD_TEXT_BYTES + 1, cores), MAX_SHARDS)


def _encode_shard(
    encoder: TokenEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode, batch_start = encoder.start(), 0
    for batch in rebatch_by_text_size(batches):
        ids, offsets = encode(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "first": batch_start + offsets[:-1],
                "stop": batch_start + offsets[1:],
                "token_ids": to_list_array(ids, offsets),
            }
        )
        batch_start += offsets[-1]


def _build_shard_index(df: DataFrame) -> DataFrame:
    """Compute each shard's offset and token count from two narrow columns of the written files."""
    shard_sizes = df.groupBy("shard").agg(F.max("stop").alias("shard_tokens"))
    shard_sizes = shard_sizes.toArrow().sort_by("shard")
    shard_starts = pa.array(
        lengths_to_bounds(shard_sizes["shard_tokens"].to_numpy())[:-1]
    )
    shard_index = shard_sizes.add_column(1, "shard_start", shard_starts)
    return df.sparkSession.createDataFrame(shard_index, _SHARD_INDEX_SCHEMA).coalesce(1)
