"""Incremental exact deduplication of documents using Structured Streaming and built-in functions.

Two streaming queries run in sequence. The first reads each new file once and logs every row's
digest, ID and locator (file path and row index). The second aggregates that log into keyed RocksDB
state with no expiry: for each digest, a count and the surviving row's ID and locator. Text is never
stored in the state. When digests match, the texts are fetched by locator, and a row is a duplicate
only if it matches byte for byte. Verified matches are persisted, so later checks read only the
texts of new matches and one previously verified row per digest.
"""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from pricelens.llm.corpus import deduplicate_by_id, collapse_whitespace, text_or_empty
from pricelens.llm.steps import (
    GROUP_ROWS,
    broadcast_if_small,
    skew_join_groups,
    save,
    aggregate_groups,
    exclude_ids,
)
from pricelens.session import SHUFFLE_PARTITIONS, temporary_setting
from pricelens.sources import files
from pricelens.sources.scratch import (
    drop_materialized,
    get_materialized_path,
    new_scratch_path,
)
from pricelens.sources.tables import create_empty_df

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # All partitions on an executor share one memory budget; the rest of the state is on disk.
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "256",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}

_DOCUMENT_SCHEMA = "doc_id bigint, text string"
_LOCATOR_SCHEMA = "locator struct<file: string, row: bigint>"
_OCCURRENCE_SCHEMA = f"doc_id bigint, {_LOCATOR_SCHEMA}, digest binary"
# Maximum number of paths to list in a scan filter for file pruning.
_MAX_LISTED_FILES = 1_000


class SourceChangedError(RuntimeError):
    """Raised when an ingested row is missing from its source location and cannot be verified."""


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


class StreamingDeduplicator:
    """Deduplicate the Parquet file or directory ``source``, storing log and state in ``location``.

    Texts are duplicates if they are identical after collapsing ASCII whitespace. The row with the
    smallest ``doc_id`` is kept, regardless of arrival order. Source files must not change after
    ingestion. A shorter ``digest`` saves space without affecting which rows are kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        location: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self.spark = spark
        self.source = source
        self.location = location
        self.digest = digest
        self._log = f"{location}/sightings"
        self._ledger = f"{location}/ledger"
        self._confirmed = f"{location}/confirmed"

    def catch_up(self, files_per_batch: int = 10_000) -> None:
        """Ingest files added since the last call, resuming any interrupted run."""
        source = self.source
        if files.is_file(self.spark, source):
            # File streams require a directory or glob, so express a single file as a glob.
            directory, separator, filename = source.rpartition("/")
            source = f"{directory}{separator}{{{filename}}}"

        def read_stream(path: str, schema: str) -> DataFrame:
            reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
            return reader.schema(schema).parquet(path)

        digest = self.digest(_normalized_text()).alias("digest")
        occurrences = read_stream(source, _DOCUMENT_SCHEMA).select(
            "doc_id", _row_locator(), digest
        )
        self._run(
            occurrences.writeStream.format("parquet").option("path", self._log), "log"
        )

        updates = _select_survivors(
            read_stream(self._log, _OCCURRENCE_SCHEMA)
        ).writeStream.outputMode("update")
        self._run(updates.foreachBatch(self._record), "state")

    def progress(self) -> int:
        """Return the ingestion high-water mark, for use as ``since`` in ``decisions``."""
        return self._read_ledger().agg(F.max("batch") + 1).first()[0] or 0

    def decisions(self, since: int = 0) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` per ingested row.

        Pass an earlier ``progress`` value as ``since`` to return only rows whose digest has been
        seen since then. Decisions for other rows cannot have changed.

        Null text is treated as empty, and long texts are compared in full. Rows with duplicate IDs
        are counted separately, and exactly one row per group is kept. A null-ID row is kept only if
        all IDs in its group are null. Empty input returns no rows. Other columns are ignored.
        Raises ``SourceChangedError`` if a row needed for comparison is missing.
        """
        occurrences = self.spark.read.schema(_OCCURRENCE_SCHEMA).parquet(self._log)
        state = self._read_ledger()
        if since:
            state = state.filter(F.col("batch") >= since)
            changed_digests = broadcast_if_small(
                save(state.select("digest").distinct())
            )
            occurrences = occurrences.join(changed_digests, "digest", "left_semi")
        duplicate_digests = save(
            state.filter(F.col(GROUP_ROWS) > 1)
            .groupBy("digest")
            .agg(F.max(GROUP_ROWS).alias(GROUP_ROWS), F.min("keeper").alias("keeper"))
        )
        joined = save(
            skew_join_groups(
                occurrences, duplicate_digests, ["digest"], "locator", "left"
            )
        )
        drop_materialized(duplicate_digests)
        survivor = F.coalesce("keeper", _survivor_priority())
        return self._check_bytes(joined).select(
            "doc_id",
            survivor["doc_id"].alias("keep_id"),
            F.coalesce(GROUP_ROWS, F.lit(1)).alias("group_size"),
            (survivor["locator"] == F.col("locator")).alias("kept"),
            "digest",
        )

    def _check_bytes(self, df: DataFrame) -> DataFrame:
        """Verify new digest matches against their survivors, regrouping hash collisions by text."""
        matches = df.filter(F.col("keeper").isNotNull())
        texts = self._with_texts(self._still_to_compare(matches))
        survivor_texts = texts.filter(
            F.col("locator") == F.col("keeper.locator")
        ).select("digest", GROUP_ROWS, F.col("text").alias("original"))
        confirmed = candidates = texts.drop(GROUP_ROWS, "keeper")
        text_pairs = skew_join_groups(candidates, survivor_texts, ["digest"], "locator")
        mismatches = text_pairs.filter(F.col("text") != F.col("original"))
        collisions = save(mismatches.select("digest", GROUP_ROWS).distinct())
        if collisions.count():
            confirmed = skew_join_groups(
                candidates, collisions, ["digest"], "locator", "left_anti"
            )
            colliding_rows = skew_join_groups(
                matches, collisions, ["digest"], "locator", "left_semi"
            )
            colliding_texts = self._with_texts(
                save(colliding_rows.drop(GROUP_ROWS, "keeper"))
            )
            regrouped = skew_join_groups(
                colliding_texts,
                save(_select_survivors(colliding_texts, "text")),
                ["text"],
                "locator",
            )
            unaffected = df.join(colliding_texts, "locator", "left_anti")
            df = save(unaffected.unionByName(regrouped.drop("text")))
            drop_materialized(colliding_texts)
        confirmed.select("locator").write.parquet(self._confirmed, mode="append")
        drop_materialized(texts, collisions)
        return df

    def _still_to_compare(self, matches: DataFrame) -> DataFrame:
        """Return unconfirmed matches, plus the top-priority confirmed row for each such digest.

        All confirmed rows for a digest have the same text, so one representative is enough.
        """
        if not files.exists(self.spark, self._confirmed):
            return matches
        confirmed = self.spark.read.schema(_LOCATOR_SCHEMA).parquet(self._confirmed)
        unconfirmed = matches.join(confirmed, "locator", "left_anti")
        representatives = (
            matches.join(confirmed, "locator", "left_semi")
            .groupBy("digest")
            .agg(
                F.min_by(F.struct(*matches.columns), _survivor_priority()).alias(
                    "witness"
                )
            )
            .join(unconfirmed.select("digest").distinct(), "digest")
        )
        return save(unconfirmed.unionByName(representatives.select("witness.*")))

    def _with_texts(self, matches: DataFrame) -> DataFrame:
        """Join materialized rows to the source by locator to add their normalized ``text``."""
        source_df = self.spark.read.schema(_DOCUMENT_SCHEMA).parquet(self.source)
        required_files = (
            matches.select("locator.file").distinct().take(_MAX_LISTED_FILES + 1)
        )
        if len(required_files) <= _MAX_LISTED_FILES:
            source_df = source_df.filter(
                F.col("_metadata.file_path").isin([row.file for row in required_files])
            )
        fetched = source_df.select(_row_locator(), "text").join(
            broadcast_if_small(matches), "locator"
        )
        texts = save(fetched.withColumn("text", _normalized_text()))
        if n_missing := matches.count() - texts.count():
            raise SourceChangedError(f"{n_missing:,} rows are gone from {self.source}")
        return texts

    def _read_ledger(self) -> DataFrame:
        empty_occurrences = create_empty_df(
            self.spark, StructType.fromDDL(_OCCURRENCE_SCHEMA)
        )
        empty_ledger = _select_survivors(empty_occurrences).withColumn(
            "batch", _batch_id_column(0)
        )
        if not files.exists(self.spark, self._ledger):
            return empty_ledger
        return self.spark.read.schema(empty_ledger.schema).parquet(self._ledger)

    def _record(self, state_updates: DataFrame, batch_id: int) -> None:
        """Append state updates. Replays are safe: counts only increase and IDs only decrease."""
        state_updates.withColumn("batch", _batch_id_column(batch_id)).write.parquet(
            self._ledger, mode="append"
        )

    def _run(self, writer: DataStreamWriter, checkpoint_name: str) -> None:
        """Run a streaming query on all available data. Session settings override the defaults."""
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with ExitStack() as stack:
            for setting, default in {
                **_STATE_SETTINGS,
                SHUFFLE_PARTITIONS: parallelism,
            }.items():
                value = self.spark.conf.get(setting, None) or default
                stack.enter_context(temporary_setting(self.spark, setting, value))
            writer = writer.option(
                "checkpointLocation", f"{self.location}/checkpoints/{checkpoint_name}"
            )
            query = writer.trigger(availableNow=True).start()
        query.awaitTermination()


def deduplicate_files(spark: SparkSession, source: str) -> DataFrame:
    """Return ``decisions`` for the Parquet data at ``source``, using fresh temporary state."""
    deduplicator = StreamingDeduplicator(
        spark, source, new_scratch_path(spark, "dedup")
    )
    deduplicator.catch_up()
    return deduplicator.decisions()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping the smallest ID and preserving all columns.

    Null and empty texts are duplicates of each other. Rows are first deduplicated by ID, keeping
    the maximum text. Removal is by ID, so rows with a null ID are always kept.
    """
    docs = deduplicate_by_id(docs)
    staged_docs = save(
        docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    )
    decisions = deduplicate_files(docs.sparkSession, get_materialized_path(staged_docs))
    drop_materialized(staged_docs)
    return exclude_ids(docs, decisions.filter(~F.col("kept")))


def _row_locator() -> Column:
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    return F.struct(file_path.alias("file"), row_index.alias("row")).alias("locator")


def _batch_id_column(batch_id: int) -> Column:
    return F.lit(batch_id).cast("bigint")


def _normalized_text() -> Column:
    return collapse_whitespace(text_or_empty())


def _survivor_priority() -> Column:
    """Return the sort key for choosing a survivor: ID (nulls last), then locator."""
    return F.struct(F.col("doc_id").isNull().alias("is_unnamed"), "doc_id", "locator")


def _select_survivors(df: DataFrame, key: str = "digest") -> DataFrame:
    return aggregate_groups(df, [key], F.min(_survivor_priority()).alias("keeper"))
