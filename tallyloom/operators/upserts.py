"""Stored tables maintained by incremental upserts.

Loads are atomic and idempotent, so they are safe to retry after an interruption. Time-partitioned
tables rewrite the partitions that a load affects; the others append only the load's own rows. A
load deletes the files that it supersedes if the same run wrote them, so re-read a table after
each load.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    unix_micros,
    xxhash64,
)

from tallyloom.functions.times import DAY, MINUTE, from_epoch, period_number
from tallyloom.operators import activity, bars, indexing
from tallyloom.operators.skew import skew_join
from tallyloom.sources import blocks
from tallyloom.sources.arrivals import ProcessedFiles
from tallyloom.sources.merge_table import DeltaTable, MergeTable
from tallyloom.workspace import stage

# The default size of a partition. A table must keep the value that it was created with.
PARTITION_DAYS = 7

# A transaction is late if it is loaded more than this long after its block's time.
LATE_AFTER_SECONDS = 10 * MINUTE

_BAR_VALUES_SCHEMA = ", ".join(f"{name} double" for name in bars.BAR_VALUES)


def time_partition(timestamp: Column | str, days: int) -> Column:
    """Return a timestamp's partition number. Nulls map to a reserved sentinel partition."""
    return coalesce(period_number(timestamp, days * DAY), lit(-(2**31)))


def is_late() -> Column:
    """Return whether a transaction arrived late; false if its timestamp is null."""
    delay = unix_micros("loaded_at") - unix_micros("timestamp_utc")
    return coalesce(delay > LATE_AFTER_SECONDS * 1_000_000, lit(False))


class CurrentBars:
    """Bars deduplicated by market and minute, keeping the largest ``bar_id``."""

    def __init__(
        self, spark: SparkSession, path: str, partition_days: int = PARTITION_DAYS
    ):
        schema = (
            f"market string, minute_utc timestamp, bar_id bigint, {_BAR_VALUES_SCHEMA}"
        )
        self._table = MergeTable(
            spark, path, schema, time_partition("minute_utc", partition_days)
        )

    def apply(self, incoming_bars: DataFrame) -> None:
        """Upsert new, duplicate and corrected bars."""
        self._table.merge(
            bars.with_minute_timestamps(incoming_bars), bars.latest_per_minute
        )
        self._table.expire()

    def read(self) -> DataFrame:
        """Return the current bars."""
        return self._table.read()


class BlockTable:
    """Deduplicated blocks, each taken from the earliest file that contains it."""

    def __init__(
        self, spark: SparkSession, path: str, partition_days: int = PARTITION_DAYS
    ):
        schema = """
            block_hash string, block_timestamp bigint, modified_at timestamp, file_name string,
            block_no int, n_transactions int, total_amount_btc double
        """
        partition = time_partition(from_epoch("block_timestamp"), partition_days)
        self._blocks = MergeTable(spark, f"{path}/blocks", schema, partition)
        self._files = ProcessedFiles(spark, f"{path}/files")

    @staticmethod
    def _first_copies(df: DataFrame) -> DataFrame:
        precedence = ["modified_at", "file_name", "block_no"]
        record = struct(*precedence, "n_transactions", "total_amount_btc")
        earliest = df.groupBy("block_hash", "block_timestamp").agg(
            F.min(record).alias("copy")
        )
        return earliest.select("block_hash", "block_timestamp", "copy.*")

    def apply(self, files: DataFrame, n_loads: int = 1) -> None:
        """Decode and merge new files; files that were already processed are not read."""
        for file_names in self._files.unseen_loads(files, n_loads):
            new_files = files.filter(col("file_name").isin(file_names))
            summaries = (
                blocks.decode(new_files)
                .withColumn("total_amount_btc", blocks.block_amount_btc())
                .drop("transactions", "prev_block_hash", "nonce")
            )
            file_metadata = broadcast(new_files.select("file_name", "modified_at"))
            self._blocks.merge(
                stage(summaries.join(file_metadata, "file_name")), self._first_copies
            )
            self._files.add(file_names)
            self._blocks.expire()

    def read(self) -> DataFrame:
        """Return the stored blocks."""
        return self._blocks.read().select(
            "block_hash",
            "file_name",
            "block_timestamp",
            "n_transactions",
            "total_amount_btc",
        )


class LinkTable:
    """Distinct links from the first and all later crawls, with first and last seen times."""

    def __init__(self, spark: SparkSession, path: str):
        schema = """
            src string, dst string, in_first boolean, in_later boolean,
            first_seen timestamp, last_seen timestamp
        """
        self._table = DeltaTable(spark, path, schema, self._combine)

    @staticmethod
    def _combine(links: DataFrame) -> DataFrame:
        return links.groupBy("src", "dst").agg(
            F.max("in_first").alias("in_first"),
            F.max("in_later").alias("in_later"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.max("load").alias("load"),
        )

    def _merge(self, edges: DataFrame, seen_at: Column, first: bool) -> None:
        links = (
            edges.filter("dst is not null")
            .groupBy("src", "dst")
            .agg(F.min(seen_at).alias("first_seen"), F.max(seen_at).alias("last_seen"))
            .withColumns({"in_first": lit(first), "in_later": lit(not first)})
        )
        self._table.append(links, "first-crawl" if first else None)
        self._table.expire()

    def apply_first(self, edges: DataFrame) -> None:
        """Store the ``src, dst`` links of the first crawl, unless it has already been loaded."""
        self._merge(edges, lit(None).cast("timestamp"), first=True)

    def apply(self, edges: DataFrame) -> None:
        """Merge the ``src, dst, seen_at`` rows of a later crawl."""
        self._merge(edges, col("seen_at"), first=False)

    def read(self) -> DataFrame:
        """Return all links with ``status``: ``old``, ``new``, or ``confirmed`` if seen in both."""
        status = "case when not in_later then 'old' when in_first then 'confirmed' else 'new' end"
        return self._table.read().selectExpr(
            "src", "dst", f"{status} as status", "first_seen", "last_seen"
        )


class LiveIndex:
    """An inverted index of flat postings that supports document inserts, updates and deletes.

    A load stores the new postings of each changed document, plus a tombstone with a null term
    that hides the document's earlier postings.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "term string, doc_id bigint, tf bigint"
        self._table = DeltaTable(spark, path, schema, self._combine)

    @staticmethod
    def _combine(rows: DataFrame) -> DataFrame:
        tombstones = rows.filter("term is null and load > 0")
        latest = tombstones.groupBy("doc_id").agg(F.max("load").alias("latest"))
        return (
            skew_join(rows, latest, ["doc_id"])
            .filter("load = coalesce(latest, 0)")
            .drop("latest")
        )

    def apply(self, changes: DataFrame, load_id: str | None = None) -> None:
        """Apply one ``doc_id, text`` row per changed document; a null text deletes it.

        A ``load_id`` that was already applied is skipped, so a replay cannot undo a later load.
        """
        tombstones = changes.select("doc_id")
        rows = indexing.postings(changes).unionByName(
            tombstones, allowMissingColumns=True
        )
        self._table.append(rows, load_id)
        self._table.expire()

    def read(self) -> DataFrame:
        """Return ``term, doc_id, tf, df`` for the current documents."""
        current = (
            self._table.read().filter("term is not null").select("term", "doc_id", "tf")
        )
        return indexing.with_document_frequency(current)


class FeatureTable:
    """Bars joined to per-minute ledger activity, regardless of which arrives first.

    Activity is stored as sums and counts per minute, so late transactions can be added without
    re-reading earlier ones. Jobs that take stored ``features`` can read the table's path.
    """

    _BAR_COLUMNS = (
        "bar_id",
        "market",
        "timestamp_utc",
        "unix_timestamp",
        *bars.BAR_VALUES,
    )

    def __init__(
        self, spark: SparkSession, path: str, partition_days: int = PARTITION_DAYS
    ):
        partition = time_partition("timestamp_utc", partition_days)
        minutes_schema = """
            timestamp_utc timestamp, tx_count bigint, late_tx_count bigint, tx_volume_btc double,
            inputs bigint, with_inputs bigint, outputs bigint, with_outputs bigint
        """
        features_schema = f"""
            bar_id bigint, market string, timestamp_utc timestamp, unix_timestamp double,
            {_BAR_VALUES_SCHEMA}, tx_count bigint, tx_volume_btc double, avg_inputs double,
            avg_outputs double, late_tx_count bigint
        """
        self._minutes = MergeTable(spark, f"{path}/minutes", minutes_schema, partition)
        self._features = MergeTable(spark, path, features_schema, partition)

    @staticmethod
    def _sums(transactions: DataFrame) -> DataFrame:
        return activity.aggregate_by_period(
            transactions,
            MINUTE,
            count("*").alias("tx_count"),
            count_if(is_late()).alias("late_tx_count"),
            F.sum("total_amount_btc").alias("tx_volume_btc"),
            F.sum("n_inputs").alias("inputs"),
            count("n_inputs").alias("with_inputs"),
            F.sum("n_outputs").alias("outputs"),
            count("n_outputs").alias("with_outputs"),
        )

    @staticmethod
    def _add_up(minute_totals: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in minute_totals.drop("timestamp_utc").columns
        )
        return minute_totals.groupBy("timestamp_utc").agg(*sums)

    def _rejoin(
        self, partitions: set[int], timestamped_bars: DataFrame, load_id: str | None
    ) -> None:
        minute_activity = self._minutes.read(partitions).selectExpr(
            "timestamp_utc",
            "tx_count",
            "tx_volume_btc",
            "try_divide(inputs, with_inputs) as avg_inputs",
            "try_divide(outputs, with_outputs) as avg_outputs",
            "late_tx_count",
        )
        self._features.replace(
            partitions,
            activity.with_activity(timestamped_bars, minute_activity),
            load_id,
        )
        self._minutes.expire()
        self._features.expire()

    def apply(self, new_bars: DataFrame, transactions: DataFrame, load_id: str) -> None:
        """Upsert bars by ``bar_id`` within the affected partitions, and add new transactions.

        Transactions are not deduplicated, so only ``load_id`` identifies a replayed load.
        """
        if self._features.has_load(load_id):
            return
        new_totals = stage(self._sums(transactions))
        self._minutes.merge(new_totals, self._add_up, load_id)

        incoming_bars = bars.with_timestamps(new_bars).select(*self._BAR_COLUMNS)
        timestamps = incoming_bars.select("timestamp_utc").union(
            new_totals.select("timestamp_utc")
        )
        partitions = self._features.partitions_of(timestamps)
        unchanged_bars = self._features.read(partitions).join(
            incoming_bars, "bar_id", "left_anti"
        )
        self._rejoin(
            partitions,
            unchanged_bars.select(*self._BAR_COLUMNS).unionByName(incoming_bars),
            load_id,
        )

    def _differing(self, stored: DataFrame, current: DataFrame) -> set[int]:
        """Return the partitions whose checksums differ between the two tables."""
        row_hash = xxhash64(*current.columns).cast("decimal(20,0)")
        partition = self._features.partition
        signed_hashes = current.select(partition, row_hash.alias("digest")).union(
            stored.select(partition, -row_hash)
        )
        checksum_diffs = signed_hashes.groupBy("part").agg(
            F.sum("digest").alias("balance")
        )
        return {row.part for row in checksum_diffs.filter("balance != 0").collect()}

    def refresh(self, all_bars: DataFrame, transactions: DataFrame) -> None:
        """Bring the table level with the whole history of bars and transactions.

        Only the weeks are rewritten in which a bar, or the count of a minute, differs from what is
        stored. So it does not matter when the new rows arrived, nor how often this runs.
        """
        timestamped_bars = bars.with_timestamps(all_bars).select(*self._BAR_COLUMNS)
        if timestamped_bars.count() < self.read().count():
            raise ValueError(
                "The table holds more bars than the input; pass the whole history"
            )
        minute_totals = stage(self._sums(transactions))
        counts = minute_totals.select("timestamp_utc", "tx_count", "late_tx_count")
        stale_minute_partitions = self._differing(self._minutes.read(), counts)
        self._minutes.replace(
            stale_minute_partitions,
            minute_totals.filter(self._minutes.partition.isin(stale_minute_partitions)),
        )
        stale_feature_partitions = self._differing(
            self.read(), activity.with_activity(timestamped_bars, counts)
        )
        self._rejoin(
            stale_feature_partitions,
            timestamped_bars.filter(
                self._features.partition.isin(stale_feature_partitions)
            ),
            None,
        )

    def read(self) -> DataFrame:
        """Return one row per bar; ``late_tx_count`` counts its late-arriving transactions."""
        return self._features.read()
