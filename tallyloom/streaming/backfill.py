"""Replay historical data through the streaming jobs to seed their results before they go live.

The data is split into ``batches`` chunks and written to the job's ``inbox/`` in arrival order. The
query runs once per chunk and then terminates, resuming from its checkpoint like a scheduled job.
Rerunning with the same ``output`` resumes an interrupted backfill, then ingests any new rows. The
rerun fails if historical rows have been inserted or deleted.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.sgd import Training
from tallyloom.plans.spam import HOLDOUT_DATASET
from tallyloom.sources.arrivals import split_by_arrival
from tallyloom.sources.batch_table import BYTES_PER_BATCH, BatchTable
from tallyloom.sources.inputs import Source, load, repartition_if_small
from tallyloom.sources.tables import SCHEMAS
from tallyloom.streaming.graph import LinkDegrees
from tallyloom.streaming.jobs import StreamJob
from tallyloom.streaming.ledger import BlockIngest, MinuteActivity
from tallyloom.streaming.market import MarketFeatures, PriceMomentum
from tallyloom.streaming.spam import SpamLearning, SpamScoring
from tallyloom.streaming.text import BigramFrequencies, QueryAlerts, WordCounts
from tallyloom.workspace import new_staging_path

__all__ = [
    "stream_word_counts",
    "stream_bigram_frequency",
    "stream_query_alerts",
    "stream_link_degrees",
    "stream_block_ingest",
    "stream_minute_activity",
    "stream_market_features",
    "stream_price_momentum",
    "stream_spam_scoring",
    "stream_spam_learning",
]

BATCHES = 3

# The column that defines arrival order for each table.
ARRIVAL_ORDER = {
    "block_files": "modified_at",
    "chain_transactions": "loaded_at",
    "corpus_lines": "line_id",
    "peer_edges": "seen_at",
    "price_bars": "bar_id",
    "spam_instances": "line_id",
}


def backfill(
    job: StreamJob,
    source: Source,
    tables: list[str],
    batches: int,
    max_bytes: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Replay the given tables through a job, one stream per table, and return its result.

    Chunks larger than ``max_bytes`` are processed in multiple micro-batches.
    """
    spark = job.spark
    inputs = []
    for name in tables:
        df = load(spark, source, name)
        boundaries_path = f"{job.folder}/inbox/{name}.cuts"
        chunks = split_by_arrival(
            df, ARRIVAL_ORDER[name], batches, remember_at=boundaries_path
        )
        inputs.append(
            (BatchTable(spark, f"{job.folder}/inbox/{name}", SCHEMAS[name]), chunks)
        )
    for batch_id in range(max(len(chunks) for _, chunks in inputs)):
        for inbox, chunks in inputs:
            if len(inbox.batches()) == batch_id < len(chunks):
                inbox.write(repartition_if_small(chunks[batch_id]), batch_id)
        # Only the latest chunk in an inbox can still be unprocessed.
        if any(inbox.batches()[-1] == batch_id for inbox, _ in inputs):
            job.start(
                *(inbox.stream(max_bytes) for inbox, _ in inputs)
            ).awaitTermination()
    return job.result()


def stream_word_counts(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain running word counts over a stream of corpus lines."""
    job = WordCounts(spark, output or new_staging_path(spark, "word_counts"))
    return backfill(job, source, ["corpus_lines"], batches)


def stream_bigram_frequency(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain bigram counts and relative frequencies over a stream of corpus lines."""
    job = BigramFrequencies(spark, output or new_staging_path(spark, "bigram_counts"))
    return backfill(job, source, ["corpus_lines"], batches)


def stream_query_alerts(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Emit an alert whenever a line contains all terms of a saved query."""
    queries = load(spark, source, "search_queries")
    job = QueryAlerts(spark, output or new_staging_path(spark, "alerts"), queries)
    return backfill(job, source, ["corpus_lines"], batches)


def stream_link_degrees(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Update each node's distinct link count as crawled edges arrive."""
    job = LinkDegrees(spark, output or new_staging_path(spark, "degrees"))
    return backfill(job, source, ["peer_edges"], batches)


def stream_block_ingest(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Append the transactions from each incoming block file to a table exactly once."""
    job = BlockIngest(spark, output or new_staging_path(spark, "transactions"))
    return backfill(job, source, ["block_files"], batches)


def stream_minute_activity(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain per-minute ledger activity, including arbitrarily late transactions."""
    job = MinuteActivity(spark, output or new_staging_path(spark, "activity"))
    return backfill(job, source, ["chain_transactions"], batches)


def stream_market_features(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Update the feature table from the price bar and transaction streams."""
    job = MarketFeatures(spark, output or new_staging_path(spark, "features"))
    return backfill(job, source, ["price_bars", "chain_transactions"], batches)


def stream_price_momentum(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain each market's rolling mean and momentum, handling out-of-order bars."""
    job = PriceMomentum(spark, output or new_staging_path(spark, "momentum"))
    return backfill(job, source, ["price_bars"], batches)


def stream_spam_scoring(
    spark: SparkSession,
    source: Source,
    *,
    model: str = "model_z",
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Classify each incoming page once using a stored model."""
    weights = load(spark, source, "spam_weights")
    job = SpamScoring(
        spark, output or new_staging_path(spark, "verdicts"), weights, model
    )
    return backfill(job, source, ["spam_instances"], batches)


def stream_spam_learning(
    spark: SparkSession,
    source: Source,
    *,
    rate: float = Training.rate,
    output: str | None = None,
    batches: int = 5,
) -> DataFrame:
    """Run online learning: score each incoming page with the current model, then train on it.

    The result has each page's ``batch``, ``truth`` label (if known), score and predicted label.
    """
    output = output or new_staging_path(spark, "learning")
    job = SpamLearning(
        spark, output, Training(rate, passes=1), unlabelled=HOLDOUT_DATASET
    )
    return backfill(job, source, ["spam_instances"], batches)
