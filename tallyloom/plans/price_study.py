"""End-to-end price study pipeline (raw files to metrics), run report and incremental updates."""

from dataclasses import dataclass
from itertools import zip_longest

import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.operators import activity
from tallyloom.operators.features import (
    ForecastConfig,
    build_training_rows,
    with_labels,
)
from tallyloom.operators.price_tables import PriceTables
from tallyloom.operators.splits import SEED, TEST_SIZE
from tallyloom.plans.direction import evaluate_random_split
from tallyloom.plans.ledger import ledger_etl
from tallyloom.plans.market import store_features
from tallyloom.sources import blocks
from tallyloom.sources.arrivals import ProcessedFiles
from tallyloom.sources.filesystem import SharedPath, require_paths
from tallyloom.sources.inputs import (
    Inputs,
    Source,
    load_all_block_files,
    load,
    list_price_files,
    load_price_lines,
    repartition_if_small,
)
from tallyloom.sources.merge_table import read_stored
from tallyloom.sources.prices import (
    validate_price_lines,
    rejected_lines,
    parse_valid_bars,
)
from tallyloom.sources.reports import RunReport, append_metrics, write_report
from tallyloom.sources.tables import from_rows, write_table
from tallyloom.workspace import new_staging_path, scratch, stage

__all__ = [
    "price_prediction_run",
    "price_model_run",
    "price_stage_report",
    "price_study_update",
]

BARS_PER_HOUR = 60


@dataclass(frozen=True)
class StudyPaths:
    """The ``paths`` section of the configuration."""

    raw_blocks: str
    market_prices: str
    transactions_parquet: str
    features_parquet: str
    metrics_log: str


@dataclass(frozen=True)
class ModelingConfig:
    """The ``modeling`` section of the configuration. Minutes and hours are counted in bars."""

    run_id: str = "price_study"
    prediction_horizon_minutes: int = ForecastConfig.horizon
    price_increase_threshold: float = ForecastConfig.threshold
    rolling_window_hours: int = 1
    test_size: float = TEST_SIZE
    random_seed: int = SEED

    def __post_init__(self):
        self.outlook()

    def outlook(self) -> ForecastConfig:
        """Return the label and window settings for a single series without bar IDs."""
        return ForecastConfig(
            horizon=self.prediction_horizon_minutes,
            threshold=self.price_increase_threshold,
            preceding=round(self.rolling_window_hours * BARS_PER_HOUR),
            series=(),
            tiebreak=("price_close", "file_name", "line_no"),
        )


def read_configuration(
    spark: SparkSession, path: str
) -> tuple[StudyPaths, ModelingConfig]:
    """Read and validate a study's YAML config. Unused entries in ``paths`` are ignored."""
    require_paths(spark, "configuration", path)
    raw_config = yaml.safe_load(SharedPath(spark, path).read_text())
    try:
        paths = {name: raw_config["paths"][name] for name in StudyPaths.__annotations__}
        return StudyPaths(**paths), ModelingConfig(**raw_config["modeling"])
    except (KeyError, TypeError) as error:
        raise ValueError(f"Missing or unknown setting in {path}: {error}") from error


@scratch()
def price_prediction_run(spark: SparkSession, configuration: str) -> DataFrame:
    """Run the price study from a YAML config and return the logged metrics.

    Load block files into a transactions table, join it with prices to build the feature table,
    then train and evaluate a model. Each stage reads the previous stage's output and overwrites
    its own, so the study is safe to rerun after an interruption or failure.
    """
    paths, _ = read_configuration(spark, configuration)
    require_paths(spark, "input", paths.raw_blocks, paths.market_prices)
    inputs = Inputs(blocks=paths.raw_blocks, prices=paths.market_prices)

    transactions = ledger_etl(spark, inputs, output=paths.transactions_parquet)
    bars = parse_valid_bars(
        validate_price_lines(load(spark, inputs, "price_csv_lines"))
    )
    store_features(bars, transactions, paths.features_parquet)
    return price_model_run(spark, configuration)


def _label_features(features: DataFrame, forecast_config: ForecastConfig) -> DataFrame:
    series = features.select(
        "timestamp_utc", *forecast_config.tiebreak, "tx_count", "tx_volume_btc"
    )
    return with_labels(series, forecast_config)


@scratch()
def price_model_run(spark: SparkSession, configuration: str) -> DataFrame:
    """Run only the modeling stage of a price study, using an existing feature table.

    The ``features/`` output of ``price_study_update`` is also supported.
    """
    paths, modeling_config = read_configuration(spark, configuration)
    forecast_config = modeling_config.outlook()
    report = RunReport(spark, paths.metrics_log)
    labelled = _label_features(
        read_stored(spark, paths.features_parquet), forecast_config
    )
    _, result = evaluate_random_split(
        labelled,
        forecast_config,
        "position",
        modeling_config.test_size,
        modeling_config.random_seed,
        report,
    )
    return append_metrics(
        spark, result.metrics(modeling_config.run_id), paths.metrics_log
    )


@scratch()
def price_stage_report(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Prepare the study's data and count the files, transactions, bars and labels at each stage.

    Writes ``transactions/``, ``features/`` and ``counts/``. The run report includes all rejected
    price lines, plus the schema and sample rows for each stage.
    """
    output = output or new_staging_path(spark, "price_stages")
    forecast_config = ModelingConfig().outlook()
    files = load_all_block_files(spark, source)
    decoded = stage(blocks.decode(repartition_if_small(files)))
    summaries = blocks.flatten_transactions(decoded).drop(
        "file_name", "block_no", "tx_no"
    )
    transactions = write_table(summaries, f"{output}/transactions")
    validated_lines = stage(
        validate_price_lines(load(spark, source, "price_csv_lines"))
    )
    bars = parse_valid_bars(validated_lines)
    features = store_features(bars, transactions, f"{output}/features")
    labelled = stage(_label_features(features, forecast_config))
    model_rows = stage(build_training_rows(labelled, forecast_config))

    report = RunReport(spark, output)
    report.preview("block_files", files.select("file_name"))
    tables = {
        "etl": transactions,
        "prices": bars,
        "features": features,
        "modeling": model_rows,
    }
    for name, table in tables.items():
        report.preview(name, table)
    report.problems(
        "rejected_lines", rejected_lines(validated_lines), "price lines are rejected"
    )

    metric_inputs = [
        ("etl", "block_files", files),
        ("etl", "blocks", decoded),
        ("etl", "transactions", transactions),
        ("prices", "price_files", list_price_files(spark, source)),
        ("prices", "bars", bars),
        ("prices", "rejected_lines", rejected_lines(validated_lines)),
        ("features", "active_minutes", activity.bucket_activity(transactions)),
        ("features", "feature_rows", features),
        ("features", "active_bars", features.filter("tx_count > 0")),
        ("modeling", "label_0", labelled.filter("label = 0")),
        ("modeling", "label_1", labelled.filter("label = 1")),
        ("modeling", "model_rows", model_rows),
    ]
    counts = [
        (stage_name, metric, df.count()) for stage_name, metric, df in metric_inputs
    ]
    table = from_rows(spark, counts, "stage string, metric string, value bigint")
    return write_report(table.coalesce(1), f"{output}/counts")


@scratch()
def price_study_update(
    spark: SparkSession, source: Source, *, output: str | None = None, loads: int = 3
) -> DataFrame:
    """Ingest new block and price files into the study's tables and return the model-ready rows.

    New files are applied in ``loads`` batches; previously processed files are skipped. After each
    batch, the tables match a full rebuild from all files ingested so far.
    """
    output = output or new_staging_path(spark, "price_tables")
    tables = PriceTables(spark, output, ModelingConfig().outlook())
    processed_block_files = ProcessedFiles(spark, f"{output}/seen_block_files")
    processed_price_files = ProcessedFiles(spark, f"{output}/seen_price_files")
    files = load(spark, source, "block_files")
    block_batches = processed_block_files.unseen_loads(files, loads)
    price_batches = processed_price_files.unseen_loads(
        list_price_files(spark, source), loads
    )
    for block_names, price_names in zip_longest(
        block_batches, price_batches, fillvalue=[]
    ):
        with scratch():
            block_files = files.filter(col("file_name").isin(block_names))
            price_lines = load_price_lines(spark, source, price_names)
            tables.apply(block_names, block_files, price_names, price_lines)
        processed_block_files.add(block_names)
        processed_price_files.add(price_names)
    return tables.model_rows.read()
