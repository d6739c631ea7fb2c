"""Text file formats for the spam jobs: instances, judgments, models and predictions."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    from_csv,
    get,
    lit,
    regexp_extract,
    when,
)

from tallyloom.functions.numeric import format_score
from tallyloom.functions.text import drop_first, fields
from tallyloom.sources.filesystem import require_paths
from tallyloom.sources.text_files import (
    partition_value,
    read_lines,
    read_numbered_lines,
    write_lines,
)

# The class labels, and the judgment values that map to the positive class.
SPAM = "spam"
HAM = "ham"
POSITIVE_JUDGMENTS = ("spam", "1")

MODEL_SCHEMA = "feature bigint, weight double"

# Possessive quantifiers keep matching iterative, regardless of how many features a line has.
_INSTANCE_LINE_PATTERN = r"\A\s*+\S++\s++\S++(?:\s++[+-]?+[0-9]{1,18}+)*+\s*+\z"
_TWO_FIELDS_PATTERN = r"\A\s*+(\S++)\s++(\S++)"
_PREDICTION_LINE_PATTERN = r"(?s)\A(.*),([^,]*),([^,]*)\z"


def _with_status(lines: DataFrame) -> DataFrame:
    line = col("line")
    status = when(line.rlike(_INSTANCE_LINE_PATTERN), "ok").when(
        line.rlike(_TWO_FIELDS_PATTERN), "bad_feature"
    )
    return lines.withColumn("status", status.otherwise("short"))


def _parse_fields(lines: DataFrame) -> DataFrame:
    columns = {
        "docid": get("fields", 0),
        "label": (get("fields", 1) == SPAM).cast("int"),
        "features": drop_first("fields", 2).try_cast("array<bigint>"),
    }
    return (
        lines.withColumn("fields", fields("line"))
        .withColumns(columns)
        .drop("line", "fields")
    )


def parse_instances(lines: DataFrame) -> DataFrame:
    """Parse valid ``docid label f1 f2 ...`` lines into ``docid``, ``label`` (1/0), ``features``."""
    return _parse_fields(lines.filter(col("line").rlike(_INSTANCE_LINE_PATTERN)))


def parse_all_lines(lines: DataFrame) -> DataFrame:
    """Parse like ``parse_instances``, but keep invalid lines. Valid rows have ``status`` ``ok``.

    ``bad_line`` holds the raw text of lines with an invalid feature.
    """
    bad_line = when(col("status") == "bad_feature", col("line"))
    return _parse_fields(_with_status(lines).withColumn("bad_line", bad_line))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return malformed instance lines, with a ``status`` of ``short`` or ``bad_feature``."""
    return _with_status(lines).filter("status != 'ok'")


def get_bad_feature_lines(lines: DataFrame) -> DataFrame:
    """Return the lines rejected only because a feature is not a valid integer."""
    return _with_status(lines).filter("status = 'bad_feature'")


def parse_judgments(lines: DataFrame) -> DataFrame:
    """Parse lines of the form ``docid label ...`` into ``docid, positive``."""
    return lines.filter(col("line").rlike(_TWO_FIELDS_PATTERN)).select(
        regexp_extract("line", _TWO_FIELDS_PATTERN, 1).alias("docid"),
        regexp_extract("line", _TWO_FIELDS_PATTERN, 2)
        .isin(*POSITIVE_JUDGMENTS)
        .alias("positive"),
    )


def read_instance_lines(spark: SparkSession, datasets: Mapping[str, str]) -> DataFrame:
    """Read named datasets as ``line_id, dataset, line``. IDs are unique and follow file order."""
    dataset_dfs = [
        read_numbered_lines(spark, path).select(
            (col("line_id") * len(datasets) + index).alias("line_id"),
            lit(name).alias("dataset"),
            "line",
        )
        for index, (name, path) in enumerate(datasets.items())
    ]
    return reduce(DataFrame.unionByName, dataset_dfs)


def write_model_set(weights: DataFrame, path: str) -> None:
    """Write each model to ``model_name=<name>/`` as ``feature<TAB>weight``, sorted by feature.

    Overwrites all existing models at ``path``.
    """
    line = concat_ws("\t", "feature", "weight")
    write_lines(weights.orderBy("model_name", "feature"), line, path, by="model_name")


def read_model_set(spark: SparkSession, path: str) -> DataFrame:
    """Read all models written by ``write_model_set`` as ``model_name, feature, weight``."""
    weight = from_csv("line", MODEL_SCHEMA, {"sep": "\t", "mode": "FAILFAST"}).alias(
        "weight"
    )
    models = read_lines(spark, path).select(
        partition_value("model_name").alias("model_name"), weight
    )
    return models.select("model_name", "weight.*")


def read_models(spark: SparkSession, model_paths: Mapping[str, str]) -> DataFrame:
    """Read all files in the named model directories as ``model_name, feature, weight``."""
    require_paths(spark, "model", *model_paths.values())
    reader = spark.read.schema(MODEL_SCHEMA).options(sep="\t", mode="FAILFAST")
    model_dfs = [
        reader.csv(path).select(lit(name).alias("model_name"), "feature", "weight")
        for name, path in model_paths.items()
    ]
    return reduce(DataFrame.unionByName, model_dfs)


def write_predictions(predictions: DataFrame, path: str, by: str | None = None) -> None:
    """Write headerless ``docid,score,label`` lines, overwriting any existing output.

    If ``by`` is set, partition the output by that column into ``<by>=<value>`` directories.
    """
    write_lines(
        predictions, concat_ws(",", "docid", format_score("score"), "label"), path, by
    )


def read_predictions(
    spark: SparkSession, path: str, by: str | None = None
) -> DataFrame:
    """Read ``write_predictions`` output, splitting from the right as docids may contain commas."""
    lines = read_lines(spark, path).select(
        "line", *([partition_value(by).alias(by)] if by else [])
    )
    docid, score, label = (
        regexp_extract("line", _PREDICTION_LINE_PATTERN, n) for n in (1, 2, 3)
    )
    columns = {"docid": docid, "score": score.cast("double"), "label": label}
    return lines.filter(col("line").like("%,%,%")).withColumns(columns).drop("line")
