"""Read and validate one-minute price bars from CSV files with a header row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    every,
    exists,
    explode,
    from_csv,
    get,
    isnull,
    regexp_replace,
    size,
    split,
    substring_index,
    transform,
    trim,
    when,
)

from tallyloom.functions.numeric import finite_or_null
from tallyloom.functions.times import from_epoch
from tallyloom.operators.skew import skew_join
from tallyloom.sources.text_files import read_numbered_lines
from tallyloom.workspace import stage

# Maps CSV headers, in file order, to table column names. The last two are optional.
COLUMN_NAMES = {
    "Timestamp": "unix_timestamp",
    "Open": "price_open",
    "High": "price_high",
    "Low": "price_low",
    "Close": "price_close",
    "Volume": "volume_btc",
    "Volume_(Currency)": "volume_currency",
    "Weighted_Price": "weighted_price",
}
HEADER_WIDTHS = (6, 8)
MAX_EPOCH_SECONDS = 2**32 - 1

_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_DATA_LINE_PATTERN = rf"\A *+{_NUMBER_PATTERN} *+(?:, *+(?:{_NUMBER_PATTERN}|NaN)?+ *+){{1,{len(COLUMN_NAMES) - 1}}}\z"
_VALUE_COLUMNS = list(COLUMN_NAMES.values())[1:]
_INFERRED_TYPES = ("bigint", "double", "string")


def _parse_numeric_fields() -> Column:
    return split("line", ",").try_cast("array<double>")


def _header_width() -> Column:
    """Return the column count of the header in ``line``, or null if it is not recognized."""
    valid_headers = [",".join(list(COLUMN_NAMES)[:width]) for width in HEADER_WIDTHS]
    header = regexp_replace(trim("line"), " *, *", ",")
    return when(header.isin(valid_headers), size(split("line", ",")))


def validate_price_lines(lines: DataFrame) -> DataFrame:
    """Add a validation ``status`` to each ``file_name, line_no, line`` row.

    The status is ``header``, ``valid``, or the rejection reason: ``no_header``,
    ``field_count``, ``not_a_number`` or ``out_of_range``.
    """
    headers = lines.filter("line_no = 0").select(
        "file_name", _header_width().alias("width")
    )
    has_infinity = exists(
        _parse_numeric_fields(), lambda value: F.abs(value) == float("inf")
    )
    epoch_seconds = substring_index("line", ",", 1).try_cast("double")
    status = (
        when(isnull("width"), "no_header")
        .when(F.col("line_no") == 0, "header")
        .when(size(split("line", ",")) != F.col("width"), "field_count")
        .when(~F.col("line").rlike(_DATA_LINE_PATTERN), "not_a_number")
        .when(
            has_infinity | ~epoch_seconds.between(0, MAX_EPOCH_SECONDS), "out_of_range"
        )
        .otherwise("valid")
    )
    return (
        skew_join(lines, headers, ["file_name"])
        .withColumn("status", status)
        .drop("width")
    )


def parse_valid_bars(validated_df: DataFrame) -> DataFrame:
    """Parse valid ``validate_price_lines`` rows into bars. Empty and NaN fields become null."""
    parsed_df = validated_df.filter("status = 'valid'").withColumn(
        "cells", _parse_numeric_fields()
    )
    columns = {
        name: get("cells", index) for index, name in enumerate(COLUMN_NAMES.values())
    }
    return parsed_df.withColumns(columns).select(
        "file_name",
        "line_no",
        "unix_timestamp",
        from_epoch("unix_timestamp").alias("timestamp_utc"),
        *(finite_or_null(name).alias(name) for name in _VALUE_COLUMNS),
    )


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their location and rejection reason."""
    rejected_df = validated_df.filter("status not in ('header', 'valid')")
    return rejected_df.select("file_name", "line_no", "line", "status")


def _parse_csv_fields(width: int) -> Column:
    """Unquote and trim the first ``width`` fields of ``line``. Empty or missing fields are null."""
    options = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": "true",
        "ignoreTrailingWhiteSpace": "true",
    }
    row = from_csv(
        "line", ", ".join(f"field_{n} string" for n in range(width)), options
    )
    return transform(
        array(row), lambda r: array(*(r[f"field_{n}"] for n in range(width)))
    )[0]


def _infer_types(df: DataFrame, columns: Sequence[Column]) -> list[str]:
    """Return, for each string column, the first candidate type that all its values cast to."""
    cast_checks = [
        array(
            *(
                every(col.isNull() | col.try_cast(t).isNotNull())
                for t in _INFERRED_TYPES
            )
        )
        for col in columns
    ]
    results = df.select(*cast_checks).first() if columns else []
    return [
        next(t for t, ok in zip(_INFERRED_TYPES, flags) if ok is not False)
        for flags in results
    ]


def read_prices_by_name(spark: SparkSession, path: str) -> DataFrame:
    """Read one typed row per data line, resolving columns by name from each file's header.

    Known columns are renamed, and are null if missing from a file or not a finite number.
    Extra columns get an inferred type and keep their name, with a ``_csv`` suffix on collision.
    ``file_name`` is the base name of the file.
    """
    lines = read_numbered_lines(spark, path).filter(trim("line") != "")
    header_lines = lines.filter("line_no = 0")
    (width,) = header_lines.select(F.max(size(split("line", ",")))).first()
    fields = _parse_csv_fields(width or 1)
    headers = stage(header_lines.select("file_name", fields.alias("header")))
    df = skew_join(lines.filter("line_no > 0"), headers, ["file_name"]).withColumn(
        "cells", fields
    )

    def get_field(name: str) -> Column:
        return get("cells", array_position("header", name).cast("int") - 1)

    known_columns = {
        new: finite_or_null(get_field(old).try_cast("double"))
        for old, new in COLUMN_NAMES.items()
    }
    known_columns["timestamp_utc"] = from_epoch(known_columns["unix_timestamp"])
    header_names = headers.select(explode(array_compact("header"))).distinct().collect()
    extra_names = sorted({name for (name,) in header_names} - COLUMN_NAMES.keys())
    columns = {"file_name": substring_index("file_name", "/", -1)} | known_columns
    for name, dtype in zip(
        extra_names, _infer_types(df, [get_field(name) for name in extra_names])
    ):
        unique_name = name
        while unique_name.lower() in map(str.lower, columns):
            unique_name += "_csv"
        columns[unique_name] = get_field(name).cast(dtype)
    return df.select(*(column.alias(name) for name, column in columns.items()))
