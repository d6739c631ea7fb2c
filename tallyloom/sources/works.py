"""Read and write a plain text corpus, with one file per ``volume=<work>~<number>/`` partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    format_string,
    lit,
    sort_array,
    struct,
    substring_index,
    url_decode,
    url_encode,
    when,
)

from tallyloom.operators.ordering import number_rows
from tallyloom.operators.skew import skew_join
from tallyloom.sources.text_files import (
    partition_value,
    read_numbered_lines,
    write_lines,
)

# Lines are sorted and concatenated into passages of this size in parallel, so the task that
# writes a file only has to stream its passages out in order.
LINES_PER_PASSAGE = 1_024

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def write_works(
    lines: DataFrame, path: str, lines_per_volume: int | None = None
) -> None:
    """Write ``work_name, line_id, line`` rows as UTF-8 in line order. Nulls become blank lines.

    Each work is written to a single file regardless of size, unless ``lines_per_volume`` splits it.
    """
    text = coalesce("line", lit(""))
    max_lines = lines_per_volume or 2**63 - 1
    # Readers strip a file's leading BOM, so prepend another if the content itself starts with one.
    needs_bom = (col("position") % max_lines == 0) & text.startswith(_BYTE_ORDER_MARK)
    line = (
        when(needs_bom, concat(lit(_BYTE_ORDER_MARK), text))
        .otherwise(text)
        .alias("line")
    )
    volume_index = expr(f"position div {max_lines}")
    volume = format_string("%s~%012d", url_encode("work_name"), volume_index)
    sorted_lines = sort_array(collect_list(struct("position", line)))["line"]
    passages = (
        number_rows(lines, ["line_id"], within=["work_name"])
        .groupBy(
            volume.alias("volume"), expr(f"position div {LINES_PER_PASSAGE} as passage")
        )
        .agg(array_join(sorted_lines, "\n").alias("text"))
    )
    sorted_passages = passages.repartition("volume").sortWithinPartitions(
        "volume", "passage"
    )
    write_lines(sorted_passages, "text", path, by="volume")


def read_works(spark: SparkSession, path: str) -> DataFrame:
    """Read ``work_name, line_no, line``, numbering lines from 0 across each work's volumes."""
    work = substring_index(partition_value("volume"), "~", 1)
    lines = read_numbered_lines(spark, path).withColumn("work", work)
    work_offsets = lines.groupBy("work").agg(
        url_decode("work").alias("work_name"), F.min("line_id").alias("start")
    )
    joined_df = skew_join(lines, work_offsets, ["work"])
    return joined_df.selectExpr("work_name", "line_id - start as line_no", "line")
