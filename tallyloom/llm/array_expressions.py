"""Column expressions that avoid quadratic cost on long arrays and strings."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    substring,
    transform,
)

_CHUNK_SIZE = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would recompute it in a lambda."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of non-negative integers with a Hillis-Steele scan."""
    exponents = sequence(lit(0), log2(size(values) + 1).cast("int"))

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)

        def combine_at_stride(value: Column, index: Column) -> Column:
            return combine(value, coalesce(get(acc, index - stride), lit(0)))

        return transform(acc, combine_at_stride)

    return aggregate(exponents, values, scan_step)


def split_into_chunks(text: Column) -> Column:
    """Split text into fixed-size chunks for ``chunked_substring``."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_SIZE}}}+"), 0)


def chunked_substring(chunks: Column, start: Column, end: Column) -> Column:
    """Extract code points ``[start, end)``. Unlike ``substring``, this skips the earlier chunks."""
    length = greatest(end - start, lit(0))
    span_chunks = F.slice(
        chunks,
        (start / _CHUNK_SIZE).cast("int") + 1,
        (length / _CHUNK_SIZE).cast("int") + 2,
    )
    return substring(array_join(span_chunks, ""), start % _CHUNK_SIZE + 1, length)
