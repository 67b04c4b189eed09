"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    struct,
    transform,
)

from funnelmill.settings import overridden
from funnelmill.sources.scratch import materialize

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Limit disk usage in corpus-sized steps: compress with zstd and delete shuffle files once the output is written.
LOW_DISK_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def materialize_compressed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared scratch directory using ``LOW_DISK_CONF`` and read it back."""
    with overridden(df.sparkSession, LOW_DISK_CONF):
        return materialize(df)


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of ``pattern``, or an empty array if ``text`` is null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def shingles(words: Column, width: int, combine: Callable[..., Column]) -> Column:
    """Apply ``combine`` to each sliding window of ``width`` words, in order. ``words`` must be cheap to evaluate."""
    first_words = F.slice(words, 1, greatest(size(words) - width + 1, lit(0)))
    return transform(
        first_words,
        lambda first, i: combine(
            first, *(words[i + offset] for offset in range(1, width))
        ),
    )


def spaced(*words: Column) -> Column:
    """Join words, or an array of words, with single spaces."""
    return concat_ws(" ", *words)


def pack_columns(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``extra_cols`` alongside it."""
    return docs.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_cols.items())
    )


def unpack_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the original columns nested by ``pack_columns``, followed by ``extra_cols``."""
    original_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in original_cols), *extra_cols
    )
