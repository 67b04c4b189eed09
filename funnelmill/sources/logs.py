"""Log files: UTF-8 text with one event per line, gzip-compressed if the name ends in ``.gz``."""

import gzip
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    instr,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from funnelmill.functions.times import bucket_index
from funnelmill.scaling.frames import (
    get_shuffle_partitions,
    run_concurrently,
    union_all,
    ensure_min_parallelism,
)
from funnelmill.settings import MAX_GZIP_BYTES, MAX_LOG_LINES
from funnelmill.sources.dated import create_empty_df
from funnelmill.sources.files import Location, TemporaryFolder, move_all

Patterns = str | Sequence[str]

# Spark ignores files with these names, even when given their full path.
_HIDDEN_FILE_PATTERN = re.compile(r"^[_.]|\._COPYING_$")
# Readers strip a BOM at the start of a file, so a first line that starts with one needs an extra BOM.
_BYTE_ORDER_MARK = "\ufeff"
# A gzip stream ends with the most significant byte of its uncompressed size, which is zero below 16 MiB.
_GZIP_BLOCK_BYTES = 4 * 2**20
_LAST_BYTE = {"gzip": "\0", "uncompressed": "\n"}


def resolve_glob_patterns(folder: Location, patterns: Patterns | None) -> list[str]:
    """Resolve one or more glob patterns relative to a folder."""
    patterns = [patterns] if isinstance(patterns, str) else list(patterns or [])
    if not patterns or not all(pattern.strip() for pattern in patterns):
        raise ValueError("a file pattern is required, such as 'logs/2024-03-*/*.gz'")
    return [(folder / pattern).path for pattern in patterns]


def source_file_name(folder: Location) -> Column:
    """Return the path of each row's source log file, relative to ``folder``."""
    url = col("_metadata.file_path")
    path = when(
        url.contains("%"), url_decode(replace(url, lit("+"), lit("%2B")))
    ).otherwise(url)
    prefix = folder.absolute_path.rstrip("/") + "/"
    return substr(path, instr(path, prefix) + len(prefix))


def read_log_lines(
    folder: Location, patterns: Patterns, must_match: bool = True
) -> DataFrame:
    """Read ``file_name`` and ``line`` from files whose entire path relative to ``folder`` matches a glob pattern.

    ``*`` matches any text without a slash, and a plain folder name matches the files directly inside it. A pattern
    that matches no file raises ``FileNotFoundError``, unless ``must_match`` is false.
    """
    paths_by_depth = defaultdict(list)
    hidden_files = []
    for path in resolve_glob_patterns(folder, patterns):
        pattern = Location(folder.spark, path)
        pattern = pattern / "*" if pattern.is_folder() else pattern
        matches = pattern.matches()
        if not all(match.is_folder() for match in matches):
            paths_by_depth[pattern.absolute_path.count("/")].append(pattern.path)
            hidden_files += [
                match
                for match in matches
                if _HIDDEN_FILE_PATTERN.search(match.name) and match.has_bytes()
            ]
        elif must_match:
            raise FileNotFoundError(f"no file matches {pattern.path}")
    scans = []
    for depth, paths in paths_by_depth.items():
        # Spark would also read files nested in a matching folder. This filter prunes them before they are opened.
        matches_depth = col("_metadata.file_path").rlike(
            f"^[^/]*(//[^/]*)?+(/[^/]+){{{depth}}}$"
        )
        text_df = folder.spark.read.text(paths, recursiveFileLookup=True)
        scans.append(
            _scan_lines(text_df.where(matches_depth), source_file_name(folder))
        )
    if hidden_files:
        scans.append(_read_hidden_file_lines(hidden_files, folder))
    return union_all(
        scans or [create_empty_df(folder.spark, "file_name string, line string")]
    )


def list_log_file_versions(folder: Location, patterns: Patterns) -> list[tuple]:
    """List the files that ``read_log_lines`` reads. The result changes if one is added, removed or rewritten."""
    paths = [
        Location(folder.spark, path) for path in resolve_glob_patterns(folder, patterns)
    ]
    return [
        version
        for path in paths
        for version in (path / "*" if path.is_folder() else path).versions()
    ]


def _scan_lines(text_df: DataFrame, file_name: Column) -> DataFrame:
    """Scan gzip and uncompressed files separately and union their lines.

    Spark packs files into tasks by size, but a gzip byte costs several times as much to process as a text byte.
    Gzip is not splittable, so the lines of large gzip files are rebalanced across tasks.
    """
    is_gzip = col("_metadata.file_name").endswith(".gz")
    is_large = col("_metadata.file_size") > MAX_GZIP_BYTES.of(text_df.sparkSession)
    columns = [file_name.alias("file_name"), col("value").alias("line")]
    predicates = (~is_gzip, is_gzip & ~is_large, is_gzip & is_large)
    plain_df, small_gzip_df, large_gzip_df = (
        text_df.where(predicate).select(*columns) for predicate in predicates
    )
    return small_gzip_df.union(plain_df).union(large_gzip_df.hint("rebalance"))


def _read_hidden_file_lines(files: Sequence[Location], folder: Location) -> DataFrame:
    """Read hidden files, which Spark would otherwise ignore, through numbered links in a ViewFs mount table."""
    mount_table = f"logs-{uuid4().hex}"
    links = {
        f"/{index}.{'gz' if file.name.endswith('.gz') else 'log'}": file.uri
        for index, file in enumerate(files)
    }
    options = {
        f"fs.viewfs.mounttable.{mount_table}.link.{link}": target
        for link, target in links.items()
    }
    text_df = folder.spark.read.options(**options).text(
        [f"viewfs://{mount_table}{link}" for link in links]
    )
    file_names = [
        file.absolute_path.removeprefix(folder.absolute_path).lstrip("/")
        for file in files
    ]
    index = substring_index("_metadata.file_name", ".", 1).cast("int")
    return _scan_lines(text_df, lit(file_names)[index])


def _split_by_compression(lines_df: DataFrame) -> dict[str, DataFrame]:
    is_gzip = col("file_name").endswith(".gz")
    return {"gzip": lines_df.where(is_gzip), "uncompressed": lines_df.where(~is_gzip)}


def _text_writer(lines_df: DataFrame, compression: str) -> DataFrameWriter:
    return lines_df.write.option("compression", compression).option(
        "zlib.compress.level", "BEST_SPEED"
    )


def write_log_parts(lines_df: DataFrame, folder: Location) -> None:
    """Export archived lines (``file_name``, ``line``) as evenly sized log files, ready to be loaded.

    Lines are written to ``gzip/`` or ``uncompressed/`` according to their original compression. They are not
    regrouped by source file, which avoids a shuffle.
    """
    max_lines = MAX_LOG_LINES.of(folder.spark)
    line = col("line")
    is_first_line = monotonically_increasing_id() % 2**33 % max_lines == 0
    bom_escaped = when(
        is_first_line & line.startswith(_BYTE_ORDER_MARK),
        concat(lit(_BYTE_ORDER_MARK), line),
    )

    def write_parts(compression: str, df: DataFrame) -> None:
        writer = _text_writer(
            ensure_min_parallelism(df.select("line")).select(
                bom_escaped.otherwise(line)
            ),
            compression,
        )
        writer.option("maxRecordsPerFile", max_lines).text((folder / compression).path)

    run_concurrently(
        partial(write_parts, *group)
        for group in _split_by_compression(lines_df).items()
    )


def write_log_files(lines_df: DataFrame, folder: Location) -> None:
    """Restore archived lines (``file_name``, ``line_no``, ``line``) to their original log files.

    Chunks of a large file are sorted and compressed in parallel, then concatenated by a single task.
    """
    starts_with_bom = min_by(col("line").startswith(_BYTE_ORDER_MARK), "line_no").alias(
        "marked"
    )
    first_lines_df = lines_df.groupBy("file_name").agg(
        F.min("line_no"), starts_with_bom
    )
    bom_line_numbers = {
        name: line_no for name, line_no, _ in first_lines_df.where("marked").collect()
    }
    chunk_index = bucket_index(col("line_no"), MAX_LOG_LINES.of(folder.spark))
    num_partitions = get_shuffle_partitions(lines_df)
    with TemporaryFolder(folder) as staging:
        for compression, df in _split_by_compression(lines_df).items():
            repartitioned_df = df.repartitionByRange(
                num_partitions, "file_name", chunk_index
            )
            blocks_df = _encode_file_blocks(
                repartitioned_df.sortWithinPartitions("file_name", "line_no"),
                bom_line_numbers,
            )
            sorted_df = blocks_df.repartition(
                num_partitions, "file_name"
            ).sortWithinPartitions("file_name", "line_no", "block_no")
            writer = _text_writer(
                sorted_df.select("file_name", col("bytes").cast("string")),
                "uncompressed",
            )
            writer = writer.options(
                lineSep=_LAST_BYTE[compression], maxRecordsPerFile=0
            ).partitionBy("file_name")
            writer.text((staging / compression).path)
            partitions = {
                _file_name_from_partition(partition): partition
                for partition in (staging / compression).children("file_name=")
            }
            move_all(
                (_get_single_part_file(partition), folder / name)
                for name, partition in partitions.items()
            )


def _encode_file_blocks(
    sorted_df: DataFrame, bom_line_numbers: Mapping[str, int]
) -> DataFrame:
    """Encode lines as byte blocks, ordered by ``line_no`` and ``block_no``. Gzip blocks concatenate like plain text.

    Each block omits its last byte, which the text writer restores as its mandatory line separator.
    ``bom_line_numbers`` maps each file that needs a byte order mark to the number of its first line.
    """

    def compress_blocks(data: bytes) -> list[bytes]:
        offsets = range(0, len(data), _GZIP_BLOCK_BYTES)
        return [
            gzip.compress(
                data[start : start + _GZIP_BLOCK_BYTES], compresslevel=1, mtime=0
            )
            for start in offsets
        ]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, rows in groupby(
                zip(*batch.to_pydict().values()), key=lambda row: row[0]
            ):
                _, line_numbers, lines = zip(*rows)
                bom = (
                    _BYTE_ORDER_MARK.encode()
                    if (name, line_numbers[0]) in bom_line_numbers.items()
                    else b""
                )
                data = bom + b"\n".join(lines) + b"\n"
                for block_no, block in enumerate(
                    compress_blocks(data) if name.endswith(".gz") else [data]
                ):
                    row = {
                        "file_name": name,
                        "line_no": line_numbers[0],
                        "block_no": block_no,
                        "bytes": block[:-1],
                    }
                    yield pa.RecordBatch.from_pylist([row])

    binary_df = sorted_df.selectExpr(
        "file_name", "bigint(line_no) AS line_no", "binary(coalesce(line, '')) AS line"
    )
    return binary_df.mapInArrow(
        encode_batches,
        "file_name string, line_no bigint, block_no bigint, bytes binary",
    )


def _file_name_from_partition(partition: Location) -> str:
    file_name = unquote(partition.name.partition("=")[2])
    if {"", ".."} & set(file_name.split("/")):
        raise ValueError(f"not a plain relative path: {file_name!r}")
    return file_name


def _get_single_part_file(partition: Location) -> Location:
    (part_file,) = partition.children("part-")
    return part_file
