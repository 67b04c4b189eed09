"""Store a corpus as a single stream of Huffman-encoded token ids, ordered by ``doc_id``.

A store is a directory containing:

- ``segments/``: one Parquet file per partition (``part``) of the stream. Each row is a segment of consecutive
  documents, with their ``doc_ids`` and ``sizes`` in tokens, the ``offset`` of its first token within the partition,
  the encoded ``bits``, and a bit offset in ``checkpoints`` per block of tokens. Decoding can start at any checkpoint.
- ``manifest.json``: the ``code_lengths`` that define the canonical Huffman code, ``block_tokens`` and ``part_starts``.
  It is written last, so a store without a manifest is incomplete.

Files are published by Spark's output committer, so a task that runs twice does not duplicate its partition.
"""

import json
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id, xxhash64

from funnelmill.llm.arrays import (
    binary_array,
    flatten_bytes,
    sizes_to_offsets,
    split_batches,
)
from funnelmill.llm.frames import materialize_compressed
from funnelmill.llm.huffman import HuffmanCode, compute_code_lengths
from funnelmill.llm.tokenizing import TokenizedCorpus
from funnelmill.sources.files import Location

_SEGMENT_SCHEMA = (
    "part int, offset bigint, tokens bigint, doc_ids array<bigint>, sizes array<bigint>, "
    "checkpoints array<bigint>, bits binary"
)
_SEGMENT_BYTES = 2**20
# Rows are large and already compressed. Small row groups limit how many a reader loads at once.
_PARQUET_OPTIONS = {
    "compression": "uncompressed",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 2**24,
    "parquet.page.size.row.check.min": 1,
}


def write_tokens(
    corpus: TokenizedCorpus,
    store: Location,
    max_bits: int = 18,
    block_tokens: int = 256,
) -> None:
    """Write a new store using one Huffman code built from global token counts, with codes of at most ``max_bits``.

    Rows with a null ``doc_id`` sort first. Rows that share a ``doc_id`` are all written, ordered by token hash.
    """
    if block_tokens < 1:
        raise ValueError("block_tokens must be positive")
    docs = materialize_compressed(corpus.rows)
    code = HuffmanCode(
        compute_code_lengths(
            _count_token_ids(docs, corpus.id_type, corpus.vocabulary_size), max_bits
        ),
        block_tokens,
    )
    # Salt the sort key with the input partition id so that heavily duplicated rows can be spread across tasks.
    keyed_docs = docs.withColumns(
        {"content": xxhash64("ids"), "origin": spark_partition_id()}
    )
    partition_id = spark_partition_id().alias("part")
    sorted_docs = keyed_docs.orderBy("doc_id", "content", "origin").select(
        partition_id, "doc_id", "ids"
    )
    segments = sorted_docs.mapInArrow(
        partial(_encode_segments, code, corpus.id_type), _SEGMENT_SCHEMA
    )
    segments.write.options(**_PARQUET_OPTIONS).parquet((store / "segments").path)

    part_sizes = dict(_read_segments(store).groupBy("part").sum("tokens").collect())
    part_starts = sizes_to_offsets(
        [
            part_sizes.get(partition_id, 0)
            for partition_id in range(max(part_sizes, default=0))
        ]
    )
    manifest = dict(
        block_tokens=block_tokens,
        part_starts=part_starts.tolist(),
        code_lengths=code.lengths.tolist(),
    )
    (store / "manifest.json").write_text(json.dumps(manifest))


def read_tokens(store: Location) -> DataFrame:
    """Read each stored document's ``doc_id``, its ``start`` offset in the token stream, and its token ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers that can be read with ``numpy.frombuffer``.
    """
    if not (store / "manifest.json").exists():
        raise FileNotFoundError(f"no finished token store in {store.path}")
    manifest = json.loads((store / "manifest.json").read_text())
    decode = partial(
        _decode_segments,
        HuffmanCode(manifest["code_lengths"], manifest["block_tokens"]),
        manifest["part_starts"],
    )
    return _read_segments(store).mapInArrow(
        decode, "doc_id bigint, start bigint, ids binary"
    )


def _read_segments(store: Location) -> DataFrame:
    return store.spark.read.schema(_SEGMENT_SCHEMA).parquet((store / "segments").path)


def _count_token_ids(docs: DataFrame, id_type: str, vocabulary_size: int) -> np.ndarray:
    def count_partition_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, np.int64)
        for batch in split_batches(batches, "ids"):
            counts += np.bincount(
                flatten_bytes(batch["ids"])[0].view(id_type), minlength=vocabulary_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        docs.select("ids")
        .mapInArrow(count_partition_tokens, "id bigint, count bigint")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _encode_segments(
    code: HuffmanCode, id_type: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for batch in split_batches(batches, "ids", _SEGMENT_BYTES):
        data, byte_offsets = flatten_bytes(batch["ids"])
        ids = data.view(id_type)
        bits, checkpoints = code.encode(ids)
        list_columns = {
            "doc_ids": batch["doc_id"],
            "sizes": np.diff(byte_offsets) // ids.itemsize,
            "checkpoints": checkpoints,
        }
        list_columns = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in list_columns.items()
        }
        position_columns = {
            "part": batch["part"][:1],
            "offset": [offset],
            "tokens": [len(ids)],
        }
        yield pa.record_batch(position_columns | list_columns | {"bits": [bits]})
        offset += len(ids)


def _decode_segments(
    code: HuffmanCode, part_starts: list[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segment in (row for batch in batches for row in batch.to_struct_array()):
        sizes = segment["sizes"].values.to_numpy()
        ids = code.decode(
            segment["bits"].as_py(), segment["checkpoints"].values.to_numpy()
        )[: sizes.sum()]
        starts = (
            part_starts[segment["part"].as_py()]
            + segment["offset"].as_py()
            + sizes_to_offsets(sizes)[:-1]
        )
        ids = binary_array(ids.astype("<u4", copy=False), sizes)
        yield pa.record_batch(
            {"doc_id": segment["doc_ids"].values, "start": starts, "ids": ids}
        )
