"""Pack documents into training sequences using bounded-space online best-fit bin packing.

A packer keeps a fixed number of sequences open and assigns each chunk to the tightest fit. If none
has room, the fullest is closed and a new one is opened (Csirik and Johnson, 2001). Spark
hash-partitions the chunks into independent shards, called lanes, each with its own packer.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lagbook.llm.texts import content, slice_texts
from lagbook.llm.tokenizer import Tokenizer
from lagbook.session import shuffle_partitions

SEQUENCE_TOKENS = 2048

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_TOKEN_ID_DTYPE = np.dtype("<u4")
_SEQUENCES_PER_LANE = 1 << 36


class BestFitPacker:
    """Online best-fit bin packer. Bit ``n`` of its bitset marks an open bin with ``n`` free slots."""

    def __init__(self, capacity: int, max_open_bins: int, first_bin_id: int = 0):
        self._capacity = capacity
        self._vacancies = max_open_bins
        self._next_bin = first_bin_id
        self._bitset = 0
        self._bins_by_space: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to a bin and return the bin id and the chunk's offset within it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece must have 1 to {self._capacity} tokens, not {length}"
            )
        if fit_mask := self._bitset >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            if not self._vacancies and length < self._capacity:
                self._take(_lowest_set_bit(self._bitset))
            bin_id = self._next_bin
            free_space = self._capacity
            self._next_bin += 1
        if remaining := free_space - length:
            self._bins_by_space[remaining].append(bin_id)
            self._bitset |= 1 << remaining
            self._vacancies -= 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_space[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self._vacancies += 1
        return bins.pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def chunk_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Each chunk has ``doc_id``, its index ``piece``, the ``start`` and ``length`` of its tokens in the
    document, and their ``ids`` as little-endian 32-bit integers. All but the first chunk are full.
    Null or empty text gives one chunk containing ``eos_id``. Each row is a separate document, even
    if it is a duplicate or has no id. Other columns are ignored, and empty input gives empty output.
    """

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded = tokenizer.encode(batch["text"])
        lengths = encoded.value_lengths().to_numpy().astype(np.int64)
        ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(lengths), eos_id
        ).astype(_TOKEN_ID_DTYPE)
        counts = lengths // capacity + 1
        first_lengths = lengths % capacity + 1
        doc_indices = np.repeat(np.arange(len(counts)), counts)
        chunk_indices = (
            np.arange(len(doc_indices)) - (np.cumsum(counts) - counts)[doc_indices]
        )
        chunk_lengths = np.where(
            chunk_indices == 0, first_lengths[doc_indices], capacity
        )
        offsets = (
            np.append(0, np.cumsum(chunk_lengths)) * _TOKEN_ID_DTYPE.itemsize
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": first_lengths[doc_indices]
                + chunk_indices * capacity
                - chunk_lengths,
                "length": chunk_lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
            }
        )

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            chunk_batch(batch[span])
            for batch in batches
            for span in slice_texts(batch["text"])
        )

    texts = documents.select(
        F.col("doc_id").cast("long"), content("text").alias("text")
    )
    return texts.mapInArrow(chunk_partition, _CHUNK_SCHEMA)


def assign_chunks_to_sequences(
    chunks: DataFrame,
    n_documents: int,
    capacity: int = SEQUENCE_TOKENS,
    max_open_bins: int = 1024,
    documents_per_lane: int = 8192,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, replacing those columns if present.

    Packing needs only ``length``. Other columns are passed through, so drop ``ids`` first if only
    the packing plan is needed. ``n_documents`` sets the number of lanes and may be an estimate.

    Hash partitioning keeps reruns deterministic and prevents skew from any one source or group of
    duplicates. Chunks reach the packer in rounds, each sorted by descending length, so the bins
    opened by a round's long chunks are still available for its short ones.
    """
    if max_open_bins < 1:
        raise ValueError("at least one bin must be open")
    chunks = chunks.drop("sequence_id", "offset")
    n_lanes = n_documents // documents_per_lane + 1
    n_rounds = n_documents // n_lanes // (2 * max_open_bins) + 1
    sorted_chunks = (
        chunks.select(F.struct("*").alias("piece"))
        .withColumn("ticket", F.xxhash64("piece"))
        .withColumn("lane", F.pmod("ticket", F.lit(n_lanes)).cast("int"))
        .repartitionById(min(n_lanes, shuffle_partitions(chunks.sparkSession)), "lane")
        .sortWithinPartitions(
            "lane",
            F.shiftrightunsigned("ticket", 32) % n_rounds,
            F.desc("piece.length"),
            "ticket",
        )
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, current_lane = None, None
        for batch in batches:
            assignments = np.empty((2, len(batch)), np.int64)
            lengths = batch["piece"].field("length").to_pylist()
            for row, (lane, length) in enumerate(
                zip(batch["lane"].to_pylist(), lengths)
            ):
                if lane != current_lane:
                    packer = BestFitPacker(
                        capacity, max_open_bins, lane * _SEQUENCES_PER_LANE
                    )
                    current_lane = lane
                assignments[:, row] = packer.place(length)
            yield pa.record_batch(
                [batch["piece"], *assignments], ["piece", "sequence_id", "offset"]
            )

    schema = (
        StructType([sorted_chunks.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return sorted_chunks.mapInArrow(pack_partition, schema).select(
        "piece.*", "sequence_id", "offset"
    )


def pack_documents(
    documents: DataFrame, tokenizer: Tokenizer, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return the chunks from :func:`chunk_documents` with their token ids and sequence assignments."""
    chunks = chunk_documents(documents, tokenizer, capacity)
    return assign_chunks_to_sequences(chunks, documents.count(), capacity)


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
