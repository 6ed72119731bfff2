"""Write token sequences to binary shards in training order.

Document tokens are concatenated and split into fixed-length sequences. A keyed permutation assigns
each sequence to a slot, without a lookup table or a global sort. A shard stores a range of slots
at a fixed stride, so a reader can compute the offset of any slot and read sequentially from there.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, spark_partition_id, xxhash64

from starmart.llm.columns import select_id_and_text
from starmart.llm.ragged import RaggedArray, lengths_to_offsets, run_offsets
from starmart.llm.shingles import mix64
from starmart.llm.tasks import (
    map_batches,
    resolve_filesystem,
    slice_batches,
    without_lingering_shuffles,
)
from starmart.llm.tokenizer import BpeTokenizer
from starmart.sources import files
from starmart.sources.scratch import scratch_scope, temporary_folder

INDEX_FILE = "index.json"

_FEISTEL_STEPS = 8
_ENCODE_BYTES = 1 << 21
_BLOCK_TOKENS = 1 << 13
_READ_SEQUENCES = 256


def permute(
    indices: np.ndarray, size: int, key: str, inverse: bool = False
) -> np.ndarray:
    """Map ``indices`` through the permutation of ``range(size)`` determined by ``key``.

    A Feistel network permutes all integers of an even bit width. Results that are not below
    ``size`` are permuted again until they are in range (cycle walking).
    """
    half_bits = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    round_keys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * _FEISTEL_STEPS), "<u8"
    )
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    if (permuted >= size).any():
        raise ValueError(f"Only the numbers from 0 to {size - 1} have an image")
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & mask
        for round_key in round_keys[::-1] if inverse else round_keys:
            left, right = right, left ^ (mix64(right ^ round_key) & mask)
        permuted[pending] = right << half_bits | left
        pending = pending[permuted[pending] >= size]
    return permuted.astype(np.int64)


@dataclass(frozen=True)
class Shards:
    """Metadata and reader for a folder of shards, as described by its index file."""

    folder: str
    key: str
    tokens: int
    token_type: str
    sequence_length: int
    sequences_per_shard: int

    @classmethod
    def open(cls, folder: str) -> Shards:
        """Open a fully written shard folder. Neither this nor :meth:`read` requires Spark."""
        filesystem, path = resolve_filesystem(folder)
        with filesystem.open_input_stream(f"{path}/{INDEX_FILE}") as index_file:
            return cls(**{**json.loads(index_file.read()), "folder": folder})

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def count(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.token_type).itemsize

    def path(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard:08d}.bin"

    def slots(self, shard: int) -> range:
        shard_size = self.sequences_per_shard
        return range(shard * shard_size, min((shard + 1) * shard_size, self.sequences))

    def read(self, start: int = 0, stop: int | None = None) -> Iterator[np.ndarray]:
        """Yield 2-D batches of the sequences from slot ``start`` up to ``stop`` or the end."""
        stop = self.sequences if stop is None else min(stop, self.sequences)
        while start < stop:
            shard, slot_offset = divmod(start, self.sequences_per_shard)
            end = min(stop, self.slots(shard).stop)
            filesystem, path = resolve_filesystem(self.path(shard))
            with filesystem.open_input_file(path) as source:
                source.seek(slot_offset * self.stride)
                for slot in range(start, end, _READ_SEQUENCES):
                    num_rows = min(_READ_SEQUENCES, end - slot)
                    tokens = np.frombuffer(
                        source.read(num_rows * self.stride), self.token_type
                    )
                    yield tokens.reshape(num_rows, self.sequence_length)
            start = end


def write_shards(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    folder: str,
    key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    eos_token: str = "<|endoftext|>",
    waves: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Shards:
    """Tokenize documents into shards in a new ``folder``, then write the index to mark it complete.

    Documents are ordered by id (nulls first) and then by text hash, so the output is independent
    of partitioning. Each ends with ``eos_token``, which also pads the last sequence. A null or
    empty text produces only that token, long texts span sequences, and duplicate rows are kept.
    Other columns are ignored. Empty input produces an index and no shards.

    Shards are written in up to ``waves`` passes to limit how many tokens are shuffled at once.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.list_names(spark, folder):
        raise FileExistsError(folder)
    token_type = "<u2" if tokenizer.size <= 1 << 16 else "<u4"
    texts = select_id_and_text(docs, id_column, text_column)
    eos_id = tokenizer.id_of(eos_token)
    with scratch_scope(), without_lingering_shuffles(spark):
        blocks = _materialise_token_blocks(texts, tokenizer, eos_id, token_type)
        token_counts = dict(blocks.groupBy("part").agg(F.max("end")).collect())
        partition_offsets = lengths_to_offsets(
            [
                token_counts.get(part, 0)
                for part in range(max(token_counts, default=0) + 1)
            ]
        )
        layout = (
            int(partition_offsets[-1]),
            token_type,
            sequence_length,
            sequences_per_shard,
        )
        shards = Shards(folder, key, *layout)
        padding = np.full(-shards.tokens % sequence_length, eos_id, token_type)
        padding_block = map(
            lit, (len(partition_offsets) - 1, len(padding), padding.tobytes())
        )
        blocks = blocks.union(spark.range(0, 1, 1, 1).select(*padding_block))

        files.make_folder(spark, folder)
        wave_size = max(1, -(-shards.count // waves))
        for start in range(0, shards.count, wave_size):
            _write_wave(
                blocks,
                partition_offsets,
                shards,
                range(start, min(start + wave_size, shards.count)),
            )
    files.write_text(
        spark, f"{folder}/{INDEX_FILE}", json.dumps(asdict(shards), indent=2)
    )
    return shards


def read_shards(spark: SparkSession, shards: Shards, start: int = 0) -> DataFrame:
    """Read shards from slot ``start`` onwards as rows of ``slot``, ``sequence`` and ``tokens``.

    ``tokens`` holds the raw bytes of the token ids; any after the first ``n_tokens`` are padding.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            slot = max(start, shards.slots(shard).start)
            for matrix in shards.read(slot, shards.slots(shard).stop):
                slots = np.arange(slot, slot + len(matrix))
                slot += len(matrix)
                rows = RaggedArray(
                    matrix.ravel(), np.arange(len(matrix) + 1) * shards.sequence_length
                )
                sequence_ids = permute(
                    slots, shards.sequences, shards.key, inverse=True
                )
                yield pa.record_batch(
                    {
                        "slot": slots,
                        "sequence": sequence_ids,
                        "tokens": rows.to_binary(),
                    }
                )

    first_shard = min(start // shards.sequences_per_shard, shards.count)
    shard_ids = spark.range(
        first_shard, shards.count, 1, max(1, shards.count - first_shard)
    )
    remaining_tokens = lit(shards.tokens) - col("sequence") * shards.sequence_length
    return map_batches(
        shard_ids, read_partition, "slot bigint, sequence bigint, tokens binary"
    ).withColumn("n_tokens", least(remaining_tokens, lit(shards.sequence_length)))


def _materialise_token_blocks(
    texts: DataFrame, tokenizer: BpeTokenizer, eos_id: int, token_type: str
) -> DataFrame:
    """Materialise ``tokens`` blocks with their partition (``part``) and ``end`` offset in it."""
    spark = texts.sparkSession
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_count = 0
        for batch in slice_batches(batches, _ENCODE_BYTES):
            ids = broadcast_tokenizer.value.encode(RaggedArray.of_bytes(batch["text"]))
            tokens = np.insert(ids.values.astype(token_type), ids.offsets[1:], eos_id)
            offsets = np.append(np.arange(0, len(tokens), _BLOCK_TOKENS), len(tokens))
            blocks = RaggedArray(tokens, offsets).to_binary()
            partition_ids = np.full(len(blocks), partition_id)
            yield pa.record_batch(
                {
                    "part": partition_ids,
                    "end": token_count + offsets[1:],
                    "tokens": blocks,
                }
            )
            token_count += len(tokens)

    # The order of duplicates is irrelevant, so the last sort key salts large groups to avoid skew.
    sort_keys = ("doc_id", xxhash64("text"), "split")
    sorted_texts = (
        texts.withColumn("split", spark_partition_id())
        .orderBy(*sort_keys)
        .select("text")
    )
    schema = "part bigint, end bigint, tokens binary"
    path = temporary_folder(spark, "tokens")
    map_batches(sorted_texts, tokenize_partition, schema).write.parquet(
        f"{path}/rows", compression="zstd"
    )
    return spark.read.schema(schema).parquet(f"{path}/rows")


def _write_wave(
    blocks: DataFrame, partition_offsets: np.ndarray, shards: Shards, wave: range
) -> None:
    seq_len = shards.sequence_length

    def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _ENCODE_BYTES, "tokens"):
            raw_blocks = RaggedArray.of_bytes(batch["tokens"])
            tokens = raw_blocks.values.view(shards.token_type)
            bounds = raw_blocks.offsets // tokens.itemsize
            shifts = (
                partition_offsets[batch["part"].to_numpy()]
                + batch["end"].to_numpy()
                - bounds[1:]
            )
            split_points = [
                np.arange(start + -(start + shift) % seq_len, end, seq_len)
                for (start, end), shift in zip(
                    pairwise(bounds.tolist()), shifts.tolist()
                )
            ]
            fragments = RaggedArray(
                tokens, np.unique(np.concatenate([bounds, *split_points]))
            )
            global_starts = (
                fragments.starts
                + shifts[bounds.searchsorted(fragments.starts, "right") - 1]
            )
            slots = permute(global_starts // seq_len, shards.sequences, shards.key)
            shard_ids = slots // shards.sequences_per_shard
            output_offsets = slots * seq_len + global_starts % seq_len
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "place": output_offsets,
                    "tokens": fragments.to_binary(),
                }
            ).filter((shard_ids >= wave.start) & (shard_ids < wave.stop))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (
            batch[start:end]
            for batch in batches
            for start, end in pairwise(run_offsets(batch["shard"].to_numpy()).tolist())
        )
        for shard, shard_runs in groupby(runs, key=lambda run: run["shard"][0].as_py()):
            # Idempotent: all task attempts write the same bytes, so any of them may rename last.
            filesystem, path = resolve_filesystem(shards.path(shard))
            temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path) as sink:
                size = sum(
                    sink.write(RaggedArray.of_bytes(run["tokens"]).values)
                    for run in shard_runs
                )
            filesystem.move(temp_path, path)
            yield pa.record_batch({"size": [size]})

    fragments = map_batches(
        blocks, split_blocks, "shard bigint, place bigint, tokens binary"
    )
    by_shard = fragments.repartitionById(
        len(wave), (col("shard") - wave.start).cast("int")
    )
    shard_sizes = map_batches(
        by_shard.sortWithinPartitions("place"), write_partition, "size bigint"
    )
    [(written_bytes,)] = shard_sizes.agg(F.sum("size")).collect()
    expected_bytes = (
        shards.slots(wave[-1]).stop - shards.slots(wave[0]).start
    ) * shards.stride
    if written_bytes != expected_bytes:
        raise RuntimeError(
            f"Shards {wave[0]} to {wave[-1]} have {written_bytes} of {expected_bytes} bytes"
        )
