"""Audit formatted conversations by parsing them and computing counts and checksums."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    length,
    lit,
    sha2,
    size,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema

from starmart.llm import chat
from starmart.llm.tasks import map_batches, slice_batches

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_FIELDS = ("turns", "loss")


def compute_conversation_digests(parts_df: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation from :func:`chat.format_conversations`.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256``
    covers the text in the loss spans. Partial digests can't be merged, so the parts of a long
    conversation are hashed incrementally, in order, without loading them all into memory.
    """
    formatted = col("formatted")
    newline = lit("\n")
    lines = transform(
        "read", lambda turn: concat(turn.role, newline, turn.text, newline)
    )
    loss_text = array_join(chat.extract_loss_texts(formatted, col("loss_spans")), "")
    parsed_df = parts_df.withColumns(
        {"read": chat.parse_turns(formatted), "loss": loss_text}
    ).select(
        "conv_id",
        "part",
        "is_whole",
        size("read").cast("long").alias("n_turns"),
        array_join(lines, "").alias("turns"),
        length("loss").cast("long").alias("loss_chars"),
        "loss",
        length(formatted).cast("long").alias("formatted_chars"),
    )
    digests_df = (
        parsed_df.where("is_whole")
        .drop("part", "is_whole")
        .withColumns({name: sha2(name, 256) for name in _DIGEST_FIELDS})
        .withColumnsRenamed({name: f"{name}_sha256" for name in _DIGEST_FIELDS})
    )
    if parts_df.where("NOT is_whole").isEmpty():
        return digests_df

    schema = to_arrow_schema(digests_df.schema)

    def hash_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches(batches, column="turns")
            for row in batch.to_pylist()
        )
        for conv_id, sorted_parts in groupby(rows, key=lambda row: row["conv_id"]):
            counts, hashers = dict.fromkeys(_COUNT_COLUMNS, 0), {
                name: sha256() for name in _DIGEST_FIELDS
            }
            for part in sorted_parts:
                counts = {name: counts[name] + part[name] for name in _COUNT_COLUMNS}
                for name in _DIGEST_FIELDS:
                    hashers[name].update(part[name].encode())
            digests = {
                f"{name}_sha256": hashers[name].hexdigest() for name in _DIGEST_FIELDS
            }
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **counts, **digests}], schema
            )

    multipart_df = parsed_df.where("NOT is_whole").repartition("conv_id")
    sorted_df = multipart_df.sortWithinPartitions("conv_id", "part")
    return digests_df.union(
        map_batches(sorted_df, hash_conversations, digests_df.schema)
    )
