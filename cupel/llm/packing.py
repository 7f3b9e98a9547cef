"""Hierarchical packing of tokenised documents into sequences of several context lengths.

Based on Yao et al., "Hierarchical Balance Packing" (2025). Documents are split at the maximum context length, and
each piece is assigned to the smallest tier that fits it. Pieces are hash-partitioned into pools of bounded size.
Within a pool, tiers are packed longest first and leftover capacity is filled from shorter tiers. Sequences with the
same tier and similar attention cost are then batched into a training step and load-balanced across its devices.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm.documents import text
from cupel.llm.tokens import ID_BYTES, token_ids

_PLACEMENT_COLUMNS = (
    "start",
    "length",
    "sequence_id",
    "offset",
    "tier",
    "step_id",
    "device",
)


@dataclass(frozen=True)
class PackingConfig:
    """Context length tiers, the number of devices per training step, and the token budget per device."""

    tiers: tuple[int, ...] = (256, 512, 1024)
    devices: int = 8
    device_tokens: int = 2048

    def __post_init__(self) -> None:
        if (
            not self.tiers
            or list(self.tiers) != sorted(set(self.tiers))
            or self.tiers[0] < 1
        ):
            raise ValueError("Tiers must be positive and ascending")
        if self.devices < 1 or self.device_tokens < self.tiers[-1]:
            raise ValueError(
                "A step needs a device, and a device room for the longest tier"
            )


class Piece(NamedTuple):
    """A slice of ``length`` tokens from a pool's ``row``, starting at token offset ``skip``."""

    length: int
    row: int
    skip: int = 0


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    config: PackingConfig = PackingConfig(),
    *,
    pool_bytes: int = 1 << 22,
) -> DataFrame:
    """Tokenise documents, append ``end_id`` to each, and pack them into sequences, returning one row per piece.

    ``vocabulary`` is the result of ``read_vocabulary``. Each row has ``doc_id``, ``doc_tokens``, ``token_ids``
    (little-endian uint32), the piece's ``start`` in the document, its ``length``, and its placement: ``sequence_id``,
    ``offset``, ``tier``, ``step_id`` and ``device``. Sequence and step ids are unique but not consecutive. Each pool
    holds about ``pool_bytes`` of text. Only its last sequence can be shorter than its tier, and only its last step can
    be incomplete.

    A null or empty text yields only ``end_id``. All rows are packed, including duplicates and rows with a null id.
    The result is independent of input partitioning.
    """
    max_len = config.tiers[-1]
    num_pools = (
        docs.agg(F.sum(F.octet_length(text()) + 1)).first()[0] or 0
    ) // pool_bytes + 1
    ids = F.concat(
        token_ids(docs.sparkSession, vocabulary),
        F.lit(end_id.to_bytes(ID_BYTES, "little")),
    )
    tokenised = docs.select("doc_id", ids.alias("ids")).withColumn(
        "doc_tokens", F.floor(F.length("ids") / ID_BYTES)
    )
    starts = F.explode(F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(max_len)))
    pieces = (
        tokenised.withColumn("start", starts)
        .withColumn(
            "token_ids",
            F.substring(
                "ids", (F.col("start") * ID_BYTES + 1).cast("int"), max_len * ID_BYTES
            ),
        )
        .drop("ids")
        .withColumn("order", F.xxhash64("doc_id", "start", "doc_tokens", "token_ids"))
    )
    eligible_tiers = F.filter(
        F.lit(list(config.tiers)), lambda tier: tier * ID_BYTES >= F.length("token_ids")
    )
    routed = pieces.withColumns(
        {
            "tier": F.array_min(eligible_tiers),
            "pool": F.pmod("order", F.lit(num_pools)).cast("int"),
        }
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, doc_tokens long, token_ids binary, " + ", ".join(
        f"{name} long" for name in _PLACEMENT_COLUMNS
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        return _place_pieces(pool.sort_by("order"), config)

    # Assign pools to partitions round-robin. Hash partitioning would skew the number of pools per task.
    num_partitions = min(
        num_pools, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        routed.repartitionById(num_partitions, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated ``token_ids`` and the piece ``lengths`` for the attention mask."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    ).alias("parts")
    concatenated_ids = F.aggregate(
        "parts", F.lit(b""), lambda acc, part: F.concat(acc, part["token_ids"])
    )
    sequences = pieces.groupBy("step_id", "device", "sequence_id", "tier").agg(parts)
    return sequences.withColumns(
        {"token_ids": concatenated_ids, "lengths": F.col("parts.length")}
    ).drop("parts")


def plan_steps(
    queues: dict[int, list[Piece]], config: PackingConfig
) -> Iterator[tuple[int, list[list[Piece]]]]:
    """Drain the sorted per-tier queues, yielding each step's tier and its sequences by descending attention cost."""
    for tier in reversed(config.tiers):
        batch_size = config.devices * (config.device_tokens // tier)
        sequences: list[list[Piece]] = []
        # Once this tier's queue is empty, fill its last step with pieces from shorter tiers.
        while queues[tier] or (len(sequences) % batch_size and any(queues.values())):
            sequences.append(_fill_sequence(queues, tier))
        sequences.sort(key=attention_cost, reverse=True)
        for start in range(0, len(sequences), batch_size):
            yield tier, sequences[start : start + batch_size]


def attention_cost(sequence: Sequence[Piece]) -> int:
    """Count the token pairs that attend to each other when attention across pieces is masked."""
    return sum(piece.length**2 for piece in sequence)


def _fill_sequence(queues: dict[int, list[Piece]], capacity: int) -> list[Piece]:
    """Greedily pack the longest pieces that fit, longest tier first, then split a piece to fill leftover capacity."""
    sequence = []
    for queue in reversed(queues.values()):
        while num_eligible := bisect_left(queue, (capacity + 1,)):
            sequence.append(queue.pop(num_eligible - 1))
            capacity -= sequence[-1].length
    if capacity and (queue := next(filter(None, queues.values()), None)):
        length, row, skip = queue.pop(0)
        sequence.append(Piece(capacity, row, skip))
        insort(
            queues[min(tier for tier in queues if tier >= length - capacity)],
            Piece(length - capacity, row, skip + capacity),
        )
    return sequence


def _place_pieces(pool: pa.Table, config: PackingConfig) -> pa.Table:
    ids = pool["token_ids"].to_pylist()
    starts = pool["start"].to_pylist()
    queues: dict[int, list[Piece]] = {tier: [] for tier in config.tiers}
    for row, tier in enumerate(pool["tier"].to_pylist()):
        queues[tier].append(Piece(len(ids[row]) // ID_BYTES, row))
    for queue in queues.values():
        queue.sort()
    base_id = pool["pool"][0].as_py() << 32
    sequence_ids = count(base_id)
    zigzag_order = [*range(config.devices), *reversed(range(config.devices))]
    row_indices, token_slices, placements = [], [], []
    for step_id, (tier, sequences) in enumerate(plan_steps(queues, config), base_id):
        for index, sequence in enumerate(sequences):
            sequence_id = next(sequence_ids)
            offset = 0
            device = zigzag_order[index % len(zigzag_order)]
            for length, row, skip in sequence:
                row_indices.append(row)
                token_slices.append(
                    ids[row][skip * ID_BYTES : (skip + length) * ID_BYTES]
                )
                placements.append(
                    (
                        starts[row] + skip,
                        length,
                        sequence_id,
                        offset,
                        tier,
                        step_id,
                        device,
                    )
                )
                offset += length
    doc_columns = {
        name: pool[name].take(row_indices) for name in ("doc_id", "doc_tokens")
    }
    return pa.table(
        {
            **doc_columns,
            "token_ids": token_slices,
            **dict(zip(_PLACEMENT_COLUMNS, zip(*placements))),
        }
    )
