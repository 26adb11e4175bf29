"""Packing of documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared piece lengths). Pieces are placed from the longest to the shortest,
each into the open sequence that holds it under every capacity and that it
leaves with the smallest weighted residual; a new sequence is opened only when
none fits.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipnotes.llm.common import table, written
from shipnotes.llm.encoder import SharedTokenizer, tokenizer_file

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PACKED = PIECES + ", sequence_id bigint, offset bigint"
# Pieces packed by one task. Each task leaves at most a few sequences part full.
PIECES_PER_TASK = 20_000


@dataclass(frozen=True)
class Capacity:
    """What one sequence may hold, and how much each unused share counts.

    ``rule`` picks the sequence for a piece: ``norm`` takes the smallest
    weighted norm of what would stay free, ``dot`` the largest weighted product
    of the piece's shares with the free ones.
    """

    tokens: int = 4096
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)
    rule: str = "norm"

    def limits(self) -> np.ndarray:
        return np.array(
            [self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], np.float64
        )


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (from 0) and the place in it of each piece.

    Equal lengths are placed in input order, and of equally good sequences the
    oldest is taken. Raises ``ValueError`` if a piece exceeds a capacity alone.
    """
    limits = capacity.limits()
    weights = np.array(capacity.weights)
    lengths = np.asarray(lengths, np.float64)
    need = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1) / limits
    if len(need) and (need.max() > 1 or lengths.min() <= 0):
        raise ValueError("a piece is empty or exceeds a sequence's capacity")
    slack = 1e-9  # rounding of the shares
    sequence, offset = np.zeros(len(need), np.int64), np.zeros(len(need), np.int64)
    free, names, used = np.zeros((1024, 3)), np.zeros(1024, np.int64), np.zeros(1024, np.int64)
    n_open = n_all = 0
    order = np.argsort(-lengths, kind="stable")
    least = need.min(axis=0) if len(need) else None
    for step, i in enumerate(order):
        if step % 1024 == 0:  # sequences that not even the smallest piece fits are done
            keep = np.flatnonzero((free[:n_open] + slack >= least).all(axis=1))
            n_open = len(keep)
            free[:n_open], names[:n_open], used[:n_open] = free[keep], names[keep], used[keep]
        left = free[:n_open] - need[i]
        if capacity.rule == "dot":
            score = -(free[:n_open] @ (weights * need[i]))
        else:
            score = (left * left) @ weights
        score[(left < -slack).any(axis=1)] = np.inf
        b = int(score.argmin()) if n_open else -1
        if b < 0 or score[b] == np.inf:
            if n_open == len(free):
                free, names, used = (np.concatenate([a, np.zeros_like(a)]) for a in (free, names, used))
            b, n_open = n_open, n_open + 1
            free[b], names[b], used[b] = 1.0, n_all, 0
            n_all += 1
        sequence[i], offset[i] = names[b], used[b]
        free[b] -= need[i]
        used[b] += int(lengths[i])
    return sequence, offset


def tokenized_pieces(
    docs: DataFrame, tokenizer: SharedTokenizer, most_tokens: int, end_id: int
) -> DataFrame:
    """One row per piece of each document's ids, which ``end_id`` closes.

    Only documents of more than ``most_tokens`` ids are cut, into pieces of that
    length and a last one that may be shorter. A null or empty text is its
    ``end_id`` alone.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        for b in batches:
            rows = []
            for row, ids in enumerate(encoder.encode(b.column("text").to_pylist())):
                ids = np.append(ids, end_id).astype("<u4")
                for k, at in enumerate(range(0, len(ids), most_tokens)):
                    part = ids[at : at + most_tokens]
                    rows.append((row, k, at, len(part), zlib.crc32(part)))
            if rows:
                row, piece, *rest = (pa.array(x, pa.int64()) for x in zip(*rows))
                columns = [b.column("doc_id").take(row), piece.cast(pa.int32()), *rest]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, PIECES)


def pack(pieces: DataFrame, capacity: Capacity, per_task: int = PIECES_PER_TASK) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in the packed sequences.

    ``pieces`` must be stored rows with a ``length``. They are dealt out evenly,
    whatever their documents, and each task packs about ``per_task`` of them, so
    memory is bounded and a task that is repeated gives the same sequences. An
    empty table gives no rows.
    """
    n = max(1, math.ceil(pieces.count() / per_task))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if rows:
            # Shuffled rows arrive in any order; a fixed one lets a repeated task pack them alike.
            order = [(c, "ascending") for c in ("doc_id", "piece", "length", "ids_crc32")]
            packed = pa.Table.from_batches(rows).sort_by(order)
            sequence, offset = best_fit(packed.column("length").to_numpy(), capacity)
            sequence += TaskContext.get().partitionId() << 32
            packed = packed.append_column("sequence_id", pa.array(sequence))
            yield from packed.append_column("offset", pa.array(offset)).to_batches()

    return pieces.repartition(n).mapInArrow(place, PACKED)


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, capacity: Capacity = Capacity(), end_id: int = 1
) -> DataFrame:
    """Pack whole documents (``doc_id``, ``text``) into sequences; one row per piece.

    Repeated rows are packed once each. Columns besides the two are not read.
    """
    shared = SharedTokenizer(docs.sparkSession, tokenizer or tokenizer_file("word_bpe_49k.json"))
    pieces = tokenized_pieces(docs, shared, capacity.tokens, end_id)
    return pack(written(pieces, "pieces"), capacity)


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into training sequences of at most 4096 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer)
