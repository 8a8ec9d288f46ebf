"""Pack documents into fixed-length training sequences that each hold a target mixture of sources.

Each source is a queue of tokens, and the queues are scheduled by deficit round-robin (Shreedhar and
Varghese, 1995). In each round, a queue is credited its quantum (its share of one sequence), emits as many
whole chunks of `grain` tokens as its credit covers, and carries the remainder over as its deficit. The
resulting token stream is split into sequences, so only the last sequence needs padding.

A queue's deficit after any number of rounds can be computed from its quantum alone. Each task can therefore
resume the schedule with the exact deficits left by earlier sequences, whichever partition produced them.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import byte_slices, ragged_indices, pack, unpack
from smeltery.llm.byte_pairs import text_encoder
from smeltery.llm.corpus import KEY, KEY_SCHEMA, select_keyed_docs
from smeltery.llm.offsets import with_offset
from smeltery.llm.steps import materialize_table
from smeltery.llm.tasks import Columns, map_partitions, map_slices
from smeltery.sources.storage import Location

# Credit uses fixed-point arithmetic so that all tasks compute bit-identical values.
_CREDIT_PER_TOKEN = 2**16
_TOKENS_SCHEMA = (
    f"{KEY_SCHEMA}, doc_id long, source string, doc_tokens long, ids binary"
)
_PIECES_SCHEMA = "doc_id long, source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class RoundRobin:
    """A deficit round-robin schedule for queues of `totals` tokens that are credited `quanta` per round."""

    totals: np.ndarray
    quanta: np.ndarray
    grain: int

    @classmethod
    def of(
        cls, totals: np.ndarray, weights: np.ndarray, window: int, grain: int
    ) -> "RoundRobin":
        """Build a schedule that divides `window` tokens per round among the queues by weight."""
        quanta = np.ceil(weights / weights.sum() * window * _CREDIT_PER_TOKEN)
        return cls(totals, quanta.astype(np.int64), grain)

    def sent(self, queue: np.ndarray | int, num_rounds: np.ndarray) -> np.ndarray:
        """Return how many tokens a queue has emitted after `num_rounds`: its credit minus its deficit."""
        num_rounds = np.minimum(
            num_rounds, self.round_of(queue, self.totals[queue]) + 1
        )
        credit = num_rounds * self.quanta[queue]
        deficit = credit % (self.grain * _CREDIT_PER_TOKEN)
        return np.minimum((credit - deficit) // _CREDIT_PER_TOKEN, self.totals[queue])

    def round_of(self, queue: np.ndarray | int, token_offset: np.ndarray) -> np.ndarray:
        """Return the zero-based round in which a queue emits the token at `token_offset`."""
        required_credit = (
            (token_offset // self.grain + 1) * self.grain * _CREDIT_PER_TOKEN
        )
        return (required_credit - 1) // self.quanta[queue]

    def sent_by_others(self, queue: np.ndarray, round_index: np.ndarray) -> np.ndarray:
        """Return how many tokens all other queues have emitted before a queue's turn in the given round."""
        total_sent = sum(
            self.sent(other, round_index + (other < queue))
            for other in range(len(self.totals))
        )
        return total_sent - self.sent(queue, round_index)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 1024,
    end_id: int = 0,
    weights: Mapping[str | None, float] | None = None,
    grain: int = 1,
    max_queues: int = 256,
) -> DataFrame:
    """Split `docs` (doc_id, text, source) into pieces and pack them into sequences of `window` tokens.

    Returns one row per piece: doc_id, source, doc_tokens, its `start` and `length` in the document, its
    `sequence_id` and `offset` in that sequence, and its `ids` as little-endian 32-bit integers.

    `weights` are the target source proportions and must include every source. They default to each source's
    share of all tokens, so every sequence reflects the corpus mixture. Each token is packed once: when a source
    is exhausted, its share is redistributed to the others. A larger `grain` gives small sources fewer, longer
    pieces. The largest `max_queues` sources get a queue each, and the rest share one overflow queue. Within a
    queue, documents are ordered by hash, independently of the partitioning.

    Null or empty text is the single token `end_id`. A null source is treated like any other. Every row is
    packed, even with a null or duplicate ID. Long texts span multiple sequences. Empty input gives empty
    output, and other columns are ignored.
    """
    if min(window, grain, max_queues) < 1 or any(
        weight <= 0 for weight in (weights or {}).values()
    ):
        raise ValueError(
            "the window, the grain, the number of queues and all weights must be positive"
        )
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Location(spark, tokenizer_path).read_bytes()
    )

    def encode(batch: pa.RecordBatch) -> Columns:
        ids, bounds = text_encoder(tokenizer_broadcast.value).encode(
            batch["text"], end_id
        )
        return {"doc_tokens": np.diff(bounds), "ids": pack(ids, bounds)}

    keyed_docs = select_keyed_docs(docs, F.col("source").cast("string"))
    encoded = materialize_table(
        map_slices(keyed_docs, encode, _TOKENS_SCHEMA),
        "tokens",
        total=F.sum("doc_tokens"),
    )
    queue, totals, queue_weights = _assign_queues(
        encoded.rows, encoded.measured["total"] or 0, weights, max_queues
    )
    schedule = RoundRobin.of(totals, queue_weights, window, grain)
    queued = with_offset(
        encoded.rows.withColumn("queue", queue),
        "queued_before",
        "queue",
        KEY,
        F.col("doc_tokens"),
    )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        dtype = text_encoder(tokenizer_broadcast.value).dtype
        for batch in batches:
            for chunk in byte_slices(batch["ids"], 2**20):
                yield _pieces(batch[chunk], dtype, schedule, window)

    return map_partitions(queued.drop(*KEY), split_documents, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of sequence_id, unpadded `length`, piece `offsets` and `ids` padded to `window`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            F.col("pieces.offset").alias("offsets"),
            F.call_function(
                "rpad", ids, F.lit(4 * window), F.lit(pad_id.to_bytes(4, "little"))
            ).alias("ids"),
        )
    )


def _assign_queues(
    encoded: DataFrame,
    total_tokens: int,
    weights: Mapping[str | None, float] | None,
    max_queues: int,
) -> tuple[Column, np.ndarray, np.ndarray]:
    """Return an expression for each row's queue index, plus the token total and weight of each queue."""
    by_size = (
        encoded.groupBy("source")
        .agg(F.sum("doc_tokens").alias("total"))
        .orderBy(F.desc("total"), "source")
    )
    sizes = dict(by_size.take(max_queues if weights is None else len(weights) + 1))
    if weights is not None and (
        missing_sources := [source for source in sizes if source not in weights]
    ):
        raise ValueError(f"the weights lack the sources {missing_sources}")
    queue_cases = [
        F.when(F.col("source").eqNullSafe(source), index)
        for index, source in enumerate(sizes)
    ]
    totals = np.array(
        [
            size
            for size in (*sizes.values(), total_tokens - sum(sizes.values()))
            if size
        ],
        np.int64,
    )
    queue_weights = (
        totals if weights is None else np.array([weights[source] for source in sizes])
    )
    return F.coalesce(*queue_cases, F.lit(len(sizes))), totals, queue_weights


def _pieces(
    docs: pa.RecordBatch, dtype: np.dtype, schedule: RoundRobin, window: int
) -> Columns:
    """Split documents at the end of each round-robin turn, then at sequence boundaries."""
    ids, bounds = unpack(docs["ids"], dtype)
    queue = docs["queue"].to_numpy()
    doc_start = docs["queued_before"].to_numpy()
    doc_end = doc_start + np.diff(bounds)

    # A queue credited less than one chunk (`grain` tokens) per round skips rounds, so count its turns by chunk instead.
    first_round = schedule.round_of(queue, doc_start)
    first_chunk = doc_start // schedule.grain
    num_rounds = schedule.round_of(queue, doc_end - 1) - first_round + 1
    num_chunks = (doc_end - 1) // schedule.grain - first_chunk + 1
    doc_index, turn = ragged_indices(np.minimum(num_rounds, num_chunks))
    chunk_round = schedule.round_of(
        queue[doc_index], (first_chunk[doc_index] + turn) * schedule.grain
    )
    round_index = np.where(
        (num_chunks < num_rounds)[doc_index], chunk_round, first_round[doc_index] + turn
    )
    other_tokens = schedule.sent_by_others(queue[doc_index], round_index)
    turn_start = other_tokens + np.maximum(
        doc_start[doc_index], schedule.sent(queue[doc_index], round_index)
    )
    turn_end = other_tokens + np.minimum(
        doc_end[doc_index], schedule.sent(queue[doc_index], round_index + 1)
    )

    turn, piece_index = ragged_indices(
        (turn_end - 1) // window - turn_start // window + 1
    )
    sequence_id = turn_start[turn] // window + piece_index
    global_offset = np.maximum(turn_start[turn], sequence_id * window)
    doc_index = doc_index[turn]
    piece_start = global_offset - other_tokens[turn] - doc_start[doc_index]
    piece_bounds = np.append(bounds[doc_index] + piece_start, len(ids))
    return {
        **{
            name: docs[name].take(doc_index)
            for name in ("doc_id", "source", "doc_tokens")
        },
        "start": piece_start,
        "length": np.diff(piece_bounds),
        "sequence_id": sequence_id,
        "offset": global_offset % window,
        "ids": pack(ids.astype("<u4"), piece_bounds),
    }
