"""Train the attention model on a full corpus and use it to score documents.

Training is one epoch of local SGD. Documents are hashed into evenly sized shards (the `lane` column). Each
round trains independent replicas of the current model, one shard each, and averages them. The first round
has one replica and each later round eight times as many, so the round count is logarithmic in corpus size.
The batch size also grows, because gradients are mostly noise once the model nears convergence.
"""

import copy
import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import byte_slices, pack, unpack
from smeltery.llm.attention import AttentionModel, ModelSettings
from smeltery.llm.byte_pairs import get_end_token_id, get_token_dtype, word_encoder
from smeltery.llm.corpus import KEY, KEY_SCHEMA, select_keyed_docs
from smeltery.llm.steps import materialize_table
from smeltery.llm.tasks import Columns, map_groups, map_partitions, map_slices
from smeltery.session import session_defaults
from smeltery.sources.storage import Location

_REPLICA_GROWTH = 8
_MAX_BATCH_GROWTH = 4
_AVERAGING_FAN_IN = 16
# Skip compression: packed token IDs compress poorly and are read in every round.
_UNCOMPRESSED_CONF = {"spark.sql.parquet.compression.codec": "uncompressed"}


def attention_scores(
    docs: DataFrame,
    is_training: Column,
    ranks_path: str,
    settings: ModelSettings = ModelSettings(),
    lane_tokens: int = 2**21,
) -> DataFrame:
    """Train on every token of the `docs` (doc_id, text) that satisfy `is_training`, then score all documents.

    Returns `KEY`, doc_id, `n_subwords` and `score` for each row. The score is the log10 probability of the text's
    subwords and its end token. `ranks_path` is the path to the `.tiktoken` vocabulary.

    Null or empty text is just the end token. Long texts are not truncated. Rows with null or duplicate IDs are
    trained on and scored like any other. A null `is_training` counts as false, and without training rows all
    subwords are equally likely. Empty input gives empty output, and other columns are ignored.
    """
    spark = docs.sparkSession
    ranks_bytes = Location(spark, ranks_path).read_bytes()
    ranks_broadcast = spark.sparkContext.broadcast(ranks_bytes)
    end_id = get_end_token_id(ranks_bytes)

    def encode(batch: pa.RecordBatch) -> Columns:
        ids, bounds = word_encoder(ranks_broadcast.value).encode(batch["text"])
        return {"n_subwords": np.diff(bounds), "ids": pack(ids, bounds)}

    base_schema = f"{KEY_SCHEMA}, doc_id long, n_subwords long"
    flagged = select_keyed_docs(docs, is_training.alias("is_training"))
    encoded = map_slices(
        flagged,
        encode,
        f"{base_schema}, is_training boolean, ids binary",
        slice_bytes=2**23,
    )
    with session_defaults(spark, _UNCOMPRESSED_CONF):
        encoded = materialize_table(encoded, "subwords").rows
    model_broadcast = spark.sparkContext.broadcast(
        train(encoded.filter("is_training"), end_id, settings, lane_tokens)
    )

    def score(batch: pa.RecordBatch) -> Columns:
        return {
            "score": model_broadcast.value.log10_probabilities(
                *unpack(batch["ids"], get_token_dtype(end_id))
            )
        }

    return map_slices(encoded, score, f"{base_schema}, score double", "ids")


def train(
    encoded: DataFrame, end_id: int, settings: ModelSettings, lane_tokens: int
) -> AttentionModel:
    """Fit a model to all rows (`KEY`, packed `ids`). The result is independent of the input partitioning."""
    counts = _count_token_ids(encoded, end_id)
    model = AttentionModel(counts, end_id, settings)
    num_shards = math.ceil(counts.sum() / lane_tokens)
    key_hash = F.xxhash64(*KEY)
    sharded = encoded.select(
        F.pmod(key_hash, F.lit(max(num_shards, 1))).alias("lane"),
        key_hash.alias("lot"),
        "ids",
    )
    next_shard, num_replicas = 0, 1
    while next_shard < num_shards:
        num_replicas = min(num_replicas, num_shards - next_shard)
        round_df = sharded.withColumn("lane", F.col("lane") - next_shard).filter(
            F.col("lane").between(0, num_replicas - 1)
        )
        model.state = _train_round(
            round_df, num_replicas, model, get_token_dtype(end_id)
        )
        next_shard = next_shard + num_replicas
        num_replicas = num_replicas * _REPLICA_GROWTH
    return model


def _count_token_ids(encoded: DataFrame, end_id: int) -> np.ndarray:
    """Count occurrences of each token ID. Task output and collected rows are bounded by the vocabulary size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(end_id + 1, np.int64)
        for batch in batches:
            for chunk in byte_slices(batch["ids"], 2**20):
                counts += np.bincount(
                    unpack(batch["ids"][chunk], get_token_dtype(end_id))[0],
                    minlength=len(counts),
                )
        yield {"id": np.flatnonzero(counts), "count": counts[counts > 0]}

    totals = np.zeros(end_id + 1, np.int64)
    partial_counts = map_partitions(
        encoded.select("ids"), count_partition, "id long, count long"
    )
    for token_id, total in partial_counts.groupBy("id").sum("count").collect():
        totals[token_id] = total
    return totals


def _train_round(
    df: DataFrame, num_replicas: int, model: AttentionModel, dtype: np.dtype
) -> np.ndarray:
    """Train a replica on each shard in `range(num_replicas)` and average their states with a tree reduction."""
    model_broadcast = df.sparkSession.sparkContext.broadcast(model)
    batch_factor = min(num_replicas, _MAX_BATCH_GROWTH)

    def train_replicas(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
        for start, end in pairwise(bounds):
            replica = copy.deepcopy(model_broadcast.value)
            ids, _ = unpack(batch["ids"][start:end], dtype)
            replica.learn(ids, batch_factor)
            yield {
                "lane": batch["lane"][start : start + 1],
                "tokens": [len(ids)],
                "state": [replica.state.tobytes()],
            }

    def merge_states(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
        for start, end in pairwise(bounds):
            group = batch[start:end].to_pydict()
            state = _average_states(group["state"], group["tokens"]).tobytes()
            yield {
                "lane": group["group"][:1],
                "tokens": [sum(group["tokens"])],
                "state": [state],
            }

    schema = "lane long, tokens long, state binary"
    states = map_groups(df, ["lane"], ["lot"], train_replicas, schema)
    while num_replicas > _AVERAGING_FAN_IN:
        num_replicas = math.ceil(num_replicas / _AVERAGING_FAN_IN)
        states = map_groups(
            states.withColumn("group", F.col("lane") % num_replicas),
            ["group"],
            ["lane"],
            merge_states,
            schema,
        )
    final_rows = sorted(materialize_table(states, "models").rows.collect())
    model_broadcast.unpersist()
    if not final_rows:
        return model.state
    return _average_states(
        [row.state for row in final_rows], [row.tokens for row in final_rows]
    ).reshape(model.state.shape)


def _average_states(states: list[bytes], token_counts: list[int]) -> np.ndarray:
    return sum(
        np.frombuffer(state, np.float32) * (count / sum(token_counts))
        for state, count in zip(states, token_counts)
    )
