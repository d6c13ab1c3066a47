"""Distributed neural network training using local gradient descent and parameter averaging.

MLlib's perceptron supports neither sample weights nor per-epoch callbacks. Here each epoch is one Spark
job: every TRAIN shard runs AdamW on its own rows from the same initial state, and an aggregation averages
the results. Only the fixed-size parameter state is collected to the driver.
"""

import time
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.concurrency import compute_task_count
from riskframe.errors import ConfigError
from riskframe.functions.sql import to_named_columns
from riskframe.models.base import Model, TrainingData, as_lists, as_matrix
from riskframe.models.layers import Architecture
from riskframe.models.workers import tune_worker_memory
from riskframe.operators.evaluation.ranking import ranking_metrics
from riskframe.operators.features.numeric import fit_standard_scales
from riskframe.sources.scratch import checkpoint

ROWS_PER_SHARD = (20_000, 200_000)
MOMENTUM_DECAY, VARIANCE_DECAY = 0.9, 0.999
MAX_GRADIENT_NORM = 10.0
EPOCHS_PER_EVALUATION = 5

# Each shard emits its optimiser state in chunks of this many values, which are averaged independently.
PIECE_LENGTH = 8192

# Called with the network after each epoch. Returns its average precision on VALID, or None if unavailable.
EpochCallback = Callable[[Model], float | None]

_BLOCK_SCHEMA = "inputs binary, labels binary, weights binary"
_SHARD_RESULT_SCHEMA = """piece int, shard int, state array<float>,
    n_rows long, updates long, losses double, norms double"""
_MEAN_RESULT_SCHEMA = """piece int, state array<float>, updates long,
    n_train_rows long, train_loss double, grad_norm double"""


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters for a network.

    Training stops ``patience`` epochs after the best VALID average precision. The learning rate is reduced
    after every ``plateau_epochs`` consecutive epochs without a relative improvement of ``plateau_gain``.
    Updates are averaged over about ``shards`` shards, so it is a model hyperparameter, not a cluster setting.
    """

    hidden_layers: tuple[int, ...]
    cross_layers: int = 0
    cross_rank: int = 32
    dropout: float = 0.0
    batch_size: int = 512
    max_epochs: int = 100
    learning_rate: float = 1e-3
    weight_decay: float = 1e-5
    balanced: bool = True
    patience: int = 10
    plateau_epochs: int = 6
    plateau_factor: float = 0.5
    plateau_gain: float = 1e-4
    min_learning_rate: float = 1e-6
    shards: int = 256

    def __post_init__(self) -> None:
        counts = (
            self.batch_size,
            self.max_epochs,
            self.patience,
            self.plateau_epochs,
            self.shards,
        )
        if not self.hidden_layers or min(counts) < 1 or not 0 <= self.dropout < 1:
            raise ConfigError(
                "a network needs a hidden layer, positive counts and dropout below 1"
            )


def next_learning_rate(settings: NetworkSettings, ap_scores: list[float]) -> float:
    """Return the next epoch's reduce-on-plateau learning rate, given the VALID average precision history."""
    lr = settings.learning_rate
    best_ap = -1.0
    bad_epochs = 0
    for ap in ap_scores:
        best_ap, bad_epochs = (
            (ap, 0)
            if ap > best_ap * (1 + settings.plateau_gain)
            else (best_ap, bad_epochs + 1)
        )
        if bad_epochs == settings.plateau_epochs:
            lr = max(lr * settings.plateau_factor, settings.min_learning_rate)
            bad_epochs = 0
    return lr


def _can_defer_evaluation(
    settings: NetworkSettings, ap_scores: list[float], n_pending: int
) -> bool:
    """Return whether training continues at the same learning rate even if no pending evaluation improves."""
    worst_case = ap_scores + [0.0] * n_pending
    best_epoch = np.argmax(worst_case) + 1 if worst_case else 1
    lr_unchanged = next_learning_rate(settings, worst_case) == next_learning_rate(
        settings, ap_scores
    )
    return lr_unchanged and len(worst_case) < min(
        best_epoch + settings.patience, settings.max_epochs
    )


@dataclass(frozen=True)
class Network(Model):
    """Snapshot of the parameters after an epoch, with that epoch's training metrics in ``figures``."""

    architecture: Architecture
    parameters: np.ndarray
    best_epoch: str
    figures: dict = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        data: TrainingData,
        settings: NetworkSettings,
        callback: EpochCallback | None = None,
    ) -> Self:
        """Train a network and return it as of its best epoch, choosing the earliest on ties.

        ``callback`` runs in a background thread after each epoch. Training blocks on its result only when
        it could trigger early stopping or reduce the learning rate.
        """
        in_job_group = inheritable_thread_target(data.train.sparkSession)
        callback = callback or partial(_validation_average_precision, data)
        optimizer = _OptimizerState(data, settings)
        start_time = time.monotonic()
        networks, ap_scores, pending = [], [], deque()
        with ThreadPoolExecutor(EPOCHS_PER_EVALUATION) as pool:
            while (
                can_continue := _can_defer_evaluation(settings, ap_scores, len(pending))
            ) or pending:
                if not can_continue:
                    ap_scores.append(pending.popleft().result() or 0.0)
                    continue
                metrics = optimizer.run_epoch(next_learning_rate(settings, ap_scores))
                metrics["cumulative_seconds"] = time.monotonic() - start_time
                networks.append(
                    cls(
                        optimizer.architecture,
                        optimizer.state[0],
                        str(optimizer.epoch),
                        metrics,
                    )
                )
                pending.append(pool.submit(in_job_group(callback), networks[-1]))
        return networks[np.argmax(ap_scores)]

    def score(self, df: DataFrame, output: str) -> DataFrame:
        # Use double precision so that a row's score does not depend on which batch it is in.
        architecture = self.architecture
        parameters = self.parameters.astype(np.float64)

        @F.arrow_udf("double")
        def network_score(features: pa.Array) -> pa.Array:
            return pa.array(architecture.predict(parameters, as_matrix(features)))

        return df.withColumn(output, network_score("features"))

    def details(self, epoch: str) -> dict:
        return self.figures

    def export(self, spark: SparkSession, folder: str) -> dict:
        return asdict(self) | {"parameters": self.parameters.tolist()}

    @classmethod
    def restore(cls, spark: SparkSession, folder: str, state: dict) -> Self:
        architecture = Architecture(**state["architecture"])
        parameters = np.float32(state["parameters"])
        return cls(**state | {"architecture": architecture, "parameters": parameters})


class _OptimizerState:
    """Optimiser state carried between epochs: the parameters and AdamW's first and second moments."""

    def __init__(self, data: TrainingData, settings: NetworkSettings):
        balance = data.train_balance
        balance.require(1, "TRAIN")
        weight = balance.ratio_weight() if settings.balanced else "1D"
        weighted_df = data.train.selectExpr("*", f"{weight} AS weight")
        sharded_df = data.sharded(
            weighted_df,
            compute_task_count(settings.shards, balance.n_rows, *ROWS_PER_SHARD),
        )
        inputs = {name: f"features[{i}]" for i, name in enumerate(data.feature_names)}
        scales = fit_standard_scales(sharded_df, inputs).values()
        self.architecture = Architecture(
            [scale.centre for scale in scales],
            [scale.spread for scale in scales],
            list(settings.hidden_layers),
            settings.cross_layers,
            settings.cross_rank,
        )
        self.shards = checkpoint(
            sharded_df.mapInArrow(partial(_blocks, self.architecture), _BLOCK_SCHEMA)
        )
        initial_params = self.architecture.initial_parameters(data.seed)
        self.state = np.stack(
            [
                initial_params,
                np.zeros_like(initial_params),
                np.zeros_like(initial_params),
            ]
        )
        self.settings = settings
        self.seed = data.seed
        self.epoch = 0
        self.steps = 0

    def run_epoch(self, lr: float) -> dict:
        """Train for one epoch and return its metrics, including timing, mean loss and mean gradient norm."""
        self.epoch += 1
        start_time = time.monotonic()
        train_args = (
            self.architecture,
            self.settings,
            self.state,
            self.steps,
            lr,
            (self.seed, self.epoch),
        )
        metric_names = ("n_train_rows", "train_loss", "grad_norm")
        averaged = (
            self.shards.mapInArrow(
                lambda batches: _train_shard(batches, *train_args), _SHARD_RESULT_SCHEMA
            )
            .groupBy("piece")
            .applyInArrow(_average_shard_states, _MEAN_RESULT_SCHEMA)
            .toArrow()
            .sort_by("piece")
        )
        self.state = (
            averaged["state"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(self.state.shape)
        )
        self.steps += averaged["updates"][0].as_py()
        metrics = {name: averaged[name][0].as_py() for name in metric_names}
        elapsed = time.monotonic() - start_time
        throughput = metrics["n_train_rows"] / elapsed
        return metrics | {
            "learning_rate": lr,
            "epoch_seconds": elapsed,
            "rows_per_second": throughput,
        }


def _blocks(
    architecture: Architecture, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack a shard's standardised rows, in order, into binary blocks that epochs read without decoding."""
    for batch in batches:
        columns = {
            "inputs": architecture.standardised(
                as_matrix(batch["features"]), np.float32
            ),
            "labels": batch["y_true"].to_numpy().astype(np.int64),
            "weights": batch["weight"].to_numpy(),
        }
        yield pa.record_batch(
            {name: [values.tobytes()] for name, values in columns.items()}
        )


def _train_shard(
    batches: Iterator[pa.RecordBatch],
    architecture: Architecture,
    settings: NetworkSettings,
    state: np.ndarray,
    steps: int,
    lr: float,
    seed: tuple[int, int],
) -> Iterator[pa.RecordBatch]:
    """Run one epoch of AdamW on a shard, seeded by partition ID so that task retries are deterministic."""
    tune_worker_memory()
    partition_id = TaskContext.get().partitionId()
    rng = np.random.default_rng([*seed, partition_id])
    parameters, momentum, variance = state.copy()
    keep_prob = np.float32(1 - settings.dropout)
    losses = []
    norms = []

    def sample_dropout_mask(shape: tuple) -> np.ndarray:
        draws = rng.random(shape, np.float32)
        return np.multiply(draws < keep_prob, 1 / keep_prob, out=draws)

    if not (record_batches := list(batches)):
        return
    shard = {
        name: b"".join(blocks)
        for name, blocks in pa.Table.from_batches(record_batches).to_pydict().items()
    }
    labels = np.frombuffer(shard["labels"], np.int64)
    weights = np.frombuffer(shard["weights"])
    inputs = np.frombuffer(shard["inputs"], np.float32).reshape(len(labels), -1)
    batch_offsets = range(settings.batch_size, len(labels), settings.batch_size)
    for indices in np.split(rng.permutation(len(labels)), batch_offsets):
        probability, backward = architecture.propagate(
            parameters, inputs[indices], sample_dropout_mask
        )
        gradient = backward(
            (probability - labels[indices]) * weights[indices] / len(indices)
        )
        likelihood = np.where(labels[indices] == 1, probability, 1 - probability)
        losses.append(
            float(np.mean(-np.log(np.maximum(likelihood, 1e-7)) * weights[indices]))
        )
        norms.append(float(np.linalg.norm(gradient)))
        gradient /= max(norms[-1] / MAX_GRADIENT_NORM, 1.0)
        steps += 1
        momentum += (1 - MOMENTUM_DECAY) * (gradient - momentum)
        variance += (1 - VARIANCE_DECAY) * (gradient * gradient - variance)
        scale = np.sqrt(variance / (1 - VARIANCE_DECAY**steps)) + 1e-8
        direction = momentum / (1 - MOMENTUM_DECAY**steps) / scale
        parameters -= lr * (direction + settings.weight_decay * parameters)

    totals = {
        "n_rows": len(labels),
        "updates": len(norms),
        "losses": sum(losses),
        "norms": sum(norms),
    }
    final_state = np.concatenate([parameters, momentum, variance])
    chunks = pa.ListArray.from_arrays(
        [*range(0, len(final_state), PIECE_LENGTH), len(final_state)], final_state
    )
    yield pa.record_batch(
        {
            "piece": np.arange(len(chunks), dtype=np.int32),
            "shard": np.full(len(chunks), partition_id, np.int32),
        }
        | {"state": chunks}
        | {name: np.full(len(chunks), total) for name, total in totals.items()}
    )


def _average_shard_states(shards: pa.Table) -> pa.Table:
    """Average one state chunk across shards, weighted by row count, and aggregate the epoch metrics."""
    shards = shards.sort_by("shard")
    n_rows = shards["n_rows"].to_numpy()
    updates = shards["updates"].to_numpy()
    mean = np.average(
        as_matrix(shards["state"].combine_chunks()), axis=0, weights=n_rows
    )
    return pa.table(
        {
            "piece": shards["piece"][:1],
            "state": as_lists(np.float32([mean])),
            "updates": [updates.max()],
            "n_train_rows": [n_rows.sum()],
            "train_loss": [shards["losses"].to_numpy().sum() / updates.sum()],
            "grad_norm": [shards["norms"].to_numpy().sum() / updates.sum()],
        }
    )


def _validation_average_precision(data: TrainingData, network: Model) -> float | None:
    scores_df = network.score(data.valid, "y_score").selectExpr("*", "'valid' AS split")
    metrics = ranking_metrics(scores_df, ["split"]).first()
    return metrics and metrics.average_precision
