"""Rank stored runs by their best validation average precision and select the winner."""

import logging

from pyspark.sql import DataFrame, Row

from riskframe.errors import MissingArtifact, UnfitData
from riskframe.functions.sql import literal, to_named_columns
from riskframe.operators.ordering import number_rows
from riskframe.operators.runs.histories import epoch_records, figure

log = logging.getLogger(__name__)

VERSIONS = ("model_version", "hyperparameters_version", "feature_version")

_BEST_EPOCH_METRICS = {
    **{
        f"valid_{m}": ("valid", m)
        for m in ("average_precision", "roc_auc", "brier", "ece", "ks")
    },
    "train_average_precision": ("train", "average_precision"),
}


def best_epochs(histories: DataFrame) -> DataFrame:
    """Return each run's ``best_epoch`` and its metrics, breaking ties by earliest epoch."""
    metrics = {name: figure(*path) for name, path in _BEST_EPOCH_METRICS.items()}
    epochs = epoch_records(histories).select(
        "run_id",
        "epoch",
        "epoch_no",
        *to_named_columns(**metrics, seconds=figure("cumulative_seconds")),
    )
    best = f"""min_by(struct(epoch AS best_epoch, {", ".join(metrics)}),
                      struct(valid_average_precision IS NULL, -valid_average_precision,
                             epoch_no IS NULL, epoch_no))"""
    return (
        epochs.groupBy("run_id")
        .agg(
            *to_named_columns(
                best=best, n_epochs="count(*)", train_seconds="max(seconds)"
            )
        )
        .select("run_id", "best.*", "n_epochs", "train_seconds")
    )


def rank_runs(
    runs: DataFrame, histories: DataFrame, override: str | None = None
) -> DataFrame:
    """Rank all runs that have metadata and a usable history, best first.

    ``is_winner`` flags the top-ranked run, or the run whose ID is given in ``override``.
    """
    usable_runs = _get_usable_runs(runs.select("run_id", "model", *VERSIONS), histories)
    ranked_runs = number_rows(
        usable_runs, [], ["-valid_average_precision", "run_id"], "place"
    )
    winner_rank = 1 if override is None else pick_winner(ranked_runs, override).place
    return ranked_runs.selectExpr("*", f"place = {winner_rank} AS is_winner")


def compare_latest_runs(
    runs: DataFrame, histories: DataFrame, **versions: str
) -> DataFrame:
    """Filter runs to the given versions and rank the latest usable run of each model."""
    for name, version in versions.items():
        runs = runs.filter(f"{name} = {literal(version)}")
    usable_runs = _get_usable_runs(
        runs.select("model", "run_id", "created_at"), histories
    )
    run_fields = ", ".join(
        column for column in usable_runs.columns if column != "model"
    )
    return (
        usable_runs.groupBy("model")
        .agg(
            *to_named_columns(
                latest=f"max_by(struct({run_fields}), struct(created_at, run_id))"
            )
        )
        .select("model", "latest.*")
        .selectExpr(
            "*",
            "train_average_precision - valid_average_precision AS gap",
            "row_number() OVER (ORDER BY valid_average_precision DESC, model) AS place",
        )
    )


def pick_winner(ranking: DataFrame, override: str | None = None) -> Row:
    """Return the top-ranked run, or the run whose ID is given in ``override``."""
    best_run = ranking.orderBy("place").first()
    if override is None:
        if best_run is None:
            raise UnfitData("there is no run to choose from")
        return best_run
    selected_run = ranking.filter(f"run_id = {literal(override)}").first()
    if selected_run is None:
        raise MissingArtifact(f"run {override} is not among the candidates")
    if selected_run.place != best_run.place:
        log.warning(
            "run %s holds place %d; the best is %s",
            override,
            selected_run.place,
            best_run.run_id,
        )
    return selected_run


def _get_usable_runs(runs: DataFrame, histories: DataFrame) -> DataFrame:
    return runs.join(
        best_epochs(histories).filter("valid_average_precision IS NOT NULL"), "run_id"
    )
