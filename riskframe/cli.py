"""Command-line interface with one subcommand per job, each run against a workspace directory."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from riskframe.config import ExplorationSettings, FeatureSet, PromotionPolicy
from riskframe.errors import RiskframeError
from riskframe.operators.runs.histories import inspect_best_epochs
from riskframe.operators.runs.importance import variable_importance
from riskframe.operators.runs.selection import compare_latest_runs, rank_runs
from riskframe.operators.splitting import TEST, VALID
from riskframe.plans.dataset import Dataset, build_dataset, manifest_table
from riskframe.plans.end_to_end import run_pipeline
from riskframe.plans.experiment import Experiment, Versions
from riskframe.plans.exploration import write_chart_tables, write_exploration_report
from riskframe.plans.feature_cache import build_feature_cache
from riskframe.plans.promotion import (
    bundle_in_service,
    cache_in_service,
    folder_in_service,
    promote_logged_run,
    promote_trained_run,
)
from riskframe.plans.release import Promotion
from riskframe.plans.scoring import backtest, score_requests
from riskframe.plans.workspace import Workspace
from riskframe.serving.export import export_bundle
from riskframe.session import build_session
from riskframe.sources.extracts import Extracts
from riskframe.sources.feature_matrix import FeatureMatrix
from riskframe.sources.storage import write_table
from riskframe.sources.tables import read_table, spread, stream_table
from riskframe.streaming.payments import (
    ingest_payments,
    track_daily_rates,
    track_market_rates,
)
from riskframe.streaming.requests import monitor_requests, score_stream
from riskframe.streaming.sinks import StreamJob

Args = argparse.Namespace

MAX_DISPLAY_ROWS = 200
TOP_VARIABLES = 20

_OPTIONS = {
    "--extracts": {"required": True, "help": "folder of headed CSV files"},
    "--data": {
        "required": True,
        "help": "folder of tables, such as score_requests.parquet",
    },
    "--matrix": {
        "help": "folder of a stored feature table; VALID and TEST of the cache if left out"
    },
    "--model": {"default": "gradient_boosting", "help": "name of the model"},
    "--models": {
        "nargs": "+",
        "help": "the candidates; all configured models if left out",
    },
    "--feature-version": {"default": "v1"},
    "--model-version": {"default": "v1"},
    "--hyperparameters-version": {"default": "v1"},
    "--policy-version": {"default": "v1"},
    "--seed": {"type": int, "default": 42},
    "--force": {"action": "store_true", "help": "build even if nothing has changed"},
    "--winner": {"help": "id of a run to promote in place of the best"},
    "--force-test": {"action": "store_true", "help": "evaluate TEST again"},
    "--interval": {"help": "such as '1 minute'; if left out, catch up and end"},
}
_VERSION_OPTIONS = ("--feature-version", "--model-version", "--hyperparameters-version")
_COMMANDS: list[tuple[Callable[[Workspace, Args], None], Sequence[str]]] = []


def _register_command(*options: str) -> Callable:
    def register(handler: Callable[[Workspace, Args], None]) -> Callable:
        _COMMANDS.append((handler, options))
        return handler

    return register


@_register_command("--extracts", "--force")
def freeze(workspace: Workspace, args: Args) -> None:
    """Validate CSV extracts and snapshot them as the dataset."""
    extracts = Extracts.from_folder(workspace.spark, args.extracts)
    print(
        "built" if build_dataset(workspace, extracts, force=args.force) else "unchanged"
    )
    _write_and_show_report(
        workspace,
        manifest_table(workspace).drop("source_hash", "output_hash"),
        "dataset_type",
    )


@_register_command()
def explore(workspace: Workspace, args: Args) -> None:
    """Profile the dataset and write a per-feature report."""
    settings = ExplorationSettings.load(root=workspace.config_root)
    output_dir = workspace.new_folder("explored")
    report_args = (
        Dataset.load(workspace).rows,
        workspace.contract,
        settings,
        output_dir,
    )
    _write_and_show_report(workspace, write_exploration_report(*report_args), "feature")
    write_chart_tables(*report_args)
    print(output_dir)


@_register_command("--feature-version", "--force")
def features(workspace: Workspace, args: Args) -> None:
    """Fit the features on TRAIN and cache them."""
    feature_set = FeatureSet.load(args.feature_version, workspace.config_root)
    cache = build_feature_cache(
        workspace, Dataset.load(workspace), feature_set, force=args.force
    )
    cache.check()
    print("reused" if cache.reused else "built", cache.folder)


@_register_command("--model", *_VERSION_OPTIONS, "--seed")
def train(workspace: Workspace, args: Args) -> None:
    """Train one model and store it as a run."""
    run = _build_experiment(workspace, args).run(args.model)
    best_epoch_df = run.metrics.filter(f"epoch = '{run.model.best_epoch}'")
    metrics_df = best_epoch_df.select(
        "epoch", "split", "n_rows", "average_precision", "roc_auc", "brier"
    )
    _write_and_show_report(workspace, metrics_df, "split")
    print(run.run_id)


@_register_command("--models", *_VERSION_OPTIONS, "--seed")
def benchmark(workspace: Workspace, args: Args) -> None:
    """Train several models and rank them on VALID."""
    experiment = _build_experiment(workspace, args)
    _write_and_show_report(
        workspace,
        experiment.benchmark(args.models or list(experiment.recipes.hyperparameters)),
        "place",
    )


@_register_command(*_VERSION_OPTIONS)
def compare(workspace: Workspace, args: Args) -> None:
    """Rank the latest stored run of each model."""
    _write_and_show_report(workspace, _compare_latest_runs(workspace, args), "place")


@_register_command("--model", *_VERSION_OPTIONS)
def inspect(workspace: Workspace, args: Args) -> None:
    """Show all metrics logged at the best epoch of a model's latest run."""
    runs_df = _compare_latest_runs(workspace, args).select(
        "model", "run_id", "best_epoch"
    )
    metrics_df = inspect_best_epochs(
        runs_df.filter(runs_df.model == args.model).join(
            workspace.histories(), "run_id"
        )
    )
    _write_and_show_report(
        workspace, metrics_df.drop("model", "run_id"), "section", "setting", "metric"
    )


@_register_command(*_VERSION_OPTIONS)
def importance(workspace: Workspace, args: Args) -> None:
    """Show the most important variables in each model's latest run."""
    importance_df = variable_importance(workspace.weights(), TOP_VARIABLES)
    latest_runs_df = _compare_latest_runs(workspace, args).select("model", "run_id")
    _write_and_show_report(
        workspace,
        latest_runs_df.join(importance_df, "run_id").drop("run_id"),
        "model",
        "place",
    )


@_register_command("--policy-version", "--winner", "--force-test")
def promote(workspace: Workspace, args: Args) -> None:
    """Calibrate the best run, freeze its threshold, evaluate TEST once and publish the bundle."""
    dataset = Dataset.load(workspace)
    policy = _load_policy(workspace, args)
    promotion = promote_trained_run(
        workspace, dataset, policy, override=args.winner, force_test=args.force_test
    )
    _print_promotion(promotion)


@_register_command(
    "--data", "--feature-version", "--policy-version", "--winner", "--force-test"
)
def promote_logged(workspace: Workspace, args: Args) -> None:
    """Promote an externally trained run using its logged history and score tables."""
    table_names = ("runs", "run_histories", "run_scores", "payments")
    runs_df, histories_df, scores_df, payments_df = (
        read_table(workspace.spark, args.data, name) for name in table_names
    )
    promotion = promote_logged_run(
        workspace,
        rank_runs(runs_df, spread(histories_df)),
        scores_df,
        payments_df,
        FeatureSet.load(args.feature_version, workspace.config_root),
        _load_policy(workspace, args),
        override=args.winner,
        force_test=args.force_test,
    )
    _print_promotion(promotion)


@_register_command("--data")
def score(workspace: Workspace, args: Args) -> None:
    """Score a table of requests with the deployed bundle and write the decisions."""
    output_dir = workspace.new_folder("scored")
    decisions_df = score_requests(
        _read_score_requests(workspace, args), bundle_in_service(workspace), output_dir
    )
    decisions_df.groupBy("decision").count().show()
    print(output_dir)


@_register_command("--matrix")
def score_matrix(workspace: Workspace, args: Args) -> None:
    """Score a precomputed feature matrix with the deployed model and calibrator."""
    if args.matrix:
        matrix = FeatureMatrix.load(workspace.spark, args.matrix)
    else:
        matrix = cache_in_service(workspace).named_matrix(VALID, TEST)
    output_dir = workspace.new_folder("matrix-scores")
    write_table(bundle_in_service(workspace).score_matrix(matrix), output_dir)
    print(output_dir)


@_register_command("--data", "--policy-version")
def replay(workspace: Workspace, args: Args) -> None:
    """Backtest the deployed bundle on labelled payments and show daily profit."""
    payments_df = read_table(workspace.spark, args.data, "payments")
    bundle = bundle_in_service(workspace)
    daily_results_df = backtest(
        payments_df, bundle, workspace.contract, _load_policy(workspace, args).economics
    )
    _write_and_show_report(workspace, daily_results_df, "payment_date")


@_register_command()
def export(workspace: Workspace, args: Args) -> None:
    """Export the full deployed bundle to portable tables and verify them on VALID."""
    bundle_dir = folder_in_service(workspace)
    output_dir = workspace.new_folder("exported")
    export_bundle(
        workspace.spark, bundle_dir, output_dir, Dataset.load(workspace).split(VALID)
    )
    print(output_dir)


@_register_command(
    "--extracts", "--data", "--model", *_VERSION_OPTIONS, "--policy-version", "--seed"
)
def run_all(workspace: Workspace, args: Args) -> None:
    """Run the full pipeline from extracts to decisions, reusing completed stages."""
    inputs = Extracts.from_folder(workspace.spark, args.extracts), _read_score_requests(
        workspace, args
    )
    decisions_df = run_pipeline(
        workspace,
        *inputs,
        _load_policy(workspace, args),
        args.model,
        _versions(args),
        args.seed,
    )
    decisions_df.groupBy("decision").count().show()


@_register_command("--data", "--interval")
def stream_payments(workspace: Workspace, args: Args) -> None:
    """Ingest streaming payments and track daily and per-market fraud rates."""
    contract = workspace.contract
    settings = ExplorationSettings.load(root=workspace.config_root)
    job = StreamJob(f"{workspace.root}/streams/payments", args.interval)
    ingested_df = ingest_payments(
        job, stream_table(workspace.spark, args.data, "payments"), contract
    )
    track_daily_rates(job, ingested_df, contract)
    track_market_rates(
        job, ingested_df, contract, settings.market, settings.min_support
    )
    job.wait()
    print(job.folder)


@_register_command("--data", "--interval")
def stream_requests(workspace: Workspace, args: Args) -> None:
    """Score streaming requests with the deployed bundle and track daily counts."""
    bundle = bundle_in_service(workspace)
    job = StreamJob(f"{workspace.root}/streams/requests", args.interval)
    requests_df = stream_table(workspace.spark, args.data, "score_requests")
    score_stream(job, requests_df, bundle)
    monitor_requests(job, requests_df, bundle.contract, workspace.contract)
    job.wait()
    print(job.folder)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. On ``RiskframeError``, print the message and return exit code 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    workspace = Workspace(
        build_session(args.master), args.workspace, args.config, args.data_version
    )
    try:
        args.run(workspace, args)
    except RiskframeError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskframe", description="Fraud screening on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS:
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--workspace", required=True, help="shared folder for all results"
        )
        subparser.add_argument(
            "--config", help="local folder with further settings versions"
        )
        subparser.add_argument(
            "--data-version", default="v1", help="version of the data contract"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _versions(args: Args) -> Versions:
    return Versions(
        args.feature_version, args.model_version, args.hyperparameters_version
    )


def _load_policy(workspace: Workspace, args: Args) -> PromotionPolicy:
    return PromotionPolicy.load(args.policy_version, workspace.config_root)


def _build_experiment(workspace: Workspace, args: Args) -> Experiment:
    return Experiment(workspace, Dataset.load(workspace), _versions(args), args.seed)


def _compare_latest_runs(workspace: Workspace, args: Args) -> DataFrame:
    return compare_latest_runs(
        workspace.runs(), workspace.histories(), **vars(_versions(args))
    )


def _read_score_requests(workspace: Workspace, args: Args) -> DataFrame:
    return spread(read_table(workspace.spark, args.data, "score_requests"))


def _print_promotion(promotion: Promotion) -> None:
    print(f"threshold {promotion.threshold:.6f}; see {promotion.folder}/model_card.md")


def _write_and_show_report(
    workspace: Workspace, report_df: DataFrame, *sort_columns: str
) -> None:
    """Write the full report, then print its first rows and output path."""
    output_dir = workspace.new_folder("reports")
    write_table(report_df, output_dir).orderBy(*sort_columns).show(
        MAX_DISPLAY_ROWS, truncate=False
    )
    print(f"all rows: {output_dir}")
