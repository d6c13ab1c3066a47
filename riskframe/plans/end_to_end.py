"""End-to-end pipeline from raw extracts to decisions on new requests."""

from pyspark.sql import DataFrame

from riskframe.config import FeatureSet, PromotionPolicy
from riskframe.plans.dataset import Dataset, build_dataset
from riskframe.plans.experiment import Experiment, Versions
from riskframe.plans.feature_cache import build_feature_cache
from riskframe.plans.promotion import (
    bundle_in_service,
    is_in_service,
    promote_trained_run,
)
from riskframe.plans.scoring import score_requests
from riskframe.plans.workspace import Workspace
from riskframe.sources.extracts import Extracts


def run_pipeline(
    workspace: Workspace,
    extracts: Extracts,
    requests: DataFrame,
    policy: PromotionPolicy,
    model_name: str = "gradient_boosting",
    versions: Versions = Versions(),
    seed: int = 42,
) -> DataFrame:
    """Build the dataset and features, train and promote a model, and score the requests.

    Stages are skipped if the workspace already holds their output for the same inputs, so
    rerunning an interrupted pipeline resumes from the first incomplete stage.
    """
    build_dataset(workspace, extracts)
    dataset = Dataset.load(workspace)
    features = FeatureSet.load(versions.feature_version, workspace.config_root)
    build_feature_cache(workspace, dataset, features)
    experiment = Experiment(workspace, dataset, versions, seed)
    run_id = experiment.finished_run(model_name) or experiment.run(model_name).run_id
    if not is_in_service(workspace, run_id, policy):
        promote_trained_run(workspace, dataset, policy, override=run_id)
    return score_requests(
        requests, bundle_in_service(workspace), workspace.new_folder("scored")
    )
