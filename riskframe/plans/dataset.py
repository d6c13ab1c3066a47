"""Build the dataset snapshot shared by all downstream jobs from raw extracts."""

import logging
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import DataFrame

from riskframe import __version__
from riskframe.concurrency import run_in_parallel
from riskframe.config import DataContract
from riskframe.errors import MissingArtifact, UnfitData
from riskframe.functions.sql import to_named_columns, quoted
from riskframe.operators.contract import (
    VIOLATION,
    WARNING,
    contract_findings,
    distinct_rows,
    tally_rows,
)
from riskframe.operators.fingerprint import (
    row_hash_sum,
    digest,
    fingerprint,
    combine_partial_fingerprints,
    row_hash,
)
from riskframe.operators.lookup import Lookup
from riskframe.operators.reshape import constant_table
from riskframe.operators.splitting import TemporalSplit
from riskframe.plans.workspace import Workspace
from riskframe.sources.extracts import Extracts
from riskframe.sources.scratch import materialize
from riskframe.sources.storage import (
    is_folder,
    publish_json,
    read_published_json,
    unique_name,
    write_csv,
    write_table,
)

log = logging.getLogger(__name__)

_SPLIT_STAT_COLUMNS = ("dataset_type", "n_rows", "prevalence")


@dataclass(frozen=True)
class Dataset:
    """Materialized, deduplicated payments with their row key and ``dataset_type``."""

    rows: DataFrame
    content_hash: str

    @classmethod
    def from_payments(cls, payments: DataFrame, contract: DataContract) -> Self:
        """Deduplicate and split payments that are already typed and keyed."""
        deduplicated_df = payments.select(
            *map(quoted, [contract.row_key, *contract.names])
        ).distinct()
        df = materialize(TemporalSplit.of(payments, contract).assign(deduplicated_df))
        return cls(df, fingerprint(df))

    @classmethod
    def load(cls, workspace: Workspace) -> Self:
        """Load the dataset referenced by the workspace's manifest."""
        manifest = read_manifest(workspace)
        if manifest is None:
            raise MissingArtifact(f"no dataset in {workspace.root}; build it first")
        reader = workspace.spark.read.schema(
            f"{workspace.contract.schema}, dataset_type string"
        )
        df = reader.parquet(f"{workspace.dataset_folder}/{manifest['build']}/table")
        return cls(df, manifest["output_hash"])

    def split(self, name: str) -> DataFrame:
        return self.rows.filter(f"dataset_type = '{name}'")


def read_manifest(workspace: Workspace) -> dict | None:
    """Return the current dataset manifest, or None if no build has finished or its table is missing."""
    spark = workspace.spark
    folder = workspace.dataset_folder
    manifest = read_published_json(spark, f"{folder}/manifest")
    return (
        manifest
        if manifest and is_folder(spark, f"{folder}/{manifest['build']}/table")
        else None
    )


def build_dataset(
    workspace: Workspace, extracts: Extracts, *, force: bool = False
) -> bool:
    """Validate, cast, deduplicate and split the extracts. Return whether a new dataset was built.

    A file with any violation is rejected entirely. The manifest is written last and publishes the
    table. The build is skipped if the source and contract hashes are unchanged, unless ``force`` is set.
    """
    spark = workspace.spark
    contract = workspace.contract
    lineage = {
        "source_hash": extracts.content_hash(),
        "contract_hash": digest(asdict(contract)),
    }
    current_manifest = read_manifest(workspace)
    if current_manifest and lineage.items() <= current_manifest.items() and not force:
        return False

    build_id = unique_name("build")
    folder = f"{workspace.dataset_folder}/{build_id}"
    row_counts = materialize(tally_rows(extracts.fields(contract), contract))
    findings = materialize(contract_findings(row_counts, extracts.layouts, contract))
    rejected_files = (
        findings.filter(f"severity = '{VIOLATION}'").select("file_name").distinct()
    )
    accepted_df = Lookup(rejected_files, ["file_name"], stored=True).join(
        distinct_rows(row_counts), "left_anti"
    )
    validation_summary, (split, n_source_rows) = run_in_parallel(
        spark,
        [
            lambda: _write_validation_report(findings, folder),
            lambda: _compute_validated_split(accepted_df, contract),
        ],
    )

    sorted_df = _deduplicate_with_row_keys(accepted_df, contract).orderBy(
        quoted(contract.timestamp), quoted(contract.row_key)
    )
    output_df = write_table(split.assign(sorted_df), f"{folder}/table")
    summary = split.summary(
        output_df, contract.target, content=row_hash_sum(output_df.columns)
    )
    split_stats = summary.select(*_SPLIT_STAT_COLUMNS, "content").collect()
    output_hash = combine_partial_fingerprints(
        output_df, [(row.n_rows, row.content) for row in split_stats]
    )
    n_duplicates = n_source_rows - sum(row.n_rows for row in split_stats)
    manifest = {
        "build": build_id,
        "created_at": datetime.now(UTC),
        "code_version": __version__,
        "data_version": contract.version,
        **lineage,
        "output_hash": output_hash,
        "column_types": dict(output_df.dtypes),
        "contract": validation_summary,
        "cleaning": {"n_source_rows": n_source_rows, "n_duplicates": n_duplicates},
        "split": asdict(split)
        | {
            "parts": [
                dict(zip(_SPLIT_STAT_COLUMNS, row, strict=False)) for row in split_stats
            ]
        },
    }
    publish_json(spark, f"{workspace.dataset_folder}/manifest", manifest)
    return True


def manifest_table(workspace: Workspace) -> DataFrame:
    """Return a snapshot of the current manifest with one row per ``dataset_type``."""
    schema = """source_hash string, output_hash string, contract struct<n_files_refused bigint>,
        cleaning struct<n_source_rows bigint, n_duplicates bigint>,
        split struct<valid_start timestamp_ntz, test_start timestamp_ntz, test_end timestamp_ntz,
            parts array<struct<dataset_type string, n_rows bigint, prevalence double>>>"""
    manifest = read_manifest(workspace)
    return constant_table(
        workspace.spark, [manifest] if manifest else [], schema
    ).selectExpr(
        "inline(split.parts)",
        *(
            "contract.*",
            "cleaning.*",
            "split.valid_start",
            "split.test_start",
            "split.test_end",
        ),
        *("source_hash", "output_hash"),
    )


def _write_validation_report(findings: DataFrame, folder: str) -> dict:
    """Write all findings to the build folder as CSV and return a summary of bounded size."""
    write_csv(findings, f"{folder}/findings")
    counts = findings.rollup("severity", "rule_name").agg(
        *to_named_columns(n_files="count(DISTINCT file_name)", n_bad="sum(n_bad)")
    )
    counts = counts.filter("severity IS NOT NULL").collect()
    n_files_by_severity = {
        row.severity: row.n_files for row in counts if row.rule_name is None
    }
    n_rejected = n_files_by_severity.get(VIOLATION, 0)
    n_with_warnings = n_files_by_severity.get(WARNING, 0)
    if n_files_by_severity:
        log.warning(
            "%d files refused, %d with warnings; see %s/findings",
            n_rejected,
            n_with_warnings,
            folder,
        )
    counts_by_rule = [
        row.asDict() for row in sorted(row for row in counts if row.rule_name)
    ]
    return {
        "n_files_refused": n_rejected,
        "n_files_with_warnings": n_with_warnings,
        "findings": counts_by_rule,
    }


def _compute_validated_split(
    df: DataFrame, contract: DataContract
) -> tuple[TemporalSplit, int]:
    """Return the temporal split and source row count. Raise if any split is empty or single-class."""
    split = TemporalSplit.of(df, contract)
    split_stats = split.summary(df, contract.target, n_arrived="sum(copies)").collect()
    if unusable_splits := [row for row in split_stats if row.verdict != "ok"]:
        raise UnfitData(
            ", ".join(f"{row.dataset_type} is {row.verdict}" for row in unusable_splits)
        )
    return split, sum(row.n_arrived for row in split_stats)


def _deduplicate_with_row_keys(df: DataFrame, contract: DataContract) -> DataFrame:
    """Deduplicate rows and assign each a unique surrogate key derived from its content.

    The key is the row's hash with the lowest byte replaced by its index among the rows whose
    hashes collide. Both steps share a single shuffle.
    """
    columns = [*map(quoted, contract.names)]
    collision_rank = (
        f"row_number() OVER (PARTITION BY _hash ORDER BY {', '.join(columns)})"
    )
    return (
        df.selectExpr(
            *columns, f"shiftrightunsigned({row_hash(contract.names)}, 9) AS _hash"
        )
        .repartition("_hash")
        .distinct()
        .selectExpr(
            f"_hash * 256 + ({collision_rank} - 1) AS {quoted(contract.row_key)}",
            *columns,
        )
    )
