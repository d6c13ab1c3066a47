"""Parse training histories: one JSON document per run, mapping each epoch to its logged metrics.

Truncated or non-object documents produce no rows. Metrics that are not finite numbers become null.
"""

from pyspark.sql import DataFrame

from riskframe.functions.sql import array_of, to_named_columns
from riskframe.functions.variants import (
    as_finite_number,
    is_container,
    is_number,
    member,
    members,
    non_finite_as_null,
    parse_object,
)
from riskframe.operators.evaluation.records import NESTED_TABLES

FINAL_EPOCH = "final"
ENSEMBLE_WEIGHTS = ("voting_weights", "stacking_meta_coefficients")


def epoch_records(histories: DataFrame) -> DataFrame:
    """Explode histories into one ``record`` per run and ``epoch``; ``epoch_no`` is null for a single fit."""
    other_columns = [column for column in histories.columns if column != "history_json"]
    document = parse_object(non_finite_as_null("history_json"))
    return histories.selectExpr(
        *other_columns, f"explode({document}) AS (epoch, record)"
    ).selectExpr(
        "*", "if(epoch RLIKE '^[0-9]+$', try_cast(epoch AS bigint), NULL) AS epoch_no"
    )


def figure(*path: str) -> str:
    """Return a SQL expression for the numeric metric at ``path`` in an epoch's ``record``."""
    return as_finite_number(member("record", *path))


def flatten_histories(histories: DataFrame) -> DataFrame:
    """Flatten each record's numeric and null values, nested up to one level, into ``metric`` rows."""
    entries = f"coalesce({members('entry')}, map('', entry))"
    return (
        epoch_records(histories)
        .selectExpr("run_id", "epoch", f"explode({members('record')}) AS (name, entry)")
        .selectExpr("*", f"{members('entry')} IS NOT NULL AS nested")
        .selectExpr("*", f"explode({entries}) AS (detail, value)")
        .filter(f"is_variant_null(value) OR {is_number('value')}")
        .select(
            "run_id",
            "epoch",
            *to_named_columns(metric="if(nested, name || '.' || detail, name)"),
            *to_named_columns(metric_value=as_finite_number("value")),
        )
    )


def inspect_best_epochs(histories: DataFrame) -> DataFrame:
    """Return training and validation metrics side by side for each run's ``best_epoch``.

    ``section`` identifies the scalar metrics, a nested table (keyed by ``setting``), or ensemble
    weights. All columns of ``histories`` except ``history_json`` are passed through.
    """
    other_columns = [column for column in histories.columns if column != "history_json"]

    def build_section(section: str, setting: str, valid: str, train: str) -> str:
        return f"""struct('{section}' AS section, {setting} AS setting,
                          {members(valid)} AS valid, {members(train)} AS train)"""

    def build_table_sections(table: str) -> str:
        valid, train = (
            members(member("record", split, table)) for split in ("valid", "train")
        )
        section_expr = build_section(
            table, "entry.key", "entry.value", f"{train}[entry.key]"
        )
        return f"coalesce(transform(map_entries({valid}), entry -> {section_expr}), array())"

    flat_sections = [
        build_section(
            "scalar", "''", member("record", "valid"), member("record", "train")
        )
    ]
    flat_sections += [
        build_section(name, "''", member("record", name), "NULL")
        for name in ENSEMBLE_WEIGHTS
    ]
    section_arrays = ", ".join(
        [array_of(flat_sections), *map(build_table_sections, NESTED_TABLES)]
    )
    return (
        epoch_records(histories)
        .filter("epoch = best_epoch")
        .selectExpr(*other_columns, f"inline(concat({section_arrays}))")
        .selectExpr("*", "explode(valid) AS (metric, value)")
        .filter(f"section <> 'scalar' OR NOT {is_container('value')}")
        .select(
            *other_columns,
            *("section", "setting", "metric"),
            *to_named_columns(
                train_value=as_finite_number("train[metric]"),
                valid_value=as_finite_number("value"),
            ),
        )
    )


def replay_early_stopping(histories: DataFrame, patience: int) -> DataFrame:
    """Simulate early stopping after ``patience`` epochs with no gain in validation average precision.

    Each window partition holds the epochs of one document, which already fit in a single row.
    """
    running_window = "OVER (PARTITION BY run_id ORDER BY epoch_no)"
    epochs = (
        epoch_records(histories)
        .select(
            "run_id",
            "epoch_no",
            *to_named_columns(figure=figure("valid", "average_precision")),
        )
        .dropna()
        .selectExpr(
            "*", f"max(struct(figure, -epoch_no AS earliness)) {running_window} AS best"
        )
        .selectExpr("*", f"epoch_no + best.earliness >= {patience} AS gives_up")
    )
    state = "struct(epoch_no, best)"
    return (
        epochs.groupBy("run_id")
        .agg(
            *to_named_columns(
                n_epochs="count(*)",
                stopped="bool_or(gives_up)",
                stop=f"coalesce(min({state}) FILTER (WHERE gives_up), max({state}))",
            )
        )
        .selectExpr(
            "* EXCEPT (stop)",
            "stop.epoch_no AS stop_epoch",
            "-stop.best.earliness AS best_epoch",
            "stop.best.figure AS best_average_precision",
        )
    )
