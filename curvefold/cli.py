"""The command line: run a study, apply or explain a saved model, or run a ready-made job."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from curvefold.jobs import (
    attribution_reports,
    explaining,
    ingest,
    linear,
    monitoring,
    profiling,
    resampling,
    run_logs,
    scoring,
    searching,
)
from curvefold.models.model import BOOSTED, LINEAR
from curvefold.models.scoring import predict
from curvefold.operators.features import add_missing_feature_columns
from curvefold.operators.importance import BY_METALEARNER, BY_RMSE
from curvefold.operators.racing import RaceConfig
from curvefold.operators.search import SearchBudget
from curvefold.operators.selection import SelectionSettings
from curvefold.saved_model import SavedModelExplainer, score_text_files
from curvefold.session import build_session
from curvefold.sources.folders import Folder
from curvefold.sources.lines import read_lines
from curvefold.sources.model_store import load_model
from curvefold.sources.text_sets import list_latest_datasets
from curvefold.study import StudySettings, run_study

_JOB_MODULES = (
    ingest,
    profiling,
    resampling,
    linear,
    searching,
    run_logs,
    scoring,
    explaining,
    attribution_reports,
    monitoring,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in jobs, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_") and "data_dir" in inspect.signature(job).parameters
    }


def _build_budget(
    options: argparse.Namespace, stage: str, default: SearchBudget
) -> SearchBudget:
    max_models = getattr(options, f"{stage}_models")
    max_secs = getattr(options, f"{stage}_secs")
    if max_models is None and max_secs is None:
        return default
    return SearchBudget(max_models, max_secs, options.patience)


def _run_study(spark: SparkSession, options: argparse.Namespace) -> None:
    selection = SelectionSettings(
        seed=options.seed,
        n_trials=options.trials,
        stop_rmse=options.stop_rmse,
        short_search=_build_budget(options, "short", SelectionSettings.short_search),
        long_search=_build_budget(options, "long", SelectionSettings.long_search),
        inner_folds=options.inner_folds,
        compete=options.compete,
        weighting=options.weighting,
        signed_linear=not options.unsigned_linear,
        threshold=options.threshold,
        include=tuple(options.include),
        metalearner=options.metalearner,
        stack_trials=options.stack_trials,
    )
    final_search = _build_budget(options, "final", StudySettings.final_search)
    settings = StudySettings(
        options.group,
        options.time,
        options.target,
        selection,
        n_folds=options.folds,
        final_search=replace(final_search, race=RaceConfig() if options.race else None),
        fold_pairs=options.fold_pairs,
        n_centres=options.centres,
        sparse_attributions=options.sparse,
        dependence_pairs=tuple(map(tuple, options.dependence)),
        group_position=options.group_position,
        text_labels=options.text_labels,
        metalearners=tuple(dict.fromkeys([LINEAR, options.metalearner])),
    )
    with Folder(spark, options.output).new_version() as folder:
        metrics_df = run_study(read_lines(spark, options.input), settings, folder)
    metrics_df.orderBy("cv_rmse", ascending=False).show()
    print(f"The study is in {folder.path}")


def _run_predict(spark: SparkSession, options: argparse.Namespace) -> None:
    model = load_model(Folder(spark, options.model))
    if options.text:
        lines_df = read_lines(spark, options.input)
        result_dir = Folder(spark, options.result)
        score_text_files(lines_df, model, result_dir, options.keep)
    else:
        input_df = add_missing_feature_columns(
            spark.read.parquet(options.input), model.features
        )
        predict(input_df, model).write.parquet(options.result)


def _run_explain(spark: SparkSession, options: argparse.Namespace) -> None:
    model_dir = Folder(spark, options.model)
    output_dir = Folder(spark, options.output)
    background_dir = Folder(spark, options.background) if options.background else None
    explainer = SavedModelExplainer(model_dir, output_dir, options.keys, background_dir)
    explainer.request(spark.read.parquet(options.input))
    print(f"The reports are in {explainer.write_reports(options.dependence).path}")


def _sets(spark: SparkSession, options: argparse.Namespace) -> None:
    for folder in list_latest_datasets(Folder(spark, options.output)):
        print(folder.path)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = get_jobs()[options.name]
    if options.output and "output" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.name} stores nothing; use --result to keep its rows"
        )
    result_df = job(
        spark,
        options.data_dir,
        **({"output": options.output} if options.output else {}),
    )
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show()


def _add_study_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("input", help="a tab-separated file with a header, or a folder of them")
    add("output", help="the folder for the study; every run adds a version")
    add("--group", type=str.lower, help="the integer column that tells curves apart")
    add("--text-labels", action="store_true", help="accept any text in that column")
    add(
        "--group-position",
        type=int,
        default=1,
        help="without --group: the field of the label",
    )
    add(
        "--time",
        type=str.lower,
        help="the column along which a curve runs; else the line order",
    )
    add("--target", type=str.lower, help="the column to predict; else each file's last")
    add("--seed", type=int, default=SelectionSettings.seed)
    add(
        "--trials",
        type=int,
        default=SelectionSettings.n_trials,
        help="the most splits to try",
    )
    add(
        "--stop-rmse",
        type=float,
        default=SelectionSettings.stop_rmse,
        help="try no more splits after this error",
    )
    add(
        "--threshold",
        type=float,
        default=SelectionSettings.threshold,
        help="the score that a feature must exceed",
    )
    add(
        "--include",
        nargs="+",
        default=[],
        type=str.lower,
        metavar="FEATURE",
        help="features to keep regardless",
    )
    add(
        "--inner-folds",
        type=int,
        default=0,
        help="select with an ensemble stacked on this many folds",
    )
    add(
        "--compete",
        action="store_true",
        help="let ensembles and single models compete to select",
    )
    add(
        "--stack-trials", action="store_true", help="stack in every split trial as well"
    )
    add(
        "--metalearner",
        choices=[LINEAR, BOOSTED],
        default=LINEAR,
        help="the family that stacks",
    )
    add(
        "--weighting",
        choices=[BY_METALEARNER, BY_RMSE],
        default=BY_METALEARNER,
        help="of that ensemble's models",
    )
    add(
        "--unsigned-linear",
        action="store_true",
        help="let its linear model count negative effects as strong",
    )
    add("--folds", type=int, default=StudySettings.n_folds)
    add(
        "--fold-pairs",
        action="store_true",
        help="export a training and a test set of its own for every fold",
    )
    add(
        "--centres",
        type=int,
        default=StudySettings.n_centres,
        help="the size of the explanations' background",
    )
    add(
        "--sparse",
        action="store_true",
        help="keep only the attributions that Akaike's criterion supports",
    )
    add(
        "--dependence",
        nargs=2,
        action="append",
        default=[],
        type=str.lower,
        metavar="FEATURE",
        help="a pair to report",
    )
    for stage, description in (
        ("short", "each split trial"),
        ("long", "the best split"),
        ("final", "the folds"),
    ):
        add(
            f"--{stage}-models",
            type=int,
            help=f"the most candidates for the search on {description}",
        )
        add(
            f"--{stage}-secs",
            type=float,
            help=f"the most seconds for the search on {description}",
        )
    add(
        "--race",
        action="store_true",
        help="stop candidates that clearly lose on the first folds",
    )
    add(
        "--patience",
        type=int,
        help="end such a search after this many generations without gain",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="curvefold", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    study_parser = subparsers.add_parser(
        "study", help="run a whole study on tab-separated files"
    )
    study_parser.set_defaults(run=_run_study)
    _add_study_options(study_parser)

    predict_parser = subparsers.add_parser(
        "predict", help="score a table or text files with a saved model"
    )
    predict_parser.set_defaults(run=_run_predict)
    add = predict_parser.add_argument
    add("model", help="the folder of a saved model")
    add("input", help="a Parquet table; features that it lacks are missing")
    add(
        "result",
        help="a new Parquet table, or for text a folder of predictions and quarantine",
    )
    add(
        "--text",
        action="store_true",
        help="the input is a tab-separated file or a folder of them",
    )
    add(
        "--keep",
        nargs="+",
        default=[],
        type=str.lower,
        help="fields to show beside a prediction",
    )

    explain_parser = subparsers.add_parser(
        "explain", help="explain a table's rows under a saved model"
    )
    explain_parser.set_defaults(run=_run_explain)
    add = explain_parser.add_argument
    add("model", help="the folder of a saved model")
    add("input", help="a Parquet table; only rows that the output lacks are computed")
    add("output", help="the folder for attributions, predictions and reports")
    add("--keys", nargs="+", required=True, help="the columns that identify a row")
    add("--background", help="a folder with stored centres; else the model's own")
    add("--dependence", nargs=2, action="append", default=[], metavar="FEATURE")

    sets_parser = subparsers.add_parser(
        "sets", help="list the current text sets of a study or an export"
    )
    sets_parser.set_defaults(run=_sets)
    sets_parser.add_argument("output", help="the folder that holds its versions")

    job_parser = subparsers.add_parser(
        "job", help="run a ready-made job on a folder of drug-release tables"
    )
    job_parser.set_defaults(run=_run_job)
    job_parser.add_argument(
        "name", choices=sorted(get_jobs()), metavar="name", help="one of: %(choices)s"
    )
    job_parser.add_argument("data_dir", help="the folder of the tables")
    job_parser.add_argument("--output", help="the folder for what the job stores")
    job_parser.add_argument(
        "--result",
        help="a new Parquet table for the job's rows; without it, some are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, reusing the active Spark session if there is one."""
    options = _build_parser().parse_args(argv)
    options.run(SparkSession.getActiveSession() or build_session(), options)
