"""Profile, clean, model or score a table. Sources ending in .parquet are read as Parquet, others as CSV with a header."""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from siftwood.functions.columns import categorical_columns
from siftwood.operators.classifier import Classifier
from siftwood.operators.forest import ForestOptions
from siftwood.operators.frames import spread
from siftwood.operators.profile import estimate_distinct, missing_summary
from siftwood.plans.cleaning import clean_table
from siftwood.plans.experiment import run_experiment
from siftwood.plans.settings import OPTIONS, PRESETS, RANGES, Settings
from siftwood.session import build_session
from siftwood.sources.csv_files import read_csv, write_csv
from siftwood.sources.workspace import new_scratch_path


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Settings are validated before Spark starts."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if "preset" in options:
        try:
            options.settings = _build_settings(options)
        except ValueError as exc:
            parser.error(str(exc))
    options.command(build_session(options.master), options)


def _profile_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the first rows, the missing values and the estimated cardinalities."""
    df = _read_input(spark, options)
    df.show(5)
    missing_summary(df).show(len(df.columns), truncate=False)
    if categorical_cols := categorical_columns(df):
        estimate_distinct(df, categorical_cols).show(
            len(categorical_cols), truncate=False
        )


def _clean_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the cleaned table as CSV, and show its first rows and what each stage removed."""
    cleaned = clean_table(_read_input(spark, options), options.settings)
    write_csv(cleaned.rows, options.out)
    for report_df in cleaned.preview(), cleaned.summary(), cleaned.removals():
        report_df.show(truncate=40)


def _run_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean, train, evaluate and explain, and add the run to the log in OUT."""
    source = (
        _read_input(spark, options) if _is_parquet(options.source) else options.source
    )
    run = run_experiment(spark, source, options.settings, options.out)
    print(
        json.dumps(
            {"run_id": run.run_id, "folder": run.folder, "metrics": run.metrics()},
            indent=2,
        )
    )


def _score_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score the input with a saved model and write the rows and their predictions as Parquet."""
    Classifier.load(options.model).score(
        spread(_read_input(spark, options))
    ).write.parquet(options.out)


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_input(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if _is_parquet(options.source):
        return spark.read.parquet(options.source)
    quarantine_path = options.quarantine or new_scratch_path(spark)
    df = read_csv(spark, options.source, quarantine=quarantine_path)
    if n_quarantined := spark.read.parquet(quarantine_path).count():
        print(
            f"Overlong or misquoted records left out: {n_quarantined:,}. --quarantine keeps them.",
            file=sys.stderr,
        )
    return df


def _build_settings(options: argparse.Namespace) -> Settings:
    def get_overrides(config_cls: type) -> dict:
        values = {
            field.name: getattr(options, field.name, None)
            for field in fields(config_cls)
        }
        return {name: value for name, value in values.items() if value is not None}

    return replace(
        PRESETS[options.preset],
        forest=ForestOptions(**get_overrides(ForestOptions)),
        **get_overrides(Settings),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("siftwood", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True)
    for name, handler in {
        "profile": _profile_command,
        "clean": _clean_command,
        "run": _run_command,
        "score": _score_command,
    }.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "source", metavar="SOURCE", help="a file or a folder of files"
        )
        if handler is not _profile_command:
            subparser.add_argument("out", metavar="OUT", help="the folder to write to")
        if handler is not _run_command:
            subparser.add_argument(
                "--quarantine",
                help="a new folder for the unusable records of CSV files",
            )
        if handler is _score_command:
            subparser.add_argument(
                "--model", required=True, help="the model folder of a run"
            )
        if handler in (_clean_command, _run_command):
            _add_settings_arguments(subparser)
    return parser


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group(
        "settings", "Each one that is left out is taken from the preset."
    ).add_argument
    add("--preset", choices=PRESETS, default="interactive")
    add("--target-col", help="the column to predict")
    add("--positive-label", help="the class whose ROC curve is drawn")
    add(
        "--more-date-forms",
        action=argparse.BooleanOptionalAction,
        help="also month names, clock times and others",
    )
    add("--rfe-trees", type=int, help="the forest size in each round of elimination")
    add(
        "--rfe-step", type=int, help="the features removed in each round of elimination"
    )
    add(
        "--id-columns",
        nargs="*",
        metavar="NAME",
        help="carried along, but never features",
    )
    add("--drop-columns", nargs="*", metavar="NAME")
    add("--deduplicate", action=argparse.BooleanOptionalAction)
    add(
        "--keep-incomplete",
        action=argparse.BooleanOptionalAction,
        help="under the isolation forest",
    )
    add(
        "--max-distinct",
        type=int,
        help="drop categorical columns with more values than this",
    )
    for name, choices in OPTIONS.items():
        add(f"--{name.replace('_', '-')}", choices=choices)
    for name, (low, high) in RANGES.items():
        add(f"--{name.replace('_', '-')}", type=type(low), help=f"from {low} to {high}")
    for field in fields(ForestOptions):
        add(f"--{field.name.replace('_', '-')}", type=int, help="see ForestOptions")
