"""Siftwood cleans raw tabular data and trains, evaluates and explains a classifier on Spark."""

import sys

from pyspark import cloudpickle

from siftwood.operators.classifier import Classifier
from siftwood.operators.forest import ForestOptions
from siftwood.plans.experiment import (
    Experiment,
    Output,
    logged_settings,
    run_experiment,
)
from siftwood.plans.settings import PRESETS, Settings
from siftwood.plans.training import train_classifier
from siftwood.session import build_session
from siftwood.sources.csv_files import read_csv, write_csv

__all__ = [
    "PRESETS",
    "Classifier",
    "Experiment",
    "ForestOptions",
    "Output",
    "Settings",
    "build_session",
    "logged_settings",
    "read_csv",
    "run_experiment",
    "train_classifier",
    "write_csv",
]

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
