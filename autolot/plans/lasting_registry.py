"""A model registry that lasts: each training run goes on from what earlier ones left.

Versions, metrics and aliases are three tables that one journal entry names, so a
run changes all of them or none.  Models are fitted first and registered
afterwards: if another run registers at the same time, one of the two wins, and the
other gets the next version numbers and decides its promotion anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autolot import presets
from autolot.operators import prepare
from autolot.plans import cleaning
from autolot.plans.tables import table
from autolot.plans.training import RUN_SCHEMA, evaluate_runs, next_version, train_models
from autolot.schemas import TRAINING_COLUMNS
from autolot.sources.files import read_report, read_table, write_report, write_table
from autolot.workspace import ConflictError, Journal, attempt_dir, new_run_dir

TABLES = ("model_versions", "run_metrics", "model_aliases")
#: How often a run may be overtaken by others before it gives up.
ATTEMPTS = 20
