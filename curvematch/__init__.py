"""Match measured series to a catalogue of curves, and label points against the chosen curves, on Spark."""

from curvematch.errors import (
    ConfigurationError,
    DataLoadError,
    StatementError,
    TableError,
)
from curvematch.operators.assignment import assign_points
from curvematch.operators.catalogue import Catalogue
from curvematch.operators.model import Model
from curvematch.operators.selection import FitInputs, fit_model, select_best_fit
from curvematch.plans.analysis import (
    AnalysisInputs,
    AnalysisStore,
    analyse_tables,
    relabel,
)
from curvematch.plans.archiving import archive_idle_runs
from curvematch.plans.csv_analysis import analyse_csv_folders, analyse_files
from curvematch.plans.exports import export_analysis
from curvematch.plans.loading import fit_and_save, load_model, read_fit_inputs
from curvematch.plans.loads import add_load
from curvematch.plans.serving import load_bucketed_model, save_bucketed_model
from curvematch.runtime import build_session
from curvematch.studies.assignment import study_assign_points
from curvematch.studies.selection import study_best_fit

__all__ = [
    "AnalysisInputs",
    "AnalysisStore",
    "Catalogue",
    "ConfigurationError",
    "DataLoadError",
    "FitInputs",
    "Model",
    "StatementError",
    "TableError",
    "add_load",
    "analyse_csv_folders",
    "analyse_files",
    "analyse_tables",
    "archive_idle_runs",
    "build_session",
    "export_analysis",
    "fit_and_save",
    "fit_model",
    "load_bucketed_model",
    "load_model",
    "read_fit_inputs",
    "relabel",
    "save_bucketed_model",
    "study_assign_points",
    "study_best_fit",
]
