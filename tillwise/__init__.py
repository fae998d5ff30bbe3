"""Market-basket analytics on Spark DataFrames. Exposes the public API for turning purchase lines into insights."""

from tillwise.errors import InputError, MissingResultsError, SettingError, TillwiseError
from tillwise.jobs.analysis import run_analysis
from tillwise.jobs.dashboard import Dashboard
from tillwise.operators.baskets import build_baskets
from tillwise.operators.insights import insight_table
from tillwise.operators.mining import Patterns, mine
from tillwise.sources.purchases import read_catalog, read_purchases
from tillwise.thresholds import Thresholds

__all__ = [
    "Dashboard",
    "InputError",
    "MissingResultsError",
    "Patterns",
    "SettingError",
    "Thresholds",
    "TillwiseError",
    "build_baskets",
    "insight_table",
    "mine",
    "read_catalog",
    "read_purchases",
    "run_analysis",
]
