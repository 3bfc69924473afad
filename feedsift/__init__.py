"""Collect, clean and label social-media posts with Apache Spark."""

from feedsift.operators.lexicons import Counting, Lexicons
from feedsift.operators.service import Pacing, Service
from feedsift.plans.collect import collect_and_refine, collect_to_csv
from feedsift.plans.refine import (
    Enrichment,
    RefineOptions,
    refine,
    refine_files,
    refine_to_csv,
)
from feedsift.session import build_session

__version__ = "0.3.0"

__all__ = [
    "Counting",
    "Enrichment",
    "Lexicons",
    "Pacing",
    "RefineOptions",
    "Service",
    "build_session",
    "collect_and_refine",
    "collect_to_csv",
    "refine",
    "refine_files",
    "refine_to_csv",
]
