"""Claim-development triangles for group medical insurance, on PySpark."""

from lagbook.operators.report import ReportOptions, column_count, frequency_triangle
from lagbook.session import build_session
from lagbook.sources.book import Book

__all__ = [
    "Book",
    "ReportOptions",
    "build_session",
    "column_count",
    "frequency_triangle",
]
