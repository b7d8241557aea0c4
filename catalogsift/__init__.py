"""Keyword search and impact analysis over the catalogs of many databases, on Apache Spark."""

from catalogsift.operators.search import search_detailed, search_flat
from catalogsift.session import build_session
from catalogsift.sources.snapshot import Catalog

__all__ = ["Catalog", "build_session", "search_detailed", "search_flat"]
