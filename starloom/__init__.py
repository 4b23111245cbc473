"""Warehouse and data-lake jobs for Apache Spark."""

from starloom.session import build_session
from starloom.sources.tables import TableSpec
from starloom.sources.warehouse import Warehouse

__all__ = ["TableSpec", "Warehouse", "build_session"]
