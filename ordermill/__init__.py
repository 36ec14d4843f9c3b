"""Retail order pipeline and analytics on Apache Spark."""

from ordermill.session import build_session
from ordermill.sources.dataset import Dataset
from ordermill.sources.warehouse import Warehouse

__all__ = ["Dataset", "Warehouse", "build_session"]
