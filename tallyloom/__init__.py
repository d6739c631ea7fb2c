"""Spark jobs for text statistics, search, graph ranking, spam filtering and price studies."""

from tallyloom.session import build_session
from tallyloom.sources.inputs import Inputs

__all__ = ["Inputs", "build_session"]
