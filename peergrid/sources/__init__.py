"""Declared schemas and readers for the landed exports."""

from peergrid.sources.schemas import SCHEMAS
from peergrid.sources.tables import Tables, read_export

__all__ = ["SCHEMAS", "Tables", "read_export"]
