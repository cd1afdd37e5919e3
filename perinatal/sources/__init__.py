"""Source tables with declared schemas, intermediate stages and published results."""

from perinatal.sources.schemas import SCHEMAS, TABLES
from perinatal.sources.sinks import StageStore, cut_lineage, read_features, write_features
from perinatal.sources.tables import Sources, load_sources

__all__ = ["SCHEMAS", "TABLES", "Sources", "StageStore", "cut_lineage", "load_sources", "read_features", "write_features"]
