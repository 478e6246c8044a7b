"""Queries for inspecting landed API responses and previewing ingestion results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from palimpsest.models.graph import Source, get_inputs
from palimpsest.operators.joins import Dimension
from palimpsest.operators.snapshots import get_stored_vintages
from palimpsest.sources.inputs import Inputs
from palimpsest.sources.lake import Lake
from palimpsest.sources.schemas import METADATA, OBSERVATIONS
from palimpsest.sources.workspace import checkpoint, stage
