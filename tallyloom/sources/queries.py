"""Entry points for running the readers against a data directory whose files are archived in tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tallyloom.session import run_concurrently
from tallyloom.sinks.catalog import overwrite
from tallyloom.sinks.scratch import short_lived_stages
from tallyloom.sources.mapping_csv import load_mapping_files
from tallyloom.sources.tables import read_table, read_tables
from tallyloom.workspace import Workspace
