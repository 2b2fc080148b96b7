"""Queries that train and apply the models on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyloom.models.anomalies import score_anomalies
from tallyloom.models.categories import predict_categories
from tallyloom.models.forecast import forecast_movements
from tallyloom.models.layouts import detect_layouts
from tallyloom.models.peers import cluster_companies
from tallyloom.sources.tables import read_table, read_tables
from tallyloom.workspace import Workspace


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every account, including those missing from the mapping."""
    mapping, ledger = read_tables(spark, data_dir, "gl_mapping", "structured_ledger")
    return predict_categories(
        mapping, ledger, Workspace(spark, data_dir).folder("category_model")
    )


def sheet_layout_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict header rows for every sheet, including those without a metadata entry."""
    cells, entries = read_tables(spark, data_dir, "sheet_cells", "sheet_metadata")
    return detect_layouts(
        cells, entries, Workspace(spark, data_dir).folder("layout_model")
    )


def cost_forecast(
    spark: SparkSession, data_dir: str, first_month: date = date(2024, 10, 1)
) -> DataFrame:
    """Forecast one quarter of movements per company and account, alongside the reported actuals."""
    return forecast_movements(
        read_table(spark, data_dir, "structured_ledger"), first_month
    )


def company_peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into six peer groups with a similar mix of revenue and expenses."""
    centroids_table = Workspace(spark, data_dir).table("cluster_means")
    return cluster_companies(
        read_table(spark, data_dir, "posted_ledger"), centroids_table
    )


def ledger_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the structured ledger's rows for audit by descending anomaly score."""
    return score_anomalies(
        *read_tables(spark, data_dir, "structured_ledger", "gl_mapping")
    )
