"""Profile the listed workbooks directly from their source files, before loading."""

from pyspark.sql import DataFrame

from tallyloom.plans.ingest import Sheets, entry_status, melt_listed
from tallyloom.quality.profile import build_entry_reports
from tallyloom.settings import CONSOLIDATED
from tallyloom.sinks.scratch import stage


def profile_listed_sheets(
    entries: DataFrame, sheets: Sheets, consolidated: str = CONSOLIDATED
) -> DataFrame:
    """Return each entry's full data quality report as (entry_id, section, item, num_value, date_value).

    An entry that ingestion would reject gets a single row in the 'not_profiled' section, with the reason in `item`.
    """
    melt = melt_listed(entries, sheets)
    rejected = stage(
        entry_status(melt)
        .filter("status != 'ok'")
        .selectExpr(
            "entry_id", "'not_profiled' AS section", "coalesce(reason, status) AS item"
        )
    )
    reports = build_entry_reports(melt, consolidated).join(
        rejected, "entry_id", "left_anti"
    )
    return reports.unionByName(rejected, allowMissingColumns=True)
