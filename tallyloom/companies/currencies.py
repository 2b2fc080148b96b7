"""Translate each company's amounts into its group's reporting currency."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.amounts import finite_or_null
from tallyloom.operators.joins import lookup
from tallyloom.operators.latest import get_latest_records
from tallyloom.reports.periods import get_latest_reported_figures
from tallyloom.settings import CONSOLIDATED, PROFIT_AND_LOSS, AccountRange
from tallyloom.sinks.scratch import stage

_QUOTE_KEY = ("currency", "rate_kind", "quoted_for")


def translate_movements(
    ledger: DataFrame,
    currencies: DataFrame,
    rates: DataFrame,
    accounts: AccountRange = PROFIT_AND_LOSS,
    consolidated: str = CONSOLIDATED,
) -> DataFrame:
    """Return the latest reported movement per company, account and month, in local and group currency.

    Income and expense `accounts` use the average rate; all others use the closing rate. Months without a valid
    quote are forward-filled. rate and group_amount are null where a currency or a quote is unknown.
    """
    quotes = stage(_get_valid_quotes(rates))
    latest_month = quotes.agg(F.max("quoted_for")).first()[0] or date(2000, 1, 1)
    next_quote_month = F.lead("quoted_for").over(
        Window.partitionBy("currency", "rate_kind").orderBy("quoted_for")
    )
    monthly_quotes = quotes.withColumn(
        "until", F.coalesce(F.add_months(next_quote_month, -1), F.lit(latest_month))
    ).selectExpr(
        "currency",
        "rate_kind",
        "explode(sequence(quoted_for, until, INTERVAL 1 MONTH)) AS quoted_for",
        "quote",
    )
    movements = get_latest_reported_figures(
        ledger.filter("metric = 'MTD'"), consolidated
    )
    enriched = lookup(movements, currencies, ["company_name"]).withColumns(
        {
            "rate_kind": F.when(accounts.holds(), "average").otherwise("closing"),
            "quoted_for": F.least("month_start", F.lit(latest_month)),
        }
    )
    for prefix in ("local", "group"):
        join_keys = [f"{prefix}_currency", *_QUOTE_KEY[1:]]
        enriched = lookup(
            enriched, monthly_quotes.toDF(*join_keys, f"{prefix}_quote"), join_keys
        )
    rate_sql = "IF(local_currency = group_currency, 1D, local_quote / group_quote)"
    return enriched.selectExpr(
        *(
            "company_name",
            "account_number",
            "month_start",
            "local_currency",
            "group_currency",
        ),
        *(
            "cost AS local_amount",
            "rate_kind",
            f"{rate_sql} AS rate",
            f"double(cost) * {rate_sql} AS group_amount",
        ),
    )


def _get_valid_quotes(rates: DataFrame) -> DataFrame:
    """Return the latest positive, finite quote per currency, rate kind and first effective month start."""
    valid_quotes = (
        rates.selectExpr(
            "*",
            "stack(2, 'average', average_rate, 'closing', closing_rate) AS (rate_kind, quote)",
        )
        .filter(finite_or_null("quote") > 0)
        .withColumn("quoted_for", F.expr("last_day(rate_month - 1) + 1"))
    )
    return get_latest_records(
        valid_quotes.select(*_QUOTE_KEY, "rate_month", "rate_id", "quote"),
        _QUOTE_KEY,
        ["rate_month", "rate_id"],
    )
