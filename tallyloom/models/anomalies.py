"""Rank ledger rows by anomaly score.

A series is one combination of company, account and metric. A row's score is the sum of three surprisal
components, each estimated from the ledger itself:

- size: deviation from the series' typical amount, adjusted for account seasonality (shrunk toward the category's);
- sign: how often the series has the row's sign;
- rarity: the share of the company's months in which the account is used.

Some categories, such as intercompany accounts, are volatile and routinely change sign, so each category's
outlier and sign error rates limit the score of another such row. Observations are counted in months rather
than rows, so a duplicated error does not make itself look normal.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.amounts import finite_or_null
from tallyloom.functions.dates import parse_month_start
from tallyloom.mapping.enrich import account_categories
from tallyloom.models.evidence import (
    NOISE,
    array_median_sql,
    shrinkage_estimate_sql,
    median_bounds_sql,
)
from tallyloom.operators.joins import lookup
from tallyloom.operators.numbering import with_sequential_ids
from tallyloom.operators.sizing import tasks_sized_for
from tallyloom.session import scoped_settings, get_shuffle_partitions
from tallyloom.sinks.scratch import stage

# A company with more rows than this is not shuffled into a single partition.
COMPANY_ROWS_PER_TASK = 100_000

_SPARK_SETTINGS = {
    # Allow rows partitioned by company to be joined on the series key without another shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.parquet.compression.codec": "zstd",
    # Tasks are sized by row count, so they can hold this many median buffers before falling back to sorting.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "100000",
}
_SERIES_KEY = ("company_name", "account_number", "metric")
_ACCOUNT_KEY = ("account_number", "metric")
_OUTPUT_COLUMNS = (
    "file_name",
    "account_number",
    "company_name",
    "date_text",
    "metric",
    "cost",
    "gl_category",
)
_MONTH = "coalesce(month(month_start), 0)"

# Seasonally adjusted deviation, on a log scale, above which a month counts as an outlier.
_OUTLIER_THRESHOLD = 0.8
# Weight of the prior, in months of observations.
_PRIOR_WEIGHT = 2
# Weight of a category's seasonality, in months of an account's own observations.
_CATEGORY_WEIGHT = 12
# Shorter series are not robust to a single error, so they use statistics pooled over the account instead.
_MIN_MONTHS = 3
# A sign seen in a smaller share of a series' months is treated as an error rather than a pattern.
_MIN_PATTERN_RATE = 0.2
# Non-outlier log amounts follow Student's t-distribution with this many degrees of freedom.
_TAIL_DEGREES_OF_FREEDOM = 4


def score_anomalies(ledger: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return every ledger row with expected_cost, score, the score's main `reason` and a 1-based review_rank.

    A row without an account or with a missing or zero cost cannot be assessed and scores zero.
    """
    # Columns derived from the account, date or cost are added after each shuffle to reduce shuffle size.
    categories = stage(account_categories(mapping))
    large = stage(
        ledger.groupBy("company_name")
        .count()
        .filter(f"count > {COMPANY_ROWS_PER_TASK}")
        .drop("count")
    )
    with tasks_sized_for(ledger), scoped_settings(ledger.sparkSession, _SPARK_SETTINGS):
        parts = [
            _collect_series_histories(_with_month_and_size(rows))
            for rows in _partition_by_company(ledger, large, F.col("company_name"))
        ]
        histories = stage(
            lookup(reduce(DataFrame.union, parts), categories, ["account_number"])
        )
        seasonality = stage(_estimate_seasonality(histories))
        series_stats = stage(
            _compute_series_stats(lookup(histories, seasonality, _ACCOUNT_KEY))
        )
        baselines = lookup(
            stage(_with_group_stats(series_stats)), seasonality, _ACCOUNT_KEY
        )
        # Partition by the same expression that `lookup` uses as its null-safe company join key.
        join_sides = [
            _partition_by_company(df, large, F.expr("coalesce(company_name, '')"))
            for df in (ledger, baselines)
        ]
        rows = reduce(
            DataFrame.union, [lookup(*pair, _SERIES_KEY) for pair in zip(*join_sides)]
        )
        features = _with_month_and_size(
            lookup(rows, categories, ["account_number"])
        ).withColumns(
            {
                name: F.expr(f"coalesce(seasons[{_MONTH}].{name}, 0)")
                for name in ("season", "doubt")
            }
        )
        ranked = with_sequential_ids(
            _score_rows(features), [F.desc("score"), *_OUTPUT_COLUMNS], "review_rank"
        )
    return ranked.select(
        "review_rank", *_OUTPUT_COLUMNS, "expected_cost", "score", "reason"
    )


def _partition_by_company(
    rows: DataFrame, large: DataFrame, key: Column
) -> list[DataFrame]:
    """Split rows into regular companies, repartitioned by company, and `large` companies, not repartitioned.

    A sheet's rows repeat their labels, so shuffle data compresses far better when they stay together, and
    later aggregations and joins by series need no further shuffle. Spark distributes the large companies itself.
    """
    regular_rows, large_rows = (
        lookup(rows, large, ["company_name"], how) for how in ("left_anti", "left_semi")
    )
    return [
        regular_rows.repartition(get_shuffle_partitions(rows.sparkSession), key),
        large_rows,
    ]


def _with_month_and_size(rows: DataFrame) -> DataFrame:
    log_amount = F.when(F.isnotnull("account_number"), F.ln(F.abs(finite_or_null())))
    return rows.withColumns({"month_start": parse_month_start(), "size": log_amount})


def _collect_series_histories(rows: DataFrame) -> DataFrame:
    """Collect each series into a `months` array, bounded at one entry per month. Undated rows use month 0."""
    months = f"collect_list(struct({_MONTH} AS month, size, variance)) AS months"
    return (
        rows.filter("size IS NOT NULL")
        .groupBy(*_SERIES_KEY, "month_start")
        .agg(
            F.expr("avg(size) AS size"),
            F.expr("var_pop(size) AS variance"),
            F.expr("avg(int(cost < 0)) AS negative"),
        )
        .groupBy(*_SERIES_KEY)
        .agg(F.expr(months), F.expr("sum(negative) AS n_negative"))
        .withColumn("typical", F.expr(array_median_sql("months.size")))
    )


def _estimate_seasonality(histories: DataFrame) -> DataFrame:
    """Estimate `seasons`, a map of month to seasonal effect, per account. Undated rows get extra variance (`doubt`)."""
    monthly = histories.selectExpr(
        *_ACCOUNT_KEY, "gl_category", "typical", "inline(months)"
    )
    aggregates = F.expr(f"{median_bounds_sql('size - typical')} AS swings"), F.expr(
        "count(*) AS n"
    )
    # 1.4826 converts a median absolute deviation (MAD) to a standard deviation.
    undated_deviation = "IF(month = 0, abs(size - typical), NULL)"
    undated_variance = F.expr(
        f"IF(month = 0, pow(1.4826 * percentile_approx({undated_deviation}, 0.5), 2), 0) AS doubt"
    )
    category_key = ["gl_category", "metric", "month"]
    category_stats = monthly.groupBy(*category_key).agg(*aggregates, undated_variance)
    priors = category_stats.selectExpr(
        *category_key,
        f"{shrinkage_estimate_sql('0', 'swings', 'n', _PRIOR_WEIGHT)} AS usual",
        "doubt",
    )
    return (
        lookup(
            monthly.groupBy("account_number", *category_key).agg(*aggregates),
            priors,
            category_key,
        )
        .withColumn(
            "season",
            F.expr(shrinkage_estimate_sql("usual", "swings", "n", _CATEGORY_WEIGHT)),
        )
        .groupBy(*_ACCOUNT_KEY)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(month, struct(season, doubt)))) AS seasons"
            )
        )
    )


def _compute_series_stats(histories: DataFrame) -> DataFrame:
    """Compute each series' seasonally adjusted level and variance, and its counts of negative and outlier months."""
    deviations = "transform(sizes, size -> abs(size - level))"
    observed_variance = f"pow(1.4826 * {array_median_sql(deviations)}, 2) + {array_median_sql('months.variance')}"
    deviation_bounds = f"zip_with({deviations}, months.variance, (distance, variance) -> distance + sqrt(variance))"
    return (
        histories.withColumn(
            "sizes",
            F.expr("transform(months, each -> each.size - seasons[each.month].season)"),
        )
        .withColumns(
            {"level": F.expr(array_median_sql("sizes")), "n_months": F.size("months")}
        )
        .selectExpr(
            *(*_SERIES_KEY, "gl_category", "level", "n_months", "n_negative"),
            f"(n_months * ({observed_variance}) + {_PRIOR_WEIGHT * NOISE**2}) / (n_months + {_PRIOR_WEIGHT}) AS variance",
            f"size(filter({deviation_bounds}, swing -> swing > {_OUTLIER_THRESHOLD})) AS n_wild",
        )
    )


def _with_group_stats(series: DataFrame) -> DataFrame:
    """Add account, company and category statistics to each series."""
    account_stats = series.groupBy("account_number", "metric").agg(
        F.expr("avg(level) AS account_level"),
        F.expr("var_pop(level) + avg(variance) AS account_variance"),
        F.expr("(sum(n_negative) + 1) / (sum(n_months) + 2) AS account_negative"),
    )
    company_stats = series.groupBy("company_name", "metric").agg(
        F.expr("max(n_months) AS company_months")
    )
    n_minority_sign = "least(n_negative, n_months - n_negative)"
    category_stats = series.groupBy("gl_category").agg(
        F.expr(
            f"(sum(IF({n_minority_sign} < {_MIN_PATTERN_RATE} * n_months, {n_minority_sign}, 0)) + 1) / (sum(n_months) + 2) AS slip_rate"
        ),
        F.expr("(sum(n_wild) + 1) / (sum(n_months) + 2) AS wild_rate"),
    )
    enriched = lookup(
        lookup(series, account_stats, ["account_number", "metric"]),
        company_stats,
        ["company_name", "metric"],
    )
    enriched = lookup(enriched, category_stats, ["gl_category"]).drop("gl_category")
    return enriched.withColumns(
        {
            name: F.expr(f"IF(n_months < {_MIN_MONTHS}, account_{name}, {name})")
            for name in ("level", "variance")
        }
    )


def _score_rows(rows: DataFrame) -> DataFrame:
    residual = "abs(size - level - season)"
    inlier_likelihood = f"pow(1 + pow({residual}, 2) / (variance + doubt) / {_TAIL_DEGREES_OF_FREEDOM}, -{(_TAIL_DEGREES_OF_FREEDOM + 1) / 2})"
    outlier_term = f"wild_rate * exp(-{residual} / 2)"
    n_other_same_sign = (
        "greatest(IF(cost < 0, n_negative, n_months - n_negative) - 1, 0)"
    )
    sign_prior = "IF(cost < 0, account_negative, 1 - account_negative)"
    sign_probability = f"({n_other_same_sign} + {_PRIOR_WEIGHT} * {sign_prior}) / (n_months - 1 + {_PRIOR_WEIGHT})"
    components = {
        "size": f"-ln((1 - wild_rate) * {inlier_likelihood} + {outlier_term})",
        "sign": f"-ln(IF({sign_probability} < {_MIN_PATTERN_RATE}, slip_rate, {sign_probability}))",
        "rarity": "ln(company_months / n_months)",
    }
    reason_structs = ", ".join(
        f"named_struct('surprise', by_{name}, 'reason', '{name}')"
        for name in components
    )
    return rows.withColumns(
        {f"by_{name}": F.expr(score_sql) for name, score_sql in components.items()}
    ).selectExpr(
        *_OUTPUT_COLUMNS,
        "IF(2 * n_negative > n_months, -1, 1) * rint(exp(level + season) * 100) / 100 AS expected_cost",
        "coalesce(rint((by_size + by_sign + by_rarity) * 1e6) / 1e6, 0) AS score",
        f"nvl2(size, greatest({reason_structs}).reason, NULL) AS reason",
    )
