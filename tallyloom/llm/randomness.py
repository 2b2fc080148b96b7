"""Distinguish randomly generated strings from human-written ones, using only built-in SQL functions.

The null hypothesis is that a string's symbols are independent and uniform over the alphabet of its encoding.
Four tests are run against it, and their p-values are combined with Fisher's method. The tests have more power
on longer strings, so the Benjamini-Hochberg procedure is applied separately to each length class.
"""

import math
import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.staging import settle
from tallyloom.operators.joins import lookup

# (name, alphabet, requires_digit). Requiring a digit excludes ordinary words. The first matching encoding is used.
ENCODINGS = (
    ("decimal", digits, True),
    ("hex", digits + "abcdef", True),
    ("hex", digits + "ABCDEF", True),
    ("base32", ascii_uppercase + "234567", True),
    ("base36", digits + ascii_lowercase, True),
    ("base36", digits + ascii_uppercase, True),
    ("base62", digits + ascii_uppercase + ascii_lowercase, False),
    ("base64", ascii_uppercase + ascii_lowercase + digits + "+/", False),
    ("base64url", ascii_uppercase + ascii_lowercase + digits + "-_", False),
)

_SYMBOL_CLASSES = "array('[0-9]', '[A-Z]', '[a-z]', '[^0-9A-Za-z]')"
# Abramowitz and Stegun's formula 26.2.17 for the tail of the normal distribution.
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)
# P-values are rounded up to a log grid with this many steps per factor of e, so a histogram can replace a global sort.
_GRID_STEPS = 50
_GRID_END = 50


def filter_random_strings(tokens: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Return the `run_randomness_tests` rows for the distinct tokens whose randomness is not rejected.

    The expected fraction of rejected tokens that are actually random is at most `false_discovery_rate`.
    """
    results = settle(
        run_randomness_tests(tokens.select("token").distinct())
    ).selectExpr(
        "*",
        "int(floor(2 * log2(length(token) + 0.5))) AS length_class",
        f"int(floor(least(-log_p, {_GRID_END}) * {_GRID_STEPS})) AS evidence",
    )
    class_window = Window.partitionBy("length_class")
    rank_fraction = F.sum("count").over(
        class_window.orderBy(F.desc("evidence"))
    ) / F.sum("count").over(class_window)
    cutoffs = (
        results.groupBy("length_class", "evidence")
        .count()
        .withColumn("allowed", rank_fraction * false_discovery_rate)
        .filter(f"exp(-evidence / {_GRID_STEPS}) <= allowed")
        .groupBy("length_class")
        .agg(F.min("evidence").alias("cutoff"))
    )
    random_tokens = lookup(results, cutoffs, ["length_class"]).filter(
        "cutoff IS NULL OR evidence < cutoff"
    )
    return random_tokens.drop("length_class", "evidence", "cutoff")


def run_randomness_tests(tokens: DataFrame) -> DataFrame:
    """Return the encoding, four statistics and log_p for each `token` of two or more symbols in a known encoding.

    symbol_chi2 and class_chi2 measure deviation from uniformity per symbol and per character class (digits,
    uppercase, lowercase, other). n_runs counts runs of symbols from the same half of the alphabet, and
    serial_correlation is the lag-1 autocorrelation. log_p is the natural logarithm of the combined p-value.
    """
    encoding_cases = [
        F.when(
            F.col("token").rlike(
                rf"\A{'(?=[^0-9]*+[0-9])' * requires_digit}[{re.escape(alphabet)}]{{2,}}+\z"
            ),
            F.struct(F.lit(name).alias("encoding"), F.lit(alphabet).alias("alphabet")),
        )
        for name, alphabet, requires_digit in ENCODINGS
    ]
    stats = (
        tokens.select(
            "token", F.inline(F.array_compact(F.array(F.coalesce(*encoding_cases))))
        )
        .selectExpr(
            "*",
            "length(token) AS n",
            "double(length(alphabet)) AS k",
            "transform(split(token, ''), symbol -> instr(alphabet, symbol)) AS codes",
            f"filter({_SYMBOL_CLASSES}, class -> alphabet RLIKE class) AS classes",
        )
        .selectExpr(
            "*",
            f"{_array_sum_sql('codes', 'x')} / n AS mean",
            "zip_with(slice(codes, 1, n - 1), slice(codes, 2, n - 1), (a, b) -> named_struct('a', a, 'b', b)) AS steps",
        )
        .selectExpr(
            "*",
            f"""{_array_sum_sql("split(alphabet, '')", "pow(n - length(replace(token, x)), 2)")} * k / n - n AS symbol_chi2""",
            f"{_array_sum_sql('classes', 'pow(regexp_count(token, x), 2) / regexp_count(alphabet, x)')} * k / n - n"
            " AS class_chi2",
            "1 + size(filter(steps, x -> (x.a > k / 2) != (x.b > k / 2))) AS n_runs",
            f"""coalesce(try_divide({_array_sum_sql("steps", "(x.a - mean) * (x.b - mean)")},
                                    {_array_sum_sql("codes", "pow(x - mean, 2)")}), 1D) AS serial_correlation""",
        )
    )
    z_scores = stats.withColumns(
        {
            "symbol_z": _chi2_to_z_score(F.col("symbol_chi2"), F.col("k") - 1),
            "class_z": _chi2_to_z_score(
                F.col("class_chi2"), F.expr("greatest(size(classes) - 1, 1)")
            ),
            "runs_z": F.expr("greatest(abs(2D * n_runs - n - 1) - 1, 0) / sqrt(n - 1)"),
            "serial_z": F.expr("abs(serial_correlation + 1 / n) * sqrt(n)"),
        }
    )
    one_sided_log_p = _log_upper_tail(F.col("symbol_z")) + _log_upper_tail(
        F.col("class_z")
    )
    two_sided_log_p = (
        _log_upper_tail(F.col("runs_z"))
        + _log_upper_tail(F.col("serial_z"))
        + 2 * math.log(2)
    )
    return z_scores.withColumn(
        "x", F.greatest(-one_sided_log_p - two_sided_log_p, F.lit(0.0))
    ).selectExpr(
        "token",
        "encoding",
        "symbol_chi2",
        "class_chi2",
        "n_runs",
        "serial_correlation",
        "ln(1 + x + x * x / 2 + x * x * x / 6) - x AS log_p",
    )


def _array_sum_sql(array: str, term: str) -> str:
    return f"aggregate({array}, 0D, (so_far, x) -> so_far + {term})"


def _chi2_to_z_score(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Convert a chi-squared statistic to a z-score with the Wilson-Hilferty transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)


def _log_upper_tail(z: Column) -> Column:
    t = 1 / (1 + _TAIL_SCALE * F.abs(z))
    series = sum(
        coefficient * t**power
        for power, coefficient in enumerate(_TAIL_COEFFICIENTS, start=1)
    )
    log_tail = F.log(series) - z * z / 2 - math.log(2 * math.pi) / 2
    return F.when(z >= 0, log_tail).otherwise(F.log1p(-F.exp(log_tail)))
