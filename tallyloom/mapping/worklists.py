"""Review reports for mapping maintainers: uncategorized accounts and name or category mismatches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.amounts import cents, total, total_or_zero
from tallyloom.functions.names import normalize_name
from tallyloom.mapping.enrich import account_categories
from tallyloom.operators.columns import with_columns_no_pushdown
from tallyloom.operators.joins import lookup
from tallyloom.operators.numbering import with_running_total
from tallyloom.settings import PROFIT_AND_LOSS, AccountRange


def find_uncategorized_accounts(
    ledger: DataFrame, mapping: DataFrame, accounts: AccountRange = PROFIT_AND_LOSS
) -> DataFrame:
    """Return the in-range accounts that enrichment leaves uncategorized, with their gross amounts.

    Charts of accounts number similar accounts together, so the nearest categorized account is included as a hint.
    """
    categories = (
        account_categories(mapping)
        .filter(accounts.holds())
        .withColumn("in_mapping", F.lit(True))
    )
    uncategorized = (
        lookup(ledger.filter(accounts.holds()), categories, ["account_number"])
        .filter("gl_category IS NULL")
        .groupBy(
            "account_number", F.expr("in_mapping IS TRUE AS in_mapping"), "account_name"
        )
        .agg(F.expr("count(*) AS n_rows"), total(F.abs(cents())).alias("gross"))
        .groupBy("account_number", "in_mapping")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            total_or_zero("gross").alias("gross"),
            F.expr(
                "min(nvl2(account_name, struct(-n_rows, account_name), NULL)).account_name AS usual_name"
            ),
        )
    )
    return _with_nearest_account(
        uncategorized, categories.filter("gl_category IS NOT NULL").drop("in_mapping")
    )


def _with_nearest_account(
    uncategorized: DataFrame, categorized: DataFrame
) -> DataFrame:
    # An uncategorized account with k categorized accounts below it lies between the k-th and the (k + 1)-th.
    all_accounts = uncategorized.unionByName(categorized, allowMissingColumns=True)
    counted = with_running_total(
        all_accounts,
        ["account_number"],
        F.expr("int(gl_category IS NOT NULL)"),
        "n_below",
    )
    neighbours = (
        counted.filter("gl_category IS NOT NULL")
        .selectExpr(
            "explode(array(n_below - 1, n_below)) AS n_below",
            "struct(account_number, gl_category) AS one",
        )
        .groupBy("n_below")
        .agg(F.min("one").alias("lower"), F.max("one").alias("upper"))
    )
    lower_is_nearer = "abs(account_number - lower.account_number) <= abs(upper.account_number - account_number)"
    return (
        lookup(counted.filter("gl_category IS NULL"), neighbours, ["n_below"])
        .withColumn("nearest", F.expr(f"IF({lower_is_nearer}, lower, upper)"))
        .selectExpr(
            *uncategorized.columns,
            "nearest.account_number AS nearest_account",
            "nearest.gl_category AS nearest_category",
        )
    )


def find_account_name_mismatches(ledger: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return accounts used under a name that the mapping does not list for them, which suggests miscoding.

    Names are normalized before comparison. other_account is the lowest account mapped to that name, if any.
    """
    mapped_names = mapping.filter(
        "account_no IS NOT NULL AND gl_name IS NOT NULL"
    ).select(F.col("account_no").alias("account_number"), "gl_name")
    normalized_names = with_columns_no_pushdown(
        mapped_names.distinct(), folded=normalize_name("gl_name")
    )
    canonical_names = mapped_names.groupBy("account_number").agg(
        F.min("gl_name").alias("mapping_name")
    )
    accounts_by_name = normalized_names.groupBy("folded").agg(
        F.min("account_number").alias("other_account")
    )
    ledger_names = (
        ledger.filter("account_number IS NOT NULL AND account_name IS NOT NULL")
        .groupBy("account_number", "account_name")
        .agg(F.expr("count(*) AS n_rows"))
    )
    ledger_names = with_columns_no_pushdown(
        ledger_names, folded=normalize_name("account_name")
    )
    unmatched = lookup(
        ledger_names, normalized_names, ["account_number", "folded"], "left_anti"
    )
    mismatches = lookup(unmatched, canonical_names, ["account_number"], "inner")
    return lookup(mismatches, accounts_by_name, ["folded"]).select(
        "account_number", "account_name", "mapping_name", "n_rows", "other_account"
    )


def find_master_mapping_mismatches(
    group_mappings: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Return accounts whose category in a group's mapping file does not match the master mapping.

    That group's reports will not reconcile with the star schema. The finding is 'differs', 'master_has_none'
    if the master lists the account without a category, or 'not_in_master'.
    """
    group_df = group_mappings.selectExpr(
        "file_name", "account_no AS account_number", "gl_category AS group_category"
    )
    master_df = account_categories(mapping).selectExpr(
        "account_number",
        "gl_category AS master_category",
        "nvl2(gl_category, 'differs', 'master_has_none') AS finding",
    )
    return (
        lookup(group_df.dropna(), master_df, ["account_number"])
        .filter("NOT (group_category <=> master_category)")
        .fillna("not_in_master", ["finding"])
        .distinct()
    )
