"""Map the ledger's ticker symbols to the market data service's coin ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from basisbook.functions.amounts import coalesce_zero
from basisbook.functions.frames import lookup_join
from basisbook.functions.text import currency_to_symbol
from basisbook.operators.numbering import with_row_number

CACHED = "cached"
UNIQUE = "unique"
CHOSEN = "chosen"
AMBIGUOUS = "ambiguous"
UNKNOWN = "unknown"


def get_received_symbols(ledger: DataFrame) -> DataFrame:
    """Return the distinct symbols received by any account; only these can ever be held."""
    return ledger.select(_received_symbol()).dropna().distinct()


def resolve_symbols(
    symbols: DataFrame, user_coins: DataFrame, coin_list: DataFrame, choices: DataFrame
) -> DataFrame:
    """Resolve each symbol to a coin `id`, with a resolution `status` and a count of `candidates`.

    A saved mapping always takes precedence and is not validated. Otherwise the symbol needs
    exactly one catalog entry, or a user's choice among several.
    """
    saved_mappings = user_coins.select("symbol", struct("id").alias("saved"))
    valid_choices = _get_first_valid_choices(choices, coin_list).withColumnRenamed(
        "id", "picked_id"
    )
    joined = (
        symbols.join(saved_mappings, "symbol", "left")
        .join(_count_candidates(coin_list), "symbol", "left")
        .join(valid_choices, "symbol", "left")
    )
    is_saved = col("saved").isNotNull()
    is_unique = col("candidates") == 1
    coin_id = (
        when(is_saved, col("saved.id"))
        .when(is_unique, col("first_id"))
        .otherwise(col("picked_id"))
    )
    status = (
        when(is_saved, CACHED)
        .when(is_unique, UNIQUE)
        .when(col("picked_id").isNotNull(), CHOSEN)
        .when(col("candidates") > 1, AMBIGUOUS)
        .otherwise(UNKNOWN)
    )
    return joined.select(
        "symbol",
        coin_id.alias("id"),
        status.alias("status"),
        coalesce_zero("candidates").alias("candidates"),
    )


def build_candidate_menu(
    symbols: DataFrame, user_coins: DataFrame, coin_list: DataFrame, choices: DataFrame
) -> DataFrame:
    """List numbered candidates for each ambiguous, unmapped symbol and flag the one `picked`."""
    duplicate_symbols = _count_candidates(coin_list).filter(col("candidates") > 1)
    ambiguous_symbols = symbols.join(user_coins, "symbol", "left_anti").join(
        duplicate_symbols, "symbol", "left_semi"
    )
    valid_choices = _get_first_valid_choices(choices, coin_list).withColumn(
        "picked", lit(True)
    )
    options = lookup_join(
        coin_list, ambiguous_symbols, ["symbol"], "left_semi", spread_by=["id"]
    )
    numbered = with_row_number(options, "symbol", "id", "option_number")
    return numbered.join(valid_choices, ["symbol", "id"], "left").select(
        "symbol",
        col("option_number").cast("int").alias("option_number"),
        "id",
        "name",
        col("picked").isNotNull().alias("picked"),
    )


def build_request_lists(ledger: DataFrame, resolved: DataFrame) -> DataFrame:
    """Build the sorted, comma-separated `ids` to request for each account's received coins."""
    # Keep null symbols so that an account that never received anything still gets a row.
    received = ledger.select("account_id", _received_symbol()).distinct()
    known_ids = resolved.filter(col("id") != "").select("symbol", "id")
    return (
        lookup_join(received, known_ids, ["symbol"], "left")
        .groupBy("account_id")
        .agg(
            count("symbol").alias("symbol_count"),
            count("id").alias("id_count"),
            array_join(sort_array(collect_list("id")), ",").alias("ids"),
        )
    )


def find_stale_mappings(
    user_coins: DataFrame, coin_list: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the saved mappings that need review, each with the first `issue` that applies."""
    account_counts = ledger.groupBy(_received_symbol()).agg(
        count_distinct("account_id").alias("accounts")
    )
    catalog_symbols = coin_list.select("id", col("symbol").alias("catalog_symbol"))
    joined = (
        user_coins.join(catalog_symbols, "id", "left")
        .join(_count_candidates(coin_list), "symbol", "left")
        .join(account_counts, "symbol", "left")
    )
    issue = (
        when(col("id").isNull() | (col("id") == ""), "no_id")
        .when(col("catalog_symbol").isNull(), "not_in_catalog")
        .when(col("catalog_symbol") != col("symbol"), "symbol_differs")
        .when(col("accounts").isNull(), "unused")
    )
    return joined.select(
        "symbol",
        "id",
        issue.alias("issue"),
        "catalog_symbol",
        coalesce_zero("candidates").alias("candidates"),
        coalesce_zero("accounts").alias("accounts"),
    ).filter(col("issue").isNotNull())


def _received_symbol() -> Column:
    return currency_to_symbol("received_currency").alias("symbol")


def _count_candidates(coin_list: DataFrame) -> DataFrame:
    return coin_list.groupBy("symbol").agg(
        count("*").alias("candidates"), F.min("id").alias("first_id")
    )


def _get_first_valid_choices(choices: DataFrame, coin_list: DataFrame) -> DataFrame:
    """Return, per symbol, the `id` of the first user choice that matches one of its candidates."""
    valid_choices = choices.join(coin_list, ["symbol", "id"], "left_semi")
    return valid_choices.groupBy("symbol").agg(min_by("id", "choice_id").alias("id"))
