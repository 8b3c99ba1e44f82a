"""Conformed silver: excluded stores out, clean names, surrogate keys, exact duplicates removed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksight.functions import clean_item_name, name_key
from stocksight.operators.bronze import exclude_stores
from stocksight.schema import CONFORMED_COLUMNS


def date_key(c="date"):
    """Integer yyyyMMdd, NULL for a NULL date."""
    d = F.col(c) if isinstance(c, str) else c
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def surrogate_keys(df: DataFrame) -> DataFrame:
    """Add date_key, store_key and product_key; the product key hashes the raw, uncleaned name."""
    return df.withColumns({
        "date_key": date_key("date"),
        "store_key": name_key(F.col("store_name")),
        "product_key": name_key(F.col("name")),
    })


def conformed_distinct(resolved: DataFrame, clean_names_first: bool = False) -> DataFrame:
    """Resolved rows without lineage or placeholder stores, cleaned and keyed, exact duplicates removed.

    Keys are computed before the name is cleaned, so quote or spacing variants
    of one name keep different product keys; `clean_names_first` hashes the
    cleaned name instead, giving them one key.  `distinct` needs a shuffle only
    if the rows are not dealt out by store yet (`by_store`).
    """
    df = exclude_stores(resolved)
    if clean_names_first:
        df = surrogate_keys(df.withColumn("name", clean_item_name(F.col("name"))))
    else:
        df = surrogate_keys(df).withColumn("name", clean_item_name(F.col("name")))
    return df.select(*CONFORMED_COLUMNS).distinct()
