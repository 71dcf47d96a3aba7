"""A register of product ids by barcode, which keeps every id from one export to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pantry.operators.catalogue import clean_values
from pantry.operators.numbering import number_rows, stored
from pantry.operators.versions import latest_versions

REGISTER_SCHEMA = "code string, product_id bigint, load int, active boolean, product_name string"


def updated_register(register: DataFrame, export: DataFrame, load: int) -> DataFrame:
    """The register after a load; ``export`` holds all rows delivered so far, those of the load included.

    Codes keep their ids. Active codes without one, whose current version survives cleaning, get
    the next ids in order of product name and code. Active and product_name follow the current
    version. Loading the same rows again gives no new ids.
    """
    named = clean_values(export.withColumn("_name", F.col("product_name")), ["code", "last_modified_t", "_name"])
    named = named.select("code", "last_modified_t", F.col("_complete").alias("active"), F.col("_name").alias("product_name"))
    current = latest_versions(named, with_counts=False, columns=["code", "active", "product_name"])
    # Stored, so that the codes with an id and those that get one come from a single pass over the export.
    codes = register.select("code", "product_id", "load").join(current, "code", "full_outer").where("load is not null or active")
    seen = Observation()
    codes = stored(codes.observe(seen, F.max("product_id").alias("highest")), "register-codes")
    known = codes.where("load is not null").withColumn("active", F.coalesce("active", F.lit(False)))
    fresh = codes.where("load is null and active").select("code", "active", "product_name")
    highest = seen.get.get("highest") or 0
    numbered = number_rows(fresh, [F.col("product_name").asc(), F.col("code").asc()], "product_id", id_type="bigint", start=highest + 1)
    columns = ["code", "product_id", "load", "active", "product_name"]
    return known.select(*columns).unionByName(numbered.withColumn("load", F.lit(load)).select(*columns))
