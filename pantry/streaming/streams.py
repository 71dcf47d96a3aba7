"""Streaming jobs of the menu planner.

Each job reads Parquet files as they land in a folder, keeps its progress in a
checkpoint folder (offsets, commits and operator state, on shared storage) and
writes every micro-batch through ``batches.write_batch`` so that a restart
neither repeats nor skips input. Per-key state lives in Spark's state store,
partitioned by key across the cluster like any shuffle.

- ``start_export_versions``: the current version of every barcode, late rows
  included. Each batch keeps its own newest rows and the newest of all is chosen
  when the table is read, so the stream holds no state.
- ``start_menu_summary``: per-user counts and id ranges of stored daily menus,
  a repeated row counted once even when its copies arrive in different batches.
- ``start_catalogue_ingest``: cleaned export rows kept as they arrive; the
  numbered catalogue is built from everything read so far.
- ``start_new_user_menus``: a week of menus for every arriving user row, menu
  ids continuing from the stored menus and from earlier batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pantry.operators import catalogue as cat_ops
from pantry.operators import menus, users
from pantry.operators.versions import latest_versions
from pantry.schemas import CATALOGUE_VALUE_COLUMNS, DEFAULT_FRACTION, DEFAULT_MENU_SIZE
from pantry.streaming.batches import committed_attempts_of, latest_per_key, read_batches, write_batch

AVAILABLE_NOW = {"availableNow": True}
#: Stored versions, whole export rows of a few hundred bytes each, that one task compares.
VERSIONS_PER_PART = 100_000

VERSION_SCHEMA = (
    "code string, created_t timestamp, last_modified_t timestamp, product_name string, brands string, "
    "countries string, categories string, labels string, ingredients_text string, nutriscore_score string, "
    "energy_kcal_100g string, fat_100g string, saturated_fat_100g string, carbohydrates_100g string, "
    "sugars_100g string, fiber_100g string, proteins_100g string, salt_100g string"
)
SUMMARY_SCHEMA = "user_id int, menus bigint, empty_menus bigint, first_menu_id bigint, last_menu_id bigint"
CLEAN_SCHEMA = (
    "product_name string, categories string, labels string, ingredients_text string, nutriscore_score float, "
    "energy_kcal_100g float, fat_100g float, saturated_fat_100g float, carbohydrates_100g float, "
    "sugars_100g float, fiber_100g float, proteins_100g float, salt_100g float"
)
DAILY_SCHEMA = "menu_id int, user_id int, day_of_week string, product_ids string"
WEEKLY_SCHEMA = "user_id int, menu_ids string"
RANGE_SCHEMA = "first_menu_id bigint, last_menu_id bigint"


def _source(spark: SparkSession, landing: str, files_per_batch: int | None) -> DataFrame:
    schema = spark.read.parquet(landing).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _start(df: DataFrame, out: str, mode: str, handler, trigger: dict | None, name: str) -> StreamingQuery:
    writer = (
        df.writeStream.queryName(name)
        .outputMode(mode)
        .option("checkpointLocation", f"{out}/checkpoint")
        .foreachBatch(handler)
    )
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


# --- current version of every barcode ------------------------------------------


def start_export_versions(
    spark: SparkSession, landing: str, out: str, *, files_per_batch: int | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the newest row per code of each batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_versions(batch, with_counts=False), f"{out}/versions", batch_id)

    return _start(_source(spark, landing, files_per_batch), out, "append", handle, trigger, "export_versions")


def current_versions(spark: SparkSession, out: str) -> DataFrame:
    """One row per code: the newest version read so far, in whatever order versions arrived."""
    stored = read_batches(spark, f"{out}/versions", VERSION_SCHEMA)
    # A batch holds a code once, so whole rows can be dealt by code, into parts that don't grow with the table.
    parts = -(-stored.count() // VERSIONS_PER_PART)
    if parts > int(spark.conf.get("spark.sql.shuffle.partitions", "200")):
        stored = stored.repartition(parts, "code")
    return latest_versions(stored, with_counts=False)


# --- per-user summary of stored daily menus -------------------------------------


def start_menu_summary(
    spark: SparkSession, landing: str, out: str, *, files_per_batch: int | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Distinct stored rows, then per-user counts and id range; each batch writes the users that changed."""
    rows = _source(spark, landing, files_per_batch).select("menu_id", "user_id", "day_of_week", "product_ids")
    summary = (
        rows.dropDuplicates()
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("menus"),
            F.count_if(F.col("product_ids") == "").alias("empty_menus"),
            F.min("menu_id").cast("bigint").alias("first_menu_id"),
            F.max("menu_id").cast("bigint").alias("last_menu_id"),
        )
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/summary", batch_id)

    return _start(summary, out, "update", handle, trigger, "menu_summary")


def current_menu_summary(spark: SparkSession, out: str) -> DataFrame:
    changes = read_batches(spark, f"{out}/summary", SUMMARY_SCHEMA)
    return latest_per_key(changes, ["user_id"], ["user_id", "menus", "empty_menus", "first_menu_id", "last_menu_id"])


# --- catalogue kept current as export rows arrive -------------------------------


def start_catalogue_ingest(
    spark: SparkSession, landing: str, out: str, *, files_per_batch: int | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Clean each arriving batch and keep its surviving rows; cleaning is row-local, so no state is needed."""
    rows = _source(spark, landing, files_per_batch)
    cat_ops.check_required_columns(rows)
    cleaned = cat_ops.clean_export(rows)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*CATALOGUE_VALUE_COLUMNS), f"{out}/clean_rows", batch_id)

    return _start(cleaned, out, "append", handle, trigger, "catalogue_ingest")


def current_catalogue(spark: SparkSession, out: str) -> DataFrame:
    """The numbered catalogue over every row read so far (ids shift as rows arrive)."""
    rows = read_batches(spark, f"{out}/clean_rows", CLEAN_SCHEMA).drop("batch_id")
    return cat_ops.number_catalogue(rows)


# --- a week of menus for every arriving user row ----------------------------------


@dataclass(frozen=True)
class MenuSetup:
    """What stays fixed while the stream runs: pool heads for the pick and the first menu id."""

    heads: DataFrame
    first_id: int
    seed: int
    fraction: float = DEFAULT_FRACTION
    menu_size: int = DEFAULT_MENU_SIZE


def menu_setup(catalogue: DataFrame, thresholds, stored_daily: DataFrame | None, *, seed: int,
               fraction: float = DEFAULT_FRACTION, menu_size: int = DEFAULT_MENU_SIZE) -> MenuSetup:
    """Store the pool heads once and read the next id."""
    heads = menus.stored_heads(catalogue, thresholds, fraction, menu_size)
    return MenuSetup(heads, menus.first_menu_id(stored_daily), seed, fraction, menu_size)


def _first_id(spark: SparkSession, out: str, setup: MenuSetup, batch_id: int, user_rows: int) -> int:
    """The batch's first menu id, its range being recorded before any menu is written.

    A replayed batch finds its range and reuses it, even if the setup has changed
    since. A new batch continues after the previous one; all earlier ranges are
    scanned only when that one is absent.
    """
    table = f"{out}/ranges"

    def recorded(batch: int) -> tuple[int, int] | None:
        path = committed_attempts_of(spark, table, batch)
        return tuple(spark.read.schema(RANGE_SCHEMA).parquet(path).first()) if path else None

    own = recorded(batch_id)
    if own is not None:
        return own[0]
    previous = recorded(batch_id - 1)
    if previous is not None:
        last = previous[1]
    else:
        last = read_batches(spark, table, RANGE_SCHEMA, before=batch_id).agg(F.max("last_menu_id")).first()[0]
    first_id = setup.first_id if last is None else max(setup.first_id, last + 1)
    menus.check_id_range(first_id, user_rows)
    # An empty batch records an empty range, which still says where the next batch starts.
    write_batch(spark.createDataFrame([(first_id, first_id + 7 * user_rows - 1)], RANGE_SCHEMA), table, batch_id)
    return first_id


def start_new_user_menus(
    spark: SparkSession,
    landing: str,
    out: str,
    setup: MenuSetup,
    *,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Route each batch of user rows and append its daily and weekly menus.

    A batch with a bad user id fails before anything of it is written. Menu ids
    of a batch follow those of the batches before it. Its range is recorded first,
    so a replayed batch gets the same ids and, the picks being seeded by menu id,
    the same rows.
    """
    rows = _source(spark, landing, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        users.check_user_ids(batch)
        routed = users.route_users(batch)
        first_id = _first_id(spark, out, setup, batch_id, routed.count())
        slots = menus.menu_slots(routed, first_id)
        picked = menus.picks_from_heads(slots, setup.heads, setup.seed, setup.fraction, setup.menu_size)
        write_batch(menus.daily_menus_from_picks(picked), f"{out}/daily_menus", batch_id)
        write_batch(menus.weekly_menus(routed, first_id), f"{out}/weekly_menus", batch_id)

    return _start(rows, out, "append", handle, trigger, "new_user_menus")


def streamed_daily_menus(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/daily_menus", DAILY_SCHEMA).drop("batch_id")


def streamed_weekly_menus(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/weekly_menus", WEEKLY_SCHEMA).drop("batch_id")
