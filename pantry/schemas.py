"""Column lists and fixed names shared by every job of the menu planner."""

from __future__ import annotations

# Free-text catalogue columns, kept unchanged by cleaning.
TEXT_COLUMNS = ["product_name", "categories", "labels", "ingredients_text"]

# Numeric measures, read from export text as 32-bit floats.
MEASURE_COLUMNS = [
    "nutriscore_score",
    "energy_kcal_100g",
    "fat_100g",
    "saturated_fat_100g",
    "carbohydrates_100g",
    "sugars_100g",
    "fiber_100g",
    "proteins_100g",
    "salt_100g",
]

# The 13 catalogue columns, in catalogue order; product_id follows them.
CATALOGUE_VALUE_COLUMNS = TEXT_COLUMNS + MEASURE_COLUMNS
CATALOGUE_COLUMNS = CATALOGUE_VALUE_COLUMNS + ["product_id"]

# Columns of the user file, in file order.
USER_COLUMNS = ["user_id", "name", "diet_type", "country", "signed_up", "notes"]

# Weekday names in menu order; index 0 is Monday.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Diets that get their own product pool; every other diet falls back to the whole catalogue.
KETO = "Keto"
LOWCARB = "LowCarb"
ALL_POOL = "All"
DIETS = [KETO, LOWCARB]
POOLS = [KETO, LOWCARB, ALL_POOL]

# Keto's fat minimum is a constant of the job, not read from the rule file.
KETO_MIN_FAT = 15.0

# Default menu draw: keep each pool product with probability 0.1, first five kept.
DEFAULT_FRACTION = 0.1
DEFAULT_MENU_SIZE = 5

INT32_MAX = 2147483647
INT32_MIN = -2147483648

# Names of the tables a run appends to.
PRODUCTS_TABLE = "products"
USERS_TABLE = "users"
DAILY_TABLE = "daily_menus"
WEEKLY_TABLE = "weekly_menus"
