"""Portions for stored daily menus: grams of each product that bring the day closest to the user's targets."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.functions.parsing import piece_as_int, split_ids
from pantry.operators.history import MENU_COLUMNS, NUTRIENTS, distinct_menus, target_lines, user_pools

#: The most of each nutrient that 100 g can hold; products beyond it are recorded wrongly and not used.
MOST_PER_100G = {"energy_kcal": 900, "fat": 100, "carbohydrates": 100, "proteins": 100}


def best_portions(shares: np.ndarray) -> np.ndarray:
    """The x in [0, 1] per column that brings ``shares @ x`` closest to 1 in every row, by least squares.

    Takes one table or a stack of tables, which are solved side by side. Each starts with nothing and
    frees one column at a time, the one that lowers the error fastest. The free ones move to their
    best values or, if one reaches a bound before that, stay on it.
    """
    tables = shares.reshape(int(np.prod(shares.shape[:-2])), *shares.shape[-2:])
    x = np.zeros((len(tables), tables.shape[2]))
    free = np.zeros(x.shape, bool)
    error = np.full(len(x), np.inf)
    going = np.arange(len(x) if x.shape[1] else 0)
    while len(going):
        table, now = tables[going], x[going]
        rest = 1 - np.einsum("ntp,np->nt", table, now)
        slope = np.einsum("ntp,nt->np", table, rest)
        gain = np.where(free[going], 0.0, np.where(now < 0.5, slope, -slope))
        left = np.einsum("nt,nt->n", rest, rest)
        better = (gain.max(axis=1) > 1e-12 * (1 + np.abs(table).max(axis=(1, 2)))) & (left < error[going])
        going = going[better]
        error[going] = left[better]
        free[going, gain[better].argmax(axis=1)] = True
        moving = going
        while len(moving):
            table, now, loose = tables[moving], x[moving], free[moving]
            rest = 1 - np.einsum("ntp,np->nt", table, now)
            move = np.einsum("npt,nt->np", np.linalg.pinv(table * loose[:, None, :], rcond=1e-10), rest) * loose
            with np.errstate(divide="ignore", invalid="ignore"):
                room = np.where(move > 0, (1 - now) / move, np.where(move < 0, -now / move, np.inf))
            least = room.min(axis=1, keepdims=True)
            stopped = loose & (room <= least) & (least < 1)
            now = np.where(loose, np.where(least < 1, np.clip(now + np.minimum(least, 1) * move, 0, 1), now + move), now)
            x[moving] = np.where(stopped, np.round(now), now)
            free[moving] = loose & ~stopped
            moving = moving[stopped.any(axis=1) & free[moving].any(axis=1)]
    return x.reshape(*shares.shape[:-2], shares.shape[-1])


def menu_portions(history: DataFrame, catalogue: DataFrame, users: DataFrame, targets: DataFrame, max_grams: float = 500.0) -> DataFrame:
    """Per distinct stored menu and pool of its user: products, their grams and the fit, 1 if every target is met.

    Targets that are missing or not above 0 don't count, and pools without any are left out. So are
    products with impossible measures. Each portion has at most ``max_grams``.
    """
    usable = [F.when((F.col(f"target.{n}") > 0) & (F.col(f"target.{n}") < float("inf")), F.col(f"target.{n}").cast("double")) for n in NUTRIENTS]
    lines = target_lines(targets).select("pool", F.array(*usable).alias("_targets")).filter(F.exists("_targets", lambda v: v.isNotNull()))
    measures = [F.col(c).cast("double") for c in NUTRIENTS.values()]
    possible = catalogue.select("product_id", F.array(*measures).alias("_per_100g"))
    for k, n in enumerate(NUTRIENTS):
        possible = possible.filter(F.col("_per_100g")[k].between(0, MOST_PER_100G[n]))

    menus = distinct_menus(history)
    cited = menus.select(*MENU_COLUMNS, F.explode(F.array_distinct(F.transform(split_ids(F.col("product_ids")), piece_as_int))).alias("product_id"))
    found = cited.join(possible, "product_id").groupBy(*MENU_COLUMNS).agg(F.array_sort(F.collect_list(F.struct("product_id", "_per_100g"))).alias("_found"))
    wanted = menus.join(user_pools(users), "user_id").join(F.broadcast(lines), "pool").join(found, MENU_COLUMNS, "left")

    @F.pandas_udf("grams array<double>, fit double")
    def solved(per_100g: pd.Series, wished: pd.Series) -> pd.DataFrame:
        wishes = np.array([np.asarray(w, float) for w in wished]).reshape(-1, len(NUTRIENTS))
        sizes = per_100g.map(len).to_numpy()
        grams, fit = np.empty(len(sizes), object), np.empty(len(sizes))
        # Menus with as many products as each other are solved together.
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            wish = wishes[at]
            tables = np.concatenate(per_100g.iloc[at].tolist()).reshape(len(at), -1, wish.shape[1]) if size else np.zeros((len(at), 0, wish.shape[1]))
            # A target that doesn't count asks for nothing of any product.
            shares = np.nan_to_num(tables.transpose(0, 2, 1) * max_grams / 100 / wish[:, :, None])
            x = best_portions(shares)
            missed = np.where(np.isnan(wish), 0.0, np.einsum("ntp,np->nt", shares, x) - 1)
            fit[at] = 1 / (1 + np.einsum("nt,nt->n", missed, missed))
            for k, row in zip(at, x * max_grams, strict=True):
                grams[k] = row
        return pd.DataFrame({"grams": grams, "fit": fit})

    listed = F.coalesce("_found", F.array().cast(found.schema["_found"].dataType))
    rows = wanted.withColumn("_found", listed).withColumn("_solved", solved(F.flatten("_found._per_100g"), F.col("_targets")))
    return rows.select(*MENU_COLUMNS, "pool", F.col("_found.product_id").alias("products"), "_solved.grams", "_solved.fit")
