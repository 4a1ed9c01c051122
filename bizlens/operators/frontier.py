"""Least-variance long-only portfolios over many symbols, without the whole covariance matrix in one place."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.linalg import min_variance_long_only

#: How far, relative to its variance, a portfolio may be from the least one.
GAP = 1e-6


def first_symbols(single: DataFrame, lo: float, hi: float, n: int) -> list[str]:
    """The symbols of lowest and highest return, and the calmest one in each of ``n`` bands between."""
    ends = single.agg(F.min_by("symbol", F.struct("mu", "symbol")).alias("a"), F.max_by("symbol", F.struct("mu", "symbol")).alias("b")).first()
    band = F.floor((F.col("mu") - lo) / (hi - lo) * n)
    calm = single.groupBy(band.alias("band")).agg(F.min_by("symbol", F.struct("var", "symbol")).alias("symbol")).collect()
    return sorted({ends["a"], ends["b"], *(r["symbol"] for r in calm)})


def covariance_block(single: DataFrame, cov: DataFrame, names: list[str], ridge: float) -> tuple[np.ndarray, np.ndarray]:
    """Mean returns and covariances of a few symbols."""
    spark, pos = single.sparkSession, {s: i for i, s in enumerate(names)}
    few = F.broadcast(spark.createDataFrame([(s,) for s in names], "symbol string"))
    mu, block = np.zeros(len(names)), np.zeros((len(names), len(names)))
    for r in single.join(few, "symbol").collect():
        mu[pos[r["symbol"]]], block[pos[r["symbol"]], pos[r["symbol"]]] = r["mu"], r["var"]
    pairs = cov.join(few.withColumnRenamed("symbol", "symbol_i"), "symbol_i").join(few.withColumnRenamed("symbol", "symbol_j"), "symbol_j")
    for a, b, c in pairs.select("symbol_i", "symbol_j", "c").collect():
        block[pos[a], pos[b]] = c
    return mu, (block + block.T) / 2 + np.eye(len(names)) * ridge


def better_symbols(single: DataFrame, cov: DataFrame, portfolios: dict[int, dict], n: int = 20) -> dict[int, list[str]]:
    """For each portfolio up to ``n`` symbols that lower its variance most steeply, if any does."""
    spark = single.sparkSession
    weights = spark.createDataFrame([(k, s, w) for k, p in portfolios.items() for s, w in p["weights"].items()], "k int, symbol_j string, w double")
    prices = spark.createDataFrame([(k, *p["prices"], GAP * p["variance"]) for k, p in portfolios.items()], "k int, one double, per_return double, gap double")
    own = single.select(F.col("symbol").alias("symbol_i"), F.col("symbol").alias("symbol_j"), F.col("var").alias("c"))
    slopes = cov.select(own.columns).union(own).join(F.broadcast(weights), "symbol_j")
    slopes = slopes.groupBy("k", F.col("symbol_i").alias("symbol")).agg((2 * F.sum(F.col("c") * F.col("w"))).alias("slope"))
    costs = single.crossJoin(F.broadcast(prices)).join(slopes, ["k", "symbol"], "left")
    costs = costs.withColumn("cost", F.coalesce("slope", F.lit(0.0)) + F.col("one") + F.col("per_return") * F.col("mu")).where("cost < -gap")
    steepest = F.row_number().over(Window.partitionBy("k").orderBy("cost", "symbol"))
    found: dict[int, list[str]] = {}
    for r in sorted(costs.withColumn("_n", steepest).where(F.col("_n") <= n).select("k", "_n", "symbol").collect()):
        found.setdefault(r["k"], []).append(r["symbol"])
    return found


def solve(mu: np.ndarray, block: np.ndarray, names: list[str], some: list[str], target: float) -> dict:
    """The portfolio of some of the symbols, with what one more unit of weight and of return cost it."""
    some = sorted(some)
    at = np.searchsorted(names, some)
    c, m = block[np.ix_(at, at)], mu[at]
    w = min_variance_long_only(c, m, target)
    held = np.flatnonzero(w > 0)
    prices = np.linalg.lstsq(np.column_stack([np.ones(len(held)), m[held]]), -2 * (c @ w)[held], rcond=None)[0]
    meets = np.isclose(w.sum(), 1.0) and abs(m @ w - target) <= 1e-6 * np.ptp(mu)
    variance = float(w @ c @ w) if meets or len(names) == len(some) else math.inf
    return {"weights": {some[i]: float(w[i]) for i in held}, "return": float(m @ w), "variance": variance, "prices": prices.tolist()}


def long_only_frontier(single: DataFrame, cov: DataFrame, n_targets: int, at_once: int = 100) -> DataFrame:
    """(target_return, symbol, weight, exp_return, sd, sharpe) for ``n_targets`` returns from the lowest to the highest.

    ``single`` holds symbol, mu and var, ``cov`` the covariance ``c`` of every ordered
    pair (symbol_i, symbol_j). Up to ``at_once`` symbols are solved together. Of more, only
    a few are solved at a time: all others are then searched for symbols that would lower
    a portfolio's variance, which join those it holds, until there are none.
    """
    spark = single.sparkSession
    schema = "target_return double, exp_return double, sd double, sharpe double, weights map<string,double>"
    n, lo, hi, trace = single.agg(F.count("*"), F.min("mu"), F.max("mu"), F.sum("var")).first()
    targets = [lo + (hi - lo) * k / max(1, n_targets - 1) for k in range(n_targets)] if n and hi > lo else [lo] * (n > 0)
    whole = n <= at_once or hi == lo
    start = [r["symbol"] for r in single.select("symbol").orderBy("symbol").limit(at_once).collect()] if whole else first_symbols(single, lo, hi, at_once // 2)
    ridge = 1e-12 * max(1.0, trace or 0.0)
    todo, best = {k: ([], start) for k in range(len(targets))}, {}
    while todo:
        names = sorted({s for held, found in todo.values() for s in (*held, *found)})
        mu, block = covariance_block(single, cov, names, ridge)
        improved = {}
        for k, (held, found) in todo.items():
            # Many new symbols at once may lead the solver astray; the steepest few then still lower the variance.
            tries = [solve(mu, block, names, [*held, *found[:n]], targets[k]) for n in sorted({len(found), 5, 1} if held else {len(found)})]
            one = min(tries, key=lambda p: p["variance"])
            if k in best and not one["variance"] < best[k]["variance"] * (1 - GAP):
                continue
            best[k] = one
            if one["variance"] > ridge and not whole:  # less is no measurable risk
                improved[k] = one
        found = better_symbols(single, cov, improved) if improved else {}
        todo = {k: (list(best[k]["weights"]), symbols) for k, symbols in found.items()}
    rows = []
    for k, p in best.items():
        sd = math.sqrt(max(p["variance"], 0.0))
        rows.append((float(targets[k]), p["return"], sd, p["return"] / sd if sd > 0 else None, p["weights"]))
    out = single.select("symbol").crossJoin(F.broadcast(spark.createDataFrame(rows, schema)))
    return out.select("target_return", "symbol", F.coalesce(F.col("weights")[F.col("symbol")], F.lit(0.0)).alias("weight"), "exp_return", "sd", "sharpe")
