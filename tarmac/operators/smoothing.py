"""Kernel densities, their bandwidth and additive models of lateness.

All data-sized work runs in Spark and ends in small, bounded tables:

* the bandwidth needs per-group statistics and counts in 1,000 equal-width
  bins, so the driver receives at most 1,000 counts per group and only
  solves the Sheather-Jones equation for one scalar;
* the density is a join of per-group distinct values with a 512-point grid
  (bounded by distinct values x 512, independent of row count);
* the additive models reduce any input to at most 2 x 2 x 7 x 24 cells of
  (count, sum, sum of squares) and solve for a few coefficients on those cells.
  Their smooth terms are P-splines: B-splines whose neighbouring coefficients
  are drawn together as strongly as the data make likely.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SQRT_2PI = math.sqrt(2.0 * math.pi)
DENSITY_POINTS = 512
BANDWIDTH_BINS = 1000

# Strengths of the penalty on a smooth that are compared, for each unit of data weight, and what a slope costs
# beside a bend, so that the strongest penalty leaves a constant.
STRENGTHS = [10.0 ** (power / 2) for power in range(-14, 9)]
SLOPE_SHARE = 0.05


# ----------------------------------------------------------------- bandwidth

def pairs_by_distance(bin_counts: np.ndarray) -> np.ndarray:
    """Ordered pairs of values, each with itself included, whose bins lie 0, 1, 2, ... apart."""
    counts = bin_counts.astype(float)
    pairs = np.correlate(counts, counts, mode="full")[len(counts) - 1:]
    pairs[1:] *= 2
    return pairs


def density_functional(pairs: np.ndarray, width: float, n: int, derivative: int, pilot: float) -> float:
    """Mean of a derivative (4th or 6th) of the Gaussian kernel of width ``pilot`` over all pairs of values."""
    x = np.arange(len(pairs)) * width / pilot
    hermite = {4: [1, 0, -6, 0, 3], 6: [1, 0, -15, 0, 45, 0, -15]}[derivative]
    kernel = np.polyval(hermite, x) * np.exp(-x * x / 2) / SQRT_2PI
    return float(pairs @ kernel) / (n * (n - 1) * pilot ** (derivative + 1))


def sheather_jones(n: int, width: float, bin_counts: np.ndarray, sd: float, iqr: float) -> float | None:
    """Bandwidth by Sheather and Jones (1991), "A reliable data-based bandwidth selection method".

    Solves h = (R(K) / (n S(alpha(h)))) ** (1/5) for a Gaussian kernel, where S
    estimates the integrated squared second derivative of the density and its
    pilot width alpha(h) grows with h ** (5/7). The paper's scale is the
    interquartile range; for data with heavy ties it is bounded by that of a
    normal sample with the same deviation. None without any spread.
    """
    scales = [scale for scale in (iqr, 1.349 * sd) if scale > 0]
    if n < 2 or width <= 0 or not scales:
        return None
    scale, pairs = min(scales), pairs_by_distance(bin_counts)
    curvature = density_functional(pairs, width, n, 4, 0.920 * scale * n ** (-1 / 7))
    third = -density_functional(pairs, width, n, 6, 0.912 * scale * n ** (-1 / 9))
    if curvature <= 0 or third <= 0:
        raise ValueError("the pilot estimates of the density's derivatives are not positive")
    ratio = 1.357 * (curvature / third) ** (1 / 7)

    def excess(log_h: float) -> float:
        """By how much, on a log scale, h exceeds what the equation gives for it."""
        inner = density_functional(pairs, width, n, 4, ratio * math.exp(log_h * 5 / 7))
        return log_h + math.log(2 * math.sqrt(math.pi) * n * inner) / 5 if inner > 0 else -math.inf

    start = math.log(0.79 * scale) - math.log(n) / 5  # the best width if the density were normal
    grid = start + np.arange(-60, 61) * 0.1
    signs = np.array([excess(x) > 0 for x in grid])
    changes = np.flatnonzero(~signs[:-1] & signs[1:])
    if not len(changes):
        raise ValueError("the bandwidth equation has no solution near the normal reference width")
    at = changes[np.argmin(np.abs(changes - 60))]
    low, high = float(grid[at]), float(grid[at + 1])
    while high - low > 1e-12:
        middle = (low + high) / 2
        low, high = (low, middle) if excess(middle) > 0 else (middle, high)
    return math.exp(low)


def density_bandwidth(values: DataFrame, groups: list[str], value: str,
                      bins: int = BANDWIDTH_BINS) -> DataFrame:
    """Sheather-Jones bandwidth per group: ``groups``, ``n``, ``bw`` (null below 2 distinct values).

    Spark computes the group statistics and the counts in ``bins``
    equal-width bins spanning the group's range (width ``range / bins`` from
    the minimum, the maximum in the last bin); the driver receives at most
    ``bins`` counts per group.
    """
    v = F.col(value)
    stats = (values.groupBy(*groups)
                   .agg(F.count(v).alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi"),
                        F.stddev_samp(v).alias("sd"),
                        F.percentile(v, F.array(F.lit(0.25), F.lit(0.75))).alias("q")))
    keyed = stats.select(*groups, "lo", (F.col("hi") - F.col("lo")).alias("span"))
    binned = (values.where(v.isNotNull())
                    .join(F.broadcast(keyed), groups)
                    .where(F.col("span") > 0)
                    .groupBy(*groups, F.floor(bins * (v - F.col("lo")) / F.col("span")).cast("int").alias("bin"))
                    .agg(F.count(F.lit(1)).alias("c")))
    stat_rows = stats.collect()
    counts: dict[tuple, np.ndarray] = {}
    for r in binned.collect():
        key = tuple(r[g] for g in groups)
        arr = counts.setdefault(key, np.zeros(bins))
        arr[min(r["bin"], bins - 1)] += r["c"]
    out = []
    for s in stat_rows:
        key = tuple(s[g] for g in groups)
        n = int(s["n"])
        bw = None
        if n >= 2 and s["hi"] > s["lo"]:
            d = (s["hi"] - s["lo"]) / bins
            bw = sheather_jones(n, d, counts.get(key, np.zeros(bins)), float(s["sd"]),
                                float(s["q"][1] - s["q"][0]))
        out.append((*key, n, bw))
    schema = T.StructType([values.schema[g] for g in groups]
                          + [T.StructField("n", T.LongType()), T.StructField("bw", T.DoubleType())])
    return values.sparkSession.createDataFrame(out, schema)


def kernel_density(values: DataFrame, bandwidths: DataFrame, groups: list[str], value: str,
                   points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density per group on ``points`` evenly spaced points from min-3bw to max+3bw.

    Values are first counted per group and distinct value; the grid (one
    row per group and point, a bounded broadcast) is joined on the group
    and the kernel sums are a grouped aggregation.
    """
    v = F.col(value)
    ranges = (values.where(v.isNotNull()).groupBy(*groups)
                    .agg(F.min(v).alias("lo"), F.max(v).alias("hi"), F.count(F.lit(1)).alias("n_all")))
    grid_src = ranges.join(bandwidths.where(F.col("bw").isNotNull()).select(*groups, "bw"), groups)
    start = F.col("lo") - 3 * F.col("bw")
    step = (F.col("hi") - F.col("lo") + 6 * F.col("bw")) / F.lit(float(points - 1))
    grid = grid_src.select(*groups, "bw", "n_all",
                           F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"),
                           start.alias("_start"), step.alias("_step"))
    grid = grid.select(*groups, "bw", "n_all", "point",
                       (F.col("_start") + (F.col("point") - 1) * F.col("_step")).alias("x"))
    distinct = values.where(v.isNotNull()).groupBy(*groups, v.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    z = (F.col("x") - F.col("_v")) / F.col("bw")
    kern = F.col("_c") * F.exp(-(z * z) / 2)
    summed = (distinct.join(F.broadcast(grid), groups)
                      .groupBy(*groups, "point", "x", "bw", "n_all").agg(F.sum(kern).alias("_s")))
    return summed.select(*groups, F.col("point").cast("int").alias("point"), "x",
                         (F.col("_s") / (F.col("n_all") * F.col("bw") * F.lit(SQRT_2PI))).alias("density"))


# ----------------------------------------------------------- additive models

def bspline_basis(x: np.ndarray, lo: float, hi: float, k: int) -> np.ndarray:
    """Cubic B-spline basis of dimension ``k`` on evenly spaced knots covering [lo, hi]."""
    degree = 3
    h = (hi - lo) / (k - degree)
    knots = lo + h * np.arange(-degree, k + 1)
    x = np.asarray(x, dtype=float)
    basis = np.array([[1.0 if knots[j] <= xi < knots[j + 1] else 0.0 for j in range(len(knots) - 1)]
                      for xi in x])
    for xi_idx, xi in enumerate(x):
        if xi == hi:
            basis[xi_idx, :] = 0.0
            basis[xi_idx, k - 1] = 1.0
    for d in range(1, degree + 1):
        nxt = np.zeros((len(x), len(knots) - 1 - d))
        for j in range(len(knots) - 1 - d):
            left = (x - knots[j]) / (knots[j + d] - knots[j])
            right = (knots[j + d + 1] - x) / (knots[j + d + 1] - knots[j + 1])
            nxt[:, j] = left * basis[:, j] + right * basis[:, j + 1]
        basis = nxt
    return basis[:, :k]


class Smooth:
    """A smooth term over a small integer domain: cubic B-spline columns under a sum-to-zero constraint.

    ``center`` subtracts the data-weighted mean of every basis column (so the
    term averages to zero over the data, as in mgcv) and drops the last
    column, which the constraint makes redundant.
    """

    def __init__(self, name: str, values: list[int], k: int):
        self.name = name
        self.values = values
        self.full = bspline_basis(np.array(values, dtype=float), float(min(values)), float(max(values)), k)
        self.basis = self.full[:, :-1]
        self.columns = [f"{name}_s{j}" for j in range(1, k)]

    def center(self, counts: dict[int, float]) -> None:
        w = np.array([counts.get(v, 0.0) for v in self.values], dtype=float)
        means = (w @ self.full) / w.sum() if w.sum() > 0 else np.zeros(self.full.shape[1])
        self.basis = (self.full - means)[:, :-1]

    def rows(self, value: int) -> np.ndarray:
        return self.basis[self.values.index(value)]


def default_smooths() -> tuple[Smooth, Smooth]:
    """Weekday (Sunday 1 to Saturday 7, seven basis functions) and hour (0-23, ten)."""
    return Smooth("weekday", list(range(1, 8)), 7), Smooth("hour", list(range(24)), 10)


def _normal_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0)) if math.isfinite(z) else float("nan")


class Cells:
    """An additive model's data: one row of the design for each cell, with its count, sum and sum of squares."""

    def __init__(self, family: str, design: np.ndarray, n: np.ndarray, total: np.ndarray, squares: np.ndarray):
        self.family, self.design, self.n, self.total, self.squares = family, design, n, total, squares

    def part(self, rows: np.ndarray) -> Cells:
        return Cells(self.family, self.design[rows], self.n[rows], self.total[rows], self.squares[rows])

    def means(self, beta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fitted mean of each cell, and the weight of its rows in the normal equations."""
        eta = self.design @ beta
        if self.family != "binomial":
            return eta, self.n
        mu = np.clip(1 / (1 + np.exp(-np.clip(eta, -30, 30))), 1e-12, 1 - 1e-12)
        return mu, self.n * mu * (1 - mu)

    def solve(self, penalty: np.ndarray) -> np.ndarray:
        """The coefficients with the least penalised deviance, by Newton's method."""
        beta = np.zeros(self.design.shape[1])
        for _ in range(50):
            mu, weight = self.means(beta)
            slope = self.design.T @ (self.total - self.n * mu) - penalty @ beta
            step = np.linalg.lstsq(self.design.T @ (self.design * weight[:, None]) + penalty, slope, rcond=None)[0]
            beta = beta + step
            if np.abs(step).max() <= 1e-10 * (1 + np.abs(beta).max()):
                break
        return beta

    def deviance(self, beta: np.ndarray) -> float:
        """Squared error of the rows, or their negative log-likelihood."""
        mu, _ = self.means(beta)
        if self.family == "binomial":
            return float(-(self.total * np.log(mu) + (self.n - self.total) * np.log1p(-mu)).sum())
        return float((self.squares - 2 * mu * self.total + self.n * mu * mu).sum())


def penalty_matrix(smooths: tuple[Smooth, Smooth], strengths: list[float]) -> np.ndarray:
    """Squared bends and slopes of each smooth's coefficients, times its strength."""
    first = 3
    size = first + sum(len(smooth.columns) for smooth in smooths)
    penalty = np.zeros((size, size))
    for smooth, strength in zip(smooths, strengths, strict=True):
        own = len(smooth.columns)
        slopes, bends = (np.diff(np.eye(own + 1), n=order, axis=0)[:, :own] for order in (1, 2))  # the left-out last one is 0
        penalty[first:first + own, first:first + own] = strength * (bends.T @ bends + SLOPE_SHARE * slopes.T @ slopes)
        first += own
    return penalty


def choose_strengths(cells: Cells, smooths: tuple[Smooth, Smooth]) -> list[float]:
    """The penalty strengths with the highest restricted marginal likelihood, improved in turn until none changes.

    The likelihood is that of the data with all smooth effects averaged out, so
    it weighs how well a smooth fits against how many shapes it could have had.
    """
    n = max(float(cells.n.sum()), 1.0)

    def unlikely(strengths: list[float]) -> float:
        penalty = penalty_matrix(smooths, strengths)
        beta = cells.solve(penalty)
        _, weight = cells.means(beta)
        spread = np.linalg.eigvalsh(cells.design.T @ (cells.design * weight[:, None]) + penalty)
        volume = (np.log(np.maximum(spread, 1e-9)).sum() - sum(len(s.columns) * math.log(x) for s, x in zip(smooths, strengths, strict=True))) / 2
        if cells.family == "binomial":
            return cells.deviance(beta) + beta @ penalty @ beta / 2 + volume
        free = max(n - 3, 1.0)
        return free / 2 * math.log(max(cells.deviance(beta) + beta @ penalty @ beta, 1e-300) / free) + volume

    chosen, seen = [n * STRENGTHS[-1]] * len(smooths), []
    while chosen not in seen:
        seen.append(list(chosen))
        for i in range(len(smooths)):
            chosen[i] = min((n * strength for strength in reversed(STRENGTHS)), key=lambda strength: unlikely([*chosen[:i], strength, *chosen[i + 1:]]))
    return chosen


def fit_additive(rows: DataFrame, family: str, response: Column, smooths: tuple[Smooth, Smooth] | None = None,
                 penalised: bool = False):
    """Fit ``response ~ arrival + cargo + s(weekday) + s(hour)`` on aggregated cells.

    ``rows`` has boolean ``arrival`` and ``cargo`` and integer ``weekday``
    and ``hour``. Spark reduces the rows to at most 2 x 2 x 7 x 24 cells of
    count, sum and sum of squares, on which the fit is exact for both families.
    With ``penalised`` the smooths are kept from following noise: their bends cost
    as much as the marginal likelihood favours. Returns a dict with
    the parametric term table, coefficients, covariance, smooths and fit statistics.
    """
    smooths = smooths or default_smooths()
    cells = (rows.groupBy(F.col("arrival").cast("double").alias("arrival"),
                          F.col("cargo").cast("double").alias("cargo"), "weekday", "hour")
                 .agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum(response).alias("sy"),
                      F.sum(response * response).alias("syy"))
                 .toPandas().sort_values(["arrival", "cargo", "weekday", "hour"]))
    wd, hr = smooths
    wd.center(cells.groupby("weekday")["n"].sum().to_dict())
    hr.center(cells.groupby("hour")["n"].sum().to_dict())
    basis_w = np.array([wd.rows(int(v)) for v in cells["weekday"]])
    basis_h = np.array([hr.rows(int(v)) for v in cells["hour"]])
    x = np.column_stack([np.ones(len(cells)), cells["arrival"].to_numpy(float), cells["cargo"].to_numpy(float), basis_w, basis_h])
    n_c, sy, syy = (cells[name].to_numpy(float) for name in ["n", "sy", "syy"])
    data = Cells(family, x, n_c, sy, syy)
    n_total = float(n_c.sum())
    strengths = choose_strengths(data, smooths) if penalised else [0.0] * len(smooths)
    penalty = penalty_matrix(smooths, strengths)
    beta = data.solve(penalty)
    _, weight = data.means(beta)
    information = x.T @ (x * weight[:, None])
    cov = np.linalg.pinv(information + penalty)
    p = float(np.trace(cov @ information))  # parameters in effect
    stats = {"n": n_total, "p": p, "strengths": strengths}
    if family != "binomial":
        rss = data.deviance(beta)
        tss = float(np.sum(syy) - np.sum(sy) ** 2 / n_total)
        dispersion = rss / max(n_total - p, 1.0)
        stats["adj_r2"] = 1 - dispersion / (tss / max(n_total - 1, 1.0))
        cov = cov * dispersion
    se = np.sqrt(np.maximum(np.diag(cov), 0.0))
    terms = []
    for i, term in enumerate(["intercept", "arrival", "cargo"]):
        z = beta[i] / se[i] if se[i] > 0 else float("nan")
        terms.append((term, float(beta[i]), float(se[i]), _normal_p(z)))
    return {"terms": terms, "beta": beta, "cov": cov, "smooths": smooths, "stats": stats}


def smooth_effects(fit: dict, model: str) -> list[tuple]:
    """Each smooth's partial effect and standard error over its value grid."""
    wd, hr = fit["smooths"]
    beta, cov = fit["beta"], fit["cov"]
    out = []
    offset = 3
    for sm in (wd, hr):
        idx = list(range(offset, offset + len(sm.columns)))
        b = beta[idx]
        c = cov[np.ix_(idx, idx)]
        for val in sm.values:
            row = sm.rows(val)
            out.append((model, sm.name, int(val), float(row @ b), float(math.sqrt(max(row @ c @ row, 0.0)))))
        offset += len(sm.columns)
    return out


def terms_frame(spark: SparkSession, rows: list[tuple], with_odds: bool) -> DataFrame:
    fields = [T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType()),
              T.StructField("std_error", T.DoubleType())]
    if with_odds:
        fields.append(T.StructField("odds_ratio", T.DoubleType()))
    fields.append(T.StructField("p_value", T.DoubleType()))
    return spark.createDataFrame(rows, T.StructType(fields))
