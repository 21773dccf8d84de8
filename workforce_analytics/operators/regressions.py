"""Several logistic regressions over growing parts of the same rows, fitted together.

Comparing settings, or refreshing a model at several dates, takes many regressions that learn from nearly the same rows: all
those up to some day.  Every step of Newton's method reads the rows once for all of them and leaves one small table of sums
per regression, from which the driver works out the next step.  A handful of steps is enough.

The optimum is that of MLlib's ``LogisticRegression`` with standardisation: the mean log loss plus ``reg_param`` times a mix of
absolute and squared coefficients, for inputs divided by their standard deviation.  Medians of the learnt rows fill gaps.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce_analytics.functions.columns import quoted

MAX_STEPS = 100
# A regression is fitted when no standardised coefficient would change by more than this.
TOLERANCE = 1e-6

Terms = Callable[[np.ndarray, np.ndarray, np.ndarray], Iterable[np.ndarray]]


@dataclass(frozen=True)
class Setting:
    """A regression to fit: on the rows dated up to ``until``."""

    until: dt.date
    reg_param: float = 0.01
    elastic_net: float = 0.0


@dataclass(frozen=True)
class Regression:
    """A fitted regression; ``inputs`` holds the value that fills gaps and the coefficient of each input."""

    intercept: float
    inputs: dict[str, tuple[float, float]]

    def probability(self) -> Column:
        terms = (F.coalesce(quoted(name), F.lit(fill)) * F.lit(factor) for name, (fill, factor) in self.inputs.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(None, None, self.intercept), *((name, *values) for name, values in self.inputs.items())]
        spark.createDataFrame(rows, "input string, fill double, coefficient double").coalesce(1).write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> Regression:
        values = {name: (fill, factor) for name, fill, factor in spark.read.parquet(path).collect()}
        return Regression(values.pop(None)[1], values)


def _totals(rows: DataFrame, terms: Terms) -> list[np.ndarray]:
    """Sums over all rows of the arrays that ``terms`` makes of a batch: of its days, labels and inputs, one line per input."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            day, label, *inputs = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            found = list(terms(day, label, np.array(inputs, float)))
            held = [a + b for a, b in zip(held, found, strict=True)] if held else found
        for i, sums in enumerate(held):
            yield pa.RecordBatch.from_pydict({"i": np.full(len(sums), i), "place": np.arange(len(sums)), "value": sums})

    parts = rows.mapInArrow(add, "i long, place long, value double").groupBy("i", "place").agg(F.sum("value"))
    totals: dict[int, list[float]] = {}
    for i, _, value in sorted(map(tuple, parts.collect())):
        totals.setdefault(i, []).append(value)
    return [np.array(values) for values in totals.values()]


def _medians(rows: DataFrame, last: Sequence[int], width: int) -> np.ndarray:
    """Median of each of ``width`` inputs over the rows up to each day in ``last``, to eight digits; 0 if there are no values.

    Doubles are in the same order as whole numbers made of their bits.  Each pass knows eight more of a median's bits: it counts the
    values that agree in all bits known so far by the next eight.
    """
    top = np.uint64(1 << 63)
    known, rank = np.zeros((len(last), width), np.uint64), None
    for shift in range(56, 16, -8):

        def counts(day: np.ndarray, _: np.ndarray, values: np.ndarray) -> Iterator[np.ndarray]:
            bits = values.view(np.uint64)
            order = np.where(bits >= top, ~bits, bits | top)
            begins, present = order >> (shift + 7) >> 1, ~np.isnan(values)
            places = (order >> shift & 255).astype(np.int64) + 256 * np.arange(width)[:, None]
            for end, leading in zip(last, known, strict=True):
                alike = present & (day <= end) & (begins == leading[:, None])
                yield np.bincount(places[alike], minlength=256 * width).astype(float)

        found = _totals(rows, counts)
        if not found:
            break
        upto = np.array(found).reshape(len(last), width, 256).cumsum(axis=2)
        rank = np.ceil(upto[:, :, -1] / 2) if rank is None else rank
        following = (upto < rank[:, :, None]).sum(axis=2)
        below = np.take_along_axis(upto, np.maximum(following - 1, 0)[:, :, None], axis=2)[:, :, 0]
        rank = rank - np.where(following > 0, below, 0)
        known = known << 8 | following.astype(np.uint64)
    order = known << 24
    return np.where(known > 0, np.where(order >= top, order ^ top, ~order).view(float), 0.0)


def _scaled(inputs: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """A line of ones for the intercept, then the inputs' distances from their medians; a gap is at the median."""
    lines = np.ones((len(inputs) + 1, inputs.shape[1]))
    np.subtract(inputs, centre[:, None], out=lines[1:])
    lines[1:] /= spread[:, None]
    lines[np.isnan(lines)] = 0
    return lines


def _minimum(at: np.ndarray, slope: np.ndarray, curvature: np.ndarray, absolute: float, squared: float) -> np.ndarray:
    """Where the parabola through ``at`` plus the penalties is lowest, by one coefficient after another."""
    found, slope = at.copy(), slope.copy()
    for _ in range(1000):
        largest = 0.0
        for j, bend in enumerate(np.diag(curvature)):
            less, more = (absolute, squared) if j else (0.0, 0.0)
            if bend + more <= 0:
                continue
            pull = bend * found[j] - slope[j]
            change = np.sign(pull) * max(abs(pull) - less, 0.0) / (bend + more) - found[j]
            found[j] += change
            slope += curvature[j] * change
            largest = max(largest, abs(change))
        if largest < TOLERANCE / 100:
            break
    return found


def fit_together(rows: DataFrame, date: str, label: str, inputs: Sequence[str], settings: Sequence[Setting]) -> list[Regression]:
    """One regression of ``label`` (0 or 1) per setting.  ``inputs`` are doubles, with NULL for gaps."""
    until = sorted({s.until for s in settings})
    last = [(day - dt.date(1970, 1, 1)).days for day in until]
    part = [until.index(s.until) for s in settings]
    rows = rows.where(quoted(date) <= F.lit(until[-1]))
    rows = rows.select(F.unix_date(quoted(date)), quoted(label).cast("double"), *map(quoted, inputs))
    centres = _medians(rows, last, len(inputs))

    def moments(day: np.ndarray, left: np.ndarray, values: np.ndarray) -> Iterator[np.ndarray]:
        for end, centre in zip(last, centres, strict=True):
            learnt = day <= end
            x = _scaled(values[:, learnt], centre, np.ones(len(centre)))
            yield np.concatenate([[left[learnt].sum()], x.sum(axis=1), (x[1:] ** 2).sum(axis=1)])

    found = _totals(rows, moments)
    if not found or min(sums[1] for sums in found) == 0:
        raise ValueError(f"no rows to learn from up to {until[0]}")
    sizes, leavers, spreads = [], [], []
    for left, size, *sums in found:
        first, second = np.split(np.array(sums), 2)
        spread = np.sqrt(np.maximum(second - first**2 / size, 0) / max(size - 1, 1))
        sizes.append(size)
        leavers.append(left)
        spreads.append(np.where((spread > 0) & np.isfinite(spread), spread, np.inf))  # a constant input gets no coefficient

    with np.errstate(divide="ignore"):
        starts = [np.log(leavers[k]) - np.log(sizes[k] - leavers[k]) for k in part]
    trial = [np.array([start, *np.zeros(len(inputs))]) for start in starts]
    fitted, lowest = list(trial), [np.inf] * len(settings)
    unfinished = [i for i, start in enumerate(starts) if np.isfinite(start)]  # equal labels leave nothing to fit
    for _ in range(MAX_STEPS):
        if not unfinished:
            break
        unfinished.sort(key=lambda i: part[i])
        tried = [(part[i], trial[i]) for i in unfinished]

        def derivatives(day: np.ndarray, left: np.ndarray, values: np.ndarray) -> Iterator[np.ndarray]:
            held = None
            for k, coefficients in tried:
                if k != held:
                    held, learnt = k, day <= last[k]
                    x, y = _scaled(values[:, learnt], centres[k], spreads[k]), left[learnt]
                margin = coefficients @ x
                odds = np.exp(-np.abs(margin))
                chance = np.where(margin > 0, 1, odds) / (1 + odds)
                loss = np.log1p(odds) + np.maximum(margin, 0)
                yield np.concatenate([[loss.sum() - margin @ y], x @ (chance - y), ((x * (chance * (1 - chance))) @ x.T).ravel()])

        for i, sums in zip(list(unfinished), _totals(rows, derivatives), strict=True):
            sums = sums / sizes[part[i]]
            absolute = settings[i].reg_param * settings[i].elastic_net
            squared = settings[i].reg_param - absolute
            loss = sums[0] + absolute * np.abs(trial[i][1:]).sum() + squared / 2 * (trial[i][1:] ** 2).sum()
            if loss <= lowest[i] + 1e-12:
                fitted[i], lowest[i] = trial[i], loss
                slope, curvature = sums[1 : len(inputs) + 2], sums[len(inputs) + 2 :].reshape(len(inputs) + 1, -1)
                trial[i] = _minimum(fitted[i], slope, curvature, absolute, squared)
            else:  # a step too far
                trial[i] = (fitted[i] + trial[i]) / 2
            if np.abs(trial[i] - fitted[i]).max() < TOLERANCE:
                unfinished.remove(i)

    result = []
    for k, (start, *scaled) in zip(part, fitted, strict=True):
        factors = np.array(scaled) / spreads[k]
        pairs = {name: (float(fill), float(factor)) for name, fill, factor in zip(inputs, centres[k], factors, strict=True)}
        result.append(Regression(float(start - factors @ centres[k]), pairs))
    return result
