"""Ordered per-symbol scans that stay balanced when one symbol dominates.

Trade numbering, previous-trade comparisons, moving sums, exponentially
weighted prices and activity sessions all need each symbol's trades in order.
A window partitioned by symbol would send every trade of a symbol to one task,
and a single symbol may carry a third of all trades. Instead the trades are
range-partitioned on (symbol, order columns), which splits a hot symbol across
many partitions, and each partition is scanned with numpy, one Arrow batch at a time.

Only the first symbol of a partition can have trades in earlier partitions,
because the data is globally sorted. A first pass therefore reduces every
partition to one small summary of its last symbol (count, last few trades,
decayed price, session state). The summaries, one per partition, are folded in
partition order into the state each partition starts from, the way
``RDD.zipWithIndex`` offsets partitions by their counts; the second pass scans
each partition from that state. The sorted data is checkpointed to the shared
checkpoint folder between the passes, so both passes see identical partitions
and an executor loss recomputes nothing upstream.

Batches of a partition are chained by the same summaries, so memory depends on the
batch size and not on the number of trades in a partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.workspace import ensure_checkpoint_dir

# Scaled-integer representation of DECIMAL(18,8) prices and volumes.
SCALE = 100_000_000
# Volumes are split in two int64 halves so that sums of many never overflow.
SPLIT = 1_000_000_000

TAIL = 9  # previous trades a moving window of ten needs
# Sort key standing for a null volume: below every real volume, so nulls sort first.
V_NULL = -(2**63)
EWMA_ALPHA = 0.1
SESSION_GAP_MS = 300_000


def to_unscaled(col):
    """A DECIMAL(18,8) as its unscaled int64 (value × 10^8), exactly."""
    return (col * F.lit(SCALE)).cast("long")


def from_unscaled(col, precision: int, scale: int = 8):
    """An unscaled integer back to DECIMAL(precision, scale), exactly.

    The integer is first held as DECIMAL(precision, 0): dividing that by
    10^scale gives a quotient type with room for every digit (a DECIMAL(38, 0)
    dividend would leave only 6 decimals in the quotient).
    """
    whole = col.cast(T.DecimalType(precision, 0))
    power = F.lit(10**scale).cast(T.DecimalType(scale + 1, 0))
    return (whole / power).cast(T.DecimalType(precision, scale))


@dataclass
class Run:
    """What a run of sorted trades leaves behind: the state of its last symbol.

    ``ewma`` is the decayed price if the run starts the symbol; had it gone on from the price
    ``e``, it would be ``decay * e + ewma_from_zero``.
    """

    first_s: str
    last_s: str
    n: int
    tail_t: list
    tail_p: list
    tail_v: list
    decay: float
    ewma_from_zero: float
    ewma: float
    first_t: int
    last_t: int
    unbroken: bool
    session_start: int

    def then(self, later: Run) -> Run:
        """This run and the one that follows it, as one."""
        if not self.last_s == later.first_s == later.last_s:
            return replace(later, first_s=self.first_s)
        near = later.first_t - self.last_t < SESSION_GAP_MS
        return Run(
            first_s=self.first_s,
            last_s=self.last_s,
            n=self.n + later.n,
            tail_t=(self.tail_t + later.tail_t)[-TAIL:],
            tail_p=(self.tail_p + later.tail_p)[-TAIL:],
            tail_v=(self.tail_v + later.tail_v)[-TAIL:],
            decay=self.decay * later.decay,
            ewma_from_zero=later.decay * self.ewma_from_zero + later.ewma_from_zero,
            ewma=later.decay * self.ewma + later.ewma_from_zero,
            first_t=self.first_t,
            last_t=later.last_t,
            unbroken=self.unbroken and later.unbroken and near,
            session_start=self.session_start if later.unbroken and near else later.session_start,
        )


SORT_COLS = ["s", "t", "p_u", "v_u"]


def sorted_trades(trades: DataFrame, partitions: int | None = None) -> DataFrame:
    """Trades as (s, t, p_u, v_u) range-partitioned and sorted, checkpointed.

    ``v_u`` holds ``V_NULL`` where v is null, so null volumes sort first.
    """
    spark = trades.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    narrow = trades.select("s", "t", to_unscaled(F.col("p")).alias("p_u"), F.coalesce(to_unscaled(F.col("v")), F.lit(V_NULL)).alias("v_u"))
    ordered = narrow.repartitionByRange(n, *SORT_COLS).sortWithinPartitions(*SORT_COLS)
    return ordered.checkpoint(eager=True)


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("pid", T.IntegerType()),
        T.StructField("first_s", T.StringType()),
        T.StructField("last_s", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("tail_t", T.ArrayType(T.LongType())),
        T.StructField("tail_p", T.ArrayType(T.LongType())),
        T.StructField("tail_v", T.ArrayType(T.LongType())),
        T.StructField("decay", T.DoubleType()),
        T.StructField("ewma_from_zero", T.DoubleType()),
        T.StructField("ewma", T.DoubleType()),
        T.StructField("first_t", T.LongType()),
        T.StructField("last_t", T.LongType()),
        T.StructField("unbroken", T.BooleanType()),
        T.StructField("session_start", T.LongType()),
    ]
)


def _ewma(x: np.ndarray, start: float | None) -> np.ndarray:
    """e1 = x1 (or 0.1·x1 + 0.9·start), ek = 0.1·xk + 0.9·e(k−1)."""
    if start is None:
        return pd.Series(x, dtype="float64").ewm(alpha=EWMA_ALPHA, adjust=False).mean().to_numpy()
    seeded = np.concatenate([[start], x.astype("float64")])
    return pd.Series(seeded).ewm(alpha=EWMA_ALPHA, adjust=False).mean().to_numpy()[1:]


def summary(pdf: pd.DataFrame) -> Run:
    """The run of one batch of sorted trades."""
    last_s = pdf["s"].iat[-1]
    seg = pdf[pdf["s"] == last_s]
    t = seg["t"].to_numpy(dtype="int64")
    x = seg["p_u"].to_numpy(dtype="int64") / SCALE
    n = len(seg)
    weights = (1 - EWMA_ALPHA) ** np.arange(n - 1, -1, -1)
    starts = np.flatnonzero(np.diff(t.view("uint64")) >= SESSION_GAP_MS) + 1
    tail = seg.iloc[-TAIL:]
    return Run(
        first_s=pdf["s"].iat[0],
        last_s=last_s,
        n=n,
        tail_t=tail["t"].astype("int64").tolist(),
        tail_p=tail["p_u"].astype("int64").tolist(),
        tail_v=tail["v_u"].astype("int64").tolist(),
        decay=(1 - EWMA_ALPHA) ** n,
        ewma_from_zero=float(np.sum(EWMA_ALPHA * weights * x)),
        ewma=float(_ewma(x, None)[-1]),
        first_t=int(t[0]),
        last_t=int(t[-1]),
        unbroken=len(starts) == 0,
        session_start=int(t[starts[-1]]) if len(starts) else int(t[0]),
    )


def chained(batches: Iterator[pd.DataFrame], before: Run | None) -> Iterator[tuple[pd.DataFrame, Run | None, Run]]:
    """Every batch that has rows, with the run before it and the run up to its end."""
    for pdf in batches:
        if len(pdf):
            own = summary(pdf)
            after = before.then(own) if before else own
            yield pdf, before, after
            before = after


def partition_carries(ordered: DataFrame) -> dict[int, Run]:
    """The run before each partition that has one, keyed by partition id.

    One summary row per partition reaches the driver, so this is bounded by
    the partition count, not by the data.
    """

    def summarize(batches):
        from pyspark import TaskContext

        last = None
        for _, _, last in chained(batches, None):
            pass
        if last:
            yield pd.DataFrame([{"pid": TaskContext.get().partitionId(), **asdict(last)}])

    rows = ordered.mapInPandas(summarize, SUMMARY_SCHEMA).collect()
    carries: dict[int, Run] = {}
    before: Run | None = None
    for row in sorted(rows, key=lambda r: r.pid):
        own = row.asDict()
        pid = own.pop("pid")
        if before:
            carries[pid] = before
        before = before.then(Run(**own)) if before else Run(**own)
    return carries


def _group_starts(keys: np.ndarray) -> np.ndarray:
    """Index of the first row of each row's run of equal keys."""
    n = len(keys)
    if n == 0:
        return np.zeros(0, dtype="int64")
    new = np.ones(n, dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(n), 0))


def _rolling_sum(values: np.ndarray, group_start: np.ndarray, width: int) -> np.ndarray:
    """Sum over each row and the width − 1 rows before it within its group."""
    cs = np.concatenate([[0], np.cumsum(values)])
    idx = np.arange(len(values))
    lo = np.maximum(idx - width + 1, group_start)
    return cs[idx + 1] - cs[lo]


def scan_partitions(ordered: DataFrame, kind: str) -> DataFrame:
    """Second pass: per-trade results of the ordered scan ``kind``.

    ``lags``: trade_no, has_prev, prev_t, prev_p_u and the moving volume of
    ten trades as two int64 halves. ``ewma``: the decayed price after each
    trade. ``sessions``: the start time of the session holding each trade.
    Volumes keep the ``V_NULL`` sentinel; callers turn it back into null.
    """
    carries = partition_carries(ordered)
    if kind == "lags":
        schema = ("s string, t long, p_u long, v_u long, trade_no long, has_prev boolean, "
                  "prev_t long, prev_p_u long, mv_hi long, mv_lo long")
    elif kind == "ewma":
        schema = "s string, t long, trade_no long, ewma double"
    elif kind == "sessions":
        schema = "s string, t long, v_u long, session_start long"
    else:
        raise ValueError(f"unknown scan {kind!r}")

    def scan(batches):
        from pyspark import TaskContext

        for pdf, before, _ in chained(batches, carries.get(TaskContext.get().partitionId())):
            goes_on = before is not None and before.last_s == pdf["s"].iat[0]
            yield _scan(pdf, before if goes_on else None, kind)

    return ordered.mapInPandas(scan, schema)


def _scan(pdf: pd.DataFrame, carry: Run | None, kind: str) -> pd.DataFrame:
    # the decayed price carries all it needs; the other scans re-read the tail
    n_ctx = len(carry.tail_t) if carry is not None and kind != "ewma" else 0
    if n_ctx:
        ctx = pd.DataFrame({"s": carry.last_s, "t": carry.tail_t, "p_u": carry.tail_p, "v_u": carry.tail_v})
        pdf = pd.concat([ctx, pdf], ignore_index=True)
    keys = pdf["s"].to_numpy(dtype=object)
    t = pdf["t"].to_numpy(dtype="int64")
    start = _group_starts(keys)
    idx = np.arange(len(pdf))
    first_group = start == 0
    has_prev = idx > start

    if kind == "lags":
        p = pdf["p_u"].to_numpy(dtype="int64")
        v = pdf["v_u"].to_numpy(dtype="int64")
        v_int = np.where(v == V_NULL, 0, v)
        offset = (carry.n - n_ctx) if carry is not None else 0
        trade_no = idx - start + 1 + np.where(first_group, offset, 0)
        out = pd.DataFrame(
            {
                "s": pdf["s"],
                "t": t,
                "p_u": p,
                "v_u": v,
                "trade_no": trade_no,
                "has_prev": has_prev,
                "prev_t": np.roll(t, 1),
                "prev_p_u": np.roll(p, 1),
                "mv_hi": _rolling_sum(v_int // SPLIT, start, TAIL + 1),
                "mv_lo": _rolling_sum(v_int % SPLIT, start, TAIL + 1),
            }
        )
        return out.iloc[n_ctx:]

    if kind == "ewma":
        x = pdf["p_u"].to_numpy(dtype="int64") / SCALE
        e = np.empty(len(pdf))
        bounds = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]] if len(keys) else [])
        ends = np.r_[bounds[1:], len(pdf)]
        for b, end in zip(bounds, ends):
            seed = carry.ewma if (b == 0 and carry is not None) else None
            e[b:end] = _ewma(x[b:end], seed)
        offset = carry.n if carry is not None else 0
        trade_no = idx - start + 1 + np.where(first_group, offset, 0)
        return pd.DataFrame({"s": pdf["s"], "t": t, "trade_no": trade_no, "ewma": e})

    # sessions: a gap of SESSION_GAP_MS or more starts a new session.
    prev_t = np.roll(t, 1)
    new_session = ~has_prev | ((t.view("uint64") - prev_t.view("uint64")) >= SESSION_GAP_MS)
    if n_ctx:
        new_session[0] = False
    session_start = np.maximum.accumulate(np.where(new_session, idx, -1))
    starts_t = t[np.maximum(session_start, 0)]
    if carry is not None:
        first_break = np.flatnonzero(new_session & first_group)
        carried_until = first_break[0] if len(first_break) else int(first_group.sum())
        starts_t = starts_t.copy()
        starts_t[:carried_until] = carry.session_start
    out = pd.DataFrame({"s": pdf["s"], "t": t, "v_u": pdf["v_u"].to_numpy(dtype="int64"), "session_start": starts_t})
    return out.iloc[n_ctx:]
