"""Per-key stateful processing in event order over an out-of-order stream.

Rows are buffered in the key's state and released only once the watermark has passed
their event time (strictly: a later arrival at exactly the watermark is still
accepted), so each key sees its rows sorted by (event time, offset) exactly as the
batch form does.  A ``step`` function turns released rows plus a small carried state
into output rows; buffers and carried state live in the checkpointed state store and
survive restarts.

State per key is the buffer of not-yet-released rows plus the carried values; keys
are spread by the shuffle on the grouping key, and a step sees one key's released
rows at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# A step gets (key, carried values or None, released rows as a DataFrame sorted by
# (tu, off), watermark in µs) and returns (output DataFrame, new carried values or None).
Step = Callable[[tuple, tuple | None, pd.DataFrame, int], tuple[pd.DataFrame, tuple | None]]


def ordered_by_key(
    df: DataFrame,
    key: Sequence[str],
    ts: str,
    tie: str,
    payload: Sequence[str],
    step: Step,
    carry_schema: str,
    output_schema: str,
    lateness: str,
    drop: Callable[[pd.DataFrame], pd.Series] | None = None,
    distinct: str | None = None,
) -> DataFrame:
    """Apply ``step`` per key in event order.

    ``payload`` columns must be 64-bit integers (offsets, flags, ids); ``carry_schema``
    is a DDL list of the carried values.  ``drop`` marks control rows (such as the
    end-of-input marker) that move the watermark but are not processed.  Rows that
    arrive below the watermark are late and dropped.  With ``distinct`` (a payload
    column such as the event id), copies of a row keep only the lowest offset: copies
    share their event time, so they are released together, and a copy arriving after
    its original was released is late.
    """
    key = list(key)
    cols = ["_tu", "_off", *payload]
    buffer_schema = ", ".join(f"{c}_buf array<long>" for c in cols)
    state_schema = f"{buffer_schema}, has_carry boolean, {carry_schema}"
    n_carry = len([c for c in carry_schema.split(",") if c.strip()])

    ncols = len(cols)

    def fn(k: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            st = state.get
            arrays = [np.asarray(st[i], dtype=np.int64) for i in range(ncols)]
            carry = tuple(st[ncols + 1 :]) if st[ncols] else None
        else:
            arrays = [np.empty(0, dtype=np.int64) for _ in range(ncols)]
            carry = None
        wm_us = state.getCurrentWatermarkMs() * 1000
        if not state.hasTimedOut:
            for pdf in pdfs:
                keep = pdf["_tu"].to_numpy(dtype=np.int64) >= wm_us
                if drop is not None:
                    keep &= ~drop(pdf).to_numpy(dtype=bool)
                if keep.any():
                    arrays = [np.concatenate([a, pdf[c].to_numpy(dtype=np.int64)[keep]]) for a, c in zip(arrays, cols)]
        tu = arrays[0]
        ready = tu < wm_us
        if ready.any():
            idx = np.flatnonzero(ready)
            idx = idx[np.lexsort((arrays[1][idx], tu[idx]))]
            released = pd.DataFrame({c: a[idx] for c, a in zip(cols, arrays)})
            if distinct is not None:
                released = released.drop_duplicates(subset=[distinct], keep="first")
            arrays = [a[~ready] for a in arrays]
        else:
            released = pd.DataFrame({c: np.empty(0, dtype=np.int64) for c in cols})
        out, carry = step(k, carry, released.reset_index(drop=True), wm_us)
        left = len(arrays[0])
        if left == 0 and carry is None:
            state.remove()
        else:
            values = [a.tolist() for a in arrays] + [carry is not None] + list(carry or (None,) * n_carry)
            state.update(tuple(values))
            nxt = int(arrays[0].min() // 1000) + 1 if left else (wm_us // 1000) + 3_600_000
            state.setTimeoutTimestamp(max(nxt, state.getCurrentWatermarkMs() + 1))
        if out is not None and len(out):
            yield out

    prepared = df.withColumn("_tu", F.unix_micros(F.col(ts))).withColumn("_off", F.col(tie).cast("long"))
    prepared = prepared.withWatermark(ts, lateness)
    return prepared.groupBy(*key).applyInPandasWithState(
        fn, output_schema, state_schema, "append", GroupStateTimeout.EventTimeTimeout
    )


def interval_keep_step(interval_us: int, out_cols: Sequence[str]) -> Step:
    """Keep a row when ``interval_us`` has passed since the key's last kept row."""

    def step(k, carry, rows, wm_us):
        last = carry[0] if carry else None
        if rows.empty:
            return None, (None if last is None or wm_us - last >= interval_us else carry)
        keep = []
        for tu, off in zip(rows["_tu"].tolist(), rows["_off"].tolist()):
            if last is None or tu - last >= interval_us:
                keep.append((tu, off))
                last = tu
        out = pd.DataFrame(keep, columns=["_tu", "_off"])
        for i, c in enumerate(k):
            out.insert(i, out_cols[i], c)
        # Once the watermark is an interval past the last kept row, nothing can be suppressed.
        new_carry = None if last is None or wm_us - last >= interval_us else (int(last),)
        return out, new_carry

    return step


def first_later_step(within_us: int, key_cols: Sequence[str]) -> Step:
    """Pair every A with the key's earliest later B, kept when B is at most ``within_us`` later.

    Rows carry ``is_a`` and ``is_b`` flags; pending A's are carried as parallel arrays.
    """

    def step(k, carry, rows, wm_us):
        pend_off = list(carry[0]) if carry else []
        pend_tu = list(carry[1]) if carry else []
        if rows.empty and not pend_tu:
            return None, None
        pairs = []
        for tu, off, a, b in zip(rows["_tu"], rows["_off"], rows["is_a"], rows["is_b"]):
            if b:
                for a_off, a_tu in zip(pend_off, pend_tu):
                    if tu - a_tu <= within_us:
                        pairs.append((a_off, int(off), a_tu, int(tu)))
                pend_off, pend_tu = [], []
            if a:
                pend_off.append(int(off))
                pend_tu.append(int(tu))
        # A pending A whose window has closed can no longer match.
        keep = [i for i, t in enumerate(pend_tu) if wm_us - t <= within_us]
        pend_off = [pend_off[i] for i in keep]
        pend_tu = [pend_tu[i] for i in keep]
        out = pd.DataFrame(pairs, columns=["a_off", "b_off", "a_tu", "b_tu"])
        for i, c in enumerate(k):
            out.insert(i, key_cols[i], c)
        return out, ((pend_off, pend_tu) if pend_off else None)

    return step
