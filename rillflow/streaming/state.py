"""Per-key streaming state kept with ``applyInPandasWithState``.

Each function receives the new rows of one key in the current micro-batch
(as an iterator of pandas chunks, so a hot key is not materialised at once)
and the key's state, and yields the key's updated result.  State lives in the
query's checkpoint and survives restarts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming.state import GroupState

from rillflow.operators.behavior import RETENTION_MS

HISTORY_STATE = "items ARRAY<BIGINT>, times ARRAY<BIGINT>, as_of BIGINT"
HISTORY_OUT = "user_id BIGINT, items ARRAY<BIGINT>, times ARRAY<BIGINT>, n BIGINT, written_ms BIGINT"


def update_history(
    key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState, retention_ms: int = RETENTION_MS
) -> Iterator[pd.DataFrame]:
    """Append a user's new events to its history and drop entries older than the retention.

    ``as_of`` is the newest record time seen for the user; an entry is fresh
    while ``ts_ms >= as_of - retention_ms``.  The history is kept ordered by
    ``(ts_ms, item_id)``.
    """
    (user_id,) = key
    if state.exists:
        items, times, as_of = state.get
        items = np.asarray(items, dtype="int64")
        times = np.asarray(times, dtype="int64")
    else:
        items = np.empty(0, dtype="int64")
        times = np.empty(0, dtype="int64")
        as_of = None
    new_items, new_times = [items], [times]
    for pdf in chunks:
        new_items.append(pdf["item_id"].to_numpy(dtype="int64"))
        new_times.append(pdf["ts_ms"].to_numpy(dtype="int64"))
        newest = int(pdf["rec_ms"].max())
        as_of = newest if as_of is None else max(as_of, newest)
    items = np.concatenate(new_items)
    times = np.concatenate(new_times)
    fresh = times >= as_of - retention_ms
    items, times = items[fresh], times[fresh]
    order = np.lexsort((items, times))
    items, times = items[order], times[order]
    state.update((items.tolist(), times.tolist(), int(as_of)))
    yield pd.DataFrame(
        {
            "user_id": [int(user_id)],
            "items": [items.tolist()],
            "times": [times.tolist()],
            "n": [len(items)],
            "written_ms": [int(as_of)],
        }
    )


TOTAL_STATE = "total BIGINT, last_batch BIGINT, last_count BIGINT"
TOTAL_OUT = "batch_id BIGINT, word STRING, count BIGINT, total BIGINT"


def running_totals(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Count a word's new tokens per batch and add them to its running total.

    Batches of one word arrive in order (arrival time never decreases), but
    one batch may be spread over two micro-batches.  The state remembers the
    last batch and its count so far; a continued batch is emitted again with
    its grown count and total, as an update of the row with the same
    ``(batch_id, word)``.
    """
    (word,) = key
    if state.exists:
        total, last_batch, last_count = (int(x) for x in state.get)
    else:
        total, last_batch, last_count = 0, None, 0
    counts: dict[int, int] = {}
    for pdf in chunks:
        for b, c in pdf["batch_id"].value_counts().items():
            counts[int(b)] = counts.get(int(b), 0) + int(c)
    rows = []
    for b in sorted(counts):
        total += counts[b]
        count = counts[b] + (last_count if b == last_batch else 0)
        rows.append((b, word, count, total))
        last_batch, last_count = b, count
    state.update((total, last_batch, last_count))
    if rows:
        yield pd.DataFrame(rows, columns=["batch_id", "word", "count", "total"])


SESSION_STATE = "starts ARRAY<BIGINT>, ends ARRAY<BIGINT>, counts ARRAY<BIGINT>"
SESSION_OUT = "user_id BIGINT, session_start_ms BIGINT, session_end_ms BIGINT, events BIGINT, deleted BOOLEAN"


def merge_sessions(starts: np.ndarray, ends: np.ndarray, counts: np.ndarray, gap_ms: int):
    """Merge sessions sorted by start wherever the gap to the previous one is at most ``gap_ms``."""
    out_s, out_e, out_c = [], [], []
    for s, e, c in zip(starts.tolist(), ends.tolist(), counts.tolist()):
        if out_s and s - out_e[-1] <= gap_ms:
            out_e[-1] = max(out_e[-1], e)
            out_c[-1] += c
        else:
            out_s.append(s)
            out_e.append(e)
            out_c.append(c)
    return out_s, out_e, out_c


def update_sessions(
    key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState, gap_ms: int = 1_800_000
) -> Iterator[pd.DataFrame]:
    """Fold a user's new events into its sessions, late events included.

    A late event can extend a session or join two sessions into one.  The
    output lists every session of the user that is new or changed, and marks
    sessions that disappeared in a merge as ``deleted``, so a sink keyed by
    ``(user_id, session_start_ms)`` stays exact.
    """
    (user_id,) = key
    if state.exists:
        old_s, old_e, old_c = (np.asarray(x, dtype="int64") for x in state.get)
    else:
        old_s = old_e = old_c = np.empty(0, dtype="int64")
    new_ts = [pdf["ts_ms"].to_numpy(dtype="int64") for pdf in chunks]
    ts = np.concatenate(new_ts) if new_ts else np.empty(0, dtype="int64")
    starts = np.concatenate([old_s, ts])
    ends = np.concatenate([old_e, ts])
    counts = np.concatenate([old_c, np.ones(len(ts), dtype="int64")])
    order = np.lexsort((ends, starts))
    s, e, c = merge_sessions(starts[order], ends[order], counts[order], gap_ms)
    state.update((s, e, c))
    before = {int(a): (int(b), int(n)) for a, b, n in zip(old_s.tolist(), old_e.tolist(), old_c.tolist())}
    after = {a: (b, n) for a, b, n in zip(s, e, c)}
    rows = [(int(user_id), a, b, n, False) for a, (b, n) in after.items() if before.get(a) != (b, n)]
    rows += [(int(user_id), a, b, n, True) for a, (b, n) in before.items() if a not in after]
    if rows:
        yield pd.DataFrame(rows, columns=["user_id", "session_start_ms", "session_end_ms", "events", "deleted"])
