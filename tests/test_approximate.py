"""Approximate reports stay within their error allowance of the exact answer."""

from __future__ import annotations

from compare import duck
from rillflow.plans import behavior, messages, text
from rillflow.plans.sqlparts import RECORDS, events_cte, fdiv, ms, tokens


def _rank_ok(values: list[int], got: int, q: float, slack: float) -> bool:
    values = sorted(values)
    n = len(values)
    if got not in values:
        return False
    lo = values.index(got) + 1
    hi = n - values[::-1].index(got)
    return lo - slack * n - 1 <= q * n <= hi + slack * n


def test_value_size_quantiles(spark, sf001):
    con = duck(sf001)
    sizes: dict = {}
    for topic, size in con.sql(f"SELECT topic, octet_length(encode(value)) FROM {RECORDS} WHERE value IS NOT NULL").fetchall():
        sizes.setdefault(topic, []).append(size)
    for r in messages.value_size_quantiles(spark, sf001).collect():
        vals = sizes[r["topic"]]
        assert r["n"] == len(vals) and r["max_size"] == max(vals)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert _rank_ok(vals, r[col], q, 0.005), (r["topic"], col)


def test_event_delay_quantiles(spark, sf001):
    con = duck(sf001)
    delays: dict = {}
    sql = f"WITH {events_cte()} SELECT CAST(epoch_ms({ms('timestamp')}) AS DATE), {ms('timestamp')} - ts_ms FROM ev"
    for day, d in con.sql(sql).fetchall():
        delays.setdefault(day, []).append(d)
    got = behavior.event_delay_quantiles(spark, sf001).collect()
    assert {r["day"] for r in got} == set(delays)
    for r in got:
        vals = delays[r["day"]]
        assert r["n"] == len(vals) and r["max_delay"] == max(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, r[col], q, 0.01)


def test_approx_distinct_words(spark, sf001):
    con = duck(sf001)
    sql = f"""
    WITH t AS (SELECT {fdiv(ms('received'), 5000)} AS b, unnest({tokens()}) AS w FROM text_lines)
    SELECT b, count(w), count(DISTINCT w) FROM (SELECT DISTINCT {fdiv(ms('received'), 5000)} AS b FROM text_lines)
    LEFT JOIN t USING (b) GROUP BY b
    """
    exact = {b: (n, d) for b, n, d in con.sql(sql).fetchall()}
    got = {r["batch_id"]: (r["tokens"], r["approx_words"]) for r in text.approx_distinct_words_per_batch(spark, sf001).collect()}
    assert set(got) == set(exact)
    for b, (n, est) in got.items():
        assert n == exact[b][0]
        assert abs(est - exact[b][1]) <= 0.1 * exact[b][1] and est <= n


def test_next_item_model_brute_force(spark):
    import datetime as dt

    from rillflow import schemas
    from rillflow.operators.recommend import next_item_scores

    # Behaviour records made up for the test: users walking through items 1 -> 2 -> 3.
    rows = []
    off = 0
    for user, seq in {1: [1, 2, 3, 1, 2], 2: [1, 2, 1, 3], 3: [2, 3, 2, 3]}.items():
        for k, item in enumerate(seq):
            ts = 1_000_000 + 1000 * k
            rows.append((str(user), f"{ts}\t{user}\t{item}", "user_actions", 0, off,
                         dt.datetime.fromtimestamp(ts / 1000, dt.timezone.utc)))
            off += 1
    from rillflow.operators import behavior as bh

    events = bh.parse_behaviors(spark.createDataFrame(rows, schemas.MESSAGE))[0]
    got = {(r["user_id"], r["item_id"]): round(r["score"], 6) for r in next_item_scores(events, 2_000_000).collect()}
    trans: dict = {}
    for seq in ([1, 2, 3, 1, 2], [1, 2, 1, 3], [2, 3, 2, 3]):
        for a, b in zip(seq, seq[1:]):
            trans.setdefault(a, {}).setdefault(b, 0)
            trans[a][b] += 1
    expected = {}
    for user, last in {1: 2, 2: 3, 3: 3}.items():
        total = sum(trans[last].values())
        for b, c in trans[last].items():
            expected[(user, b)] = round(c / total, 6)
    assert got == expected
