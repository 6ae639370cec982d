"""Reusable DuckDB SQL fragments for the reference SQL that tests the jobs.

The reference SQL restates each job's result independently of Spark, as plain
SQL over the stored tables registered as views under their table names.
"""

TAB = "chr(9)"


def jsplit(v: str, sep: str = TAB) -> str:
    """Split ``v`` on ``sep`` dropping trailing empty fields ('' gives [''])."""
    return (
        f"(CASE WHEN {v} IS NULL THEN NULL WHEN {v} = '' THEN [''] "
        f"WHEN rtrim({v}, {sep}) = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({v}, {sep}), {sep}) END)"
    )


def strict_long(x: str) -> str:
    """Optional minus and decimal digits fitting BIGINT after trimming spaces and CR, else NULL."""
    t = f"trim({x}, ' ' || chr(13))"
    return f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


def ms(ts: str) -> str:
    """Epoch milliseconds of a timestamp, truncated."""
    return f"(epoch_us({ts}) // 1000)"


def fdiv(x: str, n: int) -> str:
    """Exact floor division of a BIGINT by a positive constant."""
    return f"(({x} - ((({x}) % {n}) + {n}) % {n}) // {n})"


RECORDS = "(SELECT DISTINCT * FROM messages)"


def events_cte() -> str:
    """CTE ``ev``: parsed behaviour events of topic user_actions, one per record."""
    f = jsplit("value")
    return f"""
ev0 AS (
  SELECT "partition", "offset", key, "timestamp", value, {f} AS f
  FROM {RECORDS} WHERE topic = 'user_actions' AND value IS NOT NULL
),
ev1 AS (
  SELECT *, {strict_long('f[1]')} AS ts_ms, {strict_long('f[2]')} AS user_id, {strict_long('f[3]')} AS item_id
  FROM ev0 WHERE len(f) >= 3
),
ev AS (
  SELECT "partition", "offset", key, "timestamp", ts_ms, user_id, item_id
  FROM ev1 WHERE ts_ms IS NOT NULL AND user_id IS NOT NULL AND item_id IS NOT NULL
)"""


def contacts_cte() -> str:
    """CTE ``cr``: contact records with name, payload and tag."""
    f = jsplit("value")
    return f"""
cr AS (
  SELECT "partition", "offset", "timestamp", {ms('"timestamp"')} AS ts_ms,
         ({f})[1] AS name, ({f})[2] AS payload, right(value, 1) AS tag
  FROM {RECORDS}
  WHERE topic = 'contact_info' AND value IS NOT NULL
    AND (suffix(value, chr(9) || '1') OR suffix(value, chr(9) || '0'))
)"""


def log_cte(cols: str = "path, line_no, modified") -> str:
    """CTE ``lg``: accepted log lines with logLevel, method and context."""
    f = jsplit("value")
    return f"""
lf AS (SELECT {cols}, value, {f} AS f FROM log_lines),
lg AS (SELECT {cols}, f[1] AS logLevel, f[2] AS method, f[3] AS context FROM lf WHERE len(f) >= 3)"""


def tokens(v: str = "value") -> str:
    """Space tokens of a text line."""
    return jsplit(v, "' '")


def dictionary_cte() -> str:
    """CTEs ``dict`` (distinct non-empty words), ``cm`` (comment records) and ``occ`` (occurrences)."""
    return f"""
dict AS (SELECT DISTINCT word FROM user_words WHERE word IS NOT NULL AND word <> ''),
lens AS (SELECT DISTINCT length(word) AS n FROM dict),
cm AS (SELECT * FROM {RECORDS} WHERE topic = 'user_comments' AND value IS NOT NULL),
pos AS (
  SELECT cm.topic, cm."partition", cm."offset", cm.key, cm."timestamp", cm.value, l.n,
         unnest(range(1, length(cm.value) - l.n + 2)) AS i
  FROM cm, lens l WHERE length(cm.value) >= l.n
),
occ AS (
  SELECT p.topic, p."partition", p."offset", p.key, p."timestamp", p.word
  FROM (SELECT *, substring(value, i::BIGINT, n) AS word FROM pos) p
  JOIN dict USING (word)
)"""
