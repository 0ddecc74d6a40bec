"""Plain SQL statements of what the bike-history jobs compute.

Each constant answers the same question as the job of the same name in
``bikes.py``, written directly over the ``bike_changes`` table with window
functions. The test suite runs them on DuckDB and compares the results with
the Spark jobs.
"""

_HISTORY = "h AS (SELECT DISTINCT * FROM bike_changes)"
_PAYLOAD = "brand, model, frame, frame_size, wheel_size, number_of_gears, price"


def _latest(bound: str) -> str:
    return (
        f"(SELECT * FROM h WHERE {bound} "
        "QUALIFY row_number() OVER (PARTITION BY bike_id ORDER BY version DESC) = 1)"
    )


_DIFFERS = " OR ".join(
    f"a.{c} IS DISTINCT FROM b.{c}" for c in _PAYLOAD.split(", ")
)


def _net(offset: str, end: str = "SELECT max(version) FROM h") -> str:
    return f"""
WITH {_HISTORY},
p AS (SELECT ({offset}) AS a, ({end}) AS b),
sa AS (SELECT * FROM {_latest('version <= (SELECT a FROM p)')} WHERE op <> 'DELETE'),
sb AS (SELECT * FROM {_latest('version <= (SELECT b FROM p)')} WHERE op <> 'DELETE')
SELECT b.bike_id, {', '.join('b.' + c for c in _PAYLOAD.split(', '))}, 'INSERT' AS action, false AS is_update
  FROM sb b WHERE b.bike_id NOT IN (SELECT bike_id FROM sa)
UNION ALL
SELECT a.bike_id, {', '.join('a.' + c for c in _PAYLOAD.split(', '))}, 'DELETE', false
  FROM sa a WHERE a.bike_id NOT IN (SELECT bike_id FROM sb)
UNION ALL
SELECT a.bike_id, {', '.join('a.' + c for c in _PAYLOAD.split(', '))}, 'DELETE', true
  FROM sa a JOIN sb b USING (bike_id) WHERE {_DIFFERS}
UNION ALL
SELECT b.bike_id, {', '.join('b.' + c for c in _PAYLOAD.split(', '))}, 'INSERT', true
  FROM sa a JOIN sb b USING (bike_id) WHERE {_DIFFERS}
"""


_OFFSET_MARCH = "SELECT max(version) FROM h WHERE committed_at <= TIMESTAMP '2025-03-01 00:00:00'"

NET_CHANGES_SQL = _net(_OFFSET_MARCH)

APPEND_ONLY_CHANGES_SQL = f"""
WITH {_HISTORY}
SELECT bike_id, version, {_PAYLOAD}, 'INSERT' AS action, false AS is_update
FROM h WHERE op = 'INSERT' AND version > ({_OFFSET_MARCH})
"""


def _classify(net: str) -> str:
    return f"""
WITH n AS ({net})
SELECT k.change_kind, CAST(count(n.action) AS BIGINT) AS bikes
FROM (VALUES ('insert'), ('update'), ('delete')) k(change_kind)
LEFT JOIN n ON (k.change_kind = 'insert' AND n.action = 'INSERT' AND NOT n.is_update)
            OR (k.change_kind = 'delete' AND n.action = 'DELETE' AND NOT n.is_update)
            OR (k.change_kind = 'update' AND n.action = 'INSERT' AND n.is_update)
GROUP BY k.change_kind
"""


CLASSIFY_CHANGES_SQL = _classify(NET_CHANGES_SQL)


def classify_between_sql(from_version: int, to_version: int) -> str:
    """Net change counts between two given versions."""
    return _classify(_net(f"SELECT {int(from_version)}", f"SELECT {int(to_version)}"))

MULTI_CONSUMER_CHANGES_SQL = f"""
SELECT 'early' AS consumer, * FROM ({_classify(_net("SELECT max(version) FROM h WHERE committed_at <= TIMESTAMP '2025-02-01 00:00:00'"))})
UNION ALL
SELECT 'late', * FROM ({_classify(_net("SELECT max(version) FROM h WHERE committed_at <= TIMESTAMP '2025-05-01 00:00:00'"))})
"""

CLEAN_HISTORY_SQL = "SELECT DISTINCT * FROM bike_changes"

LATEST_SNAPSHOT_SQL = f"""
WITH {_HISTORY}
SELECT bike_id, {_PAYLOAD} FROM {_latest('true')} WHERE op <> 'DELETE'
"""

_STATEMENT_VERSION = """(SELECT max(version) FROM h WHERE committed_at <= TIMESTAMP '2025-04-01 00:00:00')"""

SNAPSHOT_AS_OF_SQL = f"""
WITH {_HISTORY}
SELECT bike_id, {_PAYLOAD} FROM {_latest('version <= ' + _STATEMENT_VERSION)} WHERE op <> 'DELETE'
"""

SNAPSHOT_BEFORE_SQL = f"""
WITH {_HISTORY}
SELECT bike_id, {_PAYLOAD} FROM {_latest('version < ' + _STATEMENT_VERSION)} WHERE op <> 'DELETE'
"""

CLONE_BEFORE_STATEMENT_SQL = f"""
WITH {_HISTORY}
SELECT bike_id, brand, model, CASE WHEN brand = 'Tarrow' THEN 'Steel' ELSE frame END AS frame,
       frame_size, wheel_size, number_of_gears, price
FROM {_latest('version < ' + _STATEMENT_VERSION)} WHERE op <> 'DELETE'
"""

UPDATE_WHERE_SQL = f"""
WITH {_HISTORY}
SELECT bike_id, brand, model, CASE WHEN brand = 'Brannock' THEN 'Aluminum' ELSE frame END AS frame,
       frame_size, wheel_size, number_of_gears, price
FROM {_latest('true')} WHERE op <> 'DELETE'
"""

DELETE_WHERE_SQL = f"""
WITH {_HISTORY}
SELECT bike_id, {_PAYLOAD} FROM {_latest('true')} WHERE op <> 'DELETE' AND NOT coalesce(price > 5000, false)
"""

VERSION_SUMMARY_SQL = f"""
WITH {_HISTORY}
SELECT version, min(statement_id) AS statement_id, min(committed_at) AS committed_at,
       CAST(count(*) FILTER (WHERE op = 'INSERT') AS BIGINT) AS inserts,
       CAST(count(*) FILTER (WHERE op = 'UPDATE') AS BIGINT) AS updates,
       CAST(count(*) FILTER (WHERE op = 'DELETE') AS BIGINT) AS deletes
FROM h GROUP BY version
"""

FOLDED_HISTORY_SQL = f"""
WITH {_HISTORY},
p AS (SELECT coalesce((SELECT max(version) FROM h
                       WHERE committed_at <= (SELECT max(committed_at) FROM h) - INTERVAL 1 DAY), 1) AS hv)
SELECT bike_id, (SELECT hv FROM p) AS version, 'INSERT' AS op, {_PAYLOAD}
FROM {_latest('version <= (SELECT hv FROM p)')} WHERE op <> 'DELETE'
UNION ALL
SELECT bike_id, version, op, {_PAYLOAD} FROM h WHERE version > (SELECT hv FROM p)
"""

OFFSET_STALENESS_SQL = f"""
WITH {_HISTORY},
c(consumer, t_at) AS (VALUES ('c1', TIMESTAMP '2025-01-15'), ('c2', TIMESTAMP '2025-03-01'),
                           ('c3', TIMESTAMP '2025-06-20'), ('c4', TIMESTAMP '2025-06-29')),
o AS (SELECT consumer, (SELECT max(version) FROM h WHERE committed_at <= c.t_at) AS offset_version FROM c),
t AS (SELECT o.consumer, o.offset_version,
             (SELECT min(committed_at) FROM h WHERE h.version = o.offset_version) AS offset_at FROM o),
n AS (SELECT max(committed_at) AS now FROM h)
SELECT consumer, offset_version, offset_at,
       offset_at < least(n.now - INTERVAL 1 DAY,
                         greatest((SELECT min(offset_at) FROM t), n.now - INTERVAL 14 DAY)) AS stale
FROM t, n
"""

PRICE_INTERVALS_SQL = """
WITH h AS (SELECT DISTINCT * FROM bike_changes),
v AS (SELECT DISTINCT version AS ver FROM h),
k AS (SELECT DISTINCT bike_id FROM h),
s AS (  -- every bike at every version: present or not, and its price
  SELECT k.bike_id, v.ver,
         (SELECT x.op <> 'DELETE' FROM h x WHERE x.bike_id = k.bike_id AND x.version <= v.ver
          ORDER BY x.version DESC LIMIT 1) AS present,
         (SELECT x.price FROM h x WHERE x.bike_id = k.bike_id AND x.version <= v.ver
          ORDER BY x.version DESC LIMIT 1) AS price
  FROM k, v),
g AS (SELECT *, coalesce(present, false) AS here,
             coalesce(lag(coalesce(present, false)) OVER w, false) AS was_here,
             lag(price) OVER w AS was_price
      FROM s WINDOW w AS (PARTITION BY bike_id ORDER BY ver)),
e AS (SELECT * FROM g WHERE here <> was_here OR (here AND price IS DISTINCT FROM was_price))
SELECT bike_id, valid_from, valid_to, price FROM (
  SELECT bike_id, ver AS valid_from, lead(ver) OVER (PARTITION BY bike_id ORDER BY ver) AS valid_to, price, here FROM e)
WHERE here
"""

CAPTURE_LAG_SQL = f"""
WITH {_HISTORY}
SELECT version, count(*) AS changes,
       count(*) FILTER (WHERE captured_at > committed_at + INTERVAL 1 HOUR) AS captured_late,
       max(CAST(trunc(epoch(captured_at - committed_at)) AS BIGINT)) AS max_lag_seconds
FROM h GROUP BY version
"""

WEEKLY_DIMENSION_SQL = f"""
WITH {_HISTORY}
SELECT bike_id, {_PAYLOAD}
FROM {_latest("version <= greatest(1, (SELECT max(version) FROM h WHERE committed_at < TIMESTAMP '2025-07-02 00:00:00'))")}
WHERE op <> 'DELETE'
"""

UNDO_STATEMENT_SQL = f"""
WITH {_HISTORY},
s AS (SELECT version FROM h WHERE version > 1 AND committed_at < TIMESTAMP '2025-05-01 00:00:00' AND op = 'UPDATE'
      GROUP BY version ORDER BY count(*) DESC, version LIMIT 1),
undone AS (SELECT bike_id FROM h GROUP BY bike_id HAVING max(version) = (SELECT version FROM s))
SELECT bike_id, {_PAYLOAD}, false AS restored
FROM {_latest('bike_id NOT IN (SELECT bike_id FROM undone)')} WHERE op <> 'DELETE'
UNION ALL
SELECT bike_id, {_PAYLOAD}, true
FROM {_latest('bike_id IN (SELECT bike_id FROM undone) AND version < (SELECT version FROM s)')} WHERE op <> 'DELETE'
"""
