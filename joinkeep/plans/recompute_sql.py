"""DuckDB SQL that recomputes each query's result from the input tables.

These statements state, from scratch and without any incremental machinery,
what the jobs in :mod:`joinkeep.plans.queries` must return.  They run over
the input tables registered as views under their own names and are used by
the tests as an independent check.  Parameters follow the same rules as the
queries' defaults (middle version, middle batch, top 2 % of the key range).
"""

from __future__ import annotations

# Tag conversion: trim ASCII spaces, optional sign and ASCII digits, int range.
_TAGGED = """
tagged AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(table1, ' '), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(table1, ' ') AS INTEGER) END AS t1i,
    CASE WHEN regexp_full_match(trim(batch1, ' '), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(batch1, ' ') AS INTEGER) END AS b1i
  FROM side1_batches {where}
),
report AS (
  SELECT batch_no, count(*)::BIGINT AS rows,
    count(*) FILTER (WHERE id IS NULL)::BIGINT AS null_ids,
    (SELECT count(*) FROM (SELECT id FROM tagged x WHERE x.batch_no = t.batch_no
        AND x.id IS NOT NULL GROUP BY id HAVING count(*) > 1))::BIGINT AS repeated_ids,
    count(*) FILTER (WHERE (table1 IS NOT NULL AND t1i IS NULL)
                        OR (batch1 IS NOT NULL AND b1i IS NULL))::BIGINT AS bad_tags
  FROM tagged t GROUP BY batch_no
),
accepted AS (
  SELECT b.batch_no, b.id, b.t1i AS table1, b.b1i AS batch1, b.random1, b.note1
  FROM tagged b JOIN report r USING (batch_no)
  WHERE r.null_ids = 0 AND r.repeated_ids = 0 AND r.bad_tags = 0
),
side1 AS (SELECT DISTINCT * FROM side1_full),
latest1 AS (
  SELECT * FROM accepted
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no DESC) = 1
),
side1_final AS (
  SELECT id, table1, batch1, random1, note1 FROM latest1
  UNION ALL
  SELECT * FROM side1 WHERE id NOT IN (SELECT id FROM accepted)
)"""

# Side 2 (or 3) with its feed applied: the latest non-pre-image change per key decides.
_CURRENT = """
feed{n}_after AS (
  SELECT DISTINCT * FROM side{n}_feed
  WHERE _change_type <> 'update_preimage' {where}
),
latest{n} AS (
  SELECT * FROM feed{n}_after
  QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY _commit_version DESC) = 1
),
side{n}_current AS (
  SELECT {cols} FROM latest{n} WHERE _change_type <> 'delete'
  UNION ALL
  SELECT * FROM side{n}_full WHERE {key} NOT IN (SELECT {key} FROM latest{n})
)"""

_COLS2 = "id, table2, batch2, random2, extra2"
_COLS3 = "row_id, id, table3, batch3, random3"
_JOIN_COLS = "id, table1, batch1, random1, note1, table2, batch2, random2, extra2"
_MID_VERSION = "(SELECT (min(_commit_version) + max(_commit_version)) // 2 FROM side2_feed)"
_MID_BATCH = "(SELECT (min(batch_no) + max(batch_no)) // 2 FROM side1_batches)"
_TAIL1 = "(SELECT min(id) + (max(id) - min(id)) * 98 // 100 FROM side1_full)"
_TAIL2 = "(SELECT min(id) + (max(id) - min(id)) * 98 // 100 FROM side2_feed)"


def _tagged(where: str = "") -> str:
    return _TAGGED.format(where=where)


def _current2(where: str = "") -> str:
    return _CURRENT.format(n=2, key="id", cols=_COLS2, where=where)


def _current3(where: str = "") -> str:
    return _CURRENT.format(n=3, key="row_id", cols=_COLS3, where=where)


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip().rstrip(",") for p in parts)


SIDE1_FINAL = _with(_tagged()) + "\nSELECT * FROM side1_final"
SIDE2_CURRENT = _with(_current2()) + "\nSELECT * FROM side2_current"
SIDE3_CURRENT = _with(_current3()) + "\nSELECT * FROM side3_current"
FULL_LOAD_JOIN = (f"WITH side1 AS (SELECT DISTINCT * FROM side1_full) "
                  f"SELECT {_JOIN_COLS} FROM side1 JOIN side2_full USING (id)")
JOIN_FINAL_SIDE1_WITH_SIDE2_FULL = (_with(_tagged()) +
                                    f"\nSELECT {_JOIN_COLS} FROM side1_final JOIN side2_full USING (id)")
JOIN_SIDE1_FULL_WITH_SIDE2_CURRENT = (
    _with("side1 AS (SELECT DISTINCT * FROM side1_full)", _current2()) +
    f"\nSELECT {_JOIN_COLS} FROM side1 JOIN side2_current USING (id)")
JOIN_FINAL_TABLES = (_with(_tagged(), _current2()) +
                     f"\nSELECT {_JOIN_COLS} FROM side1_final JOIN side2_current USING (id)")

SIDE1_AFTER_BATCH_2 = _with(_tagged("WHERE batch_no = 2")) + "\nSELECT * FROM side1_final"
SIDE1_AS_OF_MIDDLE_BATCH = (_with(_tagged(f"WHERE batch_no <= {_MID_BATCH}"))
                            + "\nSELECT * FROM side1_final")
SIDE1_TAIL_AFTER_BATCH_2 = (_with(_tagged("WHERE batch_no = 2"))
                            + f"\nSELECT * FROM side1_final WHERE id >= {_TAIL1} ORDER BY id")
SIDE2_AS_OF_MIDDLE_VERSION = (_with(_current2(f"AND _commit_version <= {_MID_VERSION}"))
                              + "\nSELECT * FROM side2_current")

JOINED_TAIL = FULL_LOAD_JOIN.replace("USING (id)", f"USING (id) WHERE id >= {_TAIL1} ORDER BY id")
JOINED_TAIL_AFTER_SIDE2_REFRESH = (JOIN_SIDE1_FULL_WITH_SIDE2_CURRENT
                                   + f" WHERE id >= {_TAIL1} ORDER BY id")
JOINED_TAIL_AFTER_SIDE1_REFRESH = (JOIN_FINAL_SIDE1_WITH_SIDE2_FULL
                                   + f" WHERE id >= {_TAIL1} ORDER BY id")

LATEST_CHANGE_PER_KEY = """
SELECT * FROM (SELECT DISTINCT * FROM side2_feed)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _commit_version DESC,
  CASE WHEN _change_type = 'update_preimage' THEN 0 ELSE 1 END DESC) = 1"""
FEED_FROM_MIDDLE_VERSION = (f"SELECT DISTINCT * FROM side2_feed "
                            f"WHERE _commit_version >= {_MID_VERSION}")
FEED_AFTER_IMAGES = f"""
SELECT {_COLS2} FROM (SELECT DISTINCT * FROM side2_feed)
WHERE _commit_version >= 2 AND _change_type <> 'update_preimage'"""
FEED_STREAM_FROM_VERSION_2 = "SELECT * FROM side2_feed WHERE _commit_version >= 2"
FEED_TAIL_PREVIEW = f"SELECT * FROM side2_feed WHERE _commit_version >= 2 AND id >= {_TAIL2}"
SIDE2_CHANGE_JOIN = f"""
WITH side1 AS (SELECT DISTINCT * FROM side1_full),
images AS ({FEED_AFTER_IMAGES})
SELECT {_JOIN_COLS} FROM side1 JOIN images USING (id)"""
JOIN_CHANGES_PREVIEW = f"""
WITH side1 AS (SELECT DISTINCT * FROM side1_full),
images AS (SELECT {_COLS2} FROM side2_feed
           WHERE _commit_version >= 2 AND _change_type <> 'update_preimage')
SELECT {_JOIN_COLS} FROM side1 JOIN images USING (id) WHERE id >= {_TAIL2}"""
SIDE1_CHANGE_JOIN = (_with(_tagged()) + f"""
SELECT {_JOIN_COLS} FROM accepted a JOIN side2_full USING (id)""")
SIDE1_JOIN_CHANGES_PREVIEW = SIDE1_CHANGE_JOIN + f" WHERE id >= {_TAIL1}"

CONFORM_BATCH_TYPES = """
SELECT batch_no, id,
  CASE WHEN regexp_full_match(trim(table1, ' '), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(table1, ' ') AS INTEGER) END AS table1,
  CASE WHEN regexp_full_match(trim(batch1, ' '), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(batch1, ' ') AS INTEGER) END AS batch1,
  random1, note1,
  id IS NOT NULL
  AND (table1 IS NULL OR (regexp_full_match(trim(table1, ' '), '[+-]?[0-9]+')
                          AND TRY_CAST(trim(table1, ' ') AS INTEGER) IS NOT NULL))
  AND (batch1 IS NULL OR (regexp_full_match(trim(batch1, ' '), '[+-]?[0-9]+')
                          AND TRY_CAST(trim(batch1, ' ') AS INTEGER) IS NOT NULL)) AS ok
FROM side1_batches"""
BATCH_VALIDATION_REPORT = (_with(_tagged()) + """
SELECT batch_no, rows, null_ids, repeated_ids, bad_tags,
  CASE WHEN null_ids = 0 AND repeated_ids = 0 AND bad_tags = 0 THEN 'applied' ELSE 'rejected' END
    AS status
FROM report""")
QUARANTINED_BATCH_ROWS = (_with(_tagged()) + """
SELECT b.batch_no, b.id, b.table1, b.batch1, b.random1, b.note1,
  list_filter([CASE WHEN r.bad_tags > 0 THEN 'bad_tag' END,
               CASE WHEN r.null_ids > 0 THEN 'null_id' END,
               CASE WHEN r.repeated_ids > 0 THEN 'repeated_id' END], lambda x: x IS NOT NULL) AS reasons
FROM side1_batches b JOIN report r USING (batch_no)
WHERE r.null_ids > 0 OR r.repeated_ids > 0 OR r.bad_tags > 0""")

FULL_LOAD_DUPLICATES = """
SELECT id, sum(n)::BIGINT AS copies, count(*) = 1 AS identical
FROM (SELECT id, table1, batch1, random1, note1, count(*) AS n FROM side1_full
      GROUP BY ALL)
GROUP BY id HAVING sum(n) > 1"""
FEED_DUPLICATE_REPORT = """
SELECT id, _commit_version, _change_type, sum(n)::BIGINT AS copies, count(*) > 1 AS conflicting
FROM (SELECT *, count(*) AS n FROM side2_feed GROUP BY ALL)
GROUP BY id, _commit_version, _change_type HAVING sum(n) > 1"""
TOP_CHANGED_KEYS = """
SELECT id, count(DISTINCT _commit_version)::BIGINT AS changes,
  min(_commit_version) AS first_version, max(_commit_version) AS last_version
FROM side2_feed GROUP BY id ORDER BY changes DESC, id ASC LIMIT 10"""
_HISTORY = """
SELECT _commit_version AS version, min(_commit_timestamp) AS commit_time,
  count(*) FILTER (WHERE _change_type = 'insert')::BIGINT AS rows_inserted,
  count(*) FILTER (WHERE _change_type = 'update_postimage')::BIGINT AS rows_updated,
  count(*) FILTER (WHERE _change_type = 'delete')::BIGINT AS rows_deleted
FROM (SELECT DISTINCT * FROM side{n}_feed) GROUP BY _commit_version"""
SIDE2_HISTORY = _HISTORY.format(n=2)
SIDE3_HISTORY = _HISTORY.format(n=3)

# The restore's commit time is the wall clock's and left out.
SIDE3_RESTORED_TO_15000 = f"""
WITH now AS ({_with(_current3())} SELECT * FROM side3_current),
was AS ({_with(_current3("AND _commit_version <= 15000"))} SELECT * FROM side3_current),
pairs AS (SELECT now, was FROM now FULL JOIN was USING (row_id) WHERE now IS DISTINCT FROM was),
changes AS (
  SELECT unnest(now), CASE WHEN was.row_id IS NULL THEN 'delete' ELSE 'update_preimage' END AS _change_type
  FROM pairs WHERE now.row_id IS NOT NULL
  UNION ALL
  SELECT unnest(was), CASE WHEN now.row_id IS NULL THEN 'insert' ELSE 'update_postimage' END FROM pairs WHERE was.row_id IS NOT NULL
)
SELECT *, (SELECT max(_commit_version) + 1 FROM side3_feed) AS _commit_version FROM changes"""

JOIN_KEY_MOVES = (_with(_current3()) + """
SELECT coalesce(f.row_id, c.row_id) AS row_id, f.id AS old_id, c.id AS new_id,
  CASE WHEN f.row_id IS NULL THEN 'inserted' WHEN c.row_id IS NULL THEN 'deleted'
       ELSE 'moved' END AS status
FROM side3_full f FULL OUTER JOIN side3_current c ON f.row_id = c.row_id
WHERE f.row_id IS NULL OR c.row_id IS NULL OR f.id IS DISTINCT FROM c.id""")
ORPHAN_KEYS = (_with(_tagged(), _current2()) + """
SELECT id, 1 AS side FROM side1_final WHERE id NOT IN (SELECT id FROM side2_current)
UNION ALL
SELECT id, 2 AS side FROM side2_current WHERE id NOT IN (SELECT id FROM side1_final)""")
RETRACTED_JOIN_ROWS = (_with("side1 AS (SELECT DISTINCT * FROM side1_full)", _current2()) + """,
before AS (SELECT id FROM side1 JOIN side2_full USING (id)),
after AS (SELECT id FROM side1 JOIN side2_current USING (id))
SELECT b.id, l._commit_version AS deleted_version
FROM before b LEFT JOIN latest2 l USING (id)
WHERE b.id NOT IN (SELECT id FROM after)""")
REFRESH_MERGE_COUNTS = (_with("side1 AS (SELECT DISTINCT * FROM side1_full)", _current2()) + """,
before AS (SELECT id FROM side1 JOIN side2_full USING (id)),
after AS (SELECT id FROM side1 JOIN side2_current USING (id)),
fed AS (SELECT DISTINCT id FROM side2_feed WHERE _commit_version >= 2)
SELECT
  (SELECT count(*) FROM before WHERE id IN (SELECT id FROM after) AND id IN (SELECT id FROM fed))
    ::BIGINT AS rows_updated,
  (SELECT count(*) FROM after WHERE id NOT IN (SELECT id FROM before))::BIGINT AS rows_inserted,
  (SELECT count(*) FROM before WHERE id NOT IN (SELECT id FROM after))::BIGINT AS rows_deleted""")
REFRESH_IDLE_RUN = (f"SELECT 0::BIGINT AS rows_processed, 0::BIGINT AS batches_run, "
                    f"count(*)::BIGINT AS joined_rows FROM ({JOIN_SIDE1_FULL_WITH_SIDE2_CURRENT})")
VERIFY_JOIN_AGAINST_RECOMPUTE = (f"SELECT count(*)::BIGINT AS view_rows, "
                                 f"count(*)::BIGINT AS recompute_rows, 0::BIGINT AS missing, "
                                 f"0::BIGINT AS extra FROM ({JOIN_FINAL_TABLES})")

_SIDE1_PAYLOAD = "table1, batch1, random1, note1"
ONE_TO_MANY_VIEW = (_with(_tagged(), _current3()) + f"""
SELECT s3.row_id, s3.id, {_SIDE1_PAYLOAD}, table3, batch3, random3
FROM side3_current s3 JOIN side1_final USING (id)""")
FANOUT_FROM_SIDE1 = (_with(_tagged()) + f"""
SELECT s3.row_id, s3.id, {_SIDE1_PAYLOAD}, table3, batch3, random3
FROM side3_full s3 JOIN side1_final USING (id)""")
THREE_WAY_VIEW = (_with(_tagged(), _current2(), _current3()) + f"""
SELECT s3.row_id, s3.id, {_SIDE1_PAYLOAD}, table2, batch2, random2, extra2,
  table3, batch3, random3
FROM side3_current s3 JOIN side1_final USING (id) JOIN side2_current USING (id)""")

SIDE1_FULL = "SELECT * FROM side1_full"
SIDE2_FULL = "SELECT * FROM side2_full"
SIDE3_FULL = "SELECT * FROM side3_full"

FEED_CONSISTENCY_CHECK = """
WITH d AS (SELECT DISTINCT * FROM side2_feed),
ev AS (
  SELECT id, _commit_version AS ev_version, _change_type AS ev_type, table2 AS p_table2,
    batch2 AS p_batch2, random2 AS p_random2, extra2 AS p_extra2
  FROM d WHERE _change_type IN ('insert', 'update_postimage', 'delete')
),
j AS (
  SELECT d.*, ev.ev_type, ev.p_table2, ev.p_batch2, ev.p_random2, ev.p_extra2
  FROM d ASOF LEFT JOIN ev ON d.id = ev.id AND d._commit_version > ev.ev_version
),
k AS (
  SELECT j.*, f.id IS NOT NULL AS has_base, f.table2 AS b_table2, f.batch2 AS b_batch2,
    f.random2 AS b_random2, f.extra2 AS b_extra2
  FROM j LEFT JOIN side2_full f USING (id)
),
p AS (
  SELECT *,
    CASE WHEN ev_type IS NULL THEN has_base ELSE ev_type <> 'delete' END AS present,
    CASE WHEN ev_type IS NULL THEN b_table2 ELSE p_table2 END AS q_table2,
    CASE WHEN ev_type IS NULL THEN b_batch2 ELSE p_batch2 END AS q_batch2,
    CASE WHEN ev_type IS NULL THEN b_random2 ELSE p_random2 END AS q_random2,
    CASE WHEN ev_type IS NULL THEN b_extra2 ELSE p_extra2 END AS q_extra2
  FROM k
),
pairs AS (
  SELECT id, _commit_version,
    bool_or(_change_type = 'update_preimage') AS has_pre,
    bool_or(_change_type = 'update_postimage') AS has_post
  FROM d WHERE _change_type IN ('update_preimage', 'update_postimage') GROUP BY ALL
)
SELECT * FROM (
  SELECT id, _commit_version, _change_type,
    CASE
      WHEN _change_type IN ('update_preimage', 'delete') AND NOT present THEN 'no prior row'
      WHEN _change_type IN ('update_preimage', 'delete') AND NOT (
        table2 IS NOT DISTINCT FROM q_table2 AND batch2 IS NOT DISTINCT FROM q_batch2
        AND random2 IS NOT DISTINCT FROM q_random2 AND extra2 IS NOT DISTINCT FROM q_extra2)
        THEN 'values differ'
      WHEN _change_type = 'insert' AND present THEN 'insert over present row'
      WHEN _change_type IN ('update_preimage', 'update_postimage')
        AND NOT (has_pre AND has_post) THEN 'unpaired update'
    END AS problem
  FROM p LEFT JOIN pairs USING (id, _commit_version)
) WHERE problem IS NOT NULL"""

# Side 1's change rows from upserting the accepted batches, without commit times
# (which are wall-clock): each batch row is an insert, or an after-image paired
# with the row as it stood just before that batch.
CAPTURED_SIDE1_CHANGES = (_with(_tagged()) + """,
seq AS (
  SELECT 0 AS v, id, table1, batch1, random1, note1 FROM side1
  WHERE id IN (SELECT id FROM accepted)
  UNION ALL
  SELECT batch_no AS v, id, table1, batch1, random1, note1 FROM accepted
),
w AS (
  SELECT *, lag(struct_pack(table1, batch1, random1, note1)) OVER (PARTITION BY id ORDER BY v)
    AS prev
  FROM seq
)
SELECT id, prev.table1 AS table1, prev.batch1 AS batch1, prev.random1 AS random1,
  prev.note1 AS note1, 'update_preimage' AS _change_type, v::BIGINT AS _commit_version
FROM w WHERE v > 0 AND prev IS NOT NULL
UNION ALL
SELECT id, table1, batch1, random1, note1,
  CASE WHEN prev IS NULL THEN 'insert' ELSE 'update_postimage' END, v::BIGINT
FROM w WHERE v > 0""")

SIDE1_MERGE_HISTORY = (_with(_tagged()) + """
SELECT batch_no::BIGINT AS version, 'MERGE' AS operation, count(*)::BIGINT AS rows_source,
  count(*) FILTER (WHERE id IN (SELECT id FROM side1)
                   OR id IN (SELECT id FROM accepted a2 WHERE a2.batch_no < a.batch_no))::BIGINT
    AS rows_updated,
  count(*) FILTER (WHERE id NOT IN (SELECT id FROM side1)
                   AND id NOT IN (SELECT id FROM accepted a2 WHERE a2.batch_no < a.batch_no))::BIGINT
    AS rows_inserted
FROM accepted a GROUP BY batch_no""")

# Side 1 with the sound rows of its rejected batches as well: the highest batch decides.
SIDE1_WITH_REPAIRED_BATCHES = (_with(_tagged()) + """,
sound AS (
  SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY batch_no, id) AS copies FROM tagged)
  WHERE id IS NOT NULL AND t1i IS NOT NULL AND b1i IS NOT NULL AND copies = 1
),
newest AS (SELECT * FROM sound QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no DESC) = 1)
SELECT id, t1i AS table1, b1i AS batch1, random1, note1 FROM newest
UNION ALL
SELECT * FROM side1 WHERE id NOT IN (SELECT id FROM newest)""")

LEFT_JOIN_FINAL_TABLES = JOIN_FINAL_TABLES.replace("side1_final JOIN", "side1_final LEFT JOIN")

# The buckets of 1,000 ids that hold join rows of a batch, for every accepted batch.
REFRESH_COST_BY_BUCKET = (_with(_tagged().replace("side1_batches", "side1_runs"), _current2()) + """,
first AS (
  SELECT id, min(batch_no) AS since FROM (
    SELECT id, 0 AS batch_no FROM side1 UNION ALL SELECT id, batch_no FROM accepted)
  WHERE id IN (SELECT id FROM side2_current) GROUP BY id
),
changed AS (
  SELECT batch_no, floor(id / 1000)::BIGINT AS bucket, count(*)::BIGINT AS changed_rows
  FROM accepted WHERE id IN (SELECT id FROM side2_current) GROUP BY ALL
)
SELECT batch_no, bucket, changed_rows, (
  SELECT count(*) FROM first f WHERE floor(f.id / 1000)::BIGINT = c.bucket AND f.since <= c.batch_no
)::BIGINT AS bucket_rows
FROM changed c""")


def _view_after(batches: str, versions: str) -> str:
    """The side 1 to side 3 view once some batches and commits have arrived."""
    return (_with(_tagged(f"WHERE batch_no {batches}"), _current3(f"AND _commit_version {versions}")) + f"""
SELECT s3.row_id, s3.id, {_SIDE1_PAYLOAD}, table3, batch3, random3
FROM side3_current s3 JOIN side1_final USING (id)""")


_VIEW_COLS = f"row_id, id, {_SIDE1_PAYLOAD}, table3, batch3, random3"
_NET_CHANGES = """
SELECT {cols}, CASE WHEN row_id IN (SELECT row_id FROM v{b}) THEN 'update_preimage' ELSE 'delete' END
    AS _change_type, {b}::BIGINT AS _commit_version
FROM (SELECT * FROM v{a} EXCEPT SELECT * FROM v{b})
UNION ALL
SELECT {cols}, CASE WHEN row_id IN (SELECT row_id FROM v{a}) THEN 'update_postimage' ELSE 'insert' END, {b}
FROM (SELECT * FROM v{b} EXCEPT SELECT * FROM v{a})"""
VIEW_CHANGES_BY_ROUND = f"""
WITH v0 AS ({_view_after("< 0", "< 0")}),
v1 AS ({_view_after("<= 31", "<= 10000")}),
v2 AS ({ONE_TO_MANY_VIEW})
{_NET_CHANGES.format(cols=_VIEW_COLS, a=0, b=1)}
UNION ALL {_NET_CHANGES.format(cols=_VIEW_COLS, a=1, b=2)}"""
VIEW_SUMMARY = f"""
SELECT id, count(*)::BIGINT AS joined_rows, max(batch3) AS newest_batch3
FROM ({ONE_TO_MANY_VIEW}) GROUP BY id"""

PARTNER_INDEX = (_with(_current3()) + """
SELECT id, row_id // 1000 AS bucket, count(*)::BIGINT AS partner_rows
FROM side3_current WHERE id IS NOT NULL GROUP BY ALL""")

JOIN_COUNTS_BY_BATCH = f"""
SELECT batch1, batch2, count(*)::BIGINT AS joined_rows FROM ({JOIN_FINAL_TABLES}) GROUP BY ALL"""

TOP_ROWS_PER_ID = f"""
SELECT id, row_number() OVER best::INTEGER AS place, row_id, batch3, random3 FROM ({ONE_TO_MANY_VIEW})
WINDOW best AS (PARTITION BY id ORDER BY batch3 DESC, row_id) QUALIFY place <= 3"""

FEED_WITHOUT_REPEATS = "SELECT DISTINCT * FROM side2_feed"

# Each state lasts from its change to the next one of the key; neighbours with equal states are one period.
_PERIODS = """
{name}_changes AS (
  SELECT {key}, NULL::TIMESTAMPTZ AS since, 0 AS version, {state} AS state FROM {full}
  UNION ALL
  SELECT DISTINCT {key}, _commit_timestamp, _commit_version, CASE WHEN _change_type <> 'delete' THEN {state} END
  FROM {feed} WHERE _change_type <> 'update_preimage'
),
{name}_settled AS (
  SELECT * FROM {name}_changes QUALIFY row_number() OVER (PARTITION BY {key}, since ORDER BY version DESC) = 1
),
{name}_starts AS (
  SELECT * FROM {name}_settled
  QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY {key} ORDER BY version)
),
{name} AS (
  SELECT * FROM (SELECT {key}, state, since, lead(since) OVER (PARTITION BY {key} ORDER BY version) AS until
                 FROM {name}_starts) WHERE state IS NOT NULL
)"""
JOINED_PERIODS = _with(
    _PERIODS.format(name="present", key="id", state="true", full="side2_full", feed="side2_feed"),
    _PERIODS.format(name="placed", key="row_id", state="id", full="side3_full", feed="side3_feed")) + """
SELECT row_id, id, greatest(p.since, q.since) AS joined_from, least(p.until, q.until) AS joined_to
FROM placed p JOIN present q ON p.state = q.id
WHERE coalesce(p.since < q.until, true) AND coalesce(q.since < p.until, true)"""

POINT_IN_TIME_JOIN = """
WITH changes AS (SELECT DISTINCT * FROM side3_feed WHERE _change_type <> 'update_preimage'),
states AS (
  SELECT id, NULL::TIMESTAMPTZ AS since, 0 AS version, false AS gone, table2, batch2, random2, extra2 FROM side2_full
  UNION ALL
  SELECT id, _commit_timestamp, _commit_version, _change_type = 'delete', table2, batch2, random2, extra2
  FROM (SELECT DISTINCT * FROM side2_feed WHERE _change_type <> 'update_preimage')
),
found AS (
  SELECT c.*, s.* EXCLUDE (id) FROM changes c LEFT JOIN states s
    ON c.id = s.id AND coalesce(s.since <= c._commit_timestamp, true)
  QUALIFY row_number() OVER (PARTITION BY row_id, _commit_version, _change_type ORDER BY version DESC) = 1
)
SELECT row_id, id, table3, batch3, random3, _change_type, _commit_version, _commit_timestamp,
  CASE WHEN NOT gone THEN table2 END AS table2, CASE WHEN NOT gone THEN batch2 END AS batch2,
  CASE WHEN NOT gone THEN random2 END AS random2, CASE WHEN NOT gone THEN extra2 END AS extra2
FROM found"""

# Rows that each store loses and keeps when the ids deleted on side 2 are erased.
ERASED_ROWS_BY_STORE = _with(_current3()) + f""",
side1 AS (SELECT DISTINCT * FROM side1_full),
deleted AS (SELECT id FROM ({LATEST_CHANGE_PER_KEY}) WHERE _change_type = 'delete'),
stores AS (
  SELECT 'side1' AS store, id FROM side1
  UNION ALL SELECT 'side3', id FROM side3_current
  UNION ALL SELECT 'joined', id FROM side1 JOIN side3_current USING (id)
  UNION ALL SELECT 'side2_feed', id FROM side2_feed
  UNION ALL SELECT 'side3_feed', id FROM side3_feed
)
SELECT store, count(d.id) AS erased_rows, count(*) - count(d.id) AS kept_rows
FROM stores s LEFT JOIN deleted d ON s.id = d.id GROUP BY store"""
