"""Each query paired with the SQL that recomputes its result, and whether order matters."""

from joinkeep.plans import queries as q
from joinkeep.plans import recompute_sql as s
from joinkeep.plans import timelines as t
from joinkeep.plans import upkeep as u

# Queries computed directly from the inputs (no stored tables or streams).
DIRECT = [
    (q.full_recompute_join, s.JOIN_FINAL_TABLES, False),
    (q.apply_side2_feed, s.SIDE2_CURRENT, False),
    (q.side2_as_of_version, s.SIDE2_AS_OF_MIDDLE_VERSION, False),
    (q.apply_side3_feed, s.SIDE3_CURRENT, False),
    (q.side1_as_of_batch, s.SIDE1_AS_OF_MIDDLE_BATCH, False),
    (q.latest_change_per_key, s.LATEST_CHANGE_PER_KEY, False),
    (q.feed_from_version, s.FEED_FROM_MIDDLE_VERSION, False),
    (q.feed_after_images, s.FEED_AFTER_IMAGES, False),
    (q.conform_batch_types, s.CONFORM_BATCH_TYPES, False),
    (q.batch_validation_report, s.BATCH_VALIDATION_REPORT, False),
    (q.quarantined_batch_rows, s.QUARANTINED_BATCH_ROWS, False),
    (q.full_load_duplicates, s.FULL_LOAD_DUPLICATES, False),
    (q.feed_duplicate_report, s.FEED_DUPLICATE_REPORT, False),
    (q.feed_consistency_check, s.FEED_CONSISTENCY_CHECK, False),
    (q.top_changed_keys, s.TOP_CHANGED_KEYS, True),
    (q.side2_history, s.SIDE2_HISTORY, False),
    (q.side3_history, s.SIDE3_HISTORY, False),
    (q.join_key_moves, s.JOIN_KEY_MOVES, False),
    (q.orphan_keys, s.ORPHAN_KEYS, False),
    (q.side2_change_join, s.SIDE2_CHANGE_JOIN, False),
    (q.scan_path, s.SIDE2_FULL, False),
    (u.refresh_cost_by_bucket, s.REFRESH_COST_BY_BUCKET, False),
    (t.joined_periods, s.JOINED_PERIODS, False),
    (t.point_in_time_join, s.POINT_IN_TIME_JOIN, False),
    (t.feed_without_repeats, s.FEED_WITHOUT_REPEATS, False),
]

# Queries that store tables, record changes or drain streams.
STORED = [
    (q.full_load_join, s.FULL_LOAD_JOIN, False),
    (q.save_path_no_overwrite, s.FULL_LOAD_JOIN, False),
    (q.save_table_overwrite, s.SIDE2_FULL, False),
    (q.scan_table, s.SIDE1_FULL, False),
    (q.cluster_by_key, s.SIDE1_FULL, False),
    (q.zorder_two_columns, s.SIDE3_FULL, False),
    (q.apply_change_batch, s.SIDE1_AFTER_BATCH_2, False),
    (q.upsert_side1_batches, s.SIDE1_FINAL, False),
    (q.side1_tail_after_upsert, s.SIDE1_TAIL_AFTER_BATCH_2, True),
    (q.sql_key_slice, s.SIDE1_TAIL_AFTER_BATCH_2, True),
    (q.side1_change_join, s.SIDE1_CHANGE_JOIN, False),
    (q.side1_join_changes_preview, s.SIDE1_JOIN_CHANGES_PREVIEW, False),
    (q.refresh_join_from_side1, s.JOIN_FINAL_SIDE1_WITH_SIDE2_FULL, False),
    (q.refresh_join_from_side2, s.JOIN_SIDE1_FULL_WITH_SIDE2_CURRENT, False),
    (q.joined_tail, s.JOINED_TAIL, True),
    (q.joined_tail_after_refresh, s.JOINED_TAIL_AFTER_SIDE2_REFRESH, True),
    (q.joined_tail_after_side1_refresh, s.JOINED_TAIL_AFTER_SIDE1_REFRESH, True),
    (q.alternating_refresh, s.JOIN_FINAL_TABLES, False),
    (q.verify_join_against_recompute, s.VERIFY_JOIN_AGAINST_RECOMPUTE, False),
    (q.refresh_side2_then_side1, s.JOIN_FINAL_TABLES, False),
    (q.resume_refresh_after_stop, s.JOIN_SIDE1_FULL_WITH_SIDE2_CURRENT, False),
    (q.refresh_replay_idempotent, s.JOIN_SIDE1_FULL_WITH_SIDE2_CURRENT, False),
    (q.refresh_idle_run, s.REFRESH_IDLE_RUN, False),
    (q.refresh_from_version, s.JOIN_SIDE1_FULL_WITH_SIDE2_CURRENT, False),
    (q.full_reload_side2, s.JOIN_FINAL_SIDE1_WITH_SIDE2_FULL, False),
    (q.retracted_join_rows, s.RETRACTED_JOIN_ROWS, False),
    (q.refresh_merge_counts, s.REFRESH_MERGE_COUNTS, False),
    (q.change_feed_stream, s.FEED_STREAM_FROM_VERSION_2, False),
    (q.feed_preview, s.FEED_TAIL_PREVIEW, False),
    (q.join_changes_preview, s.JOIN_CHANGES_PREVIEW, False),
    (q.stream_upsert_side2, s.SIDE2_CURRENT, False),
    (q.one_to_many_refresh, s.ONE_TO_MANY_VIEW, False),
    (q.fanout_refresh_from_side1, s.FANOUT_FROM_SIDE1, False),
    (q.three_way_refresh, s.THREE_WAY_VIEW, False),
    (u.refresh_after_reload, s.JOIN_SIDE1_FULL_WITH_SIDE2_CURRENT, False),
    (u.replay_repaired_batches, s.SIDE1_WITH_REPAIRED_BATCHES, False),
    (u.left_join_refresh, s.LEFT_JOIN_FINAL_TABLES, False),
    (u.view_change_feed, s.VIEW_CHANGES_BY_ROUND, False),
    (u.view_summary_refresh, s.VIEW_SUMMARY, False),
    (u.two_sided_refresh, s.JOIN_COUNTS_BY_BATCH, False),
    (u.top_rows_per_id, s.TOP_ROWS_PER_ID, False),
    (u.partner_index_refresh, s.PARTNER_INDEX, False),
    (u.compact_key_state, s.ONE_TO_MANY_VIEW, False),
]
