"""Every query by name, as ``(spark, root) -> DataFrame`` with default parameters.

Used by the command line (``python -m lifelog``) and by the tests.
"""

from __future__ import annotations

from lifelog.operators import activities, calendar, goals, history, journal, mood, mood_models, notes, quality, sleep, sleep_reports, views
from lifelog.plans import daily_run, journal_load, publish, sleep_load
from lifelog.sources import backups, sleep_downloads
from lifelog.streaming import ingest, sleep_stream

QUERIES = {
    "clean_entries": journal.entries_table,
    "clean_moods": journal.moods_table,
    "clean_tags": journal.tags_table,
    "clean_tag_groups": journal.tag_groups_table,
    "clean_goals": journal.goals_table,
    "clean_goal_entries": journal.goal_entries_table,
    "entry_tags": journal.entry_tags_table,
    "clean_prefs": journal_load.stored_prefs,
    "entry_details": views.entry_details,
    "daily_avgs": views.daily_avgs,
    "activity_summary": views.activity_summary,
    "sleep_summary": views.sleep_summary,
    "sleep_trend": views.sleep_trend,
    "goal_summary": views.goal_summary,
    "goal_calendar": views.goal_calendar,
    "goal_progress_by_month": views.goal_progress_by_month,
    "sleep_main_per_day": views.sleep_main_per_day,
    "read_sleep_logs": sleep_downloads.read_sleep_logs,
    "clean_sleep": sleep.clean_sleep,
    "sleep_durations": sleep.sleep_durations,
    "sleep_times": sleep.sleep_times,
    "classify_sleep": sleep.classify_sleep,
    "sleep_stages": sleep.sleep_stages,
    "classic_level_counts": sleep.classic_level_counts,
    "sleep_rejects": sleep_downloads.sleep_rejects,
    "mood_by_activity": mood.mood_by_activity,
    "mood_streaks": mood.mood_streaks,
    "weekly_mood": mood.weekly_mood,
    "mood_by_weekday": mood.mood_by_weekday,
    "monthly_mood": mood.monthly_mood,
    "mood_distribution": mood.mood_distribution,
    "rolling_mood_7d": mood.rolling_mood_7d,
    "mood_change_days": mood.mood_change_days,
    "weekend_mood_gap": mood.weekend_mood_gap,
    "entry_hour_profile": mood.entry_hour_profile,
    "calendar_report": calendar.calendar_report,
    "note_words": notes.note_words,
    "mood_drivers": mood_models.mood_drivers,
    "mood_periods": mood_models.mood_periods,
    "backfill_history": history.backfill_history,
    "goal_streaks": goals.goal_streaks,
    "goal_completion_rate": goals.goal_completion_rate,
    "goal_checkin_orphans": goals.goal_checkin_orphans,
    "goal_tag_usage": goals.goal_tag_usage,
    "tag_cooccurrence": activities.tag_cooccurrence,
    "tag_usage_by_month": activities.tag_usage_by_month,
    "global_top_activities": activities.global_top_activities,
    "approx_distinct_activities": activities.approx_distinct_activities,
    "approx_top_activities": activities.approx_top_activities,
    "duplicate_entries": quality.duplicate_entries,
    "orphan_references": quality.orphan_references,
    "date_anomalies": quality.date_anomalies,
    "snapshot_diff": quality.snapshot_diff,
    "owner_overview": quality.owner_overview,
    "sleep_mood_join": sleep_reports.sleep_mood_join,
    "mood_sleep_correlation": sleep_reports.mood_sleep_correlation,
    "sleep_weekly_summary": sleep_reports.sleep_weekly_summary,
    "sleep_stage_shares": sleep_reports.sleep_stage_shares,
    "nap_frequency": sleep_reports.nap_frequency,
    "sleep_regularity": sleep_reports.sleep_regularity,
    "sleep_efficiency_trend": sleep_reports.sleep_efficiency_trend,
    "sleep_quality_distribution": sleep_reports.sleep_quality_distribution,
    "approx_sleep_quantiles": sleep_reports.approx_sleep_quantiles,
    "mood_by_sleep_quality": sleep_reports.mood_by_sleep_quality,
    "sleep_tag_agreement": sleep_reports.sleep_tag_agreement,
    "sleep_gaps": sleep_reports.sleep_gaps,
    "sleep_revisions": sleep_reports.sleep_revisions,
    "pick_backup": backups.pick_backup,
    "new_backups": backups.new_backups,
    "decode_backups": backups.decode_backups,
    "backup_rejects": backups.backup_rejects,
    "backup_inventory": backups.backup_inventory,
    "archive_snapshots": journal_load.archive_snapshots,
    "daily_refresh": daily_run.daily_refresh,
    "publish_views": publish.publish_views,
    "journal_load": journal_load.journal_load,
    "incremental_ingest": ingest.incremental_ingest,
    "sleep_load": sleep_load.sleep_load,
    "sleep_stream": sleep_stream.sleep_stream,
}
