"""Every query with reference SQL returns what the SQL returns, on DuckDB over the same tables."""

import datetime as dt
import math

import duckdb
import pytest

from deckstats.plans import cleaning, rankings, reports, statistics

TABLES = ("battle_lines", "battle_archive", "season_deck_stats", "board_cells")

CASES = {
    "validate_battle_lines": (cleaning.validate_battle_lines, cleaning.VALIDATE_BATTLE_LINES_SQL),
    "reject_counts": (cleaning.reject_counts, cleaning.REJECT_COUNTS_SQL),
    "reject_counts_by_file": (cleaning.reject_counts_by_file, cleaning.REJECT_COUNTS_BY_FILE_SQL),
    "quarantine_rejected_lines": (cleaning.quarantine_rejected_lines, cleaning.QUARANTINE_REJECTED_LINES_SQL),
    "deck_games": (statistics.deck_games, statistics.DECK_GAMES_SQL),
    "deck_victories": (statistics.deck_victories, statistics.DECK_VICTORIES_SQL),
    "deck_players": (statistics.deck_players, statistics.DECK_PLAYERS_SQL),
    "deck_player_set": (statistics.deck_player_set, statistics.DECK_PLAYER_SET_SQL),
    "deck_clan_max": (statistics.deck_clan_max, statistics.DECK_CLAN_MAX_SQL),
    "deck_strength": (statistics.deck_strength, statistics.DECK_STRENGTH_SQL),
    "deck_strength_per_win": (statistics.deck_strength_per_win, statistics.DECK_STRENGTH_PER_WIN_SQL),
    "archive_deck_stats": (statistics.archive_deck_stats, statistics.ARCHIVE_DECK_STATS_SQL),
    "deck_stats_weekly": (statistics.deck_stats_weekly, statistics.DECK_STATS_WEEKLY_SQL),
    "deck_stats_monthly": (statistics.deck_stats_monthly, statistics.DECK_STATS_MONTHLY_SQL),
    "archive_deck_stats_by_period": (statistics.archive_deck_stats_by_period,
                                     statistics.ARCHIVE_DECK_STATS_BY_PERIOD_SQL),
    "deck_win_ratio": (statistics.deck_win_ratio, statistics.DECK_WIN_RATIO_SQL),
    "eligible_decks": (statistics.eligible_decks, statistics.ELIGIBLE_DECKS_SQL),
    "top_decks_ratio": (rankings.top_decks_ratio, rankings.TOP_DECKS_RATIO_SQL),
    "top_decks_victories": (rankings.top_decks_victories, rankings.TOP_DECKS_VICTORIES_SQL),
    "top_decks_games": (rankings.top_decks_games, rankings.TOP_DECKS_GAMES_SQL),
    "top_decks_players": (rankings.top_decks_players, rankings.TOP_DECKS_PLAYERS_SQL),
    "top_decks_clan_max": (rankings.top_decks_clan_max, rankings.TOP_DECKS_CLAN_MAX_SQL),
    "top_decks_strength": (rankings.top_decks_strength, rankings.TOP_DECKS_STRENGTH_SQL),
    "top_decks_all_criteria": (rankings.top_decks_all_criteria, rankings.TOP_DECKS_ALL_CRITERIA_SQL),
    "archive_top_decks_by_period": (rankings.archive_top_decks_by_period,
                                    rankings.ARCHIVE_TOP_DECKS_BY_PERIOD_SQL),
    "deck_matchups": (reports.deck_matchups, reports.DECK_MATCHUPS_SQL),
    "deck_mirror_draw_counts": (reports.deck_mirror_draw_counts, reports.DECK_MIRROR_DRAW_COUNTS_SQL),
    "win_rate_by_strength_gap": (reports.win_rate_by_strength_gap, reports.WIN_RATE_BY_STRENGTH_GAP_SQL),
    "player_deck_loyalty": (reports.player_deck_loyalty, reports.PLAYER_DECK_LOYALTY_SQL),
    "deck_weekly_trend": (reports.deck_weekly_trend, reports.DECK_WEEKLY_TREND_SQL),
    "deck_rank_movement": (reports.deck_rank_movement, reports.DECK_RANK_MOVEMENT_SQL),
    "parse_battle_lines": (cleaning.parse_battle_lines, cleaning.PARSE_BATTLE_LINES_SQL),
    "nest_matches": (cleaning.nest_valid_lines, cleaning.NEST_MATCHES_SQL),
    "dedup_matches": (cleaning.dedup_valid_matches, cleaning.DEDUP_MATCHES_SQL),
    "clean_battle_lines": (cleaning.clean_battle_lines, cleaning.CLEAN_BATTLE_LINES_SQL),
    "merge_lines_into_archive": (cleaning.merge_lines_into_archive, cleaning.MERGE_LINES_INTO_ARCHIVE_SQL),
    "dedup_drop_counts": (cleaning.dedup_drop_counts, cleaning.DEDUP_DROP_COUNTS_SQL),
    "lines_already_archived": (cleaning.lines_already_archived, cleaning.LINES_ALREADY_ARCHIVED_SQL),
    "battle_deck_stats": (statistics.battle_deck_stats, statistics.BATTLE_DECK_STATS_SQL),
    "deck_stats_by_period": (statistics.deck_stats_by_period, statistics.DECK_STATS_BY_PERIOD_SQL),
    "combined_deck_stats": (statistics.combined_deck_stats, statistics.COMBINED_DECK_STATS_SQL),
    "store_deck_stats_roundtrip": (statistics.store_deck_stats_roundtrip,
                                   statistics.STORE_DECK_STATS_ROUNDTRIP_SQL),
    "merge_deck_stats": (statistics.merge_deck_stats, statistics.MERGE_DECK_STATS_SQL),
    "match_outcomes": (reports.match_outcomes, reports.MATCH_OUTCOMES_SQL),
    "deck_participations": (reports.clean_deck_participations, reports.DECK_PARTICIPATIONS_SQL),
    "late_line_report": (reports.late_line_report, reports.LATE_LINE_REPORT_SQL),
    "date_form_audit": (reports.date_form_audit, reports.DATE_FORM_AUDIT_SQL),
    "deck_meta_share_weekly": (reports.deck_meta_share_weekly, reports.DECK_META_SHARE_WEEKLY_SQL),
    "deck_activity_span": (reports.deck_activity_span, reports.DECK_ACTIVITY_SPAN_SQL),
    "top_decks_by_period": (rankings.top_decks_by_period, rankings.TOP_DECKS_BY_PERIOD_SQL),
    "lines_to_leaderboard": (rankings.lines_leaderboard_job, rankings.LINES_TO_LEADERBOARD_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    path = f"{data_dir}/sf0.01"
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_reference_sql(spark, data_dir, duck, name):
    run, sql = CASES[name]
    df = run(spark, f"{data_dir}/sf0.01")
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    cur = duck.execute(sql)
    names = [d[0] for d in cur.description]
    assert names == df.columns
    want = sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_key)
    assert len(got) == len(want)
    assert got == want
