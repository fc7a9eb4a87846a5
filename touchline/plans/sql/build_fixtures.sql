-- The schedule, from each game's standing report.
SELECT game_id, league, season, game_date, home_team, away_team, played
FROM match_reports
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY report_id DESC) = 1
