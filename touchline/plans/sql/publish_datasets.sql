-- The totals that the published datasets must have, straight from the standing reports.
WITH standing AS (
    SELECT *,
           coalesce(played AND game_date IS NOT NULL AND home_team <> away_team
                    AND fthg >= 0 AND ftag >= 0, false) AS is_game
    FROM match_reports
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY report_id DESC) = 1
)
SELECT league, season, count(*) AS fixture_rows, count(*) FILTER (NOT played) AS open_fixtures,
       count(*) FILTER (is_game) AS game_rows, 2 * game_rows AS team_rows,
       sum(if(is_game, fthg + ftag, 0))::BIGINT AS goals,
       sum(if(is_game, if(fthg = ftag, 2, 3), 0))::BIGINT AS points,
       count(DISTINCT (home_team, away_team))
           FILTER (season = '2024' AND NOT played AND home_team <> away_team) AS forecast_rows
FROM standing
GROUP BY league, season
