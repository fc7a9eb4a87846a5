-- Outcome shares and goals per game for every league and season.
SELECT league, season, count(*) AS games,
       round_even((100 * count(*) FILTER (fthg > ftag) / games)::DECIMAL(38, 12), 2)::DOUBLE AS home_win_pct,
       round_even((100 * count(*) FILTER (fthg < ftag) / games)::DECIMAL(38, 12), 2)::DOUBLE AS away_win_pct,
       round_even((100 * count(*) FILTER (fthg = ftag) / games)::DECIMAL(38, 12), 2)::DOUBLE AS draw_pct,
       round_even((coalesce(sum(fthg + ftag), 0) / games)::DECIMAL(38, 12), 2)::DOUBLE AS goals_per_game,
       round_even((coalesce(sum(fthg), 0) / games)::DECIMAL(38, 12), 2)::DOUBLE AS home_goals_per_game,
       round_even((coalesce(sum(ftag), 0) / games)::DECIMAL(38, 12), 2)::DOUBLE AS away_goals_per_game
FROM game_statistics
GROUP BY league, season
