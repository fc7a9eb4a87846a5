-- Listed teams' goals per game beside the league mean.
WITH listed AS (
    SELECT league, season, team,
           gscum / count(*) OVER team_rows AS scored_per_game,
           gccum / count(*) OVER team_rows AS conceded_per_game
    FROM team_games
    WINDOW team_rows AS (PARTITION BY league, season, team)
    QUALIFY row_number() OVER (team_rows ORDER BY game_number DESC, match_day DESC) = 1
        AND bool_or(match_day = 1) OVER team_rows
)
SELECT *, avg(metric_value) OVER chart AS league_mean,
       row_number() OVER (chart ORDER BY metric_value DESC NULLS LAST, team) AS place
FROM listed UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (scored_per_game, conceded_per_game))
WINDOW chart AS (PARTITION BY league, season, metric)
