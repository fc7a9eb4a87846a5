WITH mentions AS (
    SELECT 'team_games' AS dataset, league, team AS name FROM team_games
    UNION ALL SELECT 'game_statistics', league, unnest([home_team, away_team]) FROM game_statistics
    UNION ALL SELECT 'fixtures', league, unnest([home_team, away_team]) FROM fixtures
    UNION ALL SELECT 'poisson_probabilities', league, unnest([home_team, away_team]) FROM poisson_probabilities
), spellings AS (
    SELECT league, name,
           first_value(name) OVER (
               PARTITION BY league, regexp_replace(trim(lower(nfc_normalize(name)), ' '), ' +', ' ', 'g')
               ORDER BY count(*) DESC, name
           ) AS team
    FROM mentions GROUP BY league, name
)
SELECT dataset, league, team, count(*) AS mentions, count(*) FILTER (name <> team) AS renamed,
       count(DISTINCT name) AS spellings
FROM mentions JOIN spellings USING (league, name)
GROUP BY dataset, league, team
