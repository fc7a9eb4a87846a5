-- The team selector of every league and season.
SELECT *, row_number() OVER (PARTITION BY league, season ORDER BY team) AS place,
       CASE WHEN opening_day
            THEN row_number() OVER (PARTITION BY league, season, opening_day ORDER BY team)
       END AS opening_place
FROM (SELECT league, season, team, bool_or(match_day = 1) AS opening_day FROM team_games GROUP BY ALL)
