-- The number of match days that the betting page divides by.
SELECT league, season, max(match_day) AS last_match_day,
       CASE WHEN last_match_day = 38 THEN 38 ELSE last_match_day + 1 END AS denominator
FROM team_games
GROUP BY league, season
