-- Longest and current runs, found as islands of consecutive match days.
WITH flags AS (
    SELECT league, season, team, match_day,
           unnest(['won', 'unbeaten', 'lost', 'clean_sheet', 'both_score', 'over_2_5']) AS streak,
           unnest([res = 3, res IN (3, 1), res = 0, gc = 0, gs > 0 AND gc > 0, gs + gc > 2.5]) AS hit
    FROM (SELECT DISTINCT * FROM team_games)
), runs AS (
    SELECT league, season, team, streak, count(*) AS run, min(match_day) AS opened, max(match_day) AS closed
    FROM (
        SELECT *, match_day - row_number() OVER (
                   PARTITION BY league, season, team, streak ORDER BY match_day) AS island
        FROM flags
        WHERE hit
    )
    GROUP BY league, season, team, streak, island
)
SELECT league, season, team, streak, coalesce(max(run), 0) AS longest_run,
       first(opened ORDER BY run DESC, opened) AS longest_from,
       coalesce(max(run) FILTER (closed = last_day), 0) AS current_run
FROM (SELECT league, season, team, streak, max(match_day) AS last_day FROM flags GROUP BY ALL)
LEFT JOIN runs USING (league, season, team, streak)
GROUP BY league, season, team, streak
