-- Every league's table over all its seasons, with titles and best finishes.
WITH results AS (
    SELECT DISTINCT game_id, league, season, game_number, game_date, home_team, away_team, fthg, ftag
    FROM game_statistics
    WHERE home_team <> away_team AND fthg >= 0 AND ftag >= 0
), sides AS (
    SELECT *, CASE WHEN gs > gc THEN 3 WHEN gs = gc THEN 1 ELSE 0 END AS res
    FROM (
        SELECT *, 'home' AS venue, home_team AS team, away_team AS opponent, fthg AS gs, ftag AS gc
        FROM results
        UNION ALL
        SELECT *, 'away', away_team, home_team, ftag, fthg FROM results
    )
), finishes AS (
    SELECT league, season, team, count(*) AS n, sum(res) AS pts, sum(gs) AS goals_for,
           sum(gc) AS goals_against,
           row_number() OVER (
               PARTITION BY league, season
               ORDER BY sum(res) DESC, sum(gs - gc) DESC, sum(gs) DESC, team) AS finish
    FROM sides
    GROUP BY league, season, team
)
SELECT league, team,
       row_number() OVER (
           PARTITION BY league
           ORDER BY sum(pts) DESC, sum(goals_for - goals_against) DESC, sum(goals_for) DESC, team) AS ranking,
       count(*) AS seasons, sum(n)::BIGINT AS games, sum(pts)::BIGINT AS points,
       sum(goals_for)::BIGINT AS scored, sum(goals_against)::BIGINT AS conceded,
       count(*) FILTER (finish = 1 AND season <> '2024') AS titles,
       min(finish) FILTER (season <> '2024') AS best_finish
FROM finishes
GROUP BY league, team
