-- League tables in which teams level on points are separated by their games against each other.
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
), totals AS (
    SELECT league, season, team, sum(res)::BIGINT AS points FROM sides GROUP BY league, season, team
), records AS (
    SELECT s.league, s.season, s.team, own.points,
           sum(if(own.points = other.points, res, 0))::BIGINT AS mutual_points,
           sum(if(own.points = other.points, gs - gc, 0))::BIGINT AS mutual_difference,
           sum(gs - gc)::BIGINT AS difference, sum(gs)::BIGINT AS scored
    FROM sides s
    JOIN totals own ON own.league = s.league AND own.season = s.season AND own.team = s.team
    JOIN totals other ON other.league = s.league AND other.season = s.season AND other.team = s.opponent
    GROUP BY ALL
)
SELECT league, season, team,
       row_number() OVER (
           PARTITION BY league, season
           ORDER BY points DESC, mutual_points DESC, mutual_difference DESC, difference DESC,
                    scored DESC, team) AS ranking,
       points, count(*) OVER (PARTITION BY league, season, points) AS level_teams,
       mutual_points, mutual_difference, difference, scored
FROM records
