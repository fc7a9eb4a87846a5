-- Teams that joined, stayed in or left each league, with their change in points and goals per game.
WITH records AS (
    SELECT league, season, team, avg(res) AS points, avg(gs) AS scored
    FROM (SELECT DISTINCT * FROM team_games)
    GROUP BY league, season, team
), seasons AS (
    SELECT *, lag(season) OVER (PARTITION BY league ORDER BY season) AS previous_season
    FROM (SELECT DISTINCT league, season FROM team_games)
    QUALIFY previous_season IS NOT NULL
), later AS (
    SELECT * FROM seasons JOIN records USING (league, season)
), earlier AS (
    SELECT s.*, team, points, scored
    FROM seasons s JOIN records r ON r.league = s.league AND r.season = s.previous_season
)
SELECT league, season, team, previous_season,
       CASE WHEN earlier.points IS NULL THEN 'joined' WHEN later.points IS NULL THEN 'left' ELSE 'stayed'
       END AS movement,
       later.points AS points_per_game, earlier.points AS previous_points_per_game,
       later.scored AS scored_per_game, earlier.scored AS previous_scored_per_game
FROM later FULL JOIN earlier USING (league, season, previous_season, team)
