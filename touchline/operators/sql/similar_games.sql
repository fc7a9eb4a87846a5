WITH games AS (
    SELECT DISTINCT game_id, fthg, ftag, [hpkgs, hpkgc, hpkst, hpkc, apkgs, apkgc, apkst, apkc] AS point
    FROM game_statistics
    WHERE home_team <> away_team AND fthg >= 0 AND ftag >= 0
      AND len([value FOR value IN point IF isfinite(value)]) = 8
), latest AS (
    SELECT * FROM (SELECT DISTINCT league, season, team, match_day, gs, gc, st, c FROM team_games)
    QUALIFY row_number() OVER (PARTITION BY league, season, team ORDER BY match_day DESC) <= 4
), means AS (
    SELECT league, season, team, [avg(gs), avg(gc), avg(st), avg(c)] AS means
    FROM latest
    GROUP BY league, season, team
    HAVING least(count(gs), count(gc), count(st), count(c)) = 4
), targets AS (
    SELECT DISTINCT game_id, home.means || away.means AS point
    FROM fixtures
    JOIN means AS home ON (home.league, home.season, home.team) = (fixtures.league, fixtures.season, home_team)
    JOIN means AS away ON (away.league, away.season, away.team) = (fixtures.league, fixtures.season, away_team)
    WHERE NOT played AND home_team <> away_team
), distances AS (
    SELECT targets.game_id, games.game_id AS similar_game_id, list_distance(targets.point, games.point) AS distance,
           fthg, ftag
    FROM targets JOIN games ON targets.game_id <> games.game_id
)
SELECT game_id, row_number() OVER (PARTITION BY game_id ORDER BY distance, similar_game_id) AS place,
       similar_game_id, distance, fthg, ftag
FROM distances
QUALIFY place <= 10
