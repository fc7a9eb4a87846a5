WITH shown AS (
    SELECT * FROM (SELECT DISTINCT * FROM fixtures WHERE NOT played)
    QUALIFY row_number() OVER (PARTITION BY league ORDER BY game_date NULLS LAST, home_team, away_team, game_id) <= 10
)
SELECT f.game_id, f.league,
       row_number() OVER (PARTITION BY f.game_id ORDER BY g.game_date DESC, g.game_id DESC) AS place,
       g.game_id AS meeting_id, g.home_team, g.fthg || ' - ' || g.ftag AS score, g.away_team,
       g.game_date AS meeting_date
FROM shown AS f
JOIN game_statistics AS g
  ON g.league = f.league AND g.home_team <> g.away_team
 AND least(g.home_team, g.away_team) = least(f.home_team, f.away_team)
 AND greatest(g.home_team, g.away_team) = greatest(f.home_team, f.away_team)
QUALIFY place <= 6
