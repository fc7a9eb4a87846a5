WITH f AS (SELECT DISTINCT * FROM fixtures),
g AS (SELECT DISTINCT game_id, league, season, game_date, home_team, away_team FROM game_statistics),
checked AS (
    SELECT coalesce(f.game_id, g.game_id) AS game_id, coalesce(f.league, g.league) AS league,
           coalesce(f.season, g.season) AS season,
           f.game_id IS NULL AS no_fixture,
           f.played AND g.game_id IS NULL AS no_game,
           NOT f.played AND g.game_id IS NOT NULL AS still_open,
           f.game_id IS NOT NULL AND f.played IS NULL AS no_flag,
           f.game_id = g.game_id AND (
               f.league <> g.league OR f.season <> g.season OR f.game_date IS DISTINCT FROM g.game_date
               OR f.home_team <> g.home_team OR f.away_team <> g.away_team
           ) AS details_differ,
           f.home_team = f.away_team AS same_team,
           f.game_id IS NOT NULL AND f.game_date IS NULL AS undated,
           NOT f.played AND g.game_id IS NULL
               AND EXISTS (FROM g AS later WHERE later.league = f.league AND later.game_date > f.game_date) AS overdue,
           EXISTS (
               FROM f AS other
               WHERE other.league = f.league AND other.game_date = f.game_date AND other.game_id <> f.game_id
                 AND list_has_any([other.home_team, other.away_team], [f.home_team, f.away_team])
           ) AS double_booked
    FROM f FULL JOIN g ON f.game_id = g.game_id
)
SELECT game_id, problem, league, season
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (game_id, league, season)) INTO NAME problem VALUE applies)
WHERE applies
