-- One row per monitored game, named by its newest entry.
SELECT game_id, first(game_name ORDER BY entry_id DESC) AS game_name, count(*) AS entries
FROM monitor_games
GROUP BY game_id
