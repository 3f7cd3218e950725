-- Each match with the number and period of the alarm it went into, for each feed, period length and
-- threshold factor. The period is null for matches that are still pending.
-- uses: review_phrases, active_rule_terms
WITH RECURSIVE runs(run, feed, seconds, factor) AS (
    VALUES (1, 'intake', 3, 1), (2, 'segmented', 3, 1), (3, 'segmented', 3600, 1), (4, 'segmented', 3600, 2),
        (5, 'segmented', 3600, 5), (6, 'segmented', 3600, 10), (7, 'segmented', 3600, 100)
), matches AS MATERIALIZED (
    SELECT run, feed, seconds, factor, rule_id, msg_id, word,
        epoch_us(arrived_at) // 1_000_000 // seconds * seconds AS period,
        threshold::BIGINT * factor * if(rule_type = 0, term_count, 1) AS needed
    FROM review_phrases JOIN active_rule_terms USING (game_id, word) JOIN runs USING (feed)
), periods AS MATERIALIZED (
    SELECT run, rule_id, period, needed, count(*) AS hits,
        row_number() OVER (PARTITION BY run, rule_id ORDER BY period) AS step
    FROM matches
    GROUP BY run, rule_id, period, needed
), counters AS (
    SELECT run, rule_id, step, period, hits AS total, hits >= needed AS fires, 1::BIGINT AS alarm_no
    FROM periods
    WHERE step = 1
    UNION ALL
    SELECT p.run, p.rule_id, p.step, p.period, if(c.fires, 0, c.total) + p.hits,
        if(c.fires, 0, c.total) + p.hits >= p.needed, c.alarm_no + c.fires::INTEGER
    FROM counters c JOIN periods p ON p.run = c.run AND p.rule_id = c.rule_id AND p.step = c.step + 1
), cycles AS (
    SELECT *, max(period) FILTER (fires) OVER (PARTITION BY run, rule_id, alarm_no) AS fired FROM counters
)
SELECT feed, seconds, factor, rule_id, msg_id, word, alarm_no, to_timestamp(fired) AS alarm_period
FROM matches JOIN cycles USING (run, rule_id, period)
