-- Each word's count in the latest two seconds in which it occurred.
-- uses: word_uses
SELECT word AS row_key, 'statistics' AS "family", 'cnt' AS qualifier,
    epoch_us(arrived_at) // 2_000_000 * 2000 AS version_ms, count(*) AS cell_value
FROM word_uses
WHERE word <> ''
GROUP BY word, version_ms
QUALIFY version_ms = max(version_ms) OVER (PARTITION BY word)
