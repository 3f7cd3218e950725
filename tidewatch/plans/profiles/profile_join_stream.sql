-- The topic's addresses and phones of the same name and two seconds.
-- uses: tagged_records
WITH timed AS (SELECT *, to_timestamp(epoch_us(arrived_at) // 2_000_000 * 2) AS batch_start FROM tagged_records)
SELECT batch_start, user_name, a.content AS address, p.content AS phone,
    '姓名：' || user_name || ', 地址：' || address || ', 电话：' || phone AS profile
FROM timed a JOIN timed p USING (batch_start, user_name)
WHERE a.tag = 0 AND p.tag = 1
