-- Every address with its phones or the placeholder.
-- uses: profile_full_join
SELECT user_name, address, coalesce(phone, '空值') AS phone, side = 'both' AS "matched"
FROM profile_full_join
WHERE side <> 'phone_only'
