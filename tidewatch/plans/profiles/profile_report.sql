-- One HTML line per address and phone of the same name.
-- uses: profile_full_join
SELECT user_name, address, phone,
    '<h2>姓名：' || user_name || '</h2><p>地址：' || address || '</p><p>电话：' || phone || '</p>' AS html
FROM profile_full_join
WHERE side = 'both'
