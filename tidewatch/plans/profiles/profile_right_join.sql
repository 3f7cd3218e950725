-- Every phone with its addresses.
-- uses: profile_full_join
SELECT user_name, address, phone FROM profile_full_join WHERE side <> 'address_only'
