-- uses: built_profiles
SELECT * EXCLUDE (origin, cycle_id, keywords) FROM built_profiles WHERE origin = 'store'
