-- uses: merged_profiles
SELECT * EXCLUDE (origin) FROM merged_profiles WHERE origin = 'responses'
