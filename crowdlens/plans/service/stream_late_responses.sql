-- uses: cycles_to_database, rows_without_late_responses
SELECT final.* EXCLUDE (delivered),
    early.engagement AS early_engagement, early.refreshed_at AS early_refreshed_at
FROM cycles_to_database final
LEFT JOIN rows_without_late_responses early USING (table_name, source, row_key)
