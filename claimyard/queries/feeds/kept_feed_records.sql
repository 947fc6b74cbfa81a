-- uses: feed_records, feed_compact_dates, dedupe_feed_records
SELECT *
FROM dedupe_feed_records JOIN feed_records USING (file_name, line_no) JOIN feed_compact_dates USING (file_name, line_no)
WHERE outcome = 'kept'
