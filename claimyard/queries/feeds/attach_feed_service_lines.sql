-- uses: number_feed_service_lines
SELECT file_name, line_no, count(*)::INTEGER AS line_count,
       map_from_entries(flatten(list(map_entries(service_fields)))) AS service_fields
FROM number_feed_service_lines
GROUP BY file_name, line_no
