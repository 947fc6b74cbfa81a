-- uses: feed_records
SELECT file_name, line_no, map(keys, [coalesce(cell[name], '') FOR name IN names]) AS fields
FROM feed_records,
     (SELECT list(value ORDER BY entry_id) AS keys, list(term ORDER BY entry_id) AS names
      FROM lookup_lists WHERE list_name = 'feed_field')
WHERE cell IS NOT NULL
