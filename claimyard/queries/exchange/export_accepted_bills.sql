SELECT * EXCLUDE (queue) REPLACE (nullif(replace(pat_acct, e'\r\n', e'\n'), '') AS pat_acct,
                                  nullif(replace(notes, e'\r\n', e'\n'), '') AS notes,
                                  nullif(replace(content, e'\r\n', e'\n'), '') AS content)
FROM raw_bills
WHERE queue = 'accepted'
