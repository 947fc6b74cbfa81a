-- uses: dump_documents
SELECT file_name, line_no,
       CASE WHEN NOT regexp_matches(line, '^[[:space:]]{0,6}\{') THEN 'skipped' WHEN doc IS NULL THEN 'malformed'
            ELSE 'claim' END AS outcome,
       doc AS document
FROM dump_documents
