-- uses: claim_documents
SELECT file_name, line_no, line, doc, stated, line_sum
FROM file_lines JOIN claim_documents ON origin = 'dump ' || file_name AND origin_key = line_no
