WITH pages AS (
    SELECT file_name, line_no,
           if(bool_or(starts_with(line, chr(12))) OVER (PARTITION BY file_name ORDER BY line_no), '', line) AS text
    FROM file_lines
    WHERE folder = 'form'
), findings AS (
    SELECT file_name, line_no, nullif(regexp_extract(text, 'PO.*BOX.*'), '') AS box,
           nullif(regexp_extract(text, 'VELMORA.*GA.\d{5}.\d{4}'), '') AS city, regexp_replace(text, '\D', '', 'g') AS digits
    FROM pages
), forms AS (
    SELECT file_name, arg_min(box, line_no) AS box_text, arg_min(city, line_no) AS city_text,
           arg_min(digits, line_no) FILTER (length(digits) = 9 AND digits <> '007140123'
                                            AND contains(regexp_replace(file_name, '\D', '', 'g'), digits)) AS tax_id
    FROM findings
    GROUP BY file_name
)
SELECT file_name, box_text, city_text,
       coalesce(contains(box_text, 'PO BOX 550123') AND contains(city_text, 'VELMORA, GA 00714-0123'), false) AS address_ok,
       tax_id, if(address_ok, if(tax_id IS NULL, 'verified_addr', 'verified'), 'unverified') AS status
FROM forms
