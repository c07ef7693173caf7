-- csv_dialects: rows the job of the same name returns, stated in DuckDB SQL.
SELECT h.file_name,
       regexp_replace(c.raw_header, '^\s+|\s+$', '', 'g') AS header,
       starts_with(h.text, chr(65279)) AS has_bom,
       d.dialect
FROM hdr h JOIN hdr_clean c USING (file_name) JOIN hdr_dialect d USING (file_name)
