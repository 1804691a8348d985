-- The exports that are one complete JSON array of objects, with those objects.
SELECT export_id, json_extract(document, '$[*]') AS records
FROM (SELECT export_id, CASE WHEN json_valid(file_text) THEN file_text END AS document
      FROM ledger_exports)
WHERE json_type(document) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
