WITH d AS (
  SELECT doc_id, path, content, first_value(doc_id) OVER w AS first_doc_id, first_value(path) OVER w AS first_path
  FROM user_documents WINDOW w AS (PARTITION BY content ORDER BY modified_at, doc_id)
)
SELECT doc_id, path, first_doc_id, first_path FROM d WHERE doc_id <> first_doc_id
