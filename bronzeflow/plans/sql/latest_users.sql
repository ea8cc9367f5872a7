SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified_at DESC, doc_id DESC, pos DESC) AS k FROM valid_users
) WHERE k = 1
