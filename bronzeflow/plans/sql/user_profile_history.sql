WITH o AS (
  SELECT id, modified_at, doc_id, pos, firstName, lastName, email, phone, address, city, state, postalCode,
    lag(struct_pack(firstName, lastName, email, phone, address, city, state, postalCode))
      OVER (PARTITION BY id ORDER BY modified_at, doc_id, pos) AS prev
  FROM valid_users
), s AS (
  SELECT * FROM o
  WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack(firstName, lastName, email, phone, address, city, state, postalCode)
)
SELECT id, row_number() OVER w AS version, modified_at AS valid_from, lead(modified_at) OVER w AS valid_to,
  lead(modified_at) OVER w IS NULL AS is_current, firstName, lastName, email, phone, address, city, state, postalCode
FROM s WINDOW w AS (PARTITION BY id ORDER BY modified_at, doc_id, pos)
