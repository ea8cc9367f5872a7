SELECT doc_id, path, problem, field FROM user_checks
