SELECT response_id, url, used, problem, field FROM cart_checks
