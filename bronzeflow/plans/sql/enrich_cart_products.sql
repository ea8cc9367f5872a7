SELECT l.cart_id, l.product_id, l.title, l.price, l.quantity, l.total, l.discountPercentage, l.discountedTotal, l.userId,
  u.city, u.state, u.country
FROM valid_cart_lines l LEFT JOIN latest_users u ON u.id = l.userId WHERE l.used
