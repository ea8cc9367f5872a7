SELECT id, userId, total, discountedTotal, totalProducts, totalQuantity FROM valid_carts WHERE used
