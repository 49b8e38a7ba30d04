SELECT category, product_rating, logistics_rating FROM category_means
