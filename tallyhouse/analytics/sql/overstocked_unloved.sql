SELECT category, stock, nps, product_rating, ticket_rate, median(stock) OVER () AS stock_threshold,
    coalesce(stock > stock_threshold, false) AS high_stock,
    coalesce(round(nps, 9) < 0, false) AS low_nps
FROM category_means
