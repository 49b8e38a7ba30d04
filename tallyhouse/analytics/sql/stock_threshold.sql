SELECT median(stock) AS stock_threshold, count(stock) AS categories FROM category_means
