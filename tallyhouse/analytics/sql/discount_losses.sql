WITH priced AS (
    SELECT *, (median(unit_price::DOUBLE) OVER (PARTITION BY sku_id))::DECIMAL(28, 9) AS usual
    FROM sale_facts
    WHERE sku_id IS NOT NULL AND margin IS NOT NULL AND unit_price > 0
), judged AS (
    SELECT *, if(10 * unit_price < 9 * usual, quantity * (usual - unit_price), NULL) AS given
    FROM priced
)
SELECT sku_id, channel, usual::DOUBLE AS usual_price, count(*) AS sale_count,
    count(given) AS discounted_sales, sum(given)::DOUBLE AS discount,
    (sum(j.margin) FILTER (given IS NOT NULL))::DOUBLE AS margin,
    count(*) FILTER (j.margin < 0 AND j.margin + given >= 0) AS turned_to_loss
FROM judged j
GROUP BY sku_id, channel, usual
HAVING count(given) > 0
