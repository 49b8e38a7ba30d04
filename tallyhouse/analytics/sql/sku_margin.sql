SELECT sku_id, margin::DOUBLE AS margin, revenue::DOUBLE AS revenue FROM sku_totals
