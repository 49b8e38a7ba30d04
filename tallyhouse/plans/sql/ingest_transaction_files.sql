WITH split AS (
    SELECT ingest_seq, file_name,
        ingest_seq = min(ingest_seq) OVER (PARTITION BY file_name) AS is_header,
        if(is_header, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) || ',' AS line,
        CASE WHEN regexp_full_match(line, '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
            regexp_extract_all(line, '("([^"]|"")*"|[^",]*),', 1),
            lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        ) END AS fields
    FROM export_lines
    WHERE line_text <> ''
), records AS (
    SELECT r.ingest_seq, file_name,
        ['Transaccion_ID', 'SKU_ID', 'Fecha_Venta', 'Cantidad_Vendida', 'Precio_Venta_Final',
            'Costo_Envio', 'Tiempo_Entrega_Real', 'Estado_Envio', 'Ciudad_Destino', 'Canal_Venta']
            AS wanted,
        h.fields AS header, r.fields AS record
    FROM split r
    JOIN split h USING (file_name)
    WHERE h.is_header AND NOT r.is_header
), judged AS (
    SELECT ingest_seq, file_name,
        CASE WHEN list_sort(list_filter(header, lambda name: list_contains(wanted, name)))
                IS DISTINCT FROM list_sort(wanted) THEN 'bad_header'
            WHEN record IS NULL THEN 'bad_quotes'
            WHEN len(record) > len(header) THEN 'too_many_fields'
            ELSE 'ok' END AS line_status,
        CASE WHEN line_status = 'ok'
            THEN list_transform(wanted, lambda name: record[list_position(header, name)]) END AS c
    FROM records
), cells AS (
    SELECT ingest_seq, file_name, line_status, c[1] AS transaction_id, c[2] AS sku_id,
        c[3] AS sale_date, c[4] AS quantity, c[5] AS unit_price, c[6] AS shipping_cost,
        c[7] AS delivery_days, c[8] AS shipping_status, c[9] AS city, c[10] AS channel
    FROM judged
)
SELECT ingest_seq, file_name, line_status,
    CASE WHEN COLUMNS(* EXCLUDE (ingest_seq, file_name, line_status))
            NOT IN (SELECT token FROM missing_tokens)
        THEN COLUMNS(* EXCLUDE (ingest_seq, file_name, line_status)) END AS "\0"
FROM cells
