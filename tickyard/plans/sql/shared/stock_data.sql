SELECT * REPLACE ({{finite open_price}} AS open_price, {{finite high_price}} AS high_price,
                  {{finite low_price}} AS low_price, {{finite close_price}} AS close_price)
FROM stock_quotes WHERE data_type = 'stock-data'
