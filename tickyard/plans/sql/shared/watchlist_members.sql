SELECT DISTINCT watchlist_id, unnest(string_split(symbols, ',')) AS symbol FROM watchlists
