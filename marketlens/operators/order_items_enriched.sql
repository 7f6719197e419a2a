SELECT * FROM items_enriched
