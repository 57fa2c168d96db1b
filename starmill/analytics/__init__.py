"""Reports on the star schema: sales, customers, products and baskets."""
