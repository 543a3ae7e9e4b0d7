"""Reports on revenue, customers, products, web traffic and marketing."""
