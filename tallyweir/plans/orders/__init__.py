"""Reports on orders, their line items and the customers who placed them."""
