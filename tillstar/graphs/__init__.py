"""Graph analytics on products and customer accounts."""
