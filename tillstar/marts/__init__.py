"""Reporting data marts built on the current state of orders, order lines, payments and reviews."""
