"""Inventory analysis: stock levels, stockouts, replenishment and transfers."""
