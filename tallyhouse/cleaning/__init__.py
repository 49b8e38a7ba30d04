"""Clean the three raw tables and join them into the sale-level truth table.

Every step passes extra columns through, so audits can keep raw values alongside cleaned ones.
"""
